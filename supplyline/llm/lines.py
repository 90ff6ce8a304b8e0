"""Removal of lines that many documents share, such as menus, notices and license text.

Most lines of a corpus occur once, so most of them need not be compared with
any other. Two Bloom filters find the rest: one holds the lines seen so far, the
other those that were in the first when they came again. Only lines that the
second filter holds are sent on, by their digests, to be counted exactly.

The filters are built in segments, each by one task, so there are as many as
the corpus needs. What every task gets in the end, the second filter, has a
fixed largest size: beyond it, segments are laid over one another. More lines
that occur once are then counted exactly, which costs time and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.bloom import BLOCK, SEGMENT, Filter, block, by_segment, dealt, gather, parts_by_segment, places
from supplyline.session import shared_dir

SPACE = " \t\n\v\f\r"
_BYTES_A_BIT = 8  # a segment for so many bytes of text per bit: about ten bits for each line
_SLICE = 1 << 11  # texts handled at once
_NO_ID = np.iinfo(np.int64).min


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, _SLICE) for batch in batches for k in range(0, len(batch), _SLICE))


def _lines(texts: pa.Array, min_chars: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All lines, their texts, and the digests of those whose keys are long enough, with their places among all lines.

    Digests are rows of two 64-bit numbers.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy().astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim(lines, SPACE))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(blake2b(key, digest_size=16).digest() for key in keys.take(pa.array(long)).cast(pa.binary()).to_pylist())
    return lines, owner, np.frombuffer(digests, "<u8").reshape(-1, 2), long


def _once_per_text(digests: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct digests, sorted by digest, with the text they are in."""
    order = np.lexsort((owner, digests[:, 1], digests[:, 0]))
    digests, owner = digests[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (digests[1:] != digests[:-1]).any(axis=1) | (owner[1:] != owner[:-1])
    return digests[new], owner[new]


def find_repeated(docs: DataFrame, min_chars: int, max_filter_mb: int) -> Filter:
    """A filter that holds every line key found in two texts, and few others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = 1 + size // (_BYTES_A_BIT * SEGMENT)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the lines by segment, twice at most for each slice of texts."""
        for batch in _slices(batches):
            _, owner, digests, at = _lines(batch.column("text"), min_chars)
            hashes, count = np.unique(_once_per_text(digests, owner[at])[0][:, 0], return_counts=True)
            yield by_segment(np.repeat(hashes, np.minimum(count, 2)), segments)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, parts in parts_by_segment(batches):
            once, again = np.zeros((2, SEGMENT), bool)
            for part in parts:
                hashes = np.frombuffer(part, "<u8")
                first, second = places(hashes)
                repeated = once[first] & once[second]
                repeated[1:] |= hashes[1:] == hashes[:-1]
                again[first[repeated]] = again[second[repeated]] = True
                once[first] = once[second] = True
            yield block([(segment, np.packbits(again).tobytes())])

    built = dealt(docs.select("text").mapInArrow(seen, BLOCK)).mapInArrow(build, BLOCK)
    return gather(built, segments, max_filter_mb)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 20, min_docs: int = 3, max_filter_mb: int = 32) -> DataFrame:
    """Per document: ``doc_id``, ``text`` without shared lines, ``n_lines`` before and ``n_dropped``.

    Lines end at newlines. Two lines are the same if they are so without the
    ASCII white space around them and with A-Z in lower case. Lines of at least
    ``min_chars`` characters that ``min_docs`` documents have are dropped from all
    but the one with the largest id, which keeps all of them.

    A null or empty text is one empty line. Rows with the same id count as one
    document, and so do all without an id, which is the smallest. Other columns
    than ``doc_id`` (integer) and ``text`` are not returned.
    """
    no_id = F.lit(_NO_ID)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), F.col("text").cast("string").alias("text"))
    shipped = spark.sparkContext.broadcast(find_repeated(texts, min_chars, max_filter_mb))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, owner, digests, at = _lines(batch.column("text"), min_chars)
            digests, owner = _once_per_text(digests, owner[at])
            held = shipped.value.holds(digests[:, 0])
            keys = pa.array([d.tobytes() for d in digests[held]], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("doc_id").to_numpy()[owner[held]]), keys], ["doc_id", "key"])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            lines, owner, digests, at = _lines(batch.column("text"), min_chars)
            dropped, parts = np.zeros(len(lines), bool), batch.column("keys")
            shared = set(zip(pc.list_parent_indices(parts).to_pylist(), pc.list_flatten(parts).to_pylist()))
            if shared:
                dropped[at] = [(text, d.tobytes()) in shared for text, d in zip(owner[at].tolist(), digests)]
            kept, n = pa.array(~dropped), np.bincount(owner, minlength=len(batch))
            n_dropped = np.bincount(owner[dropped], minlength=len(batch))
            ends = np.append(0, np.cumsum(n - n_dropped)).astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), lines.filter(kept)), "\n")
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == _NO_ID), text, pa.array(n), pa.array(n_dropped)],
                                             ["doc_id", "text", "n_lines", "n_dropped"])

    place = shared_dir(spark, "suspected-lines")
    texts.mapInArrow(suspect, "doc_id long, key binary").write.parquet(f"{place}/lines")
    suspects = spark.read.parquet(f"{place}/lines")
    counted = suspects.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
    counted.filter(F.col("n_docs") >= min_docs).select("key", "keeper").write.parquet(f"{place}/shared")
    shared = suspects.join(spark.read.parquet(f"{place}/shared"), "key").filter("doc_id < keeper")
    dropped = shared.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    return texts.join(dropped, "doc_id", "left").mapInArrow(rewrite, "doc_id long, text string, n_lines long, n_dropped long")
