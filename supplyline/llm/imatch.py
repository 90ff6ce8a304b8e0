"""I-Match fingerprints: hashes of a text's mid-frequency terms under several random lexicon subsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.words import bare_words, hashes, mix

# Each level splits the lexicon at random into this many subsets, of which SUBSETS are hashed. A long
# text is compared on a fine level, where a subset holds about one of its terms, and a short one on a coarse one.
LEVELS = (16, 64, 256, 1024, 4096)
SUBSETS = 16
_AT_ONCE = 500  # texts whose words a task holds at the same time


def learn_lexicon(docs: DataFrame, least_share: float = 0.0005, most_share: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that occur in at least ``least_share`` and at most ``most_share`` of all documents.

    This is a band of inverse document frequency. Counts cover all documents.
    The result has at most the mean number of distinct terms per document over
    ``least_share`` entries, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.column("text").slice(k, _AT_ONCE) for b in batches for k in range(0, len(b), _AT_ONCE)):
            words, text, word = bare_words(texts)
            once = np.unique(text * len(words) + word) % max(len(words), 1)
            n = np.bincount(once, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(hashes(words).view(np.int64)), pa.array(n)], ["term", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    total = texts.count()
    terms = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = terms.filter(F.col("n").between(least_share * total, most_share * total)).select("term").toArrow()
    return np.sort(band["term"].to_numpy().view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """Per text the hashes of its terms in each lexicon subset, 16 bits each; 0 for a subset without any.

    A text without a term in the lexicon is fingerprinted by all its terms.
    """
    words, text, word = bare_words(texts)
    terms = hashes(words)
    at = np.minimum(np.searchsorted(lexicon, terms), max(len(lexicon) - 1, 0))
    known = lexicon[at] == terms if len(lexicon) else np.zeros(len(terms), bool)
    any_known = np.bincount(text, known[word], len(texts)) > 0
    used = known[word] | ~any_known[text]
    order = np.argsort(terms)  # a text's distinct terms are hashed in sorted order
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs = np.unique(text[used] * max(len(terms), 1) + place[word[used]])
    text, term = pairs // max(len(terms), 1), terms[order][pairs % max(len(terms), 1)]
    out = np.zeros((len(texts), len(LEVELS), SUBSETS), np.uint64)
    for k, parts in enumerate(LEVELS):
        drawn = mix(term + np.uint64(k + 1))
        subset = (drawn % np.uint64(parts)).astype(np.int64)
        taken = subset < SUBSETS
        cell = text[taken] * SUBSETS + subset[taken]
        order = np.argsort(cell, kind="stable")
        start = np.flatnonzero(np.diff(cell[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(start, np.diff(start, append=len(order)))  # in its subset's sorted terms
        np.add.at(out[:, k], np.divmod(cell[order], SUBSETS), mix(drawn[taken][order] + mix(place.astype(np.uint64))) | np.uint64(1))
    short = (mix(out) >> np.uint64(48)).astype(np.uint16)
    return np.where(out == 0, 0, np.maximum(short, 1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal subset hashes, 0 to 1, per pair of fingerprints; equal fingerprints have 1.

    Only subsets in which either text has a term count. They are taken from
    the first level that leaves a quarter of them empty, and the next finer one.
    """
    filled, same = (a != 0) | (b != 0), (a == b) & (a != 0)
    sparse = filled.sum(axis=2) <= SUBSETS * 3 // 4
    first = np.where(sparse.any(axis=1), sparse.argmax(axis=1), len(LEVELS) - 1)
    rows = np.arange(len(a))
    levels = np.stack([first, np.minimum(first + 1, len(LEVELS) - 1)], axis=1)
    n = filled[rows[:, None], levels].sum(axis=(1, 2))
    share = same[rows[:, None], levels].sum(axis=(1, 2)) / np.maximum(n, 1)
    return np.where((a == b).all(axis=(1, 2)), 1.0, share)


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints in hexadecimal."""
    digits = prints.reshape(len(prints), -1).astype(">u2")
    return pa.array([row.tobytes().hex() for row in digits], pa.string())


def compare(spark: SparkSession, rows: DataFrame, lexicon: np.ndarray, others: Sequence[str] = ()) -> DataFrame:
    """Add ``fingerprint`` of ``text``, and for each column in ``others`` its fingerprint and its likeness to ``text``.

    For a column ``x`` these are ``x_fingerprint`` and ``x_likeness``. The text
    columns are dropped, all others kept, but for those with the added names. Null texts count as empty; equal
    texts have equal fingerprints.
    """
    shipped = spark.sparkContext.broadcast(lexicon)
    added = ["fingerprint", *(f"{c}_{x}" for c in others for x in ("fingerprint", "likeness"))]
    kept = [f for f in rows.schema if f.name not in ("text", *others, *added)]
    types = ["string", *("string", "double") * len(others)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{n} {t}" for n, t in zip(added, types)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), _AT_ONCE):
                batch = whole.slice(k, _AT_ONCE)
                own = fingerprints(batch.column("text"), shipped.value)
                columns = [*(batch.column(f.name) for f in kept), as_text(own)]
                for name in others:
                    other = fingerprints(batch.column(name), shipped.value)
                    columns += [as_text(other), pa.array(likeness(own, other))]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *added])

    return rows.mapInArrow(mark, schema)
