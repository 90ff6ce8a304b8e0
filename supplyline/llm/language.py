"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.session import ensure_lineage_checkpoints

UNKNOWN = "und"
_SPACE = 32
_BROADCAST_LANGUAGES = 100_000  # more are joined by a shuffle


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself in lower case if it is a letter, else a space."""
    table = np.full(0x110000, _SPACE, np.int64)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters and their counts, ascending by code.

    Runs of other characters than letters count as one space, which marks word
    ends. An n-gram's code holds its code points, 21 bits each.
    """
    points = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")]
    kept = np.concatenate([[True], (points[1:] != _SPACE) | (points[:-1] != _SPACE)])
    x = points[kept]
    two = (x[:-1] << 21) | x[1:]
    codes = np.concatenate([x[x != _SPACE], two, (two[:-1] << 21) | x[2:]])
    return np.unique(codes, return_counts=True)


def top_ranks(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes in order; ties go to the smaller code."""
    if len(codes) > size:  # only those at or above the last place's count need sorting
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, profile_size: int = 400, sample_docs: int = 4000) -> dict[str, np.ndarray]:
    """Per language its most frequent n-grams, in order, from columns ``text`` and ``lang``.

    Learns from about ``sample_docs`` different texts of each language, drawn by
    their hashes, so that training costs the same at any size. Copies of a text
    count once, so they can't crowd out the others of their language.
    """
    spark = labelled.sparkSession
    ensure_lineage_checkpoints(spark)
    key = F.xxhash64("text", F.lit(1))
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", key.alias("key"))
    languages = known.groupBy(F.col("lang").alias("_lang")).agg(F.count_distinct("key").alias("n")).checkpoint()
    if languages.count() <= _BROADCAST_LANGUAGES:
        languages = F.broadcast(languages)
    share = F.col("n") * (F.col("key").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30))
    sample = known.join(languages, F.col("lang") == F.col("_lang")).filter(share < sample_docs).dropDuplicates(["lang", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found.setdefault(lang, []).append(grams(text))
            for lang, parts in found.items():
                codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                found[lang] = [(codes, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64))]
        for lang, [(codes, n)] in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(n)], ["lang", "gram", "n"])

    totals = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    totals = totals.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).filter(F.col("place") <= profile_size).select("lang", "place", "gram").collect()
    profiles: dict[str, list] = {}
    for row in sorted(rows):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


class Profiles:
    """Compares documents with language profiles by the out-of-place distance of their n-grams."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.size = max((len(p) for p in profiles.values()), default=0)
        self.codes = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # An n-gram that a profile lacks is as far out of place as possible.
        self.ranks = np.full((len(self.languages), len(self.codes) + 1), -1, np.int64)
        for k, lang in enumerate(self.languages):
            self.ranks[k, np.searchsorted(self.codes, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The closest language, and the runner-up's share of both distances: a half for a tie, 1 for a perfect match."""
        own = top_ranks(*grams(text or ""), self.size) if self.languages else []
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[(at == len(self.codes)) | (self.codes[np.minimum(at, len(self.codes) - 1)] != own)] = len(self.codes)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        best = int(distance[order[0]])
        second = int(distance[order[1]]) if len(order) > 1 else self.size * len(own)
        return self.languages[order[0]], second / (second + best) if second + best else 0.5


def identify(spark: SparkSession, docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0. Ties go to
    the language first in order of name. Other columns and repeated rows stay
    as they are; existing columns with the two names are replaced.
    """
    shipped = spark.sparkContext.broadcast(Profiles(profiles))
    docs = docs.drop("lang_pred", "score")
    schema = f"{_ddl(docs)}, lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.predict(t) for t in batch.column("text").to_pylist()]
            columns = [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def _ddl(docs: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
