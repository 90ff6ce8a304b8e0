"""Katz backoff language model over words: counted, stored and scored in partitioned blocks.

A text's tokens are its words and an end mark. The model gives each token a
probability after the one before it (the first follows an end mark):

- a pair seen in training has its count, discounted by Good-Turing, over the
  first token's count;
- any other pair has the second token's own probability, times the weight that
  makes all probabilities after the first token sum to one;
- a word's own probability is again its discounted count over all tokens, and
  all unseen words together have what is left.

All words and pairs are counted, whatever their frequency. Words lie in buckets
by their hash, and a pair lies in the bucket of its second token, next to that
token's count. Only the few tokens that would outgrow a bucket have their pairs
spread over all of them; their counts are sent to every task.

A text's score is a plain sum, so that each bucket can add its part: every token
has its own probability and its weight for backing off (each token of a text is
the one before another, the end mark before the first), and every pair seen in
training has what its probability differs from that.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.settings import shuffles_dropped, small_batches
from supplyline.llm.words import hashes, mix, plain_words
from supplyline.session import shared_dir

DISCOUNTED = 5  # counts up to this one are discounted
_END = np.uint64(0x9E3779B97F4A7C15)  # the end mark, in place of a word's hash
_BUCKET_BYTES = 12_000_000  # training text per bucket of the tables
_NO_ID = np.iinfo(np.int64).min
_WORDS, _PAIRS, _LINKS, _USES, _TEXTS = range(5)
_SLICE = 1 << 10  # texts handled at once
_TEXT = np.dtype([("doc_id", "<i8"), ("n", "<i8")])
_SUM = np.dtype([("text", "<u2"), ("known", "<i4"), ("base", "<f8"), ("score", "<f4")])  # what a task adds to a text
_KINDS = ", ".join(f"n{r} long" for r in range(DISCOUNTED + 2))
_WORD_TABLE = f"bucket int, keys binary, counts binary, total long, {_KINDS}"
_PAIR_TABLE = f"bucket int, before binary, keys binary, counts binary, own binary, {_KINDS}"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_LINK_TABLE = "kind int, bucket int, home long, keys binary, counts binary, weights binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, and for all tokens in order: their text and their place among the distinct ones."""
    words, text, word = plain_words(texts)
    n = np.bincount(text, minlength=len(texts))
    owner = np.repeat(np.arange(len(texts)), n + 1)
    token = np.full(len(owner), len(words))
    token[np.arange(len(text)) + text] = word
    return np.append(hashes(words), _END), owner, token


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, _SLICE) for batch in batches for k in range(0, len(batch), _SLICE))


def _split(keys: np.ndarray, bucket: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
    """Cut arrays into one part per bucket."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable") if len(bucket) and bucket.max() < 1 << 16 else np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for b, *parts in zip(found.tolist(), *(np.split(x[order], starts[1:]) for x in (keys, *more))):
        yield (b, *parts)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """A batch of some rows; ``schema`` as for Spark, of int, long and binary columns."""
    names, types = zip(*(c.split() for c in schema.split(", ")))
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, t in enumerate(types)], list(names))


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, with the sums of their counts and a place where each was."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts), order[starts]


def _kinds(counts: np.ndarray) -> list[int]:
    """How many keys there are, and how many were seen 1, 2, ... times."""
    return [len(counts), *np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` are in a sorted array; its length for those that it lacks."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` in a sorted table; 0 for those that it lacks."""
    return np.append(values, 0)[_places(keys, wanted)]


def _sorted(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes from 0 to below ``limit`` in order, and where each was."""
    width = len(codes).bit_length()
    if limit.bit_length() + width < 64:  # sorting plain numbers is several times faster than finding their order
        packed = np.sort(codes << width | np.arange(len(codes)))
        return packed >> width, packed & ((1 << width) - 1)
    order = np.argsort(codes, kind="stable")
    return codes[order], order


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + token)


def good_turing(kinds: list[int]) -> np.ndarray:
    """Discount factors by count (the last stands for all larger ones) from the numbers of keys seen 1, 2, ... times.

    If too few keys were seen to make sense of those numbers, half a count is
    taken off each.
    """
    out = np.ones(DISCOUNTED + 2)
    out[0] = 0
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(kinds, float)
    if (n > 0).all() and (excess := (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]) < 1:
        factors = ((r + 1) * n[1:] / n[:-1] / r - excess) / (1 - excess)
        if ((factors > 0) & (factors < 1)).all():
            out[1:-1] = factors
            return out
    out[1:-1] = (r - 0.5) / r
    return out


@dataclass
class Model:
    """The figures that every task needs. ``words``, ``pairs`` and ``links`` are the stored tables with all counts and weights."""

    words: DataFrame | None
    pairs: DataFrame | None
    links: DataFrame | None
    buckets: int
    total: int  # training tokens
    kinds: int  # distinct ones
    word_discount: np.ndarray
    divisor: int  # training tokens, or one more to leave something for unseen words
    unseen: float  # probability of all unseen words together
    spread: np.ndarray  # tokens whose pairs lie in all buckets: hashes, sorted
    spread_counts: np.ndarray
    spread_weights: np.ndarray | None = None
    pair_discount: np.ndarray | None = None

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.word_discount[np.minimum(counts, DISCOUNTED + 1)] * counts / self.divisor, self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.kinds + 1)))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return self.pair_discount[np.minimum(counts, DISCOUNTED + 1)] * counts

    def is_spread(self, tokens: np.ndarray) -> np.ndarray:
        return _find(self.spread, self.spread_counts, tokens) > 0

    def tokens(self, keys: np.ndarray, *columns: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """A bucket's tokens and those known to every task, sorted, with columns of both; a last zero stands for all others."""
        keys, at = np.unique(np.concatenate([keys, self.spread]), return_index=True)
        return [keys, *(np.append(np.concatenate(column)[at], 0) for column in columns)]

    def pairs_of(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """First and second token, bucket and uses of each distinct pair, the text of each use, and the tokens of each text."""
        distinct, owner, token = _tokens(texts)
        code = token * len(distinct) + np.concatenate([[len(distinct) - 1], token[:-1]])
        code, order = _sorted(code, len(distinct) ** 2)
        starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        second, first = np.divmod(code[starts], len(distinct))
        before, after = distinct[first], distinct[second]
        home = np.where(self.is_spread(distinct)[second], _pair(before, after), after) % np.uint64(self.buckets)
        sizes = np.diff(np.append(starts, len(code)))
        return before, after, home.astype(np.int64), sizes, owner[order], np.bincount(owner, minlength=len(texts))

    def for_tasks(self) -> Model:
        return replace(self, words=None, pairs=None, links=None)


def _count_words(texts: DataFrame, path: str, buckets: int) -> DataFrame:
    """Count all tokens and store the counts at ``path``, a row per bucket."""
    block = "bucket int, keys binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            distinct, _, token = _tokens(batch.column("text"))
            n = np.bincount(token, minlength=len(distinct))
            keys, n = distinct[n > 0], n[n > 0]
            home = (keys % np.uint64(buckets)).astype(np.int64)
            yield _rows([(b, k.tobytes(), c.tobytes()) for b, k, c in _split(keys, home, n)], block)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                found[row["bucket"]].append((np.frombuffer(row["keys"], "<u8"), np.frombuffer(row["counts"], "<i8")))
        for b, parts in found.items():
            keys, n, _ = _sum(*map(np.concatenate, zip(*parts)))
            yield _rows([(b, keys.tobytes(), n.tobytes(), int(n.sum()), *_kinds(n))], _WORD_TABLE)

    texts.mapInArrow(count, block).repartitionById(buckets, F.col("bucket")).mapInArrow(merge, _WORD_TABLE).write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.schema(_WORD_TABLE).parquet(path)


def _count_pairs(texts: DataFrame, path: str, model: Model) -> DataFrame:
    """Count all pairs and store them at ``path``, a row per bucket, with the second tokens' own probabilities."""
    spark = texts.sparkSession
    shipped = spark.sparkContext.broadcast(model.for_tasks())
    block = "bucket int, before binary, keys binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            before, after, home, sizes, _, _ = shipped.value.pairs_of(batch.column("text"))
            parts = _split(before, home, after, sizes.astype("<i4"))
            yield _rows([(b, *(x.tobytes() for x in part)) for b, *part in parts], block)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words, found = shipped.value, {}, defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], "<u8")
                if row["before"] is None:
                    words[row["bucket"]] = keys, np.frombuffer(row["counts"], "<i8")
                else:
                    found[row["bucket"]].append((np.frombuffer(row["before"], "<u8"), keys, np.frombuffer(row["counts"], "<i4")))
        for b in list(found):
            before, after, n = map(np.concatenate, zip(*found.pop(b)))
            _, n, at = _sum(_pair(before, after), n.astype(np.int64))
            order = np.argsort(after[at], kind="stable")  # equal tokens together take little room
            before, after, n = before[at][order], after[at][order], n[order]
            keys, counts = words.get(b, (np.empty(0, np.uint64), np.empty(0, np.int64)))
            keys, counts = known.tokens(keys, (counts, known.spread_counts))
            own = known.word_probability(counts)[_places(keys, after)]
            yield _rows([(b, before.tobytes(), after.tobytes(), n.tobytes(), own.tobytes(), *_kinds(n))], _PAIR_TABLE)

    words = model.words.select("bucket", F.lit(None).cast("binary").alias("before"), "keys", "counts")
    blocks = texts.mapInArrow(count, block).unionByName(words).repartitionById(model.buckets, F.col("bucket"))
    blocks.mapInArrow(merge, _PAIR_TABLE).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(_PAIR_TABLE).parquet(path)


def _weigh(path: str, model: Model) -> DataFrame:
    """Store at ``path`` each token's weight for backing off.

    ``_WORDS`` rows have it, as a logarithm, by the token's own bucket.
    ``_LINKS`` rows have, by bucket of pairs, what a pair's discounted count
    is to be multiplied by for its first token, as a logarithm too: a row for
    each bucket (``home``) that first tokens are from, in order of the tokens.
    """
    spark = model.words.sparkSession
    shipped = spark.sparkContext.broadcast(model.for_tasks())
    block = "bucket int, asked int, keys binary, kept binary, own binary"

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            for row in batch.to_pylist():
                keys, at = np.unique(np.frombuffer(row["before"], "<u8"), return_inverse=True)
                kept = np.bincount(at, known.discounted(np.frombuffer(row["counts"], "<i8")))
                own = np.bincount(at, np.frombuffer(row["own"], "<f8"))
                parts = _split(keys, (keys % np.uint64(known.buckets)).astype(np.int64), kept, own)
                yield _rows([(b, row["bucket"], *(x.tobytes() for x in part)) for b, *part in parts], block)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = {}, defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], "<u8")
                if row["own"] is None:
                    words[row["bucket"]] = keys, np.frombuffer(row["kept"], "<i8")
                else:
                    found[row["bucket"]].append((row["asked"], keys, np.frombuffer(row["kept"]), np.frombuffer(row["own"])))
        for b, (keys, n) in words.items():
            places = [np.searchsorted(keys, k) for _, k, _, _ in found[b]]  # every token comes before another
            at = np.concatenate(places)
            kept, own = (np.bincount(at, np.concatenate([part[c] for part in found[b]]), len(keys)) for c in (2, 3))
            total = np.where(n - kept > 1e-9 * n, n, n + 1)  # leave something for unseen pairs
            weight = np.log10((1 - kept / total) / (1 - own))
            link = -np.log10(total) - weight
            yield _rows([(_WORDS, b, b, keys.tobytes(), n.tobytes(), weight.astype("<f4").tobytes())], _LINK_TABLE)
            links = [(_LINKS, part[0], b, b"", b"", link[place].astype("<f4").tobytes()) for part, place in zip(found[b], places)]
            yield _rows(links, _LINK_TABLE)

    none = F.lit(None)
    words = model.words.select("bucket", none.cast("int").alias("asked"), "keys", F.col("counts").alias("kept"), none.cast("binary").alias("own"))
    blocks = model.pairs.select("bucket", "before", "counts", "own").mapInArrow(contexts, block).unionByName(words)
    blocks.repartitionById(model.buckets, F.col("bucket")).mapInArrow(weigh, _LINK_TABLE).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(_LINK_TABLE).parquet(path)


def train(spark: SparkSession, texts: DataFrame) -> Model:
    """Count all words and pairs of column ``text`` and store them in the session's shared folder."""
    texts, root = texts.select(F.col("text").cast("string").alias("text")), shared_dir(spark, "language-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 8 + size // _BUCKET_BYTES

    def often(values: str):
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n, x = np.frombuffer(row["counts"], "<i8"), np.frombuffer(row[values], "<i8" if values == "counts" else "<f4")
                    kept = n * buckets >= total
                    keys = np.frombuffer(row["keys"], "<u8")[kept].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(x[kept].astype(float))], ["key", "value"])
        return pick

    def spread(table: DataFrame, values: str) -> tuple[np.ndarray, np.ndarray]:
        found = table.mapInArrow(often(values), "key long, value double").toArrow()
        keys, x = found["key"].to_numpy().view(np.uint64), found["value"].to_numpy()
        order = np.argsort(keys)
        return keys[order], x[order]

    with shuffles_dropped(spark), small_batches(spark):
        words = _count_words(texts, f"{root}/words", buckets)
        total, distinct, *kinds = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in words.columns[3:])).first()
        discount = good_turing(kinds)
        left = sum(n * r * (1 - discount[r]) for r, n in enumerate(kinds[:DISCOUNTED], 1))
        divisor = total if left > 0 else total + 1
        keys, n = spread(words.select("keys", "counts"), "counts")
        model = Model(words, None, None, buckets, total, distinct, discount, divisor, (left if left > 0 else 1) / divisor, keys, n.astype(np.int64))
        model.pairs = _count_pairs(texts, f"{root}/pairs", model)
        kinds = model.pairs.agg(*(F.coalesce(F.sum(f"n{r}"), F.lit(0)) for r in range(1, DISCOUNTED + 2))).first()
        model.pair_discount = good_turing(list(kinds))
        model.links = _weigh(f"{root}/links", model)
        _, model.spread_weights = spread(model.links.filter(F.col("kind") == _WORDS).select("keys", "counts", "weights"), "weights")
    return model


def score(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``score`` by the
    model, ``base_score`` by word counts plus one half. Needs ``doc_id``
    (integer) and ``text``. A null or empty text is one end mark. Repeated
    rows are scored each.

    Texts are scored in rounds, so that what they look up in a bucket at once
    stays small however many there are. Each round's result is stored.
    """
    place = shared_dir(spark, "text-scores")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = 1 + 2 * size // (model.buckets * _BUCKET_BYTES)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    with shuffles_dropped(spark), small_batches(spark):
        for k in range(rounds):
            _score_at_once(spark, texts.filter(drawn == k), model).write.parquet(f"{place}/round={k}")
    return spark.read.schema(_SCORES).parquet(*(f"{place}/round={k}" for k in range(rounds)))


def _score_at_once(spark: SparkSession, texts: DataFrame, model: Model) -> DataFrame:
    shipped = spark.sparkContext.broadcast(model.for_tasks())
    block = "kind int, bucket int, first long, before binary, keys binary, vals binary, who binary"

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of each text, by bucket, with the texts' places in their batch."""
        from pyspark import TaskContext

        known, first = shipped.value, TaskContext.get().partitionId() << 36
        for batch in _slices(batches):
            before, after, home, sizes, who, n = known.pairs_of(batch.column("text"))
            texts = np.zeros(len(batch), _TEXT)
            texts["doc_id"], texts["n"] = batch.column("doc_id").fill_null(_NO_ID).to_numpy(), n
            rows = [(_TEXTS, first // _SLICE % known.buckets, first, b"", b"", texts.tobytes(), b"")]
            users = _split(who.astype("<u2"), np.repeat(home, sizes))
            for (b, *pairs), (_, at) in zip(_split(before, home, after, sizes.astype("<i4")), users):
                rows.append((_USES, b, first, *(x.tobytes() for x in pairs), at.tobytes()))
            yield _rows(rows, block)
            first += _SLICE

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, out = shipped.value, "kind int, first long, sums binary"
        tables, links, waiting, ready = {}, defaultdict(list), defaultdict(list), {}
        for batch in batches:
            for kind, bucket, first, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == _TEXTS:
                    yield _rows([(_TEXTS, first, parts[2])], out)
                elif kind == _USES:
                    waiting[first].append((bucket, *parts))
                elif kind == _LINKS:
                    links[bucket].append((first, np.frombuffer(parts[2], "<f4")))
                else:
                    tables[kind, bucket] = parts
        for bucket in {part[0] for parts in waiting.values() for part in parts}:
            _, keys, counts, weights = tables.pop((_WORDS, bucket), [b""] * 4)
            keys, counts, weights = np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8"), np.frombuffer(weights, "<f4")
            keys, counts, weights = known.tokens(keys, (counts, known.spread_counts), (weights, known.spread_weights))
            own = known.word_probability(counts)
            pairs, gains = np.empty(0, np.uint64), np.empty(0)
            if (_PAIRS, bucket) in tables:
                before, after, n, _ = tables.pop((_PAIRS, bucket))
                before, after, n = np.frombuffer(before, "<u8"), np.frombuffer(after, "<u8"), np.frombuffer(n, "<i8")
                firsts, at = np.unique(before, return_inverse=True)
                link = np.empty(len(firsts))
                link[np.argsort(firsts % np.uint64(known.buckets), kind="stable")] = np.concatenate([x for _, x in sorted(links.pop(bucket), key=lambda x: x[0])])
                gains = np.log10(known.discounted(n) / own[_places(keys, after)]) + link[at]
                pairs = _pair(before, after)
                order = np.argsort(pairs)
                pairs, gains = pairs[order], gains[order]
            ready[bucket] = keys, (counts > 0, known.base(counts), np.log10(own) + weights), pairs, gains
        for first in list(waiting):
            total = np.zeros((4, _SLICE))
            for bucket, before, after, sizes, who in waiting.pop(first):
                keys, values, pairs, gains = ready[bucket]
                before, after, who = np.frombuffer(before, "<u8"), np.frombuffer(after, "<u8"), np.frombuffer(who, "<u2")
                at, sizes = _places(keys, after), np.frombuffer(sizes, "<i4")
                seen, base, value = (x[at] for x in values)
                value = value + _find(pairs, gains, _pair(before, after))
                total[0] += np.bincount(who, minlength=_SLICE)
                for k, x in enumerate((seen, base, value), 1):
                    total[k] += np.bincount(who, np.repeat(x, sizes), _SLICE)
            at = np.flatnonzero(total[0])
            found = np.empty(len(at), _SUM)
            found["text"], found["known"], found["base"], found["score"] = at, *total[1:, at]
            yield _rows([(_USES, first, found.tobytes())], out)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts = defaultdict(lambda: np.zeros((3, _SLICE))), {}
        for batch in batches:
            for kind, first, found in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == _TEXTS:
                    texts[first] = np.frombuffer(found, _TEXT)
                else:
                    part = np.frombuffer(found, _SUM)
                    for k, c in enumerate(("known", "base", "score")):
                        sums[first][k][part["text"]] += part[c]
        for first, text in texts.items():
            ids, (known, base, value) = text["doc_id"].copy(), sums.pop(first)[:, :len(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == _NO_ID), pa.array(text["n"].copy()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(value)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    none, first = F.lit(b""), F.lit(0).cast("long").alias("first")
    pairs = model.pairs.select(F.lit(_PAIRS).alias("kind"), "bucket", first, "before", "keys", F.col("counts").alias("vals"), none.alias("who"))
    links = model.links.select("kind", "bucket", F.col("home").alias("first"), none.alias("before"), "keys", F.when(F.col("kind") == _WORDS, F.col("counts"))
                               .otherwise(F.col("weights")).alias("vals"), F.when(F.col("kind") == _WORDS, F.col("weights")).otherwise(none).alias("who"))
    blocks = texts.mapInArrow(uses, block).unionByName(pairs).unionByName(links)
    found = blocks.repartitionById(model.buckets, F.col("bucket")).mapInArrow(look_up, "kind int, first long, sums binary")
    return found.repartition("first").mapInArrow(add_up, _SCORES)
