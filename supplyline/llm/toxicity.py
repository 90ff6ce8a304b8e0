"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.words import bare_words

_PRIME, _MIX = np.uint64(1099511628211), np.uint64(0x9E3779B97F4A7C15)


def subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of three to five and the word itself, hashed into buckets: pairs of (word's place, bucket)."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    points = np.frombuffer("".join(f"<{w}>" for w in words.to_pylist()).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(points))  # characters from here to the word's end
    places, hashes = [], []
    value = points.copy()
    for n in range(2, 6):
        value = value[:-1] * _PRIME + points[n - 1:] if len(value) > 1 else value[:0]
        if n >= 3:
            inside = left[:len(value)] >= n
            places.append(owner[:len(value)][inside])
            hashes.append(value[inside] + np.uint64(n))
    power = _PRIME ** left.astype(np.uint64)
    places.append(np.arange(len(sizes)))
    hashes.append(np.add.reduceat(points * power, ends - sizes))
    mixed = np.concatenate(hashes) * _MIX
    return np.concatenate(places), (mixed >> np.uint64(32)).astype(np.int64) % buckets


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the vectors ``values`` that belong to each of ``n`` rows."""
    return np.stack([np.bincount(rows, v, n) for v in values.T], axis=1)


@dataclass
class Model:
    """What a text's score needs: since all layers are linear, each subword counts with one number."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class per text; one without words gets that of the bias alone."""
        words, text, word = bare_words(texts)
        place, bucket = subwords(words, len(self.weight))
        value = np.bincount(place, self.weight[bucket], len(words)) / np.maximum(np.bincount(place, minlength=len(words)), 1)
        n = np.bincount(text, minlength=len(texts))
        logit = np.bincount(text, value[word], len(texts)) / np.maximum(n, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def word_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and for each word of each text: the text, the word's place, and how often it is there."""
    words, text, word = bare_words(texts)
    pairs, counts = np.unique(text * len(words) + word, return_counts=True)
    return words, pairs // max(len(words), 1), pairs % max(len(words), 1), counts


def train(counted: tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, buckets: int = 1 << 17, size: int = 4,
          min_share: float = 0.005, steps: int = 120, rate: float = 3.0, output_rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit embeddings and output layer together on the cross-entropy, by Adam over the ``word_counts`` of all texts at once.

    A text is the mean of its words' vectors, and a word the mean of its
    subwords'. Words in under ``min_share`` of the texts, or under three, are
    left out of training, as they would let it learn texts by heart. Both
    classes weigh the same. Since a few words among hundreds must decide, the
    embeddings move faster than the output layer.
    """
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():  # one class only: its share is all there is to learn
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(buckets), float(np.log(share / (1 - share))))
    words, text, word, counts = counted
    common = np.bincount(word, minlength=len(words)) >= max(3, min_share * len(labels))
    total = np.maximum(np.bincount(text, counts, len(labels)), 1)
    kept = common[word]
    text, word, share = text[kept], word[kept], (counts / total[text])[kept]
    place, bucket = subwords(words.filter(pa.array(common)), buckets)
    word = (np.cumsum(common) - 1)[word]
    n_words = int(common.sum())
    used, bucket = np.unique(bucket, return_inverse=True)
    per_word = np.bincount(place, minlength=n_words)[:, None]

    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, 0.1, (len(used), size)), rng.normal(0, 0.1, (size, 2)), np.zeros(2)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    best = np.inf, layers.copy()  # such fast steps can overshoot, so the best layers are kept, not the last
    target = np.stack([1 - labels, labels], axis=1)
    balance = (0.5 / target.mean(axis=0))[labels.astype(int)][:, None] / len(labels)
    for step in range(1, steps + 1):
        embeddings, out, bias = layers
        word_vectors = _sums(place, embeddings[bucket], n_words) / per_word
        text_vectors = _sums(text, word_vectors[word] * share[:, None], len(labels))
        logits = text_vectors @ out + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance = odds / odds.sum(axis=1, keepdims=True)
        loss = -np.sum(balance * target * np.log(chance + 1e-12))
        if loss < best[0]:
            best = loss, layers.copy()
        error = (chance - target) * balance
        to_words = _sums(word, (error @ out.T)[text] * share[:, None], n_words) / per_word
        slopes = [_sums(bucket, to_words[place], len(used)) + decay / len(labels) * embeddings, text_vectors.T @ error, error.sum(axis=0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            layers[k] = layers[k] - (output_rate if k else rate) * (1 - step / (steps + 1)) * move
    embeddings, out, bias = best[1]
    weight = np.zeros(buckets)
    weight[used] = embeddings @ (out[:, 1] - out[:, 0])
    return Model(weight, float(bias[1] - bias[0]))


def learn(labelled: DataFrame, docs: DataFrame, toxic_docs: int = 1500, clean_docs: int = 4000, **options) -> Model:
    """Train on a bounded sample of labelled documents.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1). About ``toxic_docs`` and
    ``clean_docs`` of them are drawn by a hash of their id. Their words are counted
    in the tasks that read ``docs``, so no text is fetched.
    """
    known = labelled.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.xxhash64("doc_id", F.lit(3)).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, toxic_docs / max(n.get(1, 0), 1)).otherwise(clean_docs / max(n.get(0, 0), 1))
    sample = known.filter(draw < share)  # a few thousand rows whatever the number of labels

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, text, word, counts = word_counts(batch.column("text"))
            ends = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(ends, words.take(pa.array(word))),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))], ["doc_id", "toxic", "words", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    drawn = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = drawn.select("doc_id", "toxic", "text").mapInArrow(count, f"doc_id {id_type}, toxic int, words array<string>, counts array<long>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    coded = pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
    text = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["words"]).to_numpy())
    counted = coded.dictionary, text, coded.indices.to_numpy().astype(np.int64), pc.list_flatten(rows["counts"]).to_numpy()
    return train(counted, rows["toxic"].to_numpy(), **options)


def score(spark: SparkSession, docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1) of its whole text, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts get the score of the bias alone. Repeated rows are
    scored each; other columns are ignored.
    """
    shipped = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shipped.value.score(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(values), pa.array((values >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {id_type}, score double, predicted int")


def keep_clean(spark: SparkSession, docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, whole and with their columns."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(shipped.value.score(texts) < threshold)

    return docs.filter(clean(F.col("text").cast("string")))
