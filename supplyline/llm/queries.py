"""The training-data operators as jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm import collocations, katz, language, lines, mixing, packing, quality, simhash, token_counts, toxicity, warc
from supplyline.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    pieces = packing.pack(spark, _table(spark, folder, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 1024 tokens."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _table(spark, folder, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = token_counts.count_tokens(spark, docs, _tokenizer(), shared_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality.judge(spark, _table(spark, folder, "documents")).drop("distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weights 5, 2 and 1 and at most three epochs."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(spark, docs, weights=(5, 2, 1), max_epochs=3).select("doc_id", "size", "source_size", "target", "taken")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    profiles = language.learn_profiles(docs.filter(~held_out).select("text", "lang"))
    marked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(spark, marked, profiles).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    model = toxicity.learn(_table(spark, folder, "labels").filter(~held_out), docs)
    return toxicity.score(spark, docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, written to WARC archives and read back."""
    return warc.archived_pages(spark, _table(spark, folder, "pages"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model of four fifths of them, and to plain word counts."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 1
    model = katz.train(spark, docs.filter(~held_out))
    return katz.score(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that three or more share."""
    kept = lines.drop_shared_lines(spark, _table(spark, folder, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose two to four words most often come together."""
    return collocations.find_collocations(spark, _table(spark, folder, "documents"), max_words=4, min_count=30, absorbed_pct=80, top=2000)
