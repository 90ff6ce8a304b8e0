"""Mixing sources to target weights by capped water-filling.

Everything here is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.session import ensure_lineage_checkpoints

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 1 << 12
_BROADCAST_ROWS = 10_000  # a source's plan takes under 200 bytes beside its name


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add the size in words and ``draw``, a seeded non-negative number that orders a source's documents."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), text).bitwiseAND(F.lit((1 << 63) - 1))
    return docs.withColumns({"size": F.regexp_count(text, F.lit(WORD)).cast("long"), "draw": draw})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per ``source`` with its ``source_size``: the ``target`` number of words in the mix.

    Sources in code point order, null last, take the weights in turn. Together
    they share ``share`` of all words. A target is clamped at ``max_epochs``
    times its source's size and the rest is shared anew by weight. In order of
    the level at which sources reach their clamp, the level of the others is
    right as soon as it doesn't exceed the next source's own.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int"))
    clamp = F.col("source_size") * float(max_epochs)
    table = sizes.withColumn("weight", weight).withColumn("clamp", clamp).withColumn("full_at", F.col("clamp") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    clamped = F.coalesce(F.sum("clamp").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - clamped) / others
    table = table.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return table.select("source", "source_size", F.least("clamp", F.coalesce(final * F.col("weight"), "clamp")).alias("target"))


def plan(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
         max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """Per source: its size and target, its whole repetitions, and where the last, partial one ends.

    The partial repetition takes a source's documents in the order of their
    seeded draw until its words are used up: those drawn before ``last_draw``
    whole, and of the documents at it, ``last_words`` of ``last_size`` words.
    The place is found from sums per draw range, and then inside one range only.
    """
    ensure_lineage_checkpoints(spark)
    sized = _sized(docs.select("doc_id", "source", "text"), seed).select(
        "source", "size", "draw", F.shiftright("draw", 51).alias("bucket")).checkpoint()
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")).checkpoint()
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0)).cast("long")
    targets = source_targets(sizes, weights, share, max_epochs).withColumn("whole", whole)
    targets = targets.withColumn("partial", F.round("target").cast("long") - F.col("whole") * F.col("source_size")).checkpoint()

    def first_reaching(rows: DataFrame, at: str) -> DataFrame:
        """Per source, the first row in order of ``at`` whose running size reaches ``partial``; ``partial`` without the rows before."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(at))
        found = rows.withColumn("running", running).filter((F.col("running") >= F.col("partial")) & (F.col("size") > 0))
        first = found.groupBy("source").agg(F.min(F.struct(at, "running", "size", "partial")).alias("f"))
        rest = F.col("f.partial") - F.col("f.running") + F.col("f.size")
        return first.select("source", F.col(f"f.{at}").alias(at), rest.alias("partial"), F.col("f.size").alias("size"))

    def with_partial(rows: DataFrame, places: DataFrame) -> DataFrame:
        places = places.withColumnRenamed("source", "_source")
        return rows.join(places, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    due = targets.filter("partial > 0").select("source", "partial")
    bucket = first_reaching(with_partial(buckets, due), "bucket").select("source", F.col("bucket").alias("_bucket"), "partial")
    inside = with_partial(sized, bucket).filter("bucket = _bucket").groupBy("source", "draw", "partial").agg(F.sum("size").alias("size"))
    last = first_reaching(inside, "draw").select(
        F.col("source").alias("_source"), F.col("draw").alias("last_draw"), F.col("partial").alias("last_words"),
        F.col("size").alias("last_size"))
    return targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "partial").checkpoint()


def mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
        max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """Add to every document its ``size``, its source's ``source_size`` and ``target``, and ``taken``: its words in the mix.

    ``taken`` counts repetitions. It is a multiple of the size for all but the
    last document of each source's partial repetition, of which only a part is
    taken. Needs ``doc_id``, ``source`` and ``text`` and keeps all columns;
    existing ones with the four names are replaced. A null text has size 0,
    null sources are one source, and repeated rows count each. The same input
    and seed give the same mix, whatever the partitioning.
    """
    places = plan(spark, docs, weights, share, max_epochs, seed)
    if places.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS:
        places = F.broadcast(places)
    places = places.withColumnRenamed("source", "_source")
    partial = F.when(F.col("draw") < F.col("last_draw"), F.col("size")).when(
        F.col("draw") == F.col("last_draw"), F.floor(F.try_divide(F.col("last_words") * F.col("size"), F.col("last_size")))
    )
    taken = F.col("whole") * F.col("size") + F.coalesce(partial, F.lit(0))
    added = ["size", "source_size", "target"]
    own = F.struct(*(c for c in docs.columns if c not in (*added, "taken"))).alias("_own")  # apart, as any names may be among them
    rows = _sized(docs.select("doc_id", "source", "text", own), seed)
    return rows.join(places, F.col("source").eqNullSafe(F.col("_source"))).select("_own.*", *added, taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each whole, as often as it is taken, and with its columns.

    The last document of a partial repetition counts if at least half of it is due.
    """
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    mixed = mix(spark, docs.select("doc_id", "source", "text", F.struct("*").alias("own")), **options)
    return mixed.select("own", F.explode(F.array_repeat(F.lit(1), copies))).select("own.*")
