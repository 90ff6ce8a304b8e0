"""Approximate and sampled summaries that stay cheap at any scale.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged map-side.
* Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna style
  summary) with rank error below ``1 / accuracy``.
* The exact median takes a running total over the counts of distinct values.
* Heavy hitters are exact: a partial aggregate per task collapses a hot key
  before the shuffle, and the top-k is a per-partition top-k plus one merge.
* Sampling draws a per-row uniform number from a hash of the seed and the
  row's stored position, so it is repeatable whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import SOURCE_FILE, SOURCE_ROW, drop_position


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``column`` per group.

    With ``rsd`` = 0.01 the standard error is 1%, so estimates land within 5%
    of the truth with overwhelming probability; small groups are counted
    almost exactly by the sketch's sparse mode. Repeated rows cannot change
    a distinct sketch.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).cast("double").alias("approx_distinct"),
    )


def approx_quantiles_by(
    df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float], names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Row count and approximate quantiles of ``column`` per group.

    Each quantile is a value of the group whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, list(probs), accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def exact_stats_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count, mean, exact median (mean of the two middle values for even counts) and maximum of ``column`` per group.

    The data is read once: equal values are counted before the shuffle, and a
    running total over those counts finds the middle ranks. A group thus costs
    its distinct values, however many rows it has, and the window can spill.
    NULL values are ignored.
    """
    counts = df.select(*keys, F.col(column).cast("double").alias("_v")).filter(F.col("_v").isNotNull()).groupBy(
        *keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_end", F.sum("_c").over(group.orderBy("_v"))).withColumn("_n", F.sum("_c").over(group))
    # The middle ranks are (n + 1) // 2 and n // 2 + 1, equal for odd n.
    first, second = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        F.sum("_c").alias("count"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        ((F.min(F.when(F.col("_end") >= first, F.col("_v"))) + F.min(F.when(F.col("_end") >= second, F.col("_v")))) / 2.0
         ).alias("median"),
        F.max("_v").alias("max"),
    )


def heavy_hitters(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most rows and their counts (NULL keys skipped)."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc(key)).limit(k)


def uniform_from_position(seed: int):
    """A repeatable uniform number in [0, 1) per row from its stored position.

    Repeated rows sit at different positions, so they are drawn
    independently; the draw does not depend on how the scan is split, nor on
    the folder that the file lies in.
    """
    h = F.xxhash64(F.lit(seed), F.substring_index(SOURCE_FILE, "/", -1), F.col(SOURCE_ROW))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, stratum: str, fractions: Mapping[str, float], default: float,
                      seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's fraction (``default`` for others and NULL).

    ``df`` carries the stored position columns; they are dropped from the
    result.
    """
    frac = F.lit(float(default))
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(frac)
    return drop_position(df.filter(uniform_from_position(seed) < frac))
