"""Distinct customers over any period, from small summaries of single days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import calendar_date

_PRECISION = 14  # a standard error of 0.8%, and at most 16 KB for a summary


def store_customer_days(stg_orders: DataFrame, path: str) -> None:
    """Add a summary of the customers of each order day at ``path``.

    Days that come later are added in the same way, and so are late orders of
    earlier days: summaries of one day complement each other.
    """
    known = stg_orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    known.groupBy(calendar_date("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(_PRECISION)).alias("customers")).write.mode("append").parquet(path)


def customers_by_month(days: DataFrame) -> DataFrame:
    """Merge summaries of days into those of months; ``day`` is then a month's first."""
    return days.groupBy(F.trunc("day", "month").alias("day")).agg(F.hll_union_agg("customers").alias("customers"))


def customers_in_periods(summaries: DataFrame, periods: DataFrame, step: str = "1 day") -> DataFrame:
    """``approx_customers`` for each row of ``periods`` (``first``, ``last``: dates), from the summaries alone.

    ``step`` is what one summary covers: "1 day", or "1 month" for those of months.
    """
    each = periods.withColumn("day", F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {step}"))))
    return each.join(summaries, "day").groupBy("first", "last").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))


def customers_between_months(spark: SparkSession, path: str) -> DataFrame:
    """Distinct customers of every run of months that the summaries at ``path`` begin and end."""
    months = customers_by_month(spark.read.parquet(path))
    ends = [row.day for row in months.select("day").collect()]  # a row per month
    pairs = [(first, last) for first in ends for last in ends if first <= last]
    found = customers_in_periods(months, spark.createDataFrame(pairs, "first date, last date"), "1 month")
    return found.select(F.date_format("first", "yyyy-MM").alias("first_month"), F.date_format("last", "yyyy-MM").alias("last_month"), "approx_customers")
