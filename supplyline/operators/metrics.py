"""Dashboard figures: KPIs, volumes, breakdowns, severity, fraud ranking, trend.

Each figure is a lazy aggregate over a mart. Inputs follow the page's rules:
date and status filters reach only the fulfillment mart, while the delays
and fraud marts are always read whole. All ratios are guarded, since ANSI
mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    LATE,
    ON_TIME,
    month_label,
    round_percent,
    week_ending,
)


def percent(part, whole):
    """``part / whole * 100`` as 64-bit floats in that order; NULL when ``whole`` is 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def order_date_bounds(fulfillment: DataFrame) -> DataFrame:
    """Earliest and latest order time: the default range of the date filter."""
    return fulfillment.agg(
        F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date")
    )


def kpi_counts(filtered: DataFrame) -> DataFrame:
    """Rows, on-time rows and late rows of the filtered mart, in one pass."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("delivery_status") == ON_TIME).alias("on_time_orders"),
        F.count_if(F.col("delivery_status") == LATE).alias("late_orders"),
    )


def kpi_total_orders(filtered: DataFrame) -> DataFrame:
    """Rows of the filtered mart; an order with several payments counts several times."""
    return filtered.agg(F.count(F.lit(1)).alias("total_orders"))


def kpi_on_time(filtered: DataFrame, target: float = 80.0) -> DataFrame:
    """On-time rows, their rounded percentage, and that percentage minus the target."""
    c = kpi_counts(filtered)
    rate = F.coalesce(round_percent(percent(F.col("on_time_orders"), F.col("total_orders"))), F.lit(0.0))
    return c.select("on_time_orders", rate.alias("on_time_rate")).withColumn(
        "vs_target", round_percent(F.col("on_time_rate") - F.lit(float(target)))
    )


def kpi_late(filtered: DataFrame) -> DataFrame:
    """Late rows and their rounded share of all rows (0 with no rows)."""
    c = kpi_counts(filtered)
    share = F.coalesce(round_percent(percent(F.col("late_orders"), F.col("total_orders"))), F.lit(0.0))
    return c.select("late_orders", share.alias("late_pct"))


def kpi_critical_delays(delays: DataFrame) -> DataFrame:
    """Rows in the ``critical`` delay category; dashboard filters do not apply."""
    return delays.agg(F.count_if(F.col("delay_category") == "critical").alias("critical_delays"))


def kpi_avg_fraud_rate(signals: DataFrame) -> DataFrame:
    """Unweighted mean of the group fraud rates, NULL-card groups included.

    This is a mean of rounded group rates, not the pooled rate. The mean is
    taken over exact decimals and then rounded like the other KPIs.
    """
    return signals.agg(round_percent(F.avg("fraud_rate_pct").cast("double")).alias("avg_fraud_rate"))


def kpi_summary(filtered: DataFrame, delays: DataFrame, signals: DataFrame, target: float = 80.0) -> DataFrame:
    """The five headline figures in one row; no row when ``filtered`` is empty.

    The three single-row aggregates are stacked with a union and folded with
    one more aggregate, so no join is needed to put them side by side.
    """
    counts = kpi_counts(filtered)
    crit = kpi_critical_delays(delays)
    fraud = kpi_avg_fraud_rate(signals)
    stacked = counts.unionByName(crit, allowMissingColumns=True).unionByName(fraud, allowMissingColumns=True)
    row = stacked.agg(
        F.max("total_orders").alias("total_orders"),
        F.max("on_time_orders").alias("on_time_orders"),
        F.max("late_orders").alias("late_orders"),
        F.max("critical_delays").alias("critical_delays"),
        F.max("avg_fraud_rate").alias("avg_fraud_rate"),
    ).filter(F.col("total_orders") > 0)
    on_time_rate = round_percent(percent(F.col("on_time_orders"), F.col("total_orders")))
    return row.select(
        "total_orders",
        "on_time_orders",
        on_time_rate.alias("on_time_rate"),
        round_percent(on_time_rate - F.lit(float(target))).alias("vs_target"),
        "late_orders",
        round_percent(percent(F.col("late_orders"), F.col("total_orders"))).alias("late_pct"),
        "critical_delays",
        "avg_fraud_rate",
    )


def sort_group_keys(df: DataFrame, keys) -> DataFrame:
    """Ascending group keys, as a grouped result is presented."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def weekly_order_volume(filtered: DataFrame) -> DataFrame:
    """Rows per week (Monday to Sunday, keyed by its Sunday) and delivery status."""
    weekly = filtered.groupBy(week_ending("order_date").alias("week_ending"), "delivery_status").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return sort_group_keys(weekly, ["week_ending", "delivery_status"])


def sort_status_counts(breakdown: DataFrame) -> DataFrame:
    """Most frequent status first."""
    return breakdown.orderBy(F.desc("row_count"), F.asc("delivery_status"))


def delivery_breakdown(filtered: DataFrame) -> DataFrame:
    """Rows per delivery status, most frequent first."""
    return sort_status_counts(filtered.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("row_count")))


def delivery_share(breakdown: DataFrame) -> DataFrame:
    """Each status as a percentage of all rows, the donut chart's slices.

    The window spans the breakdown's rows, which are at most the three
    delivery statuses, so its single partition is bounded by construction.
    """
    total = F.sum("row_count").over(Window.partitionBy())
    return breakdown.select(
        "delivery_status", "row_count", (F.col("row_count") / total * F.lit(100.0)).alias("share_pct")
    )


def delay_severity(delays: DataFrame) -> DataFrame:
    """Rows (with an order id) and unrounded mean days late per delay category."""
    sev = delays.groupBy("delay_category").agg(
        F.count("order_id").alias("row_count"), F.avg("days_late").alias("avg_days_late")
    )
    return sort_group_keys(sev, ["delay_category"])


def sort_card_types(by_card: DataFrame) -> DataFrame:
    """Riskiest card network first."""
    return by_card.orderBy(F.desc("fraud_rate"), F.asc("card_type"))


def fraud_by_card_type(signals: DataFrame) -> DataFrame:
    """Card networks by unweighted mean group fraud rate, NULL cards dropped."""
    by_card = (
        signals.filter(F.col("card_type").isNotNull())
        .groupBy("card_type")
        .agg(
            (F.sum("fraud_rate_pct").cast("double") / F.count("fraud_rate_pct")).alias("fraud_rate"),
            F.sum("total_transactions").cast("bigint").alias("total"),
        )
    )
    return sort_card_types(by_card)


def monthly_on_time_rate(filtered: DataFrame, target: float = 80.0) -> DataFrame:
    """On-time percentage per order month with the target as a column.

    Not-delivered rows stay in the denominator; empty months have no row.
    """
    monthly = filtered.groupBy(month_label("order_date").alias("month")).agg(
        F.count_if(F.col("delivery_status") == ON_TIME).alias("_on_time"), F.count(F.lit(1)).alias("_rows")
    )
    out = monthly.select(
        "month",
        round_percent(percent(F.col("_on_time"), F.col("_rows"))).alias("on_time_rate"),
        F.lit(float(target)).alias("target"),
    )
    return sort_group_keys(out, ["month"])


def top_delayed_orders(delays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most delayed rows, longest delay first (a per-partition top-k)."""
    return delays.orderBy(F.desc("days_late"), F.asc("order_id")).limit(k)
