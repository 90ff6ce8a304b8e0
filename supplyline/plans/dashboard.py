"""One dashboard refresh: every figure of the page from the three marts.

Filters reach only the fulfillment mart; the delay and fraud figures always
read their whole marts. When the filter leaves no rows the page shows no
figure at all, so every figure is then empty.

The fulfillment mart is read once: it is pre-aggregated into a cube of row
counts by order day, delivery status and delay category (at most a few rows
per calendar day), and every order figure - filtered or not - is a small
aggregate of that cube. The join behind the mart therefore runs once per
refresh however many figures the page has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    LATE,
    ON_TIME,
    calendar_date,
    delay_category,
    month_label,
    round_percent,
    week_ending,
)
from ..operators import filters, metrics
from ..session import ensure_lineage_checkpoints

FIGURE_COLUMNS = ["figure", "label", "series", "value", "detail"]


def page_cube(fulfillment: DataFrame) -> DataFrame:
    """Fulfillment rows counted by order day, delivery status and delay category (late rows only)."""
    category = F.when(F.col("delivery_status") == LATE, delay_category("days_late"))
    with_id = F.col("order_id").isNotNull()
    return fulfillment.groupBy(
        calendar_date("order_date").alias("order_day"), "delivery_status", category.alias("delay_category")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("rows_with_id"),
        F.sum(F.when(with_id, F.col("days_late"))).alias("days_late_sum"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def stored_cube(fulfillment: DataFrame) -> DataFrame:
    """The page cube, computed once and kept in the shared checkpoint folder for all figures that use it."""
    ensure_lineage_checkpoints(fulfillment.sparkSession)
    return page_cube(fulfillment).checkpoint()


def filter_cube(cube: DataFrame, start=None, end=None, statuses: Sequence[str] | None = None) -> DataFrame:
    """The dashboard filter applied to cube rows (order day in range, status chosen)."""
    out = cube
    if start is not None and end is not None:
        out = out.filter(F.col("order_day").between(F.lit(filters.as_date(start)), F.lit(filters.as_date(end))))
    return filters.filter_statuses(out, statuses)


def _status_rows(status: str):
    return F.sum(F.when(F.col("delivery_status") == status, F.col("rows")).otherwise(0))


def cube_kpis(filtered_cube: DataFrame, cube: DataFrame, signals: DataFrame, target: float = 80.0) -> DataFrame:
    """The five headline figures from the cube; no row when the filter leaves no rows."""
    counts = filtered_cube.agg(
        F.sum("rows").cast("bigint").alias("total_orders"),
        _status_rows(ON_TIME).cast("bigint").alias("on_time_orders"),
        _status_rows(LATE).cast("bigint").alias("late_orders"),
    )
    crit = cube.agg(
        F.sum(F.when(F.col("delay_category") == "critical", F.col("rows")).otherwise(0)).cast("bigint")
        .alias("critical_delays")
    )
    fraud = metrics.kpi_avg_fraud_rate(signals)
    stacked = counts.unionByName(crit, allowMissingColumns=True).unionByName(fraud, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in
                        ["total_orders", "on_time_orders", "late_orders", "critical_delays", "avg_fraud_rate"]])
    row = row.filter(F.col("total_orders") > 0)
    pct = metrics.percent
    on_time_rate = round_percent(pct(F.col("on_time_orders"), F.col("total_orders")))
    return row.select(
        "total_orders",
        "on_time_orders",
        on_time_rate.alias("on_time_rate"),
        round_percent(on_time_rate - F.lit(float(target))).alias("vs_target"),
        "late_orders",
        round_percent(pct(F.col("late_orders"), F.col("total_orders"))).alias("late_pct"),
        "critical_delays",
        "avg_fraud_rate",
    )


def cube_weekly_volume(filtered_cube: DataFrame) -> DataFrame:
    weekly = filtered_cube.groupBy(week_ending("order_day").alias("week_ending"), "delivery_status").agg(
        F.sum("rows").cast("bigint").alias("row_count")
    )
    return metrics.sort_group_keys(weekly, ["week_ending", "delivery_status"])


def cube_breakdown(filtered_cube: DataFrame) -> DataFrame:
    return metrics.sort_status_counts(
        filtered_cube.groupBy("delivery_status").agg(F.sum("rows").cast("bigint").alias("row_count"))
    )


def cube_delay_severity(cube: DataFrame) -> DataFrame:
    late = cube.filter(F.col("delivery_status") == LATE)
    sev = late.groupBy("delay_category").agg(
        F.sum("rows_with_id").cast("bigint").alias("row_count"),
        (F.sum("days_late_sum").cast("double") / F.sum("rows_with_id").cast("double")).alias("avg_days_late"),
    )
    return metrics.sort_group_keys(sev, ["delay_category"])


def cube_monthly_on_time_rate(filtered_cube: DataFrame, target: float = 80.0) -> DataFrame:
    monthly = filtered_cube.groupBy(month_label("order_day").alias("month")).agg(
        _status_rows(ON_TIME).alias("_on_time"), F.sum("rows").alias("_rows")
    )
    out = monthly.select(
        "month",
        round_percent(metrics.percent(F.col("_on_time"), F.col("_rows"))).alias("on_time_rate"),
        F.lit(float(target)).alias("target"),
    )
    return metrics.sort_group_keys(out, ["month"])


def cube_date_bounds(cube: DataFrame) -> DataFrame:
    return cube.agg(F.min("first_order").alias("min_order_date"), F.max("last_order").alias("max_order_date"))


def dashboard_figures(fulfillment: DataFrame, signals: DataFrame, start=None, end=None,
                      statuses: Sequence[str] | None = None, target: float = 80.0, preview_rows: int = 500
                      ) -> dict[str, DataFrame]:
    """Figure name -> lazy DataFrame, for the given filter.

    Order figures come from one cube of the fulfillment mart; the raw-data
    preview is the only figure that reads fulfillment rows themselves.
    """
    cube = stored_cube(fulfillment)
    chosen = filter_cube(cube, start, end, statuses)
    breakdown = cube_breakdown(chosen)
    return {
        "date_bounds": cube_date_bounds(cube),
        "kpis": cube_kpis(chosen, cube, signals, target),
        "weekly_volume": cube_weekly_volume(chosen),
        "delivery_breakdown": breakdown,
        "delivery_share": metrics.delivery_share(breakdown),
        "delay_severity": cube_delay_severity(cube),
        "fraud_by_card_type": metrics.fraud_by_card_type(signals),
        "monthly_on_time_rate": cube_monthly_on_time_rate(chosen, target),
        "preview": filters.order_preview(filters.filter_orders(fulfillment, start, end, statuses), preview_rows),
    }


def key_insights(fulfillment: DataFrame, signals: DataFrame, target: float = 80.0) -> DataFrame:
    """The page's key insights in one row.

    Critical delays; the riskiest card network and how its fraud rate compares
    with the mean of all groups; growth of the last twelve months over the
    twelve before; and the month since when the on-time rate has stayed below
    ``target`` (NULL if the last month reaches it). Everything but the fraud
    figures comes from the page cube, which has a few rows per day.
    """
    cube = stored_cube(fulfillment)
    everything = Window.partitionBy()
    critical = cube.agg(F.coalesce(F.sum(F.when(F.col("delay_category") == "critical", F.col("rows"))), F.lit(0))
                        .alias("critical_delays"))

    mean_rate = signals.agg((F.sum("fraud_rate_pct").cast("double") / F.nullif(F.count("fraud_rate_pct"), F.lit(0)))
                            .alias("_mean"))
    top_card = metrics.fraud_by_card_type(signals).limit(1).select(
        F.col("card_type").alias("top_card_type"), F.col("fraud_rate").alias("_top"))

    month = F.year("order_day") * 12 + F.month("order_day")
    monthly = cube.groupBy(month.alias("_month")).agg(F.sum("rows").alias("_rows"))
    ago = F.max("_month").over(everything) - F.col("_month")
    recent, prior = (F.sum(F.when(F.col("_ago").between(k, k + 11), F.col("_rows"))).cast("double") for k in (0, 12))
    growth = monthly.withColumn("_ago", ago).agg(((F.try_divide(recent, prior) - 1) * 100).alias("order_growth_pct"))

    rates = cube_monthly_on_time_rate(cube, target)
    reached = F.max(F.when(F.col("on_time_rate") >= F.col("target"), F.col("month"))).over(everything)
    since = rates.withColumn("_reached", reached).filter("_reached IS NULL OR month > _reached").agg(
        F.min("month").alias("below_target_since"))

    row = critical
    for part in (mean_rate, top_card, growth, since):
        row = row.unionByName(part, allowMissingColumns=True)
    row = row.agg(*[F.max(c).alias(c) for c in row.columns])
    return row.select("critical_delays", "top_card_type", F.try_divide("_top", "_mean").alias("top_card_ratio"),
                      "order_growth_pct", "below_target_since")


def _long(figure: str, df: DataFrame, label, series, value, detail=None) -> DataFrame:
    return df.select(
        F.lit(figure).alias("figure"),
        label.cast("string").alias("label"),
        series.cast("string").alias("series"),
        value.cast("double").alias("value"),
        (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
    )


def figures_long(figs: dict[str, DataFrame], guard: DataFrame) -> DataFrame:
    """All figures as (figure, label, series, value, detail) rows; none when ``guard`` is empty.

    ``detail`` holds what isn't a number: the date bounds, and each preview
    row as JSON.

    ``guard`` is the one-row KPI frame, which has no row for an empty
    selection; a left-semi join on a constant key gates every figure on it.
    """
    k = figs["kpis"]
    parts = [
        _long("kpi", k, F.lit("total_orders"), F.lit(None), F.col("total_orders")),
        _long("kpi", k, F.lit("on_time_rate"), F.lit(None), F.col("on_time_rate")),
        _long("kpi", k, F.lit("vs_target"), F.lit(None), F.col("vs_target")),
        _long("kpi", k, F.lit("late_orders"), F.lit(None), F.col("late_orders")),
        _long("kpi", k, F.lit("late_pct"), F.lit(None), F.col("late_pct")),
        _long("kpi", k, F.lit("critical_delays"), F.lit(None), F.col("critical_delays")),
        _long("kpi", k, F.lit("avg_fraud_rate"), F.lit(None), F.col("avg_fraud_rate")),
        _long("weekly_volume", figs["weekly_volume"], F.col("week_ending"), F.col("delivery_status"),
              F.col("row_count")),
        _long("delivery_share", figs["delivery_share"], F.col("delivery_status"), F.lit("share_pct"),
              F.col("share_pct")),
        _long("delivery_breakdown", figs["delivery_breakdown"], F.col("delivery_status"), F.lit("row_count"),
              F.col("row_count")),
        _long("delay_severity", figs["delay_severity"], F.col("delay_category"), F.lit("row_count"),
              F.col("row_count")),
        _long("delay_severity", figs["delay_severity"], F.col("delay_category"), F.lit("avg_days_late"),
              F.col("avg_days_late")),
        _long("fraud_by_card_type", figs["fraud_by_card_type"], F.col("card_type"), F.lit("fraud_rate"),
              F.col("fraud_rate")),
        _long("fraud_by_card_type", figs["fraud_by_card_type"], F.col("card_type"), F.lit("total"),
              F.col("total")),
        _long("monthly_on_time_rate", figs["monthly_on_time_rate"], F.col("month"), F.lit("on_time_rate"),
              F.col("on_time_rate")),
        *[_long("date_bounds", figs["date_bounds"], F.lit(c), F.lit(None), F.lit(None), F.col(c))
          for c in figs["date_bounds"].columns],
        _long("preview", figs["preview"], F.col("order_id"), F.col("delivery_status"), F.col("days_late"),
              F.to_json(F.struct("*"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    gate = guard.select(F.lit(1).alias("_gate"))
    return out.withColumn("_gate", F.lit(1)).join(gate, "_gate", "left_semi").drop("_gate")
