"""Where delivery time goes: orders still open, the stage that makes orders late, and sellers whose lateness changed.

All functions take orders in their latest state, one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import LATE, calendar_date, day_difference, delivery_status, month_label, parse_timestamp
from .sketches import exact_stats_by


def delivery_time_survival(latest_orders: DataFrame) -> DataFrame:
    """Share of orders still undelivered after each number of days: the product-limit estimate.

    An order without a delivery time is open. It counts as undelivered up to
    the last day of the data, and not at all after that. Orders are first
    counted per day of purchase and delivery, so what is put in order are days,
    however many orders there are.
    """
    days = latest_orders.groupBy(calendar_date("order_date").alias("bought"), calendar_date("delivered_date").alias("ended")).agg(
        F.count(F.lit(1)).alias("orders"))
    last_day = F.max(F.greatest("bought", "ended")).over(Window.partitionBy())
    days = days.withColumn("day_no", day_difference(F.coalesce("ended", last_day), F.col("bought"))).filter("day_no IS NOT NULL")
    ends = days.groupBy("day_no").agg(F.sum("orders").alias("left"), F.sum(F.when(F.col("ended").isNotNull(), F.col("orders")).otherwise(0)).alias("delivered"))
    later = Window.orderBy(F.desc("day_no"))
    steps = ends.withColumn("at_risk", F.sum("left").over(later)).filter("delivered > 0")
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(Window.orderBy("day_no"))
    return steps.select(F.col("day_no").cast("int").alias("day_no"), "at_risk", "delivered", share.alias("undelivered_share"))


STAGES = {  # each stage's name, begin and end, in the order they happen
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def late_order_causes(latest_raw_orders: DataFrame) -> DataFrame:
    """Per month, how many late orders lost their time in which stage, and how much more than usual they took there.

    What is usual is the median over the orders that aren't late. A late order's
    cause is the stage that exceeds it most, the earlier one at a tie. Orders
    that lack a time are left out.
    """
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
             "order_estimated_delivery_date"]
    typed = latest_raw_orders.select(*(parse_timestamp(c).alias(c) for c in times)).dropna()
    seconds = {stage: F.timestamp_diff("SECOND", F.col(begin), F.col(end)) for stage, (begin, end) in STAGES.items()}
    late = delivery_status("order_delivered_customer_date", "order_estimated_delivery_date") == LATE
    orders = typed.select(month_label("order_purchase_timestamp").alias("month"), late.alias("late"), *(s.alias(stage) for stage, s in seconds.items()))

    taken = F.explode(F.create_map(*(x for stage in STAGES for x in (F.lit(stage), F.col(stage)))))
    medians = exact_stats_by(orders.filter("NOT late").select(taken.alias("stage", "seconds")), ["stage"], "seconds")
    usual = {row.stage: row.median for row in medians.select("stage", "median").collect()}  # a row per stage
    excess = F.array(*(F.struct((F.col(stage) - F.lit(usual.get(stage, 0.0))).alias("excess"), F.lit(-k).alias("order"), F.lit(stage).alias("stage"))
                       for k, stage in enumerate(STAGES)))
    causes = orders.filter("late").select("month", F.array_max(excess).alias("cause"))
    return causes.groupBy("month", F.col("cause.stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("late_orders"), (F.avg("cause.excess") / 86400).alias("mean_excess_days"))


def late_share_changes(order_items: DataFrame, latest_orders: DataFrame, significant: float = 1.63) -> DataFrame:
    """Per seller, the day from which its share of late orders differs most from before, and whether that is more than chance.

    The late orders up to a day are compared with what the seller's overall share
    would give; the day with the largest difference splits its orders. ``strength``
    is that difference in units of its spread, which steady sellers bring above
    1.63 about once in a hundred. Orders are counted per seller and day first, so
    a large seller costs no more than its days.
    """
    late = delivery_status("delivered_date", "estimated_date") == LATE
    known = latest_orders.filter("delivered_date IS NOT NULL AND estimated_date IS NOT NULL").select(
        "order_id", calendar_date("order_date").alias("day"), late.cast("int").alias("late"))
    days = order_items.select("seller_id", "order_id").distinct().join(known, "order_id").groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late"))
    seller = Window.partitionBy("seller_id")
    before = seller.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counted = days.select(
        "seller_id", "day", F.sum("orders").over(seller).alias("all_orders"), F.sum("late").over(seller).alias("all_late"),
        F.sum("orders").over(before).alias("orders_before"), F.sum("late").over(before).alias("late_before")).filter("orders_before IS NOT NULL")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in counted.columns[2:]}
    difference = F.abs(exact["late_before"] * exact["all_orders"] - exact["all_late"] * exact["orders_before"])
    best = counted.withColumn("difference", difference).groupBy("seller_id", "all_orders", "all_late").agg(
        F.max_by(F.struct("day", "orders_before", "late_before", "difference"), F.struct("difference", -F.unix_date("day"))).alias("at"))
    best = best.select("seller_id", "all_orders", "all_late", "at.*")
    on_time = F.col("all_orders") - F.col("all_late")
    spread = F.sqrt(F.col("all_orders").cast("double") * F.col("all_late") * on_time)
    strength = F.when((F.col("all_late") == 0) | (on_time == 0), 0.0).otherwise(F.col("difference").cast("double") / spread)
    after = (F.col("all_late") - F.col("late_before")) / (F.col("all_orders") - F.col("orders_before"))
    return best.select("seller_id", F.col("day").alias("change_day"), (F.col("late_before") / F.col("orders_before")).alias("share_before"),
                       after.alias("share_after"), strength.alias("strength"), (strength > significant).alias("shifted"))
