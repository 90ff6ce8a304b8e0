"""Delivery times, joins by time, baskets and periods on small rows with known answers."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from supplyline.operators import baskets, delivery, periods, temporal

ORDERS = "order_id string, order_date timestamp_ntz, delivered_date timestamp_ntz, estimated_date timestamp_ntz"


def orders(spark, rows):
    """Orders from (id, day bought, day delivered, day promised), counted from the first of January."""
    day = lambda c: (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_interval(days=F.col(c))).alias(c)
    table = spark.createDataFrame(rows, "order_id string, order_date int, delivered_date int, estimated_date int")
    return table.select("order_id", day("order_date"), day("delivered_date"), day("estimated_date"))


def test_open_orders_count_until_the_last_day(spark):
    rows = [("a", 0, 2, 5), ("b", 0, 4, 5), ("c", 1, None, 5), ("d", 7, None, 9), ("e", 0, 10, 5)]
    found = delivery.delivery_time_survival(orders(spark, rows)).collect()
    # Day 10 is the last: "c" has been open for 9 days and "d" for 3.
    assert [(r.day_no, r.at_risk, r.delivered) for r in found] == [(2, 5, 1), (4, 3, 1), (10, 1, 1)]
    assert [round(r.undelivered_share, 9) for r in found] == [0.8, round(0.8 * 2 / 3, 9), 0.0]


def test_no_orders(spark):
    none = spark.createDataFrame([], ORDERS)
    lines = spark.createDataFrame([], "order_id string, seller_id string, product_id string")
    assert delivery.delivery_time_survival(none).collect() == []
    assert delivery.late_share_changes(lines, none).collect() == []
    assert baskets.products_bought_together(lines).collect() == []


def test_a_planted_shift_is_found(spark):
    bought = [(f"{seller}{k}", k, k + (20 if seller == "worse" and k >= 60 or k % 10 == 0 else 2), k + 5) for seller in ("worse", "steady") for k in range(100)]
    lines = spark.createDataFrame([(order, order.rstrip("0123456789")) for order, *_ in bought] * 2, "order_id string, seller_id string")
    found = {r.seller_id: r for r in delivery.late_share_changes(lines, orders(spark, bought)).collect()}
    assert str(found["worse"].change_day) == "2024-03-01" and found["worse"].shifted and found["worse"].share_after == 1
    assert not found["steady"].shifted


def test_fraud_of_the_same_second_is_not_earlier(spark):
    rows = [(1, 7, 100, 1), (2, 7, 100, 0), (3, 7, 101, None), (4, 7, 900, 1), (5, 7, 5000, 0), (6, 8, 5000, 0), (7, None, 6000, 1), (8, None, 7000, 0), (9, 7, 100, 1)]
    table = spark.createDataFrame(rows, "TransactionID long, card1 long, TransactionDT long, isFraud long")
    found = {r.transaction_id: (r.last_fraud_id, r.seconds_since_fraud) for r in temporal.last_fraud_before(table, piece=500).collect()}
    none = (None, None)
    assert found == {1: none, 2: none, 3: (9, 1), 4: (9, 800), 5: (4, 4100), 6: none, 7: none, 8: none, 9: none}


@pytest.mark.parametrize("longest", [100, 10_000, 40_000_000])
def test_overlaps_of_any_length(spark, longest):
    pick = random.Random(longest)
    rows = []
    for k in range(150):
        start = pick.randrange(0, 3 * longest, 50)
        rows.append((pick.choice("ab"), f"{k:03}", start, start + int(longest * pick.random() ** 4) - 1))
    rows += [("a", "x", 0, 50), ("a", "y", 50, 100), ("a", "z", 0, None)]  # "x" ends when "y" starts
    valid = [r for r in rows if r[3] is not None and r[3] > r[2]]
    want = Counter()
    for one, two in combinations(sorted(valid, key=lambda r: (r[2], r[1])), 2):
        if one[0] == two[0] and two[2] < one[3]:
            want[one[0], one[1], two[1], min(one[3], two[3]) - two[2]] += 1
    table = spark.createDataFrame(rows, "who string, id string, a long, b long")
    assert Counter(map(tuple, temporal.overlapping_periods(table, "who", "id", "a", "b").collect())) == want


def test_baskets_equal_plain_counts(spark):
    pick = random.Random(4)
    bought = {k: pick.sample("abcdefgh", pick.randint(1, 5)) for k in range(60)}
    lines = [(str(k), p) for k, products in bought.items() for p in products for _ in range(2)]
    counts = Counter(s for products in bought.values() for size in range(1, 6) for s in combinations(sorted(products), size))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= 3}
    found = baskets.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), one_in=20).collect()
    assert {tuple(r.products): r.order_count for r in found} == want
    for r in found:
        chance = 1.0
        for p in r.products:
            chance *= counts[p,] / 60
        assert abs(r.lift - r.order_count / 60 / chance) < 1e-9


def test_customers_of_periods(spark, scratch_dir):
    rows = spark.range(40_000).select(F.concat(F.lit("c"), F.pmod(F.hash("id"), F.lit(9000))).alias("customer_id"),
                                      (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_interval(days=(F.col("id") % 91).cast("int"))).alias("order_date"))
    day = F.dayofyear("order_date")
    for part in (rows.filter(day <= 40), rows.filter(day > 40), rows.filter(day == 3)):  # a day that is added again changes nothing
        periods.store_customer_days(part, f"{scratch_dir}/days")
    found = {(r.first_month, r.last_month): r.approx_customers for r in periods.customers_between_months(spark, f"{scratch_dir}/days").collect()}
    exact = lambda first, last: rows.filter(F.month("order_date").between(first, last)).select("customer_id").distinct().count()
    assert len(found) == 6
    for (first, last), n in found.items():
        assert abs(n / exact(int(first[-2:]), int(last[-2:])) - 1) < 0.05
    week = spark.sql("SELECT DATE'2024-01-30' AS first, DATE'2024-02-05' AS last")
    n = rows.filter(day.between(30, 36)).select("customer_id").distinct().count()
    assert abs(periods.customers_in_periods(spark.read.parquet(f"{scratch_dir}/days"), week).first().approx_customers / n - 1) < 0.05
