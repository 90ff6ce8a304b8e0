"""Sketches, windows and graph components checked against brute force on small data."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from supplyline.operators import graph, sketches, windows
from supplyline.plans import jobs
from supplyline.sources.tables import with_stored_position


def test_trailing_window_matches_brute_force_with_hot_key(spark):
    # Made-up transactions: card 7 is hot and dense in time, with ties and a NULL amount-free row.
    rng = random.Random(5)
    rows = []
    for i in range(600):
        card = 7 if i % 3 == 0 else rng.randint(1, 20)
        rows.append((i, card, rng.randint(0, 5 * 86400), float(rng.randint(1, 50))))
    rows.append((600, 7, rows[0][2], 1.0))  # same time as another row of the card
    rows.append((601, 7, rows[0][2] - 86400, 2.0))  # exactly 24 hours earlier: inside the frame
    df = spark.createDataFrame(rows, "id bigint, card bigint, t bigint, amt double")
    for slices in (1, 4):
        got = {r["id"]: (r["n"], r["s"]) for r in windows.trailing_window_stats(
            df, "card", "t", "amt", 86400, slices, "n", "s").collect()}
        for i, card, t, _ in rows:
            peers = [a for (_, c, u, a) in rows if c == card and t - 86400 <= u <= t]
            assert got[i][0] == len(peers)
            assert math.isclose(got[i][1], sum(peers))


def test_ordered_sequence_splits_a_huge_group(spark):
    rng = random.Random(9)
    rows = [("hot" if i % 2 else f"c{i % 17}", f"o{i:05d}", rng.randint(0, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id string, t bigint")
    got = windows.ordered_sequence(df, "g", ["t", "id"], "t", num_partitions=16).collect()
    pdf = pd.DataFrame(rows, columns=["g", "id", "t"]).sort_values(["g", "t", "id"])
    pdf["seq"] = pdf.groupby("g").cumcount() + 1
    pdf["prev"] = pdf.groupby("g")["t"].shift(1)
    exp = {r.id: (r.seq, None if pd.isna(r.prev) else int(r.prev)) for r in pdf.itertuples()}
    assert {r["id"]: (r["seq"], r["prev"]) for r in got} == exp


def test_rolling_share_counts_missing_days_as_zero(spark):
    import datetime as dt

    from supplyline.functions.expressions import LATE

    base = dt.datetime(2023, 1, 1, 10)
    rows = [(base, LATE), (base + dt.timedelta(days=6), "on_time"), (base + dt.timedelta(days=7), LATE)]
    df = spark.createDataFrame(rows, "order_date timestamp_ntz, delivery_status string")
    got = {r["day"]: (r["rows_7d"], r["late_7d"]) for r in windows.rolling_late_share_7d(df).collect()}
    assert got == {dt.date(2023, 1, 1): (1, 1), dt.date(2023, 1, 7): (2, 1), dt.date(2023, 1, 8): (2, 1)}


def test_exact_median_even_odd_and_ties(spark):
    rng = random.Random(1)
    rows = [("a", float(v)) for v in [5, 1, 3]] + [("b", float(v)) for v in [4, 1, 2, 3]]
    rows += [("c", float(rng.randint(0, 30))) for _ in range(3001)]
    rows += [("d", 7.0)] * 10 + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in sketches.exact_stats_by(df, ["g"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    exp = pdf.groupby("g")["v"].median().to_dict()
    assert got == exp


def test_median_job_matches_pandas(spark, sf01):
    from supplyline.plans.models import Models

    got = {r["month"]: r["median_lead_days"] for r in jobs.delivery_lead_time_stats(spark, sf01).collect()}
    o = Models(spark, sf01).stg_orders.toPandas().dropna(subset=["order_date", "delivered_date"])
    o["lead"] = (o["delivered_date"] - o["order_date"]).dt.total_seconds() / 86400
    o["month"] = o["order_date"].dt.strftime("%Y-%m")
    exp = o.groupby("month")["lead"].median().to_dict()
    assert got.keys() == exp.keys()
    for k in exp:
        assert math.isclose(got[k], exp[k], rel_tol=1e-12, abs_tol=1e-12)


def _rank_ok(values, q, got, tol):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(p - target) <= tol * n + 1e-9 for p in positions)


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = jobs.approx_amount_quantiles_by_product(spark, sf01).collect()
    raw = spark.read.parquet(f"{sf01}/card_transactions.parquet").filter("TransactionID IS NOT NULL")
    pdf = raw.select("ProductCD", "TransactionAmt").toPandas()
    for r in got:
        vals = pdf[pdf.ProductCD == r["product_code"]].TransactionAmt.tolist()
        assert r["n"] == len(vals)
        for q, col in [(0.25, "p25_amount"), (0.5, "p50_amount"), (0.75, "p75_amount"), (0.95, "p95_amount")]:
            assert _rank_ok(vals, q, r[col], 0.01)


def test_approx_distinct_within_five_percent(spark, sf01):
    from supplyline.plans.models import Models

    got = jobs.approx_distinct_customers_by_month(spark, sf01).collect()
    o = Models(spark, sf01).stg_orders.filter("customer_id IS NOT NULL").toPandas()
    o["month"] = o["order_date"].dt.strftime("%Y-%m")
    exact = o.groupby("month")["customer_id"].nunique().to_dict()
    rows = o.groupby("month").size().to_dict()
    for r in got:
        assert r["order_rows"] == rows[r["month"]]
        assert abs(r["approx_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_heavy_hitters_exact_top_k(spark, sf01):
    got = [(r["card1"], r["est_count"]) for r in jobs.heavy_hitter_cards(spark, sf01).collect()]
    pdf = spark.read.parquet(f"{sf01}/card_transactions.parquet").filter("TransactionID IS NOT NULL").toPandas()
    counts = pdf.groupby("card1").size().sort_values(ascending=False)
    assert len(got) == 20
    assert got[0] == (int(counts.index[0]), int(counts.iloc[0]))
    kth = counts.iloc[19]
    must = set(counts[counts > kth].index)
    assert must <= {c for c, _ in got}


def test_stratified_sample_bounds_and_repeatable(spark, sf1):
    raw = with_stored_position(spark.read.parquet(f"{sf1}/card_transactions.parquet")).filter(
        "TransactionID IS NOT NULL"
    )
    s1 = sketches.stratified_sample(raw, "ProductCD", {"W": 0.01}, 0.05, seed=42)
    s2 = sketches.stratified_sample(raw.repartition(7), "ProductCD", {"W": 0.01}, 0.05, seed=42)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    sizes = {r[0]: r[1] for r in raw.groupBy("ProductCD").count().collect()}
    kept = {r[0]: r[1] for r in s1.groupBy("ProductCD").count().collect()}
    for k, n in sizes.items():
        f = 0.01 if k == "W" else 0.05
        assert abs(kept.get(k, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert s1.columns == spark.read.parquet(f"{sf1}/card_transactions.parquet").columns


def _components_brute(pdf):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, dom in zip(pdf.card1, pdf.domain):
        find(("c", card))
        if dom is not None:
            a, b = find(("c", card)), find(("d", dom))
            if a != b:
                parent[a] = b
    groups = {}
    for card in set(pdf.card1):
        groups.setdefault(find(("c", card)), []).append(card)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_components_match_union_find(spark, odd):
    raw = spark.read.parquet(f"{odd}/card_transactions.parquet")
    got = {r["card1"]: (r["component_id"], r["component_cards"]) for r in graph.card_email_components(raw).collect()}
    pdf = raw.filter("TransactionID IS NOT NULL AND card1 IS NOT NULL").select(
        "card1", F.lower(F.regexp_replace("P_emaildomain", r"^\s+|\s+$", "")).alias("domain")
    ).toPandas()
    pdf["domain"] = pdf["domain"].where(pdf["domain"].notna(), None)
    assert got == _components_brute(pdf)


def test_components_chain_needs_several_rounds(spark):
    # Made-up cards linked in a chain through domains d1..d4.
    rows = [(1, 10, "D1"), (2, 11, " d1"), (3, 11, "d2"), (4, 12, "d2"), (5, 12, "d3"), (6, 13, "d3 "),
            (7, 13, "d4"), (8, 14, "d4"), (9, 15, None), (None, 16, "d9")]
    raw = spark.createDataFrame(rows, "TransactionID bigint, card1 bigint, P_emaildomain string")
    got = {r["card1"]: (r["component_id"], r["component_cards"]) for r in graph.card_email_components(raw).collect()}
    assert got == {10: (10, 5), 11: (10, 5), 12: (10, 5), 13: (10, 5), 14: (10, 5), 15: (15, 1)}


def test_components_of_a_long_chain(spark):
    from supplyline.operators.components import connected_components

    edges = spark.createDataFrame([(k + 1, k) for k in range(1000)] + [(5001, 5000), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(1001)}, 5000: 5000, 5001: 5000}


def test_card_ranking_keeps_the_unrounded_mean(spark):
    from decimal import Decimal

    from supplyline.operators.metrics import fraud_by_card_type

    rates = [("visa", Decimal(r), 1) for r in ("1.00", "1.00", "1.01")]
    signals = spark.createDataFrame(rates, "card_type string, fraud_rate_pct decimal(5,2), total_transactions long")
    assert abs(fraud_by_card_type(signals).first()["fraud_rate"] - 3.01 / 3) < 1e-12


def test_customer_gaps_do_not_depend_on_shuffle_reuse(spark, sf1):
    from supplyline.plans import jobs

    want = jobs.customer_order_gaps(spark, sf1).count()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        gaps = jobs.customer_order_gaps(spark, sf1)
        assert gaps.count() == want
        assert gaps.groupBy("customer_id", "order_seq").count().filter("count > 1").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
