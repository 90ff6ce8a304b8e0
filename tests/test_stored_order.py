"""Queries that depend on export order or ties, checked with DuckDB's file row numbers."""

import math

import duckdb
import pytest

from supplyline.plans import jobs

LATEST_SQL = """
WITH numbered AS (
    SELECT *, file_row_number AS pos FROM read_parquet('{folder}/supply_orders.parquet', file_row_number = true)
    WHERE order_id IS NOT NULL
), last AS (
    SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) = 1
)
SELECT order_id, customer_id, order_status, CAST(order_purchase_timestamp AS TIMESTAMP),
       CAST(order_delivered_customer_date AS TIMESTAMP), CAST(order_estimated_delivery_date AS TIMESTAMP)
FROM last
"""


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_latest_versions_and_status_counts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = duckdb.sql(LATEST_SQL.format(folder=folder)).fetchall()
    got = [tuple(r) for r in jobs.latest_order_versions(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    counts = {}
    for r in expected:
        counts[r[2]] = counts.get(r[2], 0) + 1
    assert {r[0]: r[1] for r in jobs.order_status_counts(spark, folder).collect()} == counts


def test_top_delayed_orders_takes_the_longest_delays(spark, sf01):
    top = jobs.top_delayed_orders(spark, sf01).collect()
    all_rows = jobs.mart_shipment_delays(spark, sf01).collect()
    assert len(top) == min(100, len(all_rows))
    keys = [(-r["days_late"], r["order_id"]) for r in top]
    assert keys == sorted(keys)
    assert keys == sorted((-r["days_late"], r["order_id"]) for r in all_rows)[: len(top)]


def test_approx_lead_quantiles_rank_error(spark, sf01):
    from supplyline.plans.models import Models

    o = Models(spark, sf01).stg_orders.toPandas().dropna(subset=["order_date", "delivered_date"])
    o["lead"] = (o["delivered_date"] - o["order_date"]).dt.total_seconds() / 86400
    o["month"] = o["order_date"].dt.strftime("%Y-%m")
    for r in jobs.approx_lead_time_quantiles(spark, sf01).collect():
        vals = sorted(o[o.month == r["month"]]["lead"].tolist())
        n = len(vals)
        assert r["delivered_rows"] == n
        for q, col in [(0.5, "p50_lead_days"), (0.9, "p90_lead_days"), (0.99, "p99_lead_days")]:
            positions = [i + 1 for i, v in enumerate(vals) if math.isclose(v, r[col], abs_tol=1e-9)]
            assert any(abs(p - math.ceil(q * n)) <= 0.01 * n for p in positions), (r["month"], col)
