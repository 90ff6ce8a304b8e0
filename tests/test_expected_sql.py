"""Each job with expected-result SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from supplyline.plans import jobs
from supplyline.plans.expected_sql import available, expected_sql

TABLES = ["supply_orders", "order_payments", "order_items", "card_transactions", "patients", "encounters",
          "order_shipments"]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(expected_sql(name)).fetchall()
    rows = [tuple(_norm(x) for x in r) for r in got.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert sorted(rows, key=_key) == sorted(exp, key=_key)


def test_expected_sql_covers_core_jobs():
    for name in ["stg_orders", "mart_order_fulfillment", "mart_fraud_signals", "kpi_summary",
                 "monthly_on_time_rate", "card_velocity_24h", "customer_order_gaps"]:
        assert name in available()


def test_weekly_rows_are_dates(spark, sf001):
    row = jobs.weekly_order_volume(spark, sf001).first()
    assert isinstance(row["week_ending"], dt.date)
    assert row["week_ending"].weekday() == 6
