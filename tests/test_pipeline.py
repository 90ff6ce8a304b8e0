import os

import pytest

from supplyline.plans import jobs, pipeline
from supplyline.sources.csv import write_csv
from supplyline.sources.tables import RAW_TABLES, read_table


def _csv_manifest(spark, folder, root):
    return {name: write_csv(read_table(spark, folder, t), f"{root}/csv/{name}", single_file=True)
            for name, t in RAW_TABLES.items()}


def test_full_refresh_twice_gives_same_models(spark, sf001, scratch_dir):
    manifest = _csv_manifest(spark, sf001, scratch_dir)
    sources = pipeline.manifest_sources(manifest, multi_line=True)
    first = {r["model"]: r["row_count"] for r in pipeline.full_refresh(
        spark, sources, f"{scratch_dir}/lake", f"{scratch_dir}/wh").collect()}
    second = {r["model"]: r["row_count"] for r in pipeline.full_refresh(
        spark, sources, f"{scratch_dir}/lake", f"{scratch_dir}/wh").collect()}
    assert first == second
    expected = {name: getattr(jobs, name)(spark, sf001).count() for name in pipeline.VIEW_NAMES}
    assert first == expected
    # The views answer SQL over the loaded rows.
    assert spark.sql("SELECT count(*) FROM mart_order_fulfillment").first()[0] == expected["mart_order_fulfillment"]


def test_fraud_cap_keeps_first_records(spark, sf01, scratch_dir):
    manifest = _csv_manifest(spark, sf01, scratch_dir)
    sources = pipeline.manifest_sources({"fraud": manifest["fraud"]}, multi_line=True, fraud_row_cap=1000)
    report = pipeline.ingest_sources(spark, sources, f"{scratch_dir}/lake").first()
    assert report["row_count"] == 1000 and report["column_count"] == 21
    lake = spark.read.parquet(f"{scratch_dir}/lake/raw/fraud")
    first = read_table(spark, sf01, "card_transactions", with_position=True).filter("_source_row < 1000")
    assert lake.exceptAll(first.drop("_source_file", "_source_row")).count() == 0


def test_missing_source_fails_before_any_write(spark, sf001, scratch_dir):
    manifest = _csv_manifest(spark, sf001, scratch_dir)
    manifest["encounters"] = f"{scratch_dir}/csv/absent"
    sources = pipeline.manifest_sources(manifest, multi_line=True)
    with pytest.raises(FileNotFoundError):
        pipeline.full_refresh(spark, sources, f"{scratch_dir}/lake", f"{scratch_dir}/wh")
    assert not os.path.exists(f"{scratch_dir}/lake")
    assert not os.path.exists(f"{scratch_dir}/wh")


def test_reload_with_fewer_rows_changes_views(spark, sf001, scratch_dir):
    raw = {n: read_table(spark, sf001, t) for n, t in RAW_TABLES.items()}
    pipeline.load_raw_tables(spark, raw, f"{scratch_dir}/wh")
    before = {r[0]: r[1] for r in pipeline.refresh_views(spark).collect()}
    smaller = dict(raw, orders=raw["orders"].limit(100).withColumn("extra", raw["orders"]["order_id"]))
    loaded = {r[0]: r[1] for r in pipeline.load_raw_tables(spark, smaller, f"{scratch_dir}/wh").collect()}
    assert loaded["raw_orders"] == 100
    assert "extra" in spark.table("raw_orders").columns
    after = {r[0]: r[1] for r in pipeline.refresh_views(spark).collect()}
    assert after["stg_orders"] <= 100 < before["stg_orders"]


def test_publish_marts_keeps_types(spark, sf001, scratch_dir):
    from supplyline.plans.models import Models

    m = Models(spark, sf001)
    frames = {"mart_fraud_signals": m.mart_fraud_signals, "mart_order_fulfillment": m.fulfillment}
    report = {r[0]: r[1] for r in pipeline.publish_marts(spark, frames, scratch_dir).collect()}
    assert report["mart_fraud_signals"] == m.mart_fraud_signals.count()
    back = spark.table("staging.mart_fraud_signals")
    assert dict(back.dtypes)["fraud_rate_pct"] == "decimal(5,2)"
    assert back.exceptAll(m.mart_fraud_signals).count() == 0
    assert spark.table("staging.mart_order_fulfillment").exceptAll(m.fulfillment).count() == 0


def test_daily_refresh_holds_back_failing_marts(spark, sf001, scratch_dir):
    manifest = _csv_manifest(spark, sf001, scratch_dir)
    sources = pipeline.manifest_sources(manifest, multi_line=True)
    args = (f"{scratch_dir}/lake", f"{scratch_dir}/wh", "daily_test", "daily_serving")
    first = [tuple(r) for r in pipeline.daily_refresh(spark, sources, *args).collect()]
    assert first == [tuple(r) for r in pipeline.daily_refresh(spark, sources, *args).collect()]
    assert {r[0]: r[1] for r in first} == {n: getattr(jobs, n)(spark, sf001).count() for n in pipeline.VIEW_NAMES}
    rules = jobs.quality_report(spark, sf001).filter("NOT passed").groupBy("model").count()
    assert {r[0]: r[2] for r in first if r[2]} == dict(rules.collect())
    assert [r[0] for r in first if r[3]] == [n for n in pipeline.MART_NAMES if n not in dict(rules.collect())]
    other = spark.newSession()
    assert other.table("daily_test.stg_orders").count() == first[0][1]
    published = other.table("daily_serving.mart_fraud_signals").count()

    absent = pipeline.manifest_sources({**manifest, "items": f"{scratch_dir}/csv/absent"}, multi_line=True)
    with pytest.raises(FileNotFoundError):
        pipeline.daily_refresh(spark, absent, *args)
    assert other.table("daily_serving.mart_fraud_signals").count() == published
