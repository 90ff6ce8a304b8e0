"""The batch pipeline: CSV sources -> Parquet lake -> raw tables -> views -> published marts.

Every step replaces its outputs whole, so a rerun, or a rerun after a stop
part-way, converges to the same tables. Rows move between storage and
executors only; the driver sees row counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts, quality, staging
from ..sources import sinks
from ..sources.audit import path_exists
from ..sources.csv import csv_scan, csv_scan_head

# Pipeline source names in load order.
SOURCE_NAMES = ("orders", "payments", "items", "fraud", "patients", "encounters")

# Column types known for each source; other columns stay text (times, ids).
SOURCE_TYPES: dict[str, dict[str, str]] = {
    "orders": {},
    "payments": {"payment_sequential": "bigint", "payment_installments": "bigint", "payment_value": "double"},
    "items": {"order_item_id": "bigint", "price": "double", "freight_value": "double"},
    "fraud": {
        "TransactionID": "bigint", "isFraud": "bigint", "TransactionDT": "bigint", "TransactionAmt": "double",
        "card1": "bigint", "card2": "double", "card3": "double", "card5": "double", "addr1": "double",
        "addr2": "double", "dist1": "double", "C1": "double", "C2": "double", "D1": "double",
    },
    "patients": {"LAT": "double", "LON": "double", "HEALTHCARE_EXPENSES": "double", "HEALTHCARE_COVERAGE": "double"},
    "encounters": {
        "CODE": "bigint", "REASONCODE": "bigint", "BASE_ENCOUNTER_COST": "double", "TOTAL_CLAIM_COST": "double",
        "PAYER_COVERAGE": "double",
    },
}

VIEW_NAMES = ("stg_orders", "stg_payments", "stg_fraud", "mart_order_fulfillment", "mart_shipment_delays",
              "mart_fraud_signals")
MART_NAMES = ("mart_order_fulfillment", "mart_shipment_delays", "mart_fraud_signals")


@dataclass(frozen=True)
class Source:
    """One CSV source: its path, known column types, and whether quoted fields span lines."""

    name: str
    path: str
    types: Mapping[str, str] | None = None
    multi_line: bool = False
    row_cap: int | None = None


def manifest_sources(paths: Mapping[str, str], multi_line: bool = False, fraud_row_cap: int | None = None
                     ) -> list[Source]:
    """Sources for a name -> path manifest, with their known types; every record counts unless a fraud cap is given."""
    return [
        Source(name, path, SOURCE_TYPES.get(name), multi_line, fraud_row_cap if name == "fraud" else None)
        for name, path in paths.items()
    ]


def _read_source(spark: SparkSession, src: Source) -> DataFrame:
    if src.row_cap is not None:
        return csv_scan_head(spark, src.path, src.row_cap, src.types, src.multi_line)
    return csv_scan(spark, src.path, src.types, src.multi_line)


def require_sources(spark: SparkSession, sources: list[Source]) -> None:
    """Fail before anything is written if a source path is missing."""
    missing = [s.name for s in sources if not path_exists(spark, s.path)]
    if missing:
        raise FileNotFoundError(f"missing sources: {', '.join(missing)}")


def ingest_sources(spark: SparkSession, sources: list[Source], lake_root: str) -> DataFrame:
    """Convert each CSV source to the Parquet dataset ``{lake_root}/raw/{name}/``, keeping every column.

    Returns one row per source: records and columns written.
    """
    require_sources(spark, sources)
    rows = []
    for src in sources:
        df = _read_source(spark, src)
        n = sinks.parquet_sink(df, f"{lake_root.rstrip('/')}/raw", src.name)
        rows.append((src.name, n, len(df.columns)))
    return spark.createDataFrame(rows, "source string, row_count bigint, column_count int")


def lake_datasets(spark: SparkSession, lake_root: str, names=SOURCE_NAMES) -> dict[str, DataFrame]:
    """The lake's Parquet datasets by source name."""
    return {n: sinks.parquet_scan(spark, f"{lake_root.rstrip('/')}/raw", n) for n in names}


def raw_table_name(name: str, database: str | None = None) -> str:
    return f"{database}.raw_{name}" if database else f"raw_{name}"


def load_raw_tables(spark: SparkSession, datasets: Mapping[str, DataFrame], warehouse: str,
                    database: str | None = None) -> DataFrame:
    """Replace each table ``raw_{name}`` with its dataset's rows and schema; report rows written.

    Table files live under ``{warehouse}/raw_{name}``. Counts come from the
    write itself.
    """
    rows = []
    for name, df in datasets.items():
        table = raw_table_name(name, database)
        n = sinks.table_sink(df, table, path=f"{warehouse.rstrip('/')}/raw_{name}")
        rows.append((f"raw_{name}", n))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def model_frames(raw_orders: DataFrame, raw_payments: DataFrame, raw_fraud: DataFrame) -> dict[str, DataFrame]:
    """The six models over three raw inputs, by published name."""
    o = staging.stg_orders(raw_orders)
    p = staging.stg_payments(raw_payments)
    f = staging.stg_fraud(raw_fraud)
    fulfillment = marts.mart_order_fulfillment(o, p)
    return {
        "stg_orders": o,
        "stg_payments": p,
        "stg_fraud": f,
        "mart_order_fulfillment": fulfillment,
        "mart_shipment_delays": marts.mart_shipment_delays(fulfillment),
        "mart_fraud_signals": marts.mart_fraud_signals(f),
    }


def refresh_views(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Drop and re-create the six model views over the current raw tables.

    The raw tables' file listings are refreshed first, so the views read the
    latest load. Returns each view's row count as queried after the refresh.
    """
    raws = {}
    for name in ("orders", "payments", "fraud"):
        table = raw_table_name(name, database)
        spark.catalog.refreshTable(table)
        raws[name] = spark.table(table)
    frames = model_frames(raws["orders"], raws["payments"], raws["fraud"])
    for view in VIEW_NAMES:
        spark.catalog.dropTempView(view)
        frames[view].createOrReplaceTempView(view)
    return view_row_counts(spark, VIEW_NAMES, "view_name")


def view_row_counts(spark: SparkSession, views, name_col: str) -> DataFrame:
    """Row count of each named view, as one small DataFrame."""
    out = None
    for v in views:
        part = spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v).alias(name_col), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def full_refresh(spark: SparkSession, sources: list[Source], lake_root: str, warehouse: str,
                 database: str | None = None) -> DataFrame:
    """CSV sources -> Parquet lake -> raw tables -> six views, stopping at the first failure.

    A missing source fails the run before any stage writes. It neither tests
    nor publishes. Returns each model's rows after the run.
    """
    require_sources(spark, sources)
    ingest_sources(spark, sources, lake_root)
    load_raw_tables(spark, lake_datasets(spark, lake_root, [s.name for s in sources]), warehouse, database)
    refresh_views(spark, database)
    return view_row_counts(spark, VIEW_NAMES, "model")


def publish_marts(spark: SparkSession, mart_frames: Mapping[str, DataFrame], warehouse: str,
                  schema: str = "staging") -> DataFrame:
    """Copy the marts to ``{schema}.{mart}`` tables, creating the schema if needed and replacing old copies.

    Rates and averages keep their decimal types. The order marts are
    clustered by order time inside each file, so the dashboard's date filter
    skips row groups of the published copy. Returns rows written per mart.
    """
    sinks.create_schema(spark, schema)
    rows = []
    for name, df in mart_frames.items():
        cluster = "order_date" if "order_date" in df.columns else None
        n = sinks.table_sink(df, f"{schema}.{name}", path=f"{warehouse.rstrip('/')}/{schema}/{name}",
                             cluster_by=cluster)
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def store_models(spark: SparkSession, database: str, warehouse: str) -> dict[str, int]:
    """Store the six models over the raw tables of ``database`` and show them as lasting views; return their rows.

    A lasting view can't hold a DataFrame, so each model is written once to
    the table ``model_{name}`` and the view reads that. Marts are built from
    the stored staging models, and delays from the stored fulfillment rows, so the join runs once.
    """
    raws = [spark.table(raw_table_name(n, database)) for n in ("orders", "payments", "fraud")]
    builders = {
        "stg_orders": lambda: staging.stg_orders(raws[0]),
        "stg_payments": lambda: staging.stg_payments(raws[1]),
        "stg_fraud": lambda: staging.stg_fraud(raws[2]),
        "mart_order_fulfillment": lambda: marts.mart_order_fulfillment(stored("stg_orders"), stored("stg_payments")),
        "mart_shipment_delays": lambda: marts.mart_shipment_delays(stored("mart_order_fulfillment")),
        "mart_fraud_signals": lambda: marts.mart_fraud_signals(stored("stg_fraud")),
    }

    def stored(name: str) -> DataFrame:
        return spark.table(f"{database}.model_{name}")

    rows = {}
    for name, build in builders.items():
        rows[name] = sinks.table_sink(build(), f"{database}.model_{name}", path=f"{warehouse.rstrip('/')}/models/{name}")
    for name in builders:
        spark.sql(f"CREATE OR REPLACE VIEW {sinks.quoted(f'{database}.{name}')} AS "
                  f"SELECT * FROM {sinks.quoted(f'{database}.model_{name}')}")
    return rows


def daily_refresh(spark: SparkSession, sources: list[Source], lake_root: str, warehouse: str, database: str,
                  schema: str = "staging") -> DataFrame:
    """The whole daily run: load every source, rebuild the views of ``database``, test them, publish the marts that pass.

    A mart with a failing rule of its own is held back and its published copy
    stays. A missing source fails the run before it changes anything. Returns
    each model's rows, failed rules and whether it was published.
    """
    require_sources(spark, sources)
    sinks.create_schema(spark, database)
    ingest_sources(spark, sources, lake_root)
    load_raw_tables(spark, lake_datasets(spark, lake_root, [s.name for s in sources]), warehouse, database)
    rows = store_models(spark, database, warehouse)
    report = quality.quality_report({name: spark.table(f"{database}.{name}") for name in rows})
    failed = [r["model"] for r in report.filter(~F.col("passed")).collect()]
    passing = [name for name in MART_NAMES if name not in failed]
    publish_marts(spark, {name: spark.table(f"{database}.{name}") for name in passing}, warehouse, schema)
    return spark.createDataFrame([(name, n, failed.count(name), name in passing) for name, n in rows.items()],
                                 "model string, row_count bigint, failed_rules bigint, published boolean")


def publish_marts_jdbc(spark: SparkSession, mart_frames: Mapping[str, DataFrame], url: str,
                       schema: str = "staging", properties: Mapping[str, str] | None = None) -> DataFrame:
    """Copy the marts to a database over JDBC as ``{schema}.{mart}``, replacing old copies."""
    rows = []
    for name, df in mart_frames.items():
        rows.append((name, sinks.jdbc_sink(df, url, f"{schema}.{name}", properties)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
