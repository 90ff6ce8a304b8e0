from pyspark.sql import functions as F

from supplyline.operators import staging
from supplyline.plans import incremental
from supplyline.sources.tables import read_table


def _pieces(spark, folder, table, k):
    df = read_table(spark, folder, table, with_position=True)
    n = df.count()
    return [df.filter((F.col("_source_row") * k / n).cast("int") == i) for i in range(k)]


def test_append_new_keys_keeps_first_and_survives_resend(spark, odd, scratch_dir):
    pieces = _pieces(spark, odd, "card_transactions", 4)
    schema = pieces[0].drop("_source_file", "_source_row").schema
    incremental.create_keyed_table(spark, "txn_probe", schema, "TransactionID", f"{scratch_dir}/t", buckets=8)
    for i in [0, 1, 1, 2, 3, 3]:
        incremental.append_new_keys(spark, "txn_probe", pieces[i], "TransactionID")
    got = spark.table("txn_probe")
    raw = read_table(spark, odd, "card_transactions", with_position=True).filter("TransactionID IS NOT NULL")
    first = raw.groupBy("TransactionID").agg(F.min(F.struct("_source_file", "_source_row")).alias("p"))
    expected = raw.join(first, (raw.TransactionID == first.TransactionID)
                        & (F.struct(raw._source_file, raw._source_row) == first.p), "left_semi")
    assert got.count() == raw.select("TransactionID").distinct().count()
    assert got.exceptAll(expected.drop("_source_file", "_source_row")).count() == 0


def test_merge_by_key_equals_latest_versions_and_is_idempotent(spark, odd, scratch_dir):
    first, second = _pieces(spark, odd, "supply_orders", 2)
    incremental.write_merged_table(spark, "orders_probe", staging.latest_order_versions(first), "order_id",
                                   f"{scratch_dir}/t", buckets=8)

    def prepare(df):
        return df.select(*staging.typed_order_columns())

    for _ in range(2):
        incremental.merge_by_key(spark, "orders_probe", second, "order_id", f"{scratch_dir}/t", prepare)
    whole = staging.latest_order_versions(read_table(spark, odd, "supply_orders", with_position=True))
    got = spark.table("orders_probe")
    assert got.count() == whole.count()
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_merge_writes_only_the_batch_until_the_table_is_rewritten(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame([(k, v, "f", i) for i, (k, v) in enumerate(pairs)],
                                     "k string, v int, _source_file string, _source_row long")

    def merged():
        return {r.k: r.v for r in spark.table("merge_probe").collect()}

    def stored():
        name = spark.sql("SHOW TBLPROPERTIES merge_probe ('changes')").first()["value"]
        return spark.table(name).count()

    initial = rows(("a", 1), ("b", 1), ("c", 1)).select("k", "v")
    incremental.write_merged_table(spark, "merge_probe", initial, "k", scratch_dir, buckets=2)
    incremental.merge_by_key(spark, "merge_probe", rows(("b", 2), ("b", 3), (None, 9), ("d", None)), "k", scratch_dir,
                             rewrite_after=2)
    assert merged() == {"a": 1, "b": 3, "c": 1, "d": None} and stored() == 5
    incremental.merge_by_key(spark, "merge_probe", rows(("b", None)), "k", scratch_dir, rewrite_after=2)
    assert merged() == {"a": 1, "b": None, "c": 1, "d": None} and stored() == 4


def test_quarantine_partitions_input(spark, odd):
    raw = read_table(spark, odd, "supply_orders")
    clean, rejected = staging.split_valid_orders(raw)
    assert clean.count() + rejected.count() == raw.count()
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_order_id", "null_customer_id", "bad_status", "bad_timestamp"}
    assert rejected.filter("order_id IS NULL AND reason <> 'null_order_id'").count() == 0
    assert clean.filter("order_status NOT IN ('delivered','shipped','canceled','unavailable','invoiced',"
                        "'processing','created','approved')").count() == 0


def test_quarantine_bad_timestamp(spark):
    from tests.fixtures import RAW_ORDER_COLUMNS

    rows = [("o1", "c", "delivered", "2020-01-01 00:00:00", None, None, "garbage", None),
            ("o2", "c", "delivered", "2020-01-01 00:00:00", None, None, None, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS))
    clean, rejected = staging.split_valid_orders(raw)
    assert [(r["order_id"], r["reason"]) for r in rejected.collect()] == [("o1", "bad_timestamp")]
    assert [r["order_id"] for r in clean.collect()] == ["o2"]
