import pytest
from pyspark.sql import functions as F

from supplyline.sources import csv, sinks


def _write_text(spark, path, lines):
    spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string").orderBy("i") \
        .select("value").coalesce(1).write.mode("overwrite").text(path)


def test_csv_quotes_newlines_and_null_tokens(spark, scratch_dir):
    path = f"{scratch_dir}/a"
    _write_text(spark, path, ['id,txt,num', '1,"a ""b"", c",NA', '2,"multi', 'line",null', '3,x,7', '4,None,'])
    df = csv.csv_scan(spark, path, {"id": "bigint", "num": "double"}, multi_line=True)
    rows = {r["id"]: (r["txt"], r["num"]) for r in df.collect()}
    assert rows == {1: ('a "b", c', None), 2: ("multi\nline", None), 3: ("x", 7.0), 4: (None, None)}
    assert dict(df.dtypes) == {"id": "bigint", "txt": "string", "num": "double"}


def test_null_tokens_in_a_wide_table(spark):
    """The code that tests for tokens doesn't grow with the columns, whose types and order stay."""
    names = [f"c{i}" for i in range(40)]
    df = spark.createDataFrame([(7, *["NA", "x"] * 20)], ["n", *names]).select(*names[:20], "n", *names[20:])
    got = csv.null_tokens_to_null(df)
    assert got.dtypes == df.dtypes and tuple(got.first()) == (*[None, "x"] * 10, 7, *[None, "x"] * 10)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("NaN") <= 1


def test_csv_head_keeps_first_records_across_splits(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    spark.range(200000).select(F.col("id").alias("n"), (F.col("id") % 7).alias("m")) \
        .coalesce(1).write.option("header", "true").csv(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        head = csv.csv_scan_head(spark, path, 50000, {"n": "bigint"})
        got = sorted(r[0] for r in head.select("n").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(range(50000))


def test_csv_round_trip_keeps_values(spark, scratch_dir, sf001):
    src = spark.read.parquet(f"{sf001}/encounters.parquet")
    path = csv.write_csv(src, f"{scratch_dir}/enc")
    types = {f.name: f.dataType for f in src.schema.fields}
    back = csv.csv_scan(spark, path, types, multi_line=True)
    assert back.columns == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_parquet_and_table_sinks_replace_rows_and_schema(spark, scratch_dir):
    first = spark.range(10).withColumn("x", F.lit("a"))
    second = spark.range(3).withColumn("y", F.lit(1.5)).withColumn("z", F.lit(True))
    assert sinks.parquet_sink(first, scratch_dir, "ds") == 10
    assert sinks.parquet_sink(second, scratch_dir, "ds") == 3
    back = sinks.parquet_scan(spark, scratch_dir, "ds")
    assert back.count() == 3 and back.columns == ["id", "y", "z"]
    assert sinks.table_sink(first, "sink_probe", path=f"{scratch_dir}/t") == 10
    assert sinks.table_sink(second, "sink_probe", path=f"{scratch_dir}/t") == 3
    spark.catalog.refreshTable("sink_probe")
    assert spark.table("sink_probe").columns == ["id", "y", "z"]
    assert spark.table("sink_probe").count() == 3


def test_jdbc_round_trip_embedded_database(spark):
    url = "jdbc:derby:memory:supplyline_probe;create=true"
    df = spark.createDataFrame([(1, "a", 104997.88), (2, "b", None)], "id int, name string, amt double")
    assert sinks.jdbc_sink(df, url, "PROBE") == 2
    back = sinks.jdbc_scan(spark, url, "PROBE")
    assert sorted((r[0], r[1], r[2]) for r in back.collect()) == [(1, "a", 104997.88), (2, "b", None)]
    with pytest.raises(Exception):
        sinks.jdbc_scan(spark, url, "NO_SUCH_TABLE").collect()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_tasks_share_a_file_whose_values_hold_line_breaks(spark, scratch_dir, end):
    """Values, quotes and line breaks made up for the test, in files cut into many parts."""
    values = ["plain", "", f'"two{end}lines"', f'"a ""b"",{end}{end}""c"""', '5" pipe', '""', f'"{"long " * 300}{end}{"x," * 900}"', '"q"x', "NA",
              f'"{end}"']
    rows = [f"{i},{values[i * i % 11 % len(values)]},{values[i % len(values)]}" for i in range(3000)]
    for k in (0, 1):
        _write_text(spark, f"{scratch_dir}/{k}", [end.join(["id,a,b", *rows[k::2]]) + end.removesuffix("\n")])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for folder in (f"{scratch_dir}/0", f"{scratch_dir}/[01]"):
        want = spark.read.options(**csv.csv_options(True)).csv(folder)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "90000")
        try:
            got = csv.read_texts(spark, folder, multi_line=True)
            assert got.rdd.getNumPartitions() > 5
            assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
            head = csv.csv_scan_head(spark, folder, 1700, {"id": "int"}, multi_line=True)
            first = [*range(0, 3000, 2), *(range(1, 3000, 2) if "[" in folder else [])][:1700]
            assert sorted(r.id for r in head.collect()) == sorted(first)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
