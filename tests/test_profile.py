"""Inferred column types of CSV sources."""

from supplyline.sources.profile import ingest_inferred


def test_types_follow_all_values(spark, scratch_dir):
    columns = {
        "whole": ["1", "-02", "+3", ""],
        "too_big": ["9223372036854775808", "1", "1", "1"],
        "number": ["1", ".5", "1e3", "NA"],
        "flag": ["true", "FALSE", "True", "true"],
        "suffix": ["1d", "2", "3", "4"],
        "empty": ["", "NULL", "None", "NaN"],
        "spaced name": ["2020-01-01", "x", "x", " x"],
    }
    path = f"{scratch_dir}/source.csv"
    with open(path, "w") as f:
        f.writelines(",".join(row) + "\n" for row in [columns, *zip(*columns.values())])
    only_header = f"{scratch_dir}/header.csv"
    with open(only_header, "w") as f:
        f.write("a,b\n")
    report = ingest_inferred(spark, {"mixed": path, "bare": only_header}, f"{scratch_dir}/lake").collect()
    assert [tuple(r) for r in report] == [
        ("mixed", "whole", 1, "bigint", 1, 3),
        ("mixed", "too_big", 2, "double", 0, 2),
        ("mixed", "number", 3, "double", 1, 3),
        ("mixed", "flag", 4, "boolean", 0, 3),
        ("mixed", "suffix", 5, "string", 0, 4),
        ("mixed", "empty", 6, "double", 4, 0),
        ("mixed", "spaced name", 7, "string", 0, 3),
        ("bare", "a", 1, "double", 0, 0),
        ("bare", "b", 2, "double", 0, 0),
    ]
    stored = spark.read.parquet(f"{scratch_dir}/lake/raw/mixed")
    assert dict(stored.dtypes)["whole"] == "bigint" and stored.count() == 4
