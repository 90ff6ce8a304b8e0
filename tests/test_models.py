"""Model quality on held-out periods, measured with Spark's evaluator."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from supplyline.models import delivery, demand, fraud, segments
from supplyline.operators import staging
from supplyline.plans.models import Models


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_y")
    return ev.evaluate(df.withColumn("_y", F.col(label).cast("double")))


def test_fraud_classifier_holdout_auc(spark, sf1, scratch_dir):
    raw = spark.read.parquet(f"{sf1}/card_transactions.parquet")
    scored = fraud.fraud_classifier(raw, f"{scratch_dir}/fraud-model")
    holdout = raw.filter("TransactionID IS NOT NULL AND TransactionDT >= 86400 * 121")
    assert scored.count() == holdout.count()
    assert scored.filter("fraud_score < 0 OR fraud_score > 1").count() == 0
    labelled = raw.filter("TransactionID IS NOT NULL AND TransactionDT >= 86400 * 121 AND isFraud IN (0, 1)")
    assert labelled.filter("isFraud = 1").count() >= 200
    # Score rows in the same order as the holdout: join on id with the label kept per row.
    ev = fraud.score_transactions(fraud.PipelineModel.load(f"{scratch_dir}/fraud-model"), labelled)
    assert _auc(ev, "fraud_score", "is_fraud") >= 0.72


def test_late_delivery_classifier_holdout_auc(spark, sf1, scratch_dir):
    m = Models(spark, sf1)
    latest = staging.latest_order_versions(m.raw("orders", with_position=True))
    scored = delivery.late_delivery_classifier(latest, m.raw("orders"), m.raw("items"), m.stg_payments,
                                               f"{scratch_dir}/delivery-model")
    assert scored.count() == scored.select("order_id").distinct().count()
    assert scored.filter("is_late").count() >= 100
    assert _auc(scored, "late_score", "is_late") >= 0.75


def test_segments_cover_every_transaction(spark, sf01, scratch_dir):
    raw = spark.read.parquet(f"{sf01}/card_transactions.parquet")
    assigned = segments.transaction_segments(raw, f"{scratch_dir}/seg", k=4)
    assert assigned.count() == raw.filter("TransactionID IS NOT NULL").count()
    assert {r[0] for r in assigned.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    prof = segments.segment_profile(assigned).collect()
    assert sum(r["transactions"] for r in prof) == assigned.count()
    frauds = sum(r["transactions"] * r["fraud_share"] for r in prof)
    assert abs(frauds - assigned.filter("is_fraud").count()) < 1e-6


def test_segments_learn_from_evenly_dealt_rows(spark):
    rows = spark.range(0, 4000, 1, 1)
    dealt = segments.spread_rows(rows, rows_per_task=100)
    sizes = [r["n"] for r in dealt.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 110


def test_fraud_trees_learn_from_evenly_dealt_rows(spark, scratch_dir, monkeypatch):
    """All training rows lie in one of two parts, as in files stored by time."""
    day = F.when(F.col("id") < 2000, 10).otherwise(150)
    text = {c: F.lit("x") for c in ("ProductCD", "card4", "card6", "M4", "M6", "P_emaildomain", "R_emaildomain")}
    numbers = {c: (F.col("id") % 7).cast("double") for c in fraud.NUMERIC_FEATURES}
    raw = spark.range(0, 4000, 1, 2).withColumns({
        "TransactionID": F.col("id"), "TransactionDT": day * 86400, "isFraud": (F.col("id") % 7 == 3).cast("bigint"),
        **text, **numbers})
    dealt = []

    def spread(rows, **options):
        dealt.append(segments.spread_rows(rows, rows_per_task=100, **options))
        return dealt[-1]

    monkeypatch.setattr(fraud, "spread_rows", spread, raising=False)
    train, holdout = fraud.split_periods(raw)
    model = fraud.train_fraud_model(train, f"{scratch_dir}/model", max_iter=2, max_depth=2)
    parts = dealt[0].select("TransactionID", F.spark_partition_id().alias("part")).collect()
    sizes = [sum(r.part == p for r in parts) for p in {r.part for r in parts}]
    assert sum(sizes) == 2000 and max(sizes) <= 110
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0
    assert all(a.part != b.part or a.TransactionID < b.TransactionID for a, b in zip(parts, parts[1:]))
    scores = fraud.score_transactions(model, holdout)
    assert scores.filter("is_fraud = (fraud_score > 0.5)").count() == 2000


def test_demand_forecast_beats_last_quarter_and_ignores_holdout(spark, sf1, scratch_dir):
    items = spark.read.parquet(f"{sf1}/order_items.parquet")
    got = {r["product_id"]: r for r in demand.product_demand_forecast(items, f"{scratch_dir}/demand").collect()}
    lines = items.dropDuplicates(["order_id", "order_item_id"])
    last = dict(lines.filter("shipping_limit_date >= '2024-07-01' AND shipping_limit_date < '2024-10-01'")
                .groupBy("product_id").count().collect())
    before = lines.filter("shipping_limit_date < '2024-10-01'")
    assert set(got) == {r[0] for r in before.select("product_id").distinct().collect()}
    error = sum((r["forecast_lines"] - r["actual_lines"]) ** 2 for r in got.values())
    assert error <= 0.9 * sum((last.get(p, 0) - r["actual_lines"]) ** 2 for p, r in got.items())
    blind = demand.product_demand_forecast(items.filter("shipping_limit_date < '2024-10-01'"), f"{scratch_dir}/blind")
    assert all(abs(r["forecast_lines"] - got[r["product_id"]]["forecast_lines"]) < 1e-9 for r in blind.collect())
