"""Joins by time: the last event before another, and periods that overlap.

Both cut time into pieces, so that a key with very many rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import fraud_flag
from .analysis import keyed_transactions

_DAY = 86_400
_HOUR = 3_600


def last_fraud_before(raw_fraud: DataFrame, piece: int = _DAY) -> DataFrame:
    """Every transaction with the latest earlier fraud on the same card; NULL if there is none.

    Frauds in the same second don't count as earlier. A card's transactions are
    searched per ``piece`` of time (seconds); what the pieces before had comes from
    a summary with one row per card and piece. Transactions without a card have
    no earlier fraud.
    """
    rows = keyed_transactions(raw_fraud).select(
        F.col("TransactionID").alias("transaction_id"), "card1", F.col("TransactionDT").alias("transaction_dt"), fraud_flag("isFraud").alias("fraud"))
    rows = rows.withColumn("piece", F.floor(F.col("transaction_dt") / piece))
    fraud = F.max(F.when(F.col("fraud") & F.col("card1").isNotNull(), F.struct("transaction_dt", "transaction_id")))
    pieces = rows.filter("card1 IS NOT NULL").groupBy("card1", "piece").agg(fraud.alias("last"))
    before = Window.partitionBy("card1").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select("card1", "piece", F.max("last").over(before).alias("carried")).filter("carried IS NOT NULL")
    within = Window.partitionBy("card1", "piece").orderBy("transaction_dt").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("found", fraud.over(within)).join(carried, ["card1", "piece"], "left")
    last = F.coalesce("found", "carried")
    return found.select(
        "transaction_id", "card1", "transaction_dt", last["transaction_id"].alias("last_fraud_id"), last["transaction_dt"].alias("last_fraud_dt"),
        (F.col("transaction_dt") - last["transaction_dt"]).alias("seconds_since_fraud"))


def overlapping_periods(periods: DataFrame, key: str, id_col: str, start: str, stop: str) -> DataFrame:
    """Pairs of periods with the same key that overlap, each pair once, the earlier start first (then the smaller id).

    ``start`` and ``stop`` are whole seconds, and ``id_col`` is unique. Periods that
    don't end after they start are left out.

    Of two periods that overlap, the one that starts later starts within the other. So each start
    looks for the periods around it. Those are filed by length, under the one or
    two spans of time they touch that are at least as long as they are; a start
    looks once among the periods of each length. So rows only meet if they are
    close in time, and long periods aren't cut into many pieces.
    """
    rows = periods.select(F.col(key).alias("key"), F.col(id_col).alias("id"), F.col(start).alias("start"), F.col(stop).alias("stop")).filter("stop > start")
    level = F.greatest(F.lit(0), F.ceil(F.log(16.0, (F.col("stop") - F.col("start")) / _HOUR))).cast("int")
    around = rows.withColumn("level", level).withColumn("span", F.pow(F.lit(16.0), "level").cast("long") * _HOUR)
    touched = F.sequence(F.floor(F.col("start") / F.col("span")), F.floor((F.col("stop") - 1) / F.col("span")))
    around = around.select("key", F.col("id").alias("first_id"), F.col("start").alias("first_start"), F.col("stop").alias("first_stop"), "level",
                           F.explode(touched).alias("place"))
    levels = [row.level for row in around.select("level").distinct().collect()]  # a handful: lengths by factors of 16
    asked = rows.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    asked = asked.withColumn("place", F.floor(F.col("start") / (F.pow(F.lit(16.0), "level").cast("long") * _HOUR)))
    within = (F.col("start") < F.col("first_stop")) & (
        (F.col("first_start") < F.col("start")) | ((F.col("first_start") == F.col("start")) & (F.col("first_id") < F.col("id"))))
    return around.join(asked, ["key", "level", "place"]).filter(within).select(
        "key", "first_id", F.col("id").alias("second_id"), (F.least("first_stop", "stop") - F.col("start")).alias("overlap_seconds"))


def overlapping_encounters(encounters: DataFrame) -> DataFrame:
    """Pairs of one patient's encounters that overlap in time."""
    seconds = lambda c: F.unix_seconds(F.col(c).cast("timestamp"))
    rows = encounters.filter("Id IS NOT NULL").dropDuplicates(["Id"]).select("PATIENT", "Id", seconds("START").alias("start"), seconds("STOP").alias("stop"))
    return overlapping_periods(rows, "PATIENT", "Id", "start", "stop").withColumnRenamed("key", "patient")
