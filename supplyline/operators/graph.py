"""Groups of cards that are linked through shared purchaser mail domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analysis import normalized_domain
from .components import connected_components


def card_email_components(raw_fraud: DataFrame) -> DataFrame:
    """Per card: component_id (smallest card in its component) and component_cards.

    Only transactions with an id count. Each domain links its cards to the
    smallest of them, which connects the same cards as all their pairs would.
    That takes one row per card and domain, found by aggregates, so a domain
    shared by most cards is no hot key.
    """
    pairs = (
        raw_fraud.filter(F.col("TransactionID").isNotNull() & F.col("card1").isNotNull())
        .select("card1", normalized_domain("P_emaildomain").alias("domain")).distinct()
    )
    smallest = pairs.filter("domain IS NOT NULL").groupBy("domain").agg(F.min("card1").alias("b"))
    found = connected_components(pairs.join(smallest, "domain").select(F.col("card1").alias("a"), "b"))
    cards = pairs.select("card1").distinct().join(found, F.col("card1") == F.col("node"), "left")
    cards = cards.select("card1", F.coalesce("component", "card1").alias("component_id"))
    sizes = cards.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_cards"))
    return cards.join(sizes, "component_id").select("card1", "component_id", "component_cards")
