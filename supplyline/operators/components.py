"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_lineage_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a``, ``b`` of one orderable type): ``node``, ``component``.

    The component is its smallest node. Edges with a null end and loops are
    ignored, so a node without any other edge is not returned. Each round
    links every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until every component is a star; even a long
    chain takes a number of rounds that grows with the logarithm of its
    length. Each round is checkpointed to the session's shared folder. A node
    with very many edges is the large side of an inner join with one row per
    node, which adaptive execution splits.
    """
    ensure_lineage_checkpoints(edges.sparkSession)
    edges = (
        edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("link"))
        .filter("link").select(F.col("x").alias("a"), "b").distinct().checkpoint()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        down = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        links = down.join(low, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = links.union(low).distinct().checkpoint()
        if (after := _state(edges)) == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
