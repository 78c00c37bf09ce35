"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.llm.common import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links, to tell when a round changes nothing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each round links a node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, until every component is a star around its
    root.  Rounds grow with the logarithm of the longest chain, and links are
    only ever grouped by a count or a minimum.  Repeated links and links of a
    node to itself are harmless; no links give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        large = both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = large.join(hubs, "a").select(F.explode(F.array(F.struct("a", "hub"), F.struct(F.col("b").alias("a"), "hub"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.hub").alias("b")).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
