"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import materialize


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links with the larger node as ``u`` and the smaller one as ``v``."""
    return df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of ``links`` (a, b).

    Each round hangs the neighbours of every node on the least of them, first the larger ones and then
    the smaller ones, until all components are stars. The number of rounds grows with the logarithm of a component's
    size. Only links are shuffled; least neighbours are found by partial sums, so a node with very many links is no hot spot.
    """
    edges = materialize(_links(links, "a", "b"), "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        large = _links(edges.join(least, "v").select("u", "m"), "u", "m")
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.explode(F.array("u", "v")).alias("u"), "m")
        edges = materialize(_links(small, "u", "m"), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
