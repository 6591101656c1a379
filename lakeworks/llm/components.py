"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root, cut_lineage


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each linked vertex.

    ``links`` has columns ``u`` and ``v`` in either order; nulls, loops and repeats are ignored.
    Returns ``vertex`` and ``component`` for every vertex that has a link to another one and isn't
    itself the smallest of its component; an empty table gives an empty result.

    Each round points every vertex's larger neighbours, then its smaller ones, at the smallest
    vertex it sees. The number of rounds grows with the logarithm of the longest path. Minima are
    combined before each shuffle, so a vertex with very many links costs no single task more.
    """
    checkpoint_root(links.sparkSession)
    edges = cut_lineage(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter("u != v and u is not null and v is not null").distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                                  F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = cut_lineage(small.select("e.*").filter("u != v").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
