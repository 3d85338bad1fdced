"""Connected components of a graph given as a table of links.

Alternates two star contractions until the links stop changing. Each round is
two key joins over the remaining links, written to the checkpoint folder, so
nothing about the graph is held by one task or by the driver and a lost
executor costs at most one round. The smallest neighbours are written before each
join too: adaptive execution then splits a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvec.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = cut_lineage(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = cut_lineage(links.groupBy("u").agg(F.min("v").alias("m")))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable node for every linked node, as columns ``node`` and ``component``.

    Nodes may be numbers or strings. Links are undirected; repeated links,
    self-links and links with a null end are harmless. A component's smallest
    node is listed too. Nodes without links do not appear.
    """
    now = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before, state = None, _state(now)
    while state != before:
        now = cut_lineage(_small_star(cut_lineage(_large_star(now))))
        before, state = state, _state(now)
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v").distinct()))
