"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node passes its smallest known neighbour on to its larger neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("m", "src").alias("m"))
    return both.where("dst > src").join(least.hint("merge"), "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("m"))
    tied = edges.join(least.hint("merge"), "src").where("dst > m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return tied.unionByName(least.withColumnRenamed("m", "dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has two columns ``src`` and ``dst`` of one ordered type. Returns
    ``node`` and ``component`` for nodes with a link to another node. Each
    round contracts stars with sums taken before the shuffle and is written to
    the shared checkpoint folder; the number of rounds grows with the logarithm
    of the longest chain. Joins are merged, never broadcast, so the driver holds no links. Links with a null end and links of a node to itself
    say nothing and are ignored.
    """
    edges = materialize(links.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = _state(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
