"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.workspace import Rounds


def _pull(links: DataFrame, lower: bool) -> DataFrame:
    """Link every node's neighbours, above it or up to it, to the smallest node among it and all these."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.where("b < a") if lower else both
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    moved = moved.select("b", "least").union(least) if lower else moved.where("b > a").select("b", "least")
    return moved.toDF("a", "b").where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps that keep the components: link each node's larger
    neighbours to the smallest one, then the smaller ones.  It ends when every
    node hangs on the smallest of its component, after a number of rounds that
    grows with the logarithm of the longest path.  The links are written after
    each round, so plans stay short and a lost executor costs one round.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    rounds = Rounds(spark, "components")
    links = rounds.write(links)
    before, now = None, _state(links)
    while now != before:
        links = rounds.write(_pull(_pull(links, lower=False), lower=True))
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
