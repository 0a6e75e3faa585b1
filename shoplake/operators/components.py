"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two columns of one orderable type. Each pass ties the
    larger neighbours of every node to its smallest one, and then its smaller
    neighbours as well, until every component is a star around its smallest
    node; the number of passes grows with the logarithm of the longest chain.
    Links stay distributed, and a node with many links is handled by joins
    that Spark can split.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .filter("low < high").distinct(), "links")
    while not _is_star(links):
        ends = _both_ways(links)
        smallest = ends.groupBy("node").agg(F.min("other").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        outward = (ends.filter("other > node").join(smallest, "node")
                   .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        outward = written(outward, "links")
        lowest = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(lowest, "high")
        links = written(
            inward.select("high", F.col("least").alias("low"))
            .union(inward.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))


def _is_star(links: DataFrame) -> bool:
    """Whether every node is either a centre or tied to exactly one centre."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    by_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return by_node.filter("up > 1 or (up = 1 and down = 1)").isEmpty()
