"""Products viewed by the same users ("also viewed").

Users who viewed more than ``max_products`` distinct products (crawlers) are
left out first, by a partially aggregated count per user, so no unbounded
group is ever gathered. Each remaining user's distinct products form one
sorted array of at most ``max_products`` entries, and its pairs (a < b) are
generated from the array by higher-order functions inside the JVM, without a
self-join. Pair counts are combined on the map side before the shuffle, both
orientations come from one ``explode`` of the counted pairs, and the top-n per
product uses a group limit before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.catalog import rank_within


def viewed_pairs(clean: DataFrame) -> DataFrame:
    """Every (user_id, product_id) with a view, once."""
    return (clean.where((F.col("event_type") == "view") & F.col("user_id").isNotNull()
                        & F.col("product_id").isNotNull())
            .select("user_id", "product_id").distinct())


def also_viewed(views: DataFrame, n: int = 10, max_products: int = 500,
                min_co_viewers: int = 2) -> DataFrame:
    """For each product, the ``n`` products most often viewed by the same users.

    ``views`` holds distinct (user_id, product_id) pairs and is read several times.
    """
    breadth = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    kept = views.join(breadth.where(F.col("_k") <= max_products).select("user_id"), "user_id",
                      "left_semi")
    # A product with fewer viewers than a pair needs cannot be in one.
    shared = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") >= min_co_viewers)
    kept = kept.join(shared.select("product_id"), "product_id", "left_semi")
    lists = kept.groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("_p"))
    pairs = lists.select(F.explode(F.flatten(F.transform(
        "_p", lambda x, i: F.transform(F.slice("_p", i + 2, F.size("_p") - i - 1),
                                       lambda y: F.struct(x.alias("a"), y.alias("b")))))).alias("_ab"))
    counted = (pairs.groupBy(F.col("_ab.a").alias("a"), F.col("_ab.b").alias("b"))
               .agg(F.count(F.lit(1)).alias("co_viewers"))
               .where(F.col("co_viewers") >= min_co_viewers))
    both = counted.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "co_viewers"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "co_viewers"),
    )).alias("_o")).select("_o.*")
    ranked = rank_within(both, ["product_id"],
                         [F.col("co_viewers").desc(), F.col("other_product_id")], n)
    return ranked.select("product_id", "rank", "other_product_id",
                         F.col("co_viewers").cast("bigint").alias("co_viewers"))
