"""Products that go together in baskets: frequent sets of up to three, and rules from them.

A set can only be frequent if all its parts are. So pairs are counted among
frequent products only, and sets of three among frequent pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import broadcast_if_small
from shoplake.operators.sessions import in_sessions
from shoplake.sources.tables import written


def session_baskets(clean: DataFrame) -> DataFrame:
    """(basket, product): the distinct products of each user session; repeated events change nothing."""
    return in_sessions(clean).where("product_id is not null").select(
        F.struct("user_id", "_session").alias("basket"), F.col("product_id").alias("product")).distinct()


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, n): sets of one to three products that ``least`` baskets or more hold, in order, and their number."""
    def frequent(found: DataFrame, *items: str) -> DataFrame:
        return written(found.groupBy(*items).agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent_sets")

    single = frequent(baskets, "product")
    known = written(baskets.join(broadcast_if_small(single.select("product")), "product", "left_semi"), "frequent_products")
    a, b = known.select("basket", F.col("product").alias("a")), known.select("basket", F.col("product").alias("b"))
    together = a.join(b, "basket").where("a < b")
    pairs = frequent(together, "a", "b")
    paired = written(together.join(broadcast_if_small(pairs.select("a", "b")), ["a", "b"], "left_semi")
                     .select("basket", "a", "b"), "frequent_pairs")
    threes = paired.join(paired.withColumnRenamed("b", "c"), ["basket", "a"]).where("b < c").join(
        broadcast_if_small(pairs.toDF("b", "c", "n").drop("n")), ["b", "c"], "left_semi")
    return (single.select(F.array("product").alias("items"), "n").union(pairs.select(F.array("a", "b"), "n"))
            .union(frequent(threes, "a", "b", "c").select(F.array("a", "b", "c"), "n")))


def basket_rules(baskets: DataFrame, least: int = 2, one_in: int = 10_000) -> DataFrame:
    """Rules "baskets with the antecedent also hold the consequent" from sets of two or three products.

    A set counts if at least ``least`` baskets and one in ``one_in`` hold it. ``baskets``
    has one row per basket and product. Returns antecedent, consequent, baskets, support, confidence and lift.
    """
    baskets = written(baskets, "baskets")
    total = baskets.select("basket").distinct().count()
    sets = frequent_sets(baskets, max(least, -(-total // one_in)))
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("n").alias("baskets"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    confidence = F.col("baskets") / F.col("n_antecedent")
    return rules.join(sets.toDF("antecedent", "n_antecedent"), "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"))
