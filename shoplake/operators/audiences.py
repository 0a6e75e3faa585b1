"""Audiences of categories as sketches, which can be united over days and intersected.

A sketch keeps a bounded number of user hashes. So the size of an audience and
what two of them share are estimated for any range of dates from one small row
for each category and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import utc_date
from shoplake.operators.joins import broadcast_if_small

LG_HASHES = 14  # 2^14 hashes: a standard error of 0.8%


def daily_audiences(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """(category, day, audience): a sketch of the users with an event on a product of the category."""
    categories = dimension.where("category is not null").select("product_id", "category").distinct()
    return clean.join(broadcast_if_small(categories), "product_id").groupBy(
        "category", utc_date("event_time").alias("day")).agg(
        F.theta_sketch_agg("user_id", LG_HASHES).alias("audience"))


def audience_overlap(audiences: DataFrame, period: Column) -> DataFrame:
    """How many users each two categories share in a period, which is derived from ``day``.

    Returns period, category_a, category_b, users_a, users_b and shared_users for
    all pairs with an audience in the period, also if they share nobody.
    """
    united = audiences.groupBy(period.alias("period"), "category").agg(
        F.theta_union_agg("audience", LG_HASHES).alias("audience"))
    united = united.withColumn("users", F.theta_sketch_estimate("audience"))
    a, b = (united.toDF("period", f"category_{x}", f"audience_{x}", f"users_{x}") for x in "ab")
    return a.join(b, "period").where("category_a < category_b").select(
        "period", "category_a", "category_b", "users_a", "users_b",
        F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b")).alias("shared_users"))
