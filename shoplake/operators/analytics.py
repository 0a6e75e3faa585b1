"""Behaviour analytics over clean events (the clean layer's rows).

Every aggregation is expressed so that Spark can combine partially before a
shuffle: hot keys (a crawler sending a tenth of all events, a few products
holding most views) are reduced on the map side instead of being gathered into
one task. Joins to the catalog happen after events are aggregated per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import iso_weekday, utc_date, utc_hour
from shoplake.operators.catalog import rank_within
from shoplake.operators.events import INTERACTION_WEIGHTS, all_fields_null
from shoplake.operators.joins import broadcast_if_small


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def daily_event_counts(clean: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    return clean.groupBy(utc_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Exact distinct users per UTC day."""
    return clean.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"))


def approx_daily_active_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (relative std ``rsd``)."""
    return clean.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users_est"))


def product_funnel(clean: DataFrame) -> DataFrame:
    """Views, carts and purchases per product with conversion ratios."""
    funnel = (clean.where(F.col("product_id").isNotNull()
                          & F.col("event_type").isin("view", "add_to_cart", "purchase"))
              .groupBy("product_id").agg(F.count_if(_is("view")).alias("views"),
                                         F.count_if(_is("add_to_cart")).alias("carts"),
                                         F.count_if(_is("purchase")).alias("purchases")))
    views = F.col("views")
    return funnel.select("product_id", "views", "carts", "purchases",
                         F.when(views > 0, F.col("carts") / views).alias("view_to_cart"),
                         F.when(views > 0, F.col("purchases") / views).alias("view_to_purchase"))


def _dimension_pairs(dimension: DataFrame) -> DataFrame:
    """Distinct (category, product_id) pairs of the product dimension."""
    return dimension.select("category", "product_id").distinct()


def top_products_per_category(clean: DataFrame, dimension: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most purchased products of each category."""
    bought = (clean.where(_is("purchase") & F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases")))
    pairs = _dimension_pairs(dimension).join(bought, "product_id")
    ranked = rank_within(pairs, ["category"], [F.col("purchases").desc(), F.col("product_id")], n)
    return ranked.select("category", "rank", "product_id", "purchases")


def category_daily_sales(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Purchases and buyers per category and UTC day."""
    purchases = (clean.where(_is("purchase") & F.col("product_id").isNotNull())
                 .select("product_id", "user_id", utc_date("event_time").alias("event_date")))
    cats = broadcast_if_small(dimension.select("product_id", "category").distinct())
    joined = purchases.join(cats, "product_id")
    return joined.groupBy("event_date", "category").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """Per user: events, distinct products, purchases, first and last event time."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("product_id").alias("products"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def top_users_by_events(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most events and their share of all events."""
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = clean.agg(F.count(F.lit(1)).alias("_all")).withColumn("_g", F.lit(0))
    ranked = rank_within(per_user.withColumn("_g", F.lit(0)), ["_g"],
                         [F.col("events").desc(), F.col("user_id")], n)
    return ranked.join(F.broadcast(total), "_g").select(
        "rank", "user_id", "events", (F.col("events") / F.col("_all")).alias("share"))


def hourly_traffic(clean: DataFrame) -> DataFrame:
    """Events by UTC weekday (1 = Monday) and hour."""
    return clean.groupBy(iso_weekday(utc_date("event_time")).alias("weekday"),
                         utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"))


def event_lateness(clean_with_message_time: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day of arrival: events, late events and the largest lateness in seconds."""
    lateness = (F.unix_micros("message_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return clean_with_message_time.groupBy(utc_date("message_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lateness > F.lit(late_after_s)).alias("late_events"),
        F.max(lateness).alias("max_lateness_s"))


def event_quality_report(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC day of arrival, counts of unreadable, incomplete and suspicious messages.

    ``labelled`` is the parsed message log with repeated offsets dropped. It is
    counted by day and product first; only those counts meet the catalog.
    """
    day = utc_date("message_time").alias("arrival_date")
    counts = {"messages": F.lit(True), "unparsed": all_fields_null(), "null_user": F.col("user_id").isNull(),
              "null_event_type": F.col("event_type").isNull(), "null_timestamp": F.col("timestamp").isNull(),
              "future_timestamp": F.col("timestamp") > F.col("message_time")}
    per_product = labelled.groupBy(day, "product_id").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    asins = products.select("asin").distinct()
    joined = per_product.join(asins, F.col("product_id") == F.col("asin"), "left")
    unknown = F.when(F.col("product_id").isNotNull() & F.col("asin").isNull(), F.col("messages")).otherwise(0)
    return joined.groupBy("arrival_date").agg(*[F.sum(n).alias(n) for n in counts],
                                              F.sum(unknown).alias("unknown_product"))


def product_features(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per dimension product: counts by event type, distinct users, last event time."""
    feats = (clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(_is("view")).alias("views"), F.count_if(_is("add_to_cart")).alias("carts"),
        F.count_if(_is("wishlist")).alias("wishlists"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.count_distinct("user_id").alias("users"), F.max("event_time").alias("last_event_time")))
    products = dimension.select("product_id").distinct()
    joined = products.join(feats, "product_id", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("views", "carts", "wishlists", "purchases", "users")]
    return joined.select("product_id", *zero, "last_event_time")


def interaction_weight() -> Column:
    """Implicit-feedback weight of an event by its type."""
    expr = F.lit(0)
    for event_type, weight in INTERACTION_WEIGHTS.items():
        expr = F.when(_is(event_type), F.lit(weight)).otherwise(expr)
    return expr


def interaction_strengths(clean: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, product_id, strength, last_time) for catalog products, strength > 0."""
    asins = products.select(F.col("asin").alias("product_id")).distinct()
    pairs = (clean.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("user_id", "product_id").agg(
                 F.sum(interaction_weight()).cast("bigint").alias("strength"),
                 F.max("event_time").alias("last_time")))
    return pairs.join(asins, "product_id", "left_semi").where(F.col("strength") > 0)


def popular_products(strengths: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest summed pair strengths."""
    pop = strengths.groupBy("product_id").agg(F.sum("strength").cast("bigint").alias("popularity"))
    ranked = rank_within(pop.withColumn("_g", F.lit(0)), ["_g"],
                         [F.col("popularity").desc(), F.col("product_id")], n)
    return ranked.select("rank", "product_id", "popularity")


def approx_top_products(clean: DataFrame, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """About the ``n`` most viewed products, from a sketch that tracks ``tracked`` of them.

    Memory does not grow with the number of products. A count is off by at most
    3.5 / ``tracked`` of all views, 0.035% at the default.
    """
    views = clean.where(_is("view") & F.col("product_id").isNotNull())
    top = views.agg(F.expr(f"approx_top_k(product_id, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("product_id"), F.col("count").alias("views_est"))


def shared_addresses(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses used by most distinct users."""
    per_ip = (clean.where(F.col("ip_address").isNotNull()).groupBy("ip_address")
              .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")))
    ranked = rank_within(per_ip.withColumn("_g", F.lit(0)), ["_g"],
                         [F.col("users").desc(), F.col("events").desc(), F.col("ip_address")], n)
    return ranked.select("rank", "ip_address", "users", "events")


def abandoned_carts(clean: DataFrame, within_s: int = 86400) -> DataFrame:
    """(user, product) pairs whose latest cart add saw no purchase within ``within_s``.

    Events are reduced to one row per pair and period of ``within_s`` seconds.
    A purchase in time lies in the period of the cart add, not before it, or is
    among the next period's, where the earliest decides. No join is needed and
    a pair with very many events is merged before any shuffle.
    """
    length = within_s * 1_000_000
    micros = F.unix_micros("event_time")
    bought = F.when(_is("purchase"), F.col("event_time"))
    periods = (clean.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                           & (_is("add_to_cart") | _is("purchase")))
               .groupBy("user_id", "product_id", (micros - F.pmod(micros, F.lit(length))).alias("period"))
               .agg(F.max(F.when(_is("add_to_cart"), F.col("event_time"))).alias("cart_time"),
                    F.min(bought).alias("first"), F.max(bought).alias("last")))
    in_time = Window.partitionBy("user_id", "product_id").orderBy("period")
    following = F.when(F.lead("period").over(in_time) == F.col("period") + length, F.lead("first").over(in_time))
    deadline = F.col("cart_time") + F.expr(f"INTERVAL {within_s} SECONDS")
    kept = F.coalesce(F.col("last") >= F.col("cart_time"), F.lit(False)) | F.coalesce(following <= deadline, F.lit(False))
    latest = (periods.withColumn("kept", kept).where("cart_time is not null").groupBy("user_id", "product_id")
              .agg(F.max(F.struct("cart_time", "kept")).alias("cart")))
    return latest.where("not cart.kept").select("user_id", "product_id", "cart.cart_time")


def category_funnel(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Views, carts and purchases per category with conversion ratios.

    Events are first counted per product (a partial aggregation, so hot
    products are reduced on the map side), then joined to the distinct
    (category, product) pairs of the dimension and summed per category.
    """
    per_product = (clean.where(F.col("product_id").isNotNull()
                               & F.col("event_type").isin("view", "add_to_cart", "purchase"))
                   .groupBy("product_id").agg(F.count_if(_is("view")).alias("views"),
                                              F.count_if(_is("add_to_cart")).alias("carts"),
                                              F.count_if(_is("purchase")).alias("purchases")))
    per_category = (_dimension_pairs(dimension).join(per_product, "product_id")
                    .groupBy("category").agg(F.sum("views").alias("views"),
                                             F.sum("carts").alias("carts"),
                                             F.sum("purchases").alias("purchases")))
    views = F.col("views")
    return per_category.select(
        "category", F.col("views").cast("bigint").alias("views"),
        F.col("carts").cast("bigint").alias("carts"),
        F.col("purchases").cast("bigint").alias("purchases"),
        F.when(views > 0, F.col("carts") / views).alias("view_to_cart"),
        F.when(views > 0, F.col("purchases") / views).alias("view_to_purchase"))


def weekly_retention(clean: DataFrame) -> DataFrame:
    """Users by the ISO week (Monday) of their first event and how many are active
    0, 1, 2, ... weeks later.

    The first week per user is an aggregation; activity is reduced to distinct
    (user, week) pairs before it meets the first weeks, so a user with many
    events contributes one row per active week.
    """
    week = F.date_trunc("week", F.to_timestamp(utc_date("event_time"))).cast("date")
    active = clean.select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    joined = active.join(first, "user_id")
    offset = (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    return joined.groupBy("cohort_week", offset.alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("active_users"))
