"""Which product a shopper turns to next, from the moves of earlier sessions.

A move leads from one product of a session to the next, different one. After a
product, others are ranked by how often shoppers went there from it, plus a
weight times their share of all events. So a product with few moves falls back on
the popular ones, and chance moves don't outrank them. The weight is the one that
does best on the week before the last training day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.sessions import in_sessions

SUGGESTIONS = 10
WEIGHTS = (10.0, 100.0, 1000.0, 10000.0)


def session_moves(clean: DataFrame) -> DataFrame:
    """(partition, offset, day, previous, product_id) for every event with a product.

    ``previous`` is the product of the event before it in its session, or null at
    the start. Events are followed within buckets of time, and the last one of
    each bucket is carried over, so no task holds all events of a busy user.
    """
    order = ["event_time", "partition", "offset"]
    rows = in_sessions(clean, keep=("partition", "offset")).filter("product_id is not null")
    own = F.struct("_session", "product_id")
    rows = rows.withColumn("before", F.lag(own).over(Window.partitionBy("user_id", "_b").orderBy(*order)))
    last = rows.groupBy("user_id", "_b").agg(F.max_by(own, F.struct(*order)).alias("last"))
    carried = last.select("user_id", "_b", F.lag("last").over(Window.partitionBy("user_id").orderBy("_b")).alias("carried"))
    before = F.coalesce("before", "carried")
    return rows.join(carried, ["user_id", "_b"]).select(
        "partition", "offset", F.to_date("event_time").alias("day"),
        F.when(before["_session"] == F.col("_session"), before["product_id"]).alias("previous"), "product_id")


def rank_next(history: DataFrame, after: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(weight, previous, suggested): up to ten products for each one of ``after``, best first.

    ``history`` holds rows of ``session_moves``. A product is never suggested after itself.
    """
    events = history.groupBy("product_id").agg(F.count("*").alias("events"))
    total = history.count()
    # One more than needed, since the product itself is left out.
    popular = [r.product_id for r in events.orderBy(F.desc("events"), "product_id").limit(SUGGESTIONS + 1).collect()]
    after = after.select("previous").distinct()
    seen = history.filter("previous != product_id").groupBy("previous", "product_id").agg(F.count("*").alias("n"))
    options = seen.join(after, "previous", "left_semi").union(after.select(
        "previous", F.explode(F.lit(popular).cast("array<string>")).alias("product_id"), F.lit(0).cast("bigint").alias("n")))
    options = (options.groupBy("previous", "product_id").agg(F.sum("n").alias("n")).filter("previous != product_id")
               .join(events, "product_id").withColumn("weight", F.explode(F.lit(list(weights)))))
    score = F.col("n") + F.col("weight") * F.col("events") / max(total, 1)
    best = Window.partitionBy("weight", "previous").orderBy(score.desc(), "product_id")
    return (options.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= SUGGESTIONS)
            .groupBy("weight", "previous").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("best"))
            .select("weight", "previous", F.col("best.product_id").alias("suggested")))


def learn_weight(moves: DataFrame, until: date) -> float:
    """The weight whose suggestions hit most moves of the last seven days before ``until``."""
    start = until - timedelta(days=7)
    tried = moves.filter((F.col("day") >= start) & (F.col("day") < until) & (F.col("previous") != F.col("product_id")))
    ranked = rank_next(moves.filter(F.col("day") < start), tried, WEIGHTS)
    hits = tried.join(ranked, "previous").groupBy("weight").agg(
        F.count_if(F.array_contains("suggested", F.col("product_id"))).alias("hits"))
    best = hits.orderBy(F.desc("hits"), F.desc("weight")).first()
    return best.weight if best else WEIGHTS[-1]


def hit_rates(moves: DataFrame, history: DataFrame) -> dict[str, float | int | None]:
    """Share of ``moves`` whose product is among their suggestions, and among the most popular ten."""
    top = [r.product_id for r in history.groupBy("product_id").count().orderBy(F.desc("count"), "product_id")
           .limit(SUGGESTIONS).collect()]
    return moves.agg(F.count("*").alias("moves"),
                     F.avg(F.array_contains("suggested", F.col("product_id")).cast("int")).alias("hit_rate"),
                     F.avg(F.col("product_id").isin(top).cast("int")).alias("popular_hit_rate")).first().asDict()
