"""Sessionisation by inactivity gaps, without gathering a user's events in one task.

An event starts a session unless it comes less than ``gap`` after the user's
previous event. A plain window over each user would put a crawler's events
(a tenth of all traffic) into a single task, so events are cut into
(user, time bucket) groups instead:

1. Within each bucket, each event's predecessor (the latest strictly earlier
   time) comes from a range window over the bucket; the first event of a bucket takes the latest time of the user's
   previous non-empty bucket (a window over per-bucket summaries, which are
   bounded by the number of buckets, not by events).
2. The session start of an event is the latest start at or before it: a
   running maximum inside the bucket, completed by the carried-in start of
   earlier buckets (again from bucket summaries).
3. Sessions are then plain aggregations keyed by (user, session start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_sessions(clean: DataFrame, gap_s: int = 1800, bucket_s: int = 3600, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every event with ``_session``, the start of its session, which is unique for each user.

    ``_b`` is the event's time bucket. The ``keep`` columns stay too.
    """
    ev = (clean.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
          .select("user_id", "event_time", "product_id", "event_type", *keep,
                  F.unix_micros("event_time").alias("_t")))
    bucket_us = bucket_s * 1_000_000
    gap_us = gap_s * 1_000_000
    ev = ev.withColumn("_b", F.call_function("div", F.col("_t") - F.pmod("_t", F.lit(bucket_us)),
                                             F.lit(bucket_us)))

    # 1. predecessor time of every event: the latest earlier time (events at
    # the same time are peers and get the same answer, whatever their order)
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_t")
    earlier = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_prev", F.max("_t").over(earlier))
    per_bucket = ev.groupBy("user_id", "_b").agg(F.max("_t").alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_b")
    carry = per_bucket.withColumn("_carry_prev", F.lag("_last").over(by_user))
    ev = ev.join(carry.select("user_id", "_b", "_carry_prev"), ["user_id", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    ev = ev.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev >= F.lit(gap_us)),
                                        F.col("_t")))

    # 2. session start of every event
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local", F.max("_start").over(running))
    starts = ev.groupBy("user_id", "_b").agg(F.max("_start").alias("_bucket_start"))
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.withColumn("_carried", F.max("_bucket_start").over(before))
    ev = ev.join(carried.select("user_id", "_b", "_carried"), ["user_id", "_b"])
    return ev.withColumn("_session", F.coalesce("_local", "_carried"))


def user_sessions(clean: DataFrame, gap_s: int = 1800, bucket_s: int = 3600) -> DataFrame:
    """One row per session: user, start, end, events, distinct products, purchased."""
    # 3. one row per session
    return in_sessions(clean, gap_s, bucket_s).groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("product_id").alias("products"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"),
    ).select("user_id", "session_start", "session_end", "events", "products", "purchased")
