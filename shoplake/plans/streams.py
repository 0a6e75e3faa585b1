"""Streaming jobs run as bounded runs over the message logs of a tables folder.

Each job streams ``event_messages`` (or ``notice_messages``) from the folder
with ``availableNow``, writes its sink and checkpoint below a fresh folder of
the session's work folder, and returns the final table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators.events import CLEAN_COLUMNS
from shoplake.plans.catalog import PRODUCTS_DIMENSION_SQL, dimension
from shoplake.plans.events import CLEAN_EVENTS_SQL, LABELLED_MESSAGES_SQL, PARSED_MESSAGES_SQL, USER_SESSIONS_SQL
from shoplake.session import fresh_dir
from shoplake.sources.tables import table_path
from shoplake.streaming import jobs
from shoplake.streaming.runner import read_batches, run_to_end


def _event_source(tables_dir: str) -> str:
    return table_path(tables_dir, "event_messages")


def event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "event_ingest")
    run_to_end(jobs.run_event_ingest(spark, _event_source(tables_dir), f"{base}/table",
                                     f"{base}/checkpoint"))
    return spark.read.schema(schemas.EVENT_PAYLOAD).parquet(f"{base}/table")


def bronze_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "bronze_raw")
    run_to_end(jobs.run_bronze_raw(spark, _event_source(tables_dir), f"{base}/table",
                                   f"{base}/checkpoint"))
    schema = ("topic string, partition int, offset bigint, key binary, value binary, "
              "message_time timestamp, message_date date")
    return spark.read.schema(schema).parquet(f"{base}/table")


def run_silver(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    base = fresh_dir(spark, "silver")
    clean_t, quarantine_t = f"{base}/clean", f"{base}/quarantine"
    run_to_end(jobs.run_silver(spark, _event_source(tables_dir), clean_t, quarantine_t,
                               f"{base}/checkpoint"))
    return clean_t, quarantine_t


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean_t, _ = run_silver(spark, tables_dir)
    return read_batches(spark, clean_t, jobs.CLEAN_TABLE).select(*CLEAN_COLUMNS)


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantine_t = run_silver(spark, tables_dir)
    return read_batches(spark, quarantine_t, jobs.QUARANTINE_TABLE).select("partition", "offset", "value", "reason")


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events recovered from quarantined messages, as appended to the clean table."""
    clean_t, quarantine_t = run_silver(spark, tables_dir)
    number = jobs.recover_quarantined(spark, clean_t, quarantine_t)
    return read_batches(spark, clean_t, jobs.CLEAN_TABLE).filter(F.col("batch_id") == number).select(*CLEAN_COLUMNS)


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_dedup")
    run_to_end(jobs.run_stream_dedup(spark, _event_source(tables_dir), f"{base}/table",
                                     f"{base}/checkpoint"))
    return jobs.first_deliveries(spark, f"{base}/table").select(*CLEAN_COLUMNS)


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of the event stream that are closed after a run over all messages."""
    base = fresh_dir(spark, "sessions")
    run_to_end(jobs.run_session_events(spark, _event_source(tables_dir), f"{base}/events", f"{base}/checkpoint"))
    jobs.close_sessions(spark, f"{base}/events", f"{base}/sessions")
    return read_batches(spark, f"{base}/sessions", jobs.SESSIONS_TABLE).drop("batch_id")


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "topic_replay")
    run_to_end(jobs.run_topic_replay(spark, table_path(tables_dir, "notice_messages"),
                                     f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select("partition", "offset", "message")


def streaming_product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "product_views")
    run_to_end(jobs.run_product_view_counts(spark, _event_source(tables_dir), f"{base}/table",
                                            f"{base}/checkpoint"))
    return jobs.latest_counts(spark, f"{base}/table").select(
        "product_id", F.col("views").cast("bigint").alias("views"))


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend score of each product, in which interest halves every day."""
    base = fresh_dir(spark, "trends")
    run_to_end(jobs.run_trends(spark, _event_source(tables_dir), f"{base}/scores", f"{base}/seen", f"{base}/checkpoint"))
    return jobs.latest_trends(spark, f"{base}/scores")


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "event_counts")
    run_to_end(jobs.run_event_counts(spark, _event_source(tables_dir), f"{base}/table",
                                     f"{base}/checkpoint"))
    return jobs.latest_window_counts(spark, f"{base}/table")


def events_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_dir(spark, "events_enriched")
    run_to_end(jobs.run_events_enriched(spark, _event_source(tables_dir),
                                        dimension(spark, tables_dir), f"{base}/table",
                                        f"{base}/checkpoint"))
    schema = ("partition int, offset bigint, user_id string, event_type string, product_id string, "
              "event_time timestamp, title string, category string, price double, message_date date")
    return read_batches(spark, f"{base}/table", schema).drop("message_date", "batch_id")


# Result SQL (DuckDB dialect) of the final tables, over views named after
# the input tables.

EVENT_INGEST_SQL = f"""
SELECT user_id, event_type, product_id, "timestamp", ip_address FROM ({PARSED_MESSAGES_SQL}) e
"""

BRONZE_RAW_SQL = """
SELECT topic, "partition", "offset", key, value,
       CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS message_time,
       CAST(CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS message_date
FROM event_messages
"""

SILVER_CLEAN_SQL = f"""
SELECT "partition", "offset", user_id, event_type, product_id, ip_address, event_time
FROM ({CLEAN_EVENTS_SQL}) c
"""

SILVER_QUARANTINE_SQL = f"""
SELECT "partition", "offset", value,
       CASE WHEN user_id IS NULL AND event_type IS NULL AND product_id IS NULL AND "timestamp" IS NULL
                 AND ip_address IS NULL THEN 'unparsed'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            ELSE 'future_timestamp' END AS reason
FROM ({LABELLED_MESSAGES_SQL}) l
WHERE user_id IS NULL OR event_type IS NULL OR "timestamp" IS NULL OR "timestamp" > message_time
"""

STREAM_DEDUP_EVENTS_SQL = f"""
WITH c AS (SELECT l."partition", l."offset", l.user_id, lower(trim(l.event_type)) AS event_type,
                  l.product_id, l.ip_address, l."timestamp" AS event_time, l.message_time, l.value
           FROM ({LABELLED_MESSAGES_SQL}) l
           WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
             AND "timestamp" <= message_time),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY value ORDER BY message_time, "partition", "offset") AS k
      FROM c)
SELECT "partition", "offset", user_id, event_type, product_id, ip_address, event_time FROM r WHERE k = 1
"""

STREAM_SESSIONS_SQL = f"""
SELECT s.* FROM ({USER_SESSIONS_SQL}) s
WHERE session_end + INTERVAL 3 DAY + INTERVAL 30 MINUTE <= (SELECT MAX(event_time) FROM ({CLEAN_EVENTS_SQL}) c)
"""

TOPIC_REPLAY_SQL = """
SELECT "partition", "offset", TRY(decode(value)) AS message FROM notice_messages
"""

STREAMING_PRODUCT_VIEW_COUNTS_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS views FROM ({CLEAN_EVENTS_SQL}) c
WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id
"""

TRENDING_PRODUCTS_SQL = f"""
WITH c AS MATERIALIZED ({CLEAN_EVENTS_SQL}),
w AS (SELECT *, CASE event_type WHEN 'view' THEN 1 WHEN 'wishlist' THEN 2 WHEN 'add_to_cart' THEN 3
                WHEN 'purchase' THEN 5 END AS weight FROM c)
SELECT product_id, SUM(weight * pow(2, (epoch_us(event_time) - (SELECT epoch_us(MAX(event_time)) FROM c)) / 86400e6)) AS score
FROM w WHERE weight IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
"""

EVENTS_ENRICHED_SQL = f"""
SELECT c."partition", c."offset", c.user_id, c.event_type, c.product_id, c.event_time, d.title,
       d.category, d.price
FROM ({CLEAN_EVENTS_SQL}) c LEFT JOIN ({PRODUCTS_DIMENSION_SQL}) d ON c.product_id = d.product_id
"""


def top_viewed_from_stream(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The most viewed products, read as a stream: running view counts kept in the
    checkpointed state store, then the top ``n`` of the latest counts."""
    from shoplake.operators.catalog import rank_within
    counts = streaming_product_view_counts(spark, tables_dir)
    ranked = rank_within(counts.withColumn("_g", F.lit(0)), ["_g"],
                         [F.col("views").desc(), F.col("product_id")], n)
    return ranked.select("product_id", F.col("views").alias("views_est"))
