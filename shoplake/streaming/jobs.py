"""Streaming jobs over the user-event and user-notice topics.

Each ``*_stream`` function is a pure transformation of a streaming message
DataFrame; each ``run_*`` function wires it to a source, a sink and a
checkpoint. With ``available_now=True`` a run drains all available input and
stops; otherwise it runs until stopped. Restarting with the same checkpoint
resumes after the last committed micro-batch.

A message that lands again under its old offset is dropped however late it
comes: copies share their message time, so each micro-batch looks them up in
the tables written so far, among the messages of its own dates only. No
message is lost for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import decode_utf8_strict, utc_date
from shoplake.operators import events as ev
from shoplake.operators.joins import broadcast_if_small
from shoplake.operators.sessions import user_sessions
from shoplake.operators.trends import interest, trend_scores
from shoplake.sources.messages import read_message_stream
from shoplake.streaming.runner import batch_numbers, read_batches, start, write_batch_once

SEEN = "topic string, partition int, offset bigint, batch_id int, message_date date"
CLEAN_TABLE = ("partition int, offset bigint, user_id string, event_type string, product_id string, "
               "ip_address string, event_time timestamp, topic string, batch_id int, message_date date")
QUARANTINE_TABLE = ("partition int, offset bigint, value binary, reason string, message_time timestamp, "
                    "topic string, batch_id int, message_date date")


# ----------------------------------------------------------- transformations

def ingest_stream(messages: DataFrame) -> DataFrame:
    """Typed events, one per message (the append-only event table)."""
    return ev.ingest_events(messages)


def bronze_stream(messages: DataFrame) -> DataFrame:
    """Every message unparsed, with its source metadata and UTC arrival date."""
    return messages.select("topic", "partition", "offset", "key", "value",
                           F.col("timestamp").alias("message_time"),
                           utc_date("timestamp").alias("message_date"))


def new_messages(batch: DataFrame, tables: list[str], batch_id: int) -> DataFrame:
    """Messages of a micro-batch that no earlier batch has written to one of ``tables``.

    Adds the message date, by which the tables are partitioned; only the dates
    of the batch are read.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(ev.MESSAGE_ID).withColumn("message_date", utc_date("message_time"))
    dates = [r[0] for r in batch.select("message_date").distinct().collect()]  # one for each day
    for table in tables:
        seen = read_batches(spark, table, SEEN).filter(
            (F.col("batch_id") != batch_id) & F.col("message_date").isin(dates))
        batch = batch.join(seen.select(*ev.MESSAGE_ID, "message_date"), [*ev.MESSAGE_ID, "message_date"],
                           "left_anti")
    return batch


def replay_stream(notices: DataFrame) -> DataFrame:
    """Notice messages decoded strictly as UTF-8 (null when not valid)."""
    return notices.select("partition", "offset", decode_utf8_strict("value").alias("message"))


def enrich(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Clean events with title, category and price of their product."""
    dim = broadcast_if_small(dimension.select("product_id", "title", "category", "price"))
    return clean.join(dim, "product_id", "left")


# ---------------------------------------------------------------------- jobs

# So that a first run over a long topic is not one batch. Kafka's own limit is
# the option maxOffsetsPerTrigger.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, path: str | None, kafka_options: dict | None) -> DataFrame:
    return read_message_stream(spark, path, kafka_options=kafka_options, max_files_per_trigger=FILES_PER_BATCH)


def run_event_ingest(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                     kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    return start(ingest_stream(_source(spark, source, kafka_options)), checkpoint=checkpoint,
                 path=table, available_now=available_now)


def run_bronze_raw(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                   kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    return start(bronze_stream(_source(spark, source, kafka_options)), checkpoint=checkpoint,
                 path=table, partition_by=["message_date"], available_now=available_now)


def run_topic_replay(spark: SparkSession, source: str | None, table: str | None, checkpoint: str, *,
                     kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Replay the notice topic from its first message into a table, or to the console."""
    if kafka_options:
        kafka_options = {"startingOffsets": "earliest", **kafka_options}
    out = replay_stream(_source(spark, source, kafka_options))
    if table is None:
        return start(out, checkpoint=checkpoint, fmt="console", available_now=available_now)
    return start(out, checkpoint=checkpoint, path=table, available_now=available_now)


def run_silver(spark: SparkSession, source: str | None, clean_table: str, quarantine_table: str,
               checkpoint: str, *, kafka_options: dict | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Clean events and quarantined messages, two tables from one stream."""
    labelled = ev.parsed_messages(_source(spark, source, kafka_options), keep_value=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_messages(batch, [clean_table, quarantine_table], batch_id).persist()
        try:
            write_batch_once(ev.to_clean(batch, ["topic", "message_date"]), clean_table, batch_id,
                             partition_by=["message_date"])
            refused = batch.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "value", "reason", "message_time", "topic", "message_date")
            write_batch_once(refused, quarantine_table, batch_id, partition_by=["message_date"])
        finally:
            batch.unpersist()

    return start(labelled, checkpoint=checkpoint, foreach_batch=write, available_now=available_now)


def recover_quarantined(spark: SparkSession, clean_table: str, quarantine_table: str) -> int:
    """Append the usable events of quarantined messages to the clean table; returns the batch's number.

    The quarantine stays as it is. Messages that the clean table has already are
    left out, so another run appends only what was quarantined since. Such batches
    have numbers below zero, apart from those of the stream.
    """
    refused = read_batches(spark, quarantine_table, QUARANTINE_TABLE)
    clean = read_batches(spark, clean_table, CLEAN_TABLE)
    dates = refused.select("message_date").distinct()
    known = clean.join(dates, "message_date", "left_semi").select(*ev.MESSAGE_ID)
    events = ev.recovered_events(refused, ["topic", "message_date"]).join(known, ev.MESSAGE_ID, "left_anti")
    number = min([0, *batch_numbers(spark, clean_table)]) - 1
    columns = [c for c in spark.createDataFrame([], CLEAN_TABLE).columns if c != "batch_id"]
    write_batch_once(events.select(*columns), clean_table, number, partition_by=["message_date"])
    return number


def _run_on_clean(spark: SparkSession, source: str | None, table: str, checkpoint: str, change,
                  kafka_options: dict | None, available_now: bool, keep_value: bool = False) -> StreamingQuery:
    """Append ``change(clean events)`` of every new message to ``table``.

    The result must keep topic, partition, offset and message_date, so that
    copies of its messages are found later.
    """
    labelled = ev.parsed_messages(_source(spark, source, kafka_options), keep_value=keep_value)
    extra = ["topic", "message_date", "message_time", *(["value"] if keep_value else [])]

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_messages(batch.where(F.col("reason").isNull()), [table], batch_id)
        write_batch_once(change(ev.to_clean(new, extra)), table, batch_id, partition_by=["message_date"])

    return start(labelled, checkpoint=checkpoint, foreach_batch=write, available_now=available_now)


DELIVERY = ["message_time", "partition", "offset", "user_id", "event_type", "product_id", "ip_address",
            "event_time"]
DELIVERIES_TABLE = ("message_time timestamp, partition int, offset bigint, user_id string, event_type string, "
                    "product_id string, ip_address string, event_time timestamp, value_digest string, "
                    "topic string, batch_id int, message_date date")


def run_stream_dedup(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                     kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Log the deliveries of every payload; ``first_deliveries`` reads the earliest of each.

    Redelivered payloads may come at any time and in any order, so the choice
    is made on reading.
    """
    def change(clean: DataFrame) -> DataFrame:
        return clean.select(*DELIVERY, F.sha2("value", 256).alias("value_digest"), "topic", "message_date")

    return _run_on_clean(spark, source, table, checkpoint, change, kafka_options, available_now,
                         keep_value=True)


def first_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The clean event with the earliest message time (then partition, offset) of each payload."""
    return read_batches(spark, table, DELIVERIES_TABLE).groupBy("value_digest").agg(
        F.min(F.struct(*DELIVERY)).alias("first")).select("first.*")


VIEWS_TABLE = "product_id string, topic string, partition int, offset bigint, batch_id int, message_date date"


def run_product_view_counts(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                            kafka_options: dict | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append the product views of each micro-batch; ``latest_counts`` sums them up."""
    def change(clean: DataFrame) -> DataFrame:
        views = clean.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
        return views.select("product_id", *ev.MESSAGE_ID, "message_date")

    return _run_on_clean(spark, source, table, checkpoint, change, kafka_options, available_now)


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current view count per product from the table of ``run_product_view_counts``."""
    return read_batches(spark, table, VIEWS_TABLE).groupBy("product_id").agg(F.count("*").alias("views"))


SCORES_TABLE = "product_id string, score double, as_of bigint, batch_id int"


def run_trends(spark: SparkSession, source: str | None, scores_table: str, seen_table: str, checkpoint: str, *,
               kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the trend scores of each micro-batch; ``latest_trends`` adds them up.

    ``seen_table`` gets the offsets of the messages that count already. It is written
    last, so a batch that fails in between is computed again from the same messages.
    """
    labelled = ev.parsed_messages(_source(spark, source, kafka_options))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_messages(batch.where(F.col("reason").isNull()), [seen_table], batch_id)
        new = ev.to_clean(new, ["topic", "message_date"]).persist()
        try:
            write_batch_once(interest(new), scores_table, batch_id)
            write_batch_once(new.select(*ev.MESSAGE_ID, "message_date"), seen_table, batch_id, partition_by=["message_date"])
        finally:
            new.unpersist()

    return start(labelled, checkpoint=checkpoint, foreach_batch=write, available_now=available_now)


def latest_trends(spark: SparkSession, scores_table: str) -> DataFrame:
    """Current trend score per product from the table of ``run_trends``."""
    return trend_scores(read_batches(spark, scores_table, SCORES_TABLE))


WINDOW_EVENTS_TABLE = ("window_start timestamp, window_end timestamp, event_type string, topic string, "
                       "partition int, offset bigint, batch_id int, message_date date")


def run_event_counts(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                     window: str = "1 hour", kafka_options: dict | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append the event-time window and type of each event; ``latest_window_counts`` sums them up.

    An event counts however late it comes, so a window is never final.
    """
    def change(clean: DataFrame) -> DataFrame:
        return clean.withColumn("window", F.window("event_time", window)).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "event_type", *ev.MESSAGE_ID, "message_date")

    return _run_on_clean(spark, source, table, checkpoint, change, kafka_options, available_now)


def latest_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current event count per window and event type from the table of ``run_event_counts``."""
    return read_batches(spark, table, WINDOW_EVENTS_TABLE).groupBy(
        "window_start", "window_end", "event_type").agg(F.count("*").alias("events"))


def run_events_enriched(spark: SparkSession, source: str | None, dimension: DataFrame, table: str,
                        checkpoint: str, *, kafka_options: dict | None = None,
                        available_now: bool = True) -> StreamingQuery:
    def change(clean: DataFrame) -> DataFrame:
        return enrich(clean, dimension).select(
            "partition", "offset", "user_id", "event_type", "product_id", "event_time", "title",
            "category", "price", "topic", "message_date")

    return _run_on_clean(spark, source, table, checkpoint, change, kafka_options, available_now)


SESSION_EVENTS_TABLE = ("user_id string, event_type string, product_id string, event_time timestamp, "
                        "topic string, partition int, offset bigint, batch_id int, message_date date")
SESSIONS_TABLE = ("user_id string, session_start timestamp, session_end timestamp, events bigint, products bigint, "
                  "purchased boolean, batch_id int")


def run_session_events(spark: SparkSession, source: str | None, table: str, checkpoint: str, *,
                       kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Append what sessions need of each clean event; ``close_sessions`` makes sessions of them."""
    def change(clean: DataFrame) -> DataFrame:
        return clean.select("user_id", "event_type", "product_id", "event_time", *ev.MESSAGE_ID, "message_date")

    return _run_on_clean(spark, source, table, checkpoint, change, kafka_options, available_now)


def close_sessions(spark: SparkSession, events_table: str, sessions_table: str, gap_s: int = 1800,
                   lateness: str = "3 days") -> int:
    """Append the sessions that have closed since the last call; returns the batch's number.

    A session is closed once the latest event of all users comes ``lateness``
    and one gap after its end. Until then, late events may extend it, reopen it or
    join it to another. One that comes later still does not change a
    session in the table, nor does it bring a second session for the same time.
    """
    events = read_batches(spark, events_table, SESSION_EVENTS_TABLE)
    latest = events.agg(F.unix_micros(F.max("event_time"))).first()[0]
    closed = F.col("session_end") + F.expr(f"INTERVAL {lateness}") + F.expr(f"INTERVAL {gap_s} seconds")
    sessions = user_sessions(events, gap_s).filter(closed <= F.timestamp_micros(F.lit(latest).cast("bigint")))
    known = read_batches(spark, sessions_table, SESSIONS_TABLE)
    number = max([0, *batch_numbers(spark, sessions_table)]) + 1
    there = known.select(F.col("user_id").alias("_user"), F.col("session_start").alias("_start"), F.col("session_end").alias("_end"))
    overlap = (F.col("user_id") == F.col("_user")) & (F.col("session_start") <= F.col("_end")) & (F.col("session_end") >= F.col("_start"))
    write_batch_once(sessions.join(there, overlap, "left_anti"), sessions_table, number)
    return number
