"""Streaming jobs: restarts neither lose nor repeat rows, and long-running mode."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.plans import streams
from shoplake.streaming import jobs
from shoplake.streaming.runner import read_batches, run_to_end, write_batch_once
from tests.test_events import _write_messages

# Made-up payloads for the test.
GOOD = '{"user_id":"1","event_type":" View","product_id":"B1","timestamp":"2026-01-01T00:00:00Z"}'
OTHER = '{"user_id":"2","event_type":"purchase","product_id":"B1","timestamp":"2025-12-31T23:00:00Z"}'
BAD = "not json"


def test_silver_restart_and_split(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    clean_t, quar_t = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    ck = os.path.join(scratch_dir, "ck")
    _write_messages(source, "p0", [GOOD, BAD, OTHER], 0)

    def run():
        run_to_end(jobs.run_silver(spark, source, clean_t, quar_t, ck))
        return read_batches(spark, clean_t).count(), read_batches(spark, quar_t).count()

    assert run() == (2, 1)
    assert run() == (2, 1)
    _write_messages(source, "p1", [GOOD, BAD], 3)
    assert run() == (3, 2)
    types = {r.event_type for r in read_batches(spark, clean_t).collect()}
    assert types == {"view", "purchase"}


def test_stream_dedup_keeps_first_delivery_across_batches(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _write_messages(source, "p0", [GOOD, GOOD, OTHER], 0)
    run_to_end(jobs.run_stream_dedup(spark, source, table, ck))
    first = sorted((r.offset, r.user_id) for r in jobs.first_deliveries(spark, table).collect())
    assert first == [(0, "1"), (2, "2")]
    _write_messages(source, "p1", [GOOD, OTHER], 3)
    run_to_end(jobs.run_stream_dedup(spark, source, table, ck))
    assert sorted((r.offset, r.user_id) for r in jobs.first_deliveries(spark, table).collect()) == first


def test_view_counts_survive_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _write_messages(source, "p0", [GOOD, GOOD], 0)
    run_to_end(jobs.run_product_view_counts(spark, source, table, ck))
    _write_messages(source, "p1", [GOOD], 2)
    run_to_end(jobs.run_product_view_counts(spark, source, table, ck))
    assert [(r.product_id, r.views) for r in jobs.latest_counts(spark, table).collect()] == [("B1", 3)]


def test_runs_until_stopped(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _write_messages(source, "p0", [GOOD, BAD], 0)
    query = jobs.run_event_ingest(spark, source, table, ck, available_now=False)
    try:
        query.processAllAvailable()
        assert query.isActive
        _write_messages(source, "p1", [OTHER], 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.schema(schemas.EVENT_PAYLOAD).parquet(table).count() == 3


def test_bronze_is_partitioned_by_arrival_date(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    _write_messages(source, "p0", [GOOD, BAD], 0)
    run_to_end(jobs.run_bronze_raw(spark, source, table, ck))
    assert any(name.startswith("message_date=") for name in os.listdir(table))
    rows = spark.read.parquet(table).where(F.col("message_date") == "2026-01-01").count()
    assert rows == 2


def test_top_viewed_stream_equals_batch(spark):
    from shoplake.plans import events, streams
    from tests.conftest import tables
    folder = tables("sf0.01")
    # The sketch is exact for so few products; products that tie for the last place may differ.
    batch = sorted(r.views_est for r in events.approx_top_products(spark, folder).collect())
    stream = sorted(r.views_est for r in streams.top_viewed_from_stream(spark, folder).collect())
    assert stream == batch


def test_streamed_sessions_equal_batch_sessions_once_closed(spark, scratch_dir):
    import datetime as dt

    from shoplake.operators import events as ev
    from shoplake.operators.sessions import user_sessions
    source = os.path.join(scratch_dir, "topic")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    base = dt.datetime(2026, 1, 1)

    def event(user, minutes, kind="view"):
        t = (base + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
        return (f'{{"user_id":"{user}","event_type":"{kind}","product_id":"P{minutes % 3}",'
                f'"timestamp":"{t}"}}')

    # made-up events for the test: gaps just under and over 30 minutes, ties,
    # a purchase, and a late user far in the future that closes earlier sessions
    values = [event("1", 0), event("1", 29), event("1", 59), event("1", 89, "purchase"),
              event("1", 89), event("2", 10), event("2", 40), event("9", 60 * 24 * 10)]
    _write_messages(source, "p0", values, 0, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    sessions = os.path.join(scratch_dir, "sessions")

    def streamed():
        run_to_end(jobs.run_session_events(spark, source, table, ck))
        jobs.close_sessions(spark, table, sessions)
        return sorted(tuple(r) for r in read_batches(spark, sessions, jobs.SESSIONS_TABLE).drop("batch_id").collect())

    found = streamed()
    messages = spark.read.schema(schemas.MESSAGE).parquet(source)
    batch = sorted(tuple(r) for r in user_sessions(ev.clean_events(messages)).collect()
                   if r.user_id != "9")
    assert found == batch and streamed() == batch
    # A later batch with events out of order: one for a closed session, and a session of its own.
    late = [event("1", 5), event("3", 7), event("3", 20), event("9", 60 * 24 * 10 + 5)]
    _write_messages(source, "p1", late, 100, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    more = streamed()
    assert [r for r in more if r[0] != "3"] == batch and [r[3] for r in more if r[0] == "3"] == [2]


def _land(spark, source: str, rows: list[tuple]) -> None:
    """Append messages (offset, message time, value) to a topic's folder; made up for the tests."""
    frame = spark.createDataFrame(rows, "offset bigint, at string, value string").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.col("at").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    frame.coalesce(1).write.mode("append").parquet(source)


def test_messages_that_land_weeks_late_are_kept_once(spark, scratch_dir):
    source, ck = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ck")
    clean_t, quar_t = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    landings = [[(5, "2026-03-20 00:00:00", GOOD)],
                [(1, "2026-01-02 00:00:00", GOOD), (2, "2026-01-02 00:00:01", BAD)],
                [(5, "2026-03-20 00:00:00", GOOD), (2, "2026-01-02 00:00:01", BAD), (6, "2026-03-21 00:00:00", OTHER)]]
    for rows in landings:
        _land(spark, source, rows)
        run_to_end(jobs.run_silver(spark, source, clean_t, quar_t, ck))
    assert sorted(r.offset for r in read_batches(spark, clean_t).collect()) == [1, 5, 6]
    assert [r.offset for r in read_batches(spark, quar_t).collect()] == [2]


def test_the_earliest_delivery_wins_in_whatever_order_they_land(spark, scratch_dir):
    source, table, ck = (os.path.join(scratch_dir, x) for x in ("topic", "table", "ck"))
    for row in [(7, "2026-02-20 00:00:00", GOOD), (9, "2026-03-25 00:00:00", GOOD), (3, "2026-01-05 00:00:00", GOOD)]:
        _land(spark, source, [row])
        run_to_end(jobs.run_stream_dedup(spark, source, table, ck))
    assert [r.offset for r in jobs.first_deliveries(spark, table).collect()] == [3]


def test_a_replayed_batch_ignores_its_half_written_attempt(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    rows = spark.range(3)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=0/attempt=0")
    assert write_batch_once(rows, table, 0)
    assert not write_batch_once(rows, table, 0)
    assert read_batches(spark, table).count() == 3


def test_an_empty_topic_gives_empty_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([], schemas.MESSAGE).write.parquet(os.path.join(folder, "event_messages.parquet"))
    for job in (streams.bronze_raw, streams.silver_clean, streams.stream_dedup_events):
        assert job(spark, folder).count() == 0


def test_window_counts_hold_every_clean_event(spark):
    from shoplake.plans import events, streams
    from tests.conftest import tables
    folder = tables("sf0.01")
    counts = streams.streaming_event_counts(spark, folder)
    clean = events.clean(spark, folder, columns=["event_type", "event_time"])
    want = clean.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "event_type").count()
    assert sorted(map(tuple, counts.select("window_start", "event_type", "events").collect())) == sorted(
        map(tuple, want.collect()))


def test_window_counts_hold_events_of_old_files_read_in_later_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    source, table, ck = (os.path.join(scratch_dir, x) for x in ("topic", "table", "ck"))
    # Made-up events for the test, the newest first.
    for offset, month in enumerate(("03", "02", "01")):
        value = f'{{"user_id":"1","event_type":"view","timestamp":"2026-{month}-01T00:00:00Z"}}'
        _land(spark, source, [(offset, "2026-03-02 00:00:00", value)])
    run_to_end(jobs.run_event_counts(spark, source, table, ck))
    counts = jobs.latest_window_counts(spark, table).collect()
    assert sorted((r.window_start.month, r.events) for r in counts) == [(1, 1), (2, 1), (3, 1)]


def test_recovered_events_are_appended_once(spark, scratch_dir):
    source, ck = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ck")
    clean_t, quar_t = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    _write_messages(source, "p0", [GOOD, BAD, f"[{OTHER}]", GOOD.upper().replace("T00", "T00")], 0)
    run_to_end(jobs.run_silver(spark, source, clean_t, quar_t, ck))
    assert read_batches(spark, clean_t).count() == 1
    jobs.recover_quarantined(spark, clean_t, quar_t)
    assert sorted(r.offset for r in read_batches(spark, clean_t).collect()) == [0, 2, 3]
    jobs.recover_quarantined(spark, clean_t, quar_t)
    assert read_batches(spark, clean_t).count() == 3 and read_batches(spark, quar_t).count() == 3
    _write_messages(source, "p1", [f"[{GOOD}]"], 9)
    run_to_end(jobs.run_silver(spark, source, clean_t, quar_t, ck))
    jobs.recover_quarantined(spark, clean_t, quar_t)
    assert sorted(r.offset for r in read_batches(spark, clean_t).collect()) == [0, 2, 3, 9]
