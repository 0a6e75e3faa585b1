"""Event payload parsing, validation and the streaming restart guarantee."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import parse_event_json, parse_event_tolerantly
from shoplake.operators import events as ev
from shoplake.streaming import jobs
from shoplake.streaming.runner import run_to_end

UTC = dt.timezone.utc

# Made-up payloads for the test, one per parsing rule.
PAYLOADS = [
    ('{"user_id":"u1","timestamp":"2024-01-02T03:04:05Z","extra":1}', ("u1", dt.datetime(2024, 1, 2, 3, 4, 5))),
    ('{"user_id":"u1","timestamp":"2024-01-02T03:04:05+07:00"}', ("u1", dt.datetime(2024, 1, 1, 20, 4, 5))),
    ('{"user_id":7,"timestamp":1700000000}', ("7", dt.datetime(2023, 11, 14, 22, 13, 20))),
    ('{"user_id":"u1","timestamp":1700000000.5}', ("u1", None)),
    ('{"user_id":"u1","timestamp":"nope","ip_address":"192.0.2.1"}', ("u1", None)),
    ('{"user_id":"a","timestamp":"2026-03-04 20:49:11"}', ("a", dt.datetime(2026, 3, 4, 20, 49, 11))),
    ('{"USER_ID":"u1"}', (None, None)),
    ('[{"user_id":"u1"}]', (None, None)),
    ('{"user_id":"u1",', (None, None)),
    ("New user created: a@example.com", (None, None)),
    ('{"user_id":"u1"}] xyz', (None, None)),
    ('{"user_id":"u1"}],[{"user_id":"u2"}', (None, None)),
    ('{"user_id":"u1"},"w":[1]', (None, None)),
    ('{"user_id":NaN}', (None, None)),
    ('{"user_id":"a}] b","x":[{"y":1}]}', ("a}] b", None)),
    ("", (None, None)),
    (None, (None, None)),
]


def _messages(spark, values, times=None):
    base = dt.datetime(2030, 1, 1, tzinfo=UTC)
    rows = [(None, None if v is None else bytearray(v.encode() if isinstance(v, str) else v),
             "user_events", 0, i, (times[i] if times else base), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_payload_rules(spark):
    df = ev.ingest_events(_messages(spark, [p for p, _ in PAYLOADS]))
    got = [(r["user_id"], r["timestamp"]) for r in df.select(
        "user_id", F.to_utc_timestamp("timestamp", "UTC").alias("timestamp")).collect()]
    assert got == [want for _, want in PAYLOADS]


def test_epoch_milliseconds_land_far_in_the_future(spark):
    df = ev.ingest_events(_messages(spark, ['{"timestamp":1700000000000}']))
    micros = df.select(F.unix_micros("timestamp")).first()[0]
    assert micros == 1700000000000 * 1_000_000


def test_invalid_utf8_becomes_replacement_character(spark):
    raw = b'{"user_id":"1","event_type":"vi\xe9w"}'
    df = ev.ingest_events(_messages(spark, [raw]))
    assert df.first()["event_type"] == "vi�w"


def test_quarantine_reasons_in_order(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    values = ['{"user_id":"1","event_type":" View","timestamp":"2026-01-01T00:00:00Z"}',
              "not json",
              '{"event_type":"view","timestamp":"2026-01-01T00:00:00Z"}',
              '{"user_id":"1","timestamp":"2026-01-01T00:00:00Z"}',
              '{"user_id":"1","event_type":"view"}',
              '{"user_id":"1","event_type":"view","timestamp":"2026-01-02T00:00:00Z"}']
    labelled = ev.parsed_messages(_messages(spark, values, [t] * len(values)))
    reasons = [r["reason"] for r in labelled.orderBy("offset").collect()]
    assert reasons == [None, "unparsed", "missing_user", "missing_event_type", "missing_timestamp",
                       "future_timestamp"]
    clean = ev.to_clean(labelled).collect()
    assert [r["event_type"] for r in clean] == ["view"]


def test_repeated_offsets_are_dropped(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    v = '{"user_id":"1","event_type":"view","timestamp":"2026-01-01T00:00:00Z"}'
    msgs = _messages(spark, [v, v], [t, t]).withColumn("offset", F.lit(5).cast("long"))
    assert ev.clean_events(msgs).count() == 1


def _write_messages(folder, name, values, first_offset, message_time=None):
    """Land one Parquet file of messages in a topic folder (the broker stand-in)."""
    t = message_time or dt.datetime(2026, 1, 1, tzinfo=UTC)
    table = pa.table({
        "key": pa.array([None] * len(values), pa.binary()),
        "value": pa.array([v.encode() for v in values], pa.binary()),
        "topic": pa.array(["user_events"] * len(values)),
        "partition": pa.array([0] * len(values), pa.int32()),
        "offset": pa.array([first_offset + i for i in range(len(values))], pa.int64()),
        "timestamp": pa.array([t] * len(values), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(values), pa.int32()),
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    payload = '{"user_id":"1","event_type":"view","timestamp":"2026-01-01T00:00:00Z"}'
    _write_messages(source, "part-0", [payload, payload], 0)

    def run():
        run_to_end(jobs.run_event_ingest(spark, source, table, checkpoint))
        return spark.read.schema(schemas.EVENT_PAYLOAD).parquet(table).count()

    assert run() == 2
    assert run() == 2
    _write_messages(source, "part-1", [payload], 2)
    assert run() == 3


def test_only_one_strict_json_object_is_read(spark):
    # Made-up payloads: single quotes, trailing text, two objects, an array.
    good = '{"user_id":"1"}'
    texts = ["{'user_id':'1'}", good + " rest", good + good, good + "," + good, f"[{good}]", "", None, good]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", parse_event_json("t").alias("e")).orderBy("i").collect()
    assert [r.e.user_id for r in rows] == [None] * (len(texts) - 1) + ["1"]


def test_timestamps_need_a_full_date_and_time(spark):
    loose = ['"12:30"', '"2026"', '"2026-01-01"', '"2026-1-2T3:4:5"', '"2026-01-01T00:00:00 Europe/Paris"',
             '"1767225600"', "1767225600.5", "true"]
    strict = ['"2026-01-01T00:00:00"', '"2026-01-01 07:00:00.000000+07:00"', "1767225600"]
    rows = spark.createDataFrame([('{"user_id":"1","timestamp":%s}' % t,) for t in loose + strict], "t string").select(
        F.unix_seconds(parse_event_json("t")["timestamp"]).alias("s"), parse_event_json("t")["user_id"].alias("u")).collect()
    assert [r.s for r in rows] == [None] * len(loose) + [1767225600] * len(strict)
    assert {r.u for r in rows} == {"1"}


def test_tolerant_parse_of_refused_payloads(spark):
    # Made-up payloads for the test.
    first = dt.datetime(2023, 11, 14, 22, 13, 20)
    cases = [
        ('[{"user_id":"u1","timestamp":1700000000}]', ("u1", first)),
        ('[{"user_id":"u1"},{"user_id":"u2"}]', (None, None)),
        ('{"USER_ID":"u1","Timestamp":1700000000000}', ("u1", first)),
        ('{"USER_ID":"u1","User_Id":"u2"}', (None, None)),
        ('{"USER_ID":"u1","user_id":"u2","timestamp":1700000000.1234567}', ("u2", first.replace(microsecond=123456))),
        ('{"user_id":7.0,"timestamp":"2023-11-14T22:13:20Z"}', ("7.0", first)),
        ('[{"user_id":"u1"}],[{"user_id":"u2"}]', (None, None)),
        ("[]", (None, None)), (None, (None, None)),
    ]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = rows.select("i", parse_event_tolerantly("t").alias("p")).orderBy("i").collect()
    assert [(r.p.user_id, r.p.timestamp and r.p.timestamp.astimezone(UTC).replace(tzinfo=None)) for r in got] == [c for _, c in cases]
