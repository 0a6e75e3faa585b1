"""Registration rules on small made-up sign-ups, and the decoding of notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import users as us
from shoplake.plans.users import register_and_announce
from shoplake.session import work_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _signups(spark, rows):
    return spark.createDataFrame([(seq, T0, name, email) for seq, name, email in rows], schemas.SIGNUPS)


def _users(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def test_validation_first_wins_and_exact_compare(spark):
    # made-up addresses for the test
    signups = _signups(spark, [(1, "A", "a@example.com"), (2, "B", "a@example.com"),
                               (3, "C", "A@example.com"), (4, None, "n@example.com"),
                               (5, "", "e@example.com"), (6, "D", None), (6, "D", None)])
    out = us.register_users(signups, _users(spark, []))
    assert sorted((r.id, r.name, r.email) for r in out.collect()) == [
        (1, "A", "a@example.com"), (2, "C", "A@example.com"), (3, "", "e@example.com")]
    reasons = {r.seq: r.reason for r in us.signup_rejections(signups, _users(spark, [])).collect()}
    assert reasons == {2: "duplicate_request", 4: "missing_name", 6: "missing_email"}


def test_invalid_requests_do_not_block_later_ones(spark):
    signups = _signups(spark, [(1, None, "x@example.com"), (2, "X", "x@example.com")])
    assert [r.email for r in us.register_users(signups, _users(spark, [])).collect()] == ["x@example.com"]


def test_ids_continue_after_existing_max(spark):
    existing = _users(spark, [(3, "old", "o@example.com"), (7, "old2", "p@example.com")])
    signups = _signups(spark, [(30, "c", "c@example.com"), (10, "a", "a@example.com"),
                               (20, "b", "b@example.com"), (40, "o", "o@example.com")])
    out = sorted((r.id, r.email) for r in us.register_users(signups, existing).collect())
    assert out == [(8, "a@example.com"), (9, "b@example.com"), (10, "c@example.com")]


def test_rerun_with_output_added_accepts_nothing(spark):
    signups = _signups(spark, [(1, "a", "a@example.com"), (2, "b", "b@example.com")])
    existing = _users(spark, [])
    accepted = us.register_users(signups, existing)
    again = us.register_users(signups, existing.unionByName(accepted))
    assert again.count() == 0


def test_dense_ids_over_many_ranges(spark):
    from shoplake.operators.ids import dense_number
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    out = dense_number(df, "seq", "n", start=100, rows_per_range=300)
    rows = sorted((r.seq, r.n) for r in out.collect())
    assert [n for _, n in rows] == list(range(100, 5100))


def test_strict_decoding_of_notices(spark):
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b""),), (None,),
                                (bytearray(b"New user created: z@example.com\n"),)], "value binary")
    out = us.decode_notices(df).collect()
    assert [r.email for r in out] == [None, None, None, "z@example.com\n"]


def test_notification_text(spark):
    accepted = spark.createDataFrame([(1, "n", " a@example.com")], schemas.USERS)
    value = us.user_notifications(accepted).first().value
    assert bytes(value) == b"New user created:  a@example.com"


def test_registering_twice_stores_and_announces_once(spark, scratch_dir):
    signups = spark.createDataFrame([(1, "a", "a@example.com"), (2, "b", "b@example.com")],
                                    "seq bigint, name string, email string").withColumn("received_at", F.current_timestamp())
    users, topic = f"{scratch_dir}/users", f"{scratch_dir}/topic"
    work_dir(spark)
    for _ in range(2):
        assert register_and_announce(spark, signups, _users(spark, []), users, topic).count() == 2
    assert spark.read.parquet(users).count() == spark.read.parquet(topic).count() == 2
