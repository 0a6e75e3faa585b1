"""Bulk user registration with unique e-mails, ids and announcements.

A sign-up request is valid when name and e-mail are both present (empty text
is allowed). The first valid request for an e-mail wins, if the e-mail is not
already registered; e-mails compare exactly. Accepted users get the next ids
in request order without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import decode_utf8_strict, format_notification, utc_date
from shoplake.functions.payload import NOTIFICATION_PREFIX
from shoplake.operators.catalog import text_key
from shoplake.operators.ids import dense_number


def distinct_requests(signups: DataFrame) -> DataFrame:
    """One row per request; rows with equal seq are copies of one request."""
    return signups.dropDuplicates(["seq"])


def validate_required(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (valid, rejected-with-reason) by the required fields."""
    reason = (F.when(F.col("name").isNull(), F.lit("missing_name"))
              .when(F.col("email").isNull(), F.lit("missing_email")))
    labelled = requests.withColumn("reason", reason)
    return (labelled.where(F.col("reason").isNull()).drop("reason"),
            labelled.where(F.col("reason").isNotNull()))


def _first_per_email(valid: DataFrame) -> DataFrame:
    """The earliest valid request of each e-mail (a partial aggregation, skew-safe)."""
    return valid.groupBy("email").agg(F.min(F.struct("seq", "name")).alias("_first")).select(
        "email", F.col("_first.seq").alias("seq"), F.col("_first.name").alias("name"))


def unique_insert(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Valid requests that are the first for their e-mail and whose e-mail is new."""
    taken = existing.where(F.col("email").isNotNull()).select("email").distinct()
    return _first_per_email(valid).join(taken, "email", "left_anti")


def assign_ids(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Ids max(existing.id)+1, +2, ... in seq order (1, 2, ... for an empty table)."""
    top = existing.agg(F.max("id").alias("m")).first()["m"]
    start = (top or 0) + 1
    return dense_number(accepted, "seq", "id", start=start)


def register_users(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """Accepted users: id, name and email as sent."""
    valid, _ = validate_required(distinct_requests(signups))
    accepted = unique_insert(valid, existing)
    return assign_ids(accepted, existing).select("id", "name", "email")


def signup_outcomes(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """Every distinct request with its outcome: 'accepted' or the first reason that applies."""
    requests = distinct_requests(signups)
    valid, invalid = validate_required(requests)
    taken = existing.where(F.col("email").isNotNull()).select("email").distinct().withColumn(
        "_taken", F.lit(True))
    first = _first_per_email(valid).select("email", F.col("seq").alias("_first_seq"))
    judged = (valid.join(taken, "email", "left").join(first, "email", "left")
              .withColumn("reason",
                          F.when(F.col("_taken"), F.lit("email_exists"))
                          .when(F.col("seq") != F.col("_first_seq"), F.lit("duplicate_request"))
                          .otherwise(F.lit("accepted"))))
    cols = ["seq", "received_at", "reason"]
    return judged.select(*cols).unionByName(invalid.select(*cols)).withColumnRenamed(
        "reason", "outcome")


def signup_rejections(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """Requests that registration refuses, each with one reason."""
    return (signup_outcomes(signups, existing).where(F.col("outcome") != "accepted")
            .select("seq", F.col("outcome").alias("reason")))


def signup_daily_outcomes(signups: DataFrame, existing: DataFrame) -> DataFrame:
    """Requests per UTC day of arrival and outcome."""
    return (signup_outcomes(signups, existing)
            .groupBy(utc_date("received_at").alias("request_date"), "outcome")
            .agg(F.count_distinct("seq").alias("requests")))


def user_notifications(accepted: DataFrame) -> DataFrame:
    """One keyless UTF-8 announcement per accepted user."""
    return accepted.select(F.encode(format_notification("email"), "UTF-8").alias("value"))


def email_case_collisions(users: DataFrame, signups: DataFrame) -> DataFrame:
    """E-mail keys (case and surrounding blanks ignored) spelled two or more ways."""
    emails = (users.select("email").unionByName(signups.select("email"))
              .where(F.col("email").isNotNull()).distinct())
    return (emails.groupBy(text_key("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sort_array(F.collect_list("email")).alias("emails"))
            .where(F.col("variants") >= 2))


def decode_notices(notices: DataFrame) -> DataFrame:
    """Notice messages with the announced e-mail, null when the message is unreadable."""
    text = decode_utf8_strict("value")
    readable = text.startswith(NOTIFICATION_PREFIX)
    return notices.select(F.when(readable, F.substring(text, len(NOTIFICATION_PREFIX) + 1, 1 << 30))
                          .alias("email"), F.coalesce(readable, F.lit(False)).alias("readable"))


def notification_reconcile(users: DataFrame, notices: DataFrame) -> DataFrame:
    """Users never or repeatedly announced, announcements of unknown e-mails, unreadable ones."""
    decoded = decode_notices(notices)
    per_email = (decoded.where("readable").groupBy("email")
                 .agg(F.count(F.lit(1)).alias("notices")))
    known = users.where(F.col("email").isNotNull()).select("email").distinct().withColumn(
        "_known", F.lit(True))
    both = known.join(per_email, "email", "full_outer")
    issue = (F.when(F.col("_known") & F.col("notices").isNull(), F.lit("missing_notice"))
             .when(F.col("_known") & (F.col("notices") >= 2), F.lit("repeated_notice"))
             .when(F.col("_known").isNull(), F.lit("unknown_email")))
    listed = both.select("email", issue.alias("issue"),
                         F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices")).where(
        F.col("issue").isNotNull())
    unreadable = (decoded.agg(F.count_if(~F.col("readable")).alias("notices"))
                  .where(F.col("notices") > 0)
                  .select(F.lit(None).cast("string").alias("email"),
                          F.lit("unreadable").alias("issue"), F.col("notices").cast("bigint")))
    return listed.unionByName(unreadable)


def user_engagement(users: DataFrame, clean: DataFrame) -> DataFrame:
    """Every user row with its event activity; events are aggregated before the join."""
    activity = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.max("event_time").alias("last_event_time"))
    keyed = users.select("id", "email", F.col("id").cast("string").alias("_uid"))
    joined = keyed.join(activity, keyed["_uid"] == activity["user_id"], "left")
    return joined.select("id", "email",
                         F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                         F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
                         "last_event_time")
