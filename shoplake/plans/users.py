"""User jobs: bulk registration, its reports, and the notice topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.operators import users as us
from shoplake.plans.events import CLEAN_EVENTS_SQL, clean
from shoplake.session import work_dir
from shoplake.sources import fs
from shoplake.sources.sinks import append_table, publish
from shoplake.sources.tables import read_table

NOTICE_TOPIC = "user-topic"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "signups"), read_table(spark, tables_dir, "users")


def accepted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return us.register_users(*_inputs(spark, tables_dir))


def register_and_announce(spark: SparkSession, signups: DataFrame, users: DataFrame,
                          users_table: str, topic_path: str, *,
                          kafka_options: dict | None = None) -> DataFrame:
    """Register sign-ups, append the accepted users, then announce each one.

    The accepted rows are written once and read back before the append: the
    append changes the users table, and recomputing the anti-join afterwards
    would reject every accepted row. Messages are published only after the
    users are stored. A rerun stores and announces only users that the table
    does not have yet.
    """
    accepted = us.register_users(signups, users).checkpoint(eager=True)
    new = accepted
    if fs.exists(spark, users_table):
        stored = spark.read.schema(schemas.USERS).parquet(users_table)
        new = accepted.join(stored.select("email"), "email", "left_anti").select(
            *accepted.columns).checkpoint(eager=True)
    append_table(new, users_table)
    publish(us.user_notifications(new), NOTICE_TOPIC, kafka_options=kafka_options,
            path=topic_path)
    return accepted


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted users, stored in the work folder's users table and announced."""
    base = work_dir(spark)
    signups, users = _inputs(spark, tables_dir)
    return register_and_announce(spark, signups, users, f"{base}/tables/users",
                                 f"{base}/topics/{NOTICE_TOPIC}")


def signup_rejections(spark, tables_dir):
    return us.signup_rejections(*_inputs(spark, tables_dir))


def signup_daily_outcomes(spark, tables_dir):
    return us.signup_daily_outcomes(*_inputs(spark, tables_dir))


def user_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the sign-ups, store the accepted users, publish and return their notices."""
    accepted = register_users(spark, tables_dir)
    return us.user_notifications(accepted)


def email_case_collisions(spark, tables_dir):
    signups, users = _inputs(spark, tables_dir)
    return us.email_case_collisions(users, signups)


def notification_reconcile(spark, tables_dir):
    return us.notification_reconcile(read_table(spark, tables_dir, "users"),
                                     read_table(spark, tables_dir, "notice_messages"))


def user_engagement(spark, tables_dir):
    return us.user_engagement(read_table(spark, tables_dir, "users"),
                              clean(spark, tables_dir, columns=["user_id", "event_type", "event_time"]))


# Result SQL (DuckDB dialect) over views named after the input tables.

REQUEST_OUTCOMES_SQL = """
WITH req AS (SELECT DISTINCT seq, received_at, name, email FROM signups),
valid AS (SELECT * FROM req WHERE name IS NOT NULL AND email IS NOT NULL),
firsts AS (SELECT email, MIN(seq) AS first_seq FROM valid GROUP BY email),
taken AS (SELECT DISTINCT email FROM users WHERE email IS NOT NULL)
SELECT r.seq, r.received_at, r.name, r.email,
       CASE WHEN r.name IS NULL THEN 'missing_name'
            WHEN r.email IS NULL THEN 'missing_email'
            WHEN r.email IN (SELECT email FROM taken) THEN 'email_exists'
            WHEN r.seq <> f.first_seq THEN 'duplicate_request'
            ELSE 'accepted' END AS outcome
FROM req r LEFT JOIN firsts f ON r.email = f.email
"""

REGISTER_USERS_SQL = f"""
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM users) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS id,
       name, email
FROM ({REQUEST_OUTCOMES_SQL}) o WHERE outcome = 'accepted'
"""

SIGNUP_REJECTIONS_SQL = f"""
SELECT seq, outcome AS reason FROM ({REQUEST_OUTCOMES_SQL}) o WHERE outcome <> 'accepted'
"""

SIGNUP_DAILY_OUTCOMES_SQL = f"""
SELECT CAST(CAST(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS request_date, outcome,
       CAST(COUNT(DISTINCT seq) AS BIGINT) AS requests
FROM ({REQUEST_OUTCOMES_SQL}) o GROUP BY ALL
"""

USER_NOTIFICATIONS_SQL = f"""
SELECT encode('New user created: ' || email) AS value FROM ({REGISTER_USERS_SQL}) a
"""

EMAIL_CASE_COLLISIONS_SQL = """
WITH e AS (SELECT DISTINCT email FROM (SELECT email FROM users UNION ALL SELECT email FROM signups) x
           WHERE email IS NOT NULL)
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
       CAST(COUNT(*) AS BIGINT) AS variants, list_sort(list(email)) AS emails
FROM e GROUP BY 1 HAVING COUNT(*) >= 2
"""

NOTIFICATION_RECONCILE_SQL = """
WITH n AS (SELECT TRY(decode(value)) AS txt FROM notice_messages),
r AS (SELECT CASE WHEN starts_with(txt, 'New user created: ') THEN substr(txt, 19) END AS email,
             COALESCE(starts_with(txt, 'New user created: '), false) AS readable FROM n),
c AS (SELECT email, COUNT(*) AS notices FROM r WHERE readable GROUP BY email),
u AS (SELECT DISTINCT email FROM users WHERE email IS NOT NULL)
SELECT u.email, CASE WHEN c.notices IS NULL THEN 'missing_notice' ELSE 'repeated_notice' END AS issue,
       CAST(COALESCE(c.notices, 0) AS BIGINT) AS notices
FROM u LEFT JOIN c USING (email) WHERE c.notices IS NULL OR c.notices >= 2
UNION ALL
SELECT email, 'unknown_email', CAST(notices AS BIGINT) FROM c WHERE email NOT IN (SELECT email FROM u)
UNION ALL
SELECT NULL, 'unreadable', CAST(COUNT(*) AS BIGINT) FROM r WHERE NOT readable HAVING COUNT(*) > 0
"""

USER_ENGAGEMENT_SQL = f"""
WITH a AS (SELECT user_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
                  MAX(event_time) AS last_event_time
           FROM ({CLEAN_EVENTS_SQL}) c GROUP BY user_id)
SELECT u.id, u.email, CAST(COALESCE(a.events, 0) AS BIGINT) AS events,
       CAST(COALESCE(a.purchases, 0) AS BIGINT) AS purchases, a.last_event_time
FROM users u LEFT JOIN a ON CAST(u.id AS VARCHAR) = a.user_id
"""
