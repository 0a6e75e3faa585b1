"""The individual steps of the jobs, each runnable on its own over the tables.

Every step reads the tables of the folder (or data Spark derives from them,
such as a CSV export of the products) and returns its output, so each can be
inspected, timed and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake import functions as fn
from shoplake.operators import catalog as cat
from shoplake.operators import events as ev
from shoplake.operators import profiling as prof
from shoplake.operators import users as us
from shoplake.operators.sampling import sample_exact as _sample_exact
from shoplake.session import fresh_dir
from shoplake.sources.csv import read_csv_infer, read_csv_typed, write_csv
from shoplake.sources.messages import read_message_stream
from shoplake.sources.sinks import publish, read_current, replace_table
from shoplake.sources.tables import read_table, table_path
from shoplake.streaming import jobs
from shoplake.streaming.runner import run_to_end, start


def _products(spark, tables_dir):
    return read_table(spark, tables_dir, "products")


def _categories(spark, tables_dir):
    return read_table(spark, tables_dir, "categories")


# ------------------------------------------------------------ sources, sinks

def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the products as headed CSV (quotes doubled) and read the files back."""
    path = f"{fresh_dir(spark, 'csv_export')}/products"
    write_csv(_products(spark, tables_dir), path)
    return read_csv_typed(spark, path, schemas.PRODUCTS, multi_line=True)


def csv_scan_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a CSV export of the products with inferred types."""
    path = f"{fresh_dir(spark, 'csv_scan')}/products"
    write_csv(_products(spark, tables_dir), path)
    return read_csv_infer(spark, path, multi_line=True)


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a CSV export of the products with the declared schema; NA tokens are null."""
    path = f"{fresh_dir(spark, 'csv_scan')}/products"
    write_csv(_products(spark, tables_dir), path)
    return read_csv_typed(spark, path, schemas.PRODUCTS, na_tokens=True, multi_line=True)


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the user-event topic, read as a stream into a table."""
    base = fresh_dir(spark, "stream_source")
    stream = read_message_stream(spark, table_path(tables_dir, "event_messages"))
    run_to_end(start(stream, checkpoint=f"{base}/checkpoint", path=f"{base}/table"))
    return spark.read.schema(schemas.MESSAGE).parquet(f"{base}/table")


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a table twice (the second write wins) and read the current version."""
    path = f"{fresh_dir(spark, 'table_overwrite')}/table"
    products = _products(spark, tables_dir)
    replace_table(products.limit(0), path)
    replace_table(products, path)
    return read_current(spark, path)


def stream_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table appended by a streaming file sink."""
    base = fresh_dir(spark, "stream_append")
    run_to_end(jobs.run_event_ingest(spark, table_path(tables_dir, "event_messages"),
                                     f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(schemas.EVENT_PAYLOAD).parquet(f"{base}/table")


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the event ingest twice on one checkpoint; the rerun adds nothing."""
    base = fresh_dir(spark, "stream_resume")
    for _ in range(2):
        run_to_end(jobs.run_event_ingest(spark, table_path(tables_dir, "event_messages"),
                                         f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(schemas.EVENT_PAYLOAD).parquet(f"{base}/table")


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the announcement of every accepted sign-up to the notice topic."""
    accepted = us.register_users(read_table(spark, tables_dir, "signups"),
                                 read_table(spark, tables_dir, "users"))
    path = f"{fresh_dir(spark, 'topics')}/user-topic"
    publish(us.user_notifications(accepted), "user-topic", path=path)
    return spark.read.parquet(path)


# --------------------------------------------------------- columns and rows

def project_alias(spark, tables_dir):
    return cat.project_alias(_products(spark, tables_dir))


def rename_columns(spark, tables_dir):
    return cat.rename_columns(_categories(spark, tables_dir))


def inner_join(spark, tables_dir):
    return cat.inner_join(cat.project_alias(_products(spark, tables_dir)),
                          cat.rename_columns(_categories(spark, tables_dir)))


def drop_columns(spark, tables_dir):
    return cat.drop_columns(inner_join(spark, tables_dir))


def flatten_struct(spark, tables_dir):
    """Payload struct fields promoted to columns; key, offset and broker time dropped."""
    messages = read_table(spark, tables_dir, "event_messages")
    return messages.select(fn.parse_event_json(fn.decode_utf8_lenient("value")).alias("data")).select(
        "data.*")


def select_by_type(spark, tables_dir):
    return prof.select_by_type(_products(spark, tables_dir), "numeric")


def preview(spark, tables_dir):
    """The first five products in asin order (then by every other column, so ties are defined)."""
    products = _products(spark, tables_dir)
    return products.orderBy(*[F.col(c).asc_nulls_last() for c in products.columns]).limit(5)


def sample_exact(spark, tables_dir):
    return _sample_exact(_products(spark, tables_dir), 100_000, 42)


# ----------------------------------------------------------- scalar functions

def payload_to_string(spark, tables_dir):
    return read_table(spark, tables_dir, "event_messages").select(
        "partition", "offset", fn.payload_to_string("value").alias("payload"))


def parse_event_json(spark, tables_dir):
    return read_table(spark, tables_dir, "event_messages").select(
        "partition", "offset", fn.parse_event_json(fn.decode_utf8_lenient("value")).alias("data"))


def format_notification(spark, tables_dir):
    accepted = us.register_users(read_table(spark, tables_dir, "signups"),
                                 read_table(spark, tables_dir, "users"))
    return accepted.select("id", fn.format_notification("email").alias("message"))


def utf8_messages(spark, tables_dir):
    """Notice messages decoded strictly (null for invalid UTF-8) and encoded again."""
    decoded = read_table(spark, tables_dir, "notice_messages").select(
        "partition", "offset", fn.decode_utf8_strict("value").alias("message"))
    return decoded.withColumn("encoded", F.encode("message", "UTF-8"))


# ------------------------------------------------------------- registration

def validate_required(spark, tables_dir):
    """Distinct sign-up requests with the required-field reason (null when valid)."""
    valid, invalid = us.validate_required(us.distinct_requests(read_table(spark, tables_dir, "signups")))
    return valid.withColumn("reason", F.lit(None).cast("string")).unionByName(invalid)


def unique_insert(spark, tables_dir):
    valid, _ = us.validate_required(us.distinct_requests(read_table(spark, tables_dir, "signups")))
    return us.unique_insert(valid, read_table(spark, tables_dir, "users"))


def assign_ids(spark, tables_dir):
    users = read_table(spark, tables_dir, "users")
    valid, _ = us.validate_required(us.distinct_requests(read_table(spark, tables_dir, "signups")))
    return us.assign_ids(us.unique_insert(valid, users), users).select("id", "seq", "name", "email")


# Result SQL (DuckDB dialect) over views named after the input tables.

PROJECT_ALIAS_SQL = """
SELECT asin AS product_id, title, price, stars, reviews, category_id, isBestSeller, boughtInLastMonth
FROM products
"""

RENAME_COLUMNS_SQL = "SELECT id AS cat_id, category_name AS category FROM categories"

INNER_JOIN_SQL = f"""
SELECT p.*, c.* FROM ({PROJECT_ALIAS_SQL}) p JOIN ({RENAME_COLUMNS_SQL}) c ON p.category_id = c.cat_id
"""

DROP_COLUMNS_SQL = f"SELECT * EXCLUDE (cat_id, category_id) FROM ({INNER_JOIN_SQL}) j"

SELECT_BY_TYPE_SQL = "SELECT stars, reviews, price, listPrice, category_id, boughtInLastMonth FROM products"

PREVIEW_SQL = """
SELECT * FROM products
ORDER BY asin ASC NULLS LAST, title ASC NULLS LAST, imgUrl ASC NULLS LAST, productURL ASC NULLS LAST, stars ASC NULLS LAST, reviews ASC NULLS LAST, price ASC NULLS LAST, listPrice ASC NULLS LAST, category_id ASC NULLS LAST, isBestSeller ASC NULLS LAST, boughtInLastMonth ASC NULLS LAST
LIMIT 5
"""

TABLE_COPY_SQL = "SELECT * FROM products"

STREAM_SOURCE_SQL = """
SELECT * REPLACE (CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS "timestamp") FROM event_messages
"""

VALIDATE_REQUIRED_SQL = """
SELECT DISTINCT seq, CAST(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS received_at, name, email,
       CASE WHEN name IS NULL THEN 'missing_name' WHEN email IS NULL THEN 'missing_email' END AS reason
FROM signups
"""

UNIQUE_INSERT_SQL = """
WITH v AS (SELECT DISTINCT seq, name, email FROM signups WHERE name IS NOT NULL AND email IS NOT NULL),
f AS (SELECT email, MIN(seq) AS seq FROM v GROUP BY email)
SELECT v.email, v.seq, v.name FROM v JOIN f USING (email, seq)
WHERE v.email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)
"""

ASSIGN_IDS_SQL = f"""
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM users) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS id,
       seq, name, email
FROM ({UNIQUE_INSERT_SQL}) u
"""

FORMAT_NOTIFICATION_SQL = f"SELECT id, 'New user created: ' || email AS message FROM ({ASSIGN_IDS_SQL}) a"

UTF8_MESSAGES_SQL = """
SELECT "partition", "offset", TRY(decode(value)) AS message, encode(TRY(decode(value))) AS encoded
FROM notice_messages
"""

TOPIC_PUBLISH_SQL = f"""
SELECT encode('New user created: ' || email) AS value, 'user-topic' AS topic FROM ({ASSIGN_IDS_SQL}) a
"""
