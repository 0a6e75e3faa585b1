"""Batch analytics jobs over the user-event message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import analytics as an
from shoplake.operators import audiences, baskets, coviews
from shoplake.operators import events as ev
from shoplake.operators.sessions import user_sessions as _user_sessions
from shoplake.plans.catalog import build_gold_table, dimension
from shoplake.session import fresh_dir
from shoplake.sources.tables import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_messages")


def clean(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
          columns: list[str] | None = None) -> DataFrame:
    """Clean events of the message log (the clean layer, computed in batch).

    ``columns`` names the clean-layer columns the job reads, so that the
    de-duplicating shuffle carries only those.
    """
    return ev.clean_events(messages(spark, tables_dir), extra, columns)


def valid(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Clean events for jobs whose result repeated messages cannot change."""
    return ev.valid_events(messages(spark, tables_dir), columns)


_UTE = ["user_id", "event_type", "event_time"]
_UPTE = ["user_id", "product_id", "event_type", "event_time"]


def daily_event_counts(spark, tables_dir):
    return an.daily_event_counts(clean(spark, tables_dir, columns=_UTE))


def daily_active_users(spark, tables_dir):
    return an.daily_active_users(valid(spark, tables_dir, ["user_id", "event_time"]))


def approx_daily_active_users(spark, tables_dir):
    return an.approx_daily_active_users(valid(spark, tables_dir, ["user_id", "event_time"]))


def product_funnel(spark, tables_dir):
    return an.product_funnel(clean(spark, tables_dir, columns=["product_id", "event_type"]))


def top_products_per_category(spark, tables_dir):
    return an.top_products_per_category(clean(spark, tables_dir, columns=["product_id", "event_type"]),
                                        dimension(spark, tables_dir))


def category_daily_sales(spark, tables_dir):
    return an.category_daily_sales(clean(spark, tables_dir, columns=_UPTE), dimension(spark, tables_dir))


def user_activity_summary(spark, tables_dir):
    return an.user_activity_summary(clean(spark, tables_dir, columns=_UPTE))


def top_users_by_events(spark, tables_dir):
    return an.top_users_by_events(clean(spark, tables_dir, columns=["user_id"]))


def hourly_traffic(spark, tables_dir):
    return an.hourly_traffic(clean(spark, tables_dir, columns=["event_time"]))


def event_lateness(spark, tables_dir):
    return an.event_lateness(clean(spark, tables_dir, extra=["message_time"], columns=["event_time"]))


def event_quality_report(spark, tables_dir):
    fields = ["message_time", *ev.PAYLOAD_FIELDS]
    labelled = ev.distinct_messages(ev.parsed_messages(messages(spark, tables_dir)), fields)
    return an.event_quality_report(labelled, read_table(spark, tables_dir, "products"))


def product_features(spark, tables_dir):
    return an.product_features(clean(spark, tables_dir, columns=_UPTE), dimension(spark, tables_dir))


def interaction_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.interaction_strengths(clean(spark, tables_dir, columns=_UPTE),
                                    read_table(spark, tables_dir, "products"))


def popular_products(spark, tables_dir):
    return an.popular_products(interaction_strengths(spark, tables_dir))


def shared_addresses(spark, tables_dir):
    return an.shared_addresses(clean(spark, tables_dir, columns=["user_id", "ip_address"]))


def abandoned_carts(spark, tables_dir):
    return an.abandoned_carts(valid(spark, tables_dir, _UPTE))


def also_viewed(spark, tables_dir):
    path = fresh_dir(spark, "viewed_pairs")  # parses the log once for all that read the pairs
    coviews.viewed_pairs(valid(spark, tables_dir, _UPTE)).write.parquet(path)
    return coviews.also_viewed(spark.read.parquet(path))


def user_sessions(spark, tables_dir):
    return _user_sessions(clean(spark, tables_dir, columns=_UPTE))


def basket_rules(spark, tables_dir):
    """Products that go together in the same shopping sessions."""
    return baskets.basket_rules(baskets.session_baskets(valid(spark, tables_dir, _UPTE)))


def audience_overlap(spark, tables_dir):
    """Users that each two categories share per month, from the stored daily audiences."""
    events = valid(spark, tables_dir, ["user_id", "product_id", "event_time"])
    daily = build_gold_table(spark, audiences.daily_audiences(events, dimension(spark, tables_dir)), "category_audiences")
    return audiences.audience_overlap(daily, F.trunc("day", "month")).withColumnRenamed("period", "month")


def approx_top_products(spark, tables_dir):
    return an.approx_top_products(clean(spark, tables_dir, columns=["product_id", "event_type"]))


# Result SQL (DuckDB dialect) over views named after the input tables.
# CLEAN_EVENTS_SQL restates the clean layer: distinct messages, payload
# decoded (invalid UTF-8 as U+FFFD), JSON object fields, ISO-8601 or epoch
# second timestamps (no zone meaning UTC), validity, normalised event type.

_PARSED_MESSAGES_TEMPLATE = """
WITH m AS (
  SELECT {distinct} topic, "partition", "offset",
         CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS message_time, value
  FROM event_messages),
t AS (
  SELECT *, COALESCE(TRY(decode(value)), decode(unhex(replace(regexp_replace(regexp_replace(
              hex(value), '({_UTF8_SEQ})|([0-9A-F][0-9A-F])', '\\1x\\2y', 'g'),
              'x[0-9A-F][0-9A-F]y', 'EFBFBD', 'g'), 'xy', '')))) AS txt
  FROM m),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt END AS obj
  FROM t),
p AS (
  SELECT topic, "partition", "offset", message_time, value,
         json_extract_string(obj, '$.user_id') AS user_id,
         json_extract_string(obj, '$.event_type') AS event_type,
         json_extract_string(obj, '$.product_id') AS product_id,
         json_extract_string(obj, '$.ip_address') AS ip_address,
         json_type(obj, '$.timestamp') AS ts_type,
         json_extract_string(obj, '$.timestamp') AS ts_text
  FROM j)
SELECT topic, "partition", "offset", message_time, value, user_id, event_type, product_id,
       ip_address,
       CASE WHEN ts_type = 'VARCHAR' AND regexp_matches(ts_text, '(Z|[+-][0-9][0-9]:[0-9][0-9])$')
              THEN TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN ts_type = 'VARCHAR' THEN TRY_CAST(ts_text AS TIMESTAMP)
            WHEN ts_type IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(CAST(ts_text AS BIGINT) * 1000000)
       END AS "timestamp"
FROM p
"""

# One well-formed UTF-8 sequence, as hex digit pairs; bytes outside such a
# sequence are replaced by U+FFFD one at a time.
_C = "[89AB][0-9A-F]"
_UTF8_SEQ = "|".join([
    "[0-7][0-9A-F]", f"(?:C[2-9A-F]|D[0-9A-F]){_C}", f"E0[AB][0-9A-F]{_C}",
    f"E[1-9A-CEF]{_C}{_C}", f"ED[89][0-9A-F]{_C}", f"F0[9AB][0-9A-F]{_C}{_C}",
    f"F[1-3]{_C}{_C}{_C}", f"F48[0-9A-F]{_C}{_C}"])

# Every message parsed (repeats kept), and the same with repeated offsets dropped.
PARSED_MESSAGES_SQL = _PARSED_MESSAGES_TEMPLATE.format(distinct="", _UTF8_SEQ=_UTF8_SEQ)
LABELLED_MESSAGES_SQL = _PARSED_MESSAGES_TEMPLATE.format(distinct="DISTINCT", _UTF8_SEQ=_UTF8_SEQ)

CLEAN_EVENTS_SQL = f"""
SELECT "partition", "offset", user_id, lower(trim(event_type)) AS event_type, product_id,
       ip_address, "timestamp" AS event_time, message_time
FROM ({LABELLED_MESSAGES_SQL}) l
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
  AND "timestamp" <= message_time
"""

_DIM = """SELECT p.asin AS product_id, c.category_name AS category
          FROM products p JOIN categories c ON p.category_id = c.id"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, event_type, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY ALL
"""

PRODUCT_FUNNEL_SQL = f"""
SELECT product_id, CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') > 0 THEN
         COUNT(*) FILTER (WHERE event_type = 'add_to_cart') / COUNT(*) FILTER (WHERE event_type = 'view') END
         AS view_to_cart,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') > 0 THEN
         COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view') END
         AS view_to_purchase
FROM ({CLEAN_EVENTS_SQL}) c
WHERE product_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'purchase')
GROUP BY product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH b AS (SELECT product_id, COUNT(*) AS purchases FROM ({CLEAN_EVENTS_SQL}) c
           WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY product_id),
p AS (SELECT DISTINCT category, product_id FROM ({_DIM}) d),
r AS (SELECT p.category, p.product_id, b.purchases,
             ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY b.purchases DESC, p.product_id) AS rank
      FROM p JOIN b USING (product_id))
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(purchases AS BIGINT) AS purchases
FROM r WHERE rank <= 10
"""

CATEGORY_DAILY_SALES_SQL = f"""
SELECT CAST(c.event_time AS DATE) AS event_date, d.category, CAST(COUNT(*) AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT c.user_id) AS BIGINT) AS buyers
FROM ({CLEAN_EVENTS_SQL}) c JOIN (SELECT DISTINCT product_id, category FROM ({_DIM}) x) d
  USING (product_id)
WHERE c.event_type = 'purchase'
GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY user_id
"""

TOP_USERS_BY_EVENTS_SQL = f"""
WITH u AS (SELECT user_id, COUNT(*) AS events FROM ({CLEAN_EVENTS_SQL}) c GROUP BY user_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY events DESC, user_id) AS rank,
             events / SUM(events) OVER () AS share FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events, share
FROM r WHERE rank <= 20
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS events
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY ALL
"""

EVENT_LATENESS_SQL = f"""
SELECT CAST(message_time AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE epoch_us(message_time) - epoch_us(event_time) > 3600000000) AS BIGINT)
         AS late_events,
       MAX((epoch_us(message_time) - epoch_us(event_time)) / 1e6) AS max_lateness_s
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY ALL
"""

EVENT_QUALITY_REPORT_SQL = f"""
SELECT CAST(message_time AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS messages,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL AND event_type IS NULL AND product_id IS NULL
                        AND "timestamp" IS NULL AND ip_address IS NULL) AS BIGINT) AS unparsed,
  CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user,
  CAST(COUNT(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS null_event_type,
  CAST(COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamp,
  CAST(COUNT(*) FILTER (WHERE "timestamp" > message_time) AS BIGINT) AS future_timestamp,
  CAST(COUNT(*) FILTER (WHERE product_id IS NOT NULL
                        AND product_id NOT IN (SELECT asin FROM products)) AS BIGINT) AS unknown_product
FROM ({LABELLED_MESSAGES_SQL}) l GROUP BY ALL
"""

PRODUCT_FEATURES_SQL = f"""
WITH f AS (SELECT product_id,
             COUNT(*) FILTER (WHERE event_type = 'view') AS views,
             COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
             COUNT(*) FILTER (WHERE event_type = 'wishlist') AS wishlists,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             COUNT(DISTINCT user_id) AS users, MAX(event_time) AS last_event_time
           FROM ({CLEAN_EVENTS_SQL}) c WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, CAST(COALESCE(views, 0) AS BIGINT) AS views,
       CAST(COALESCE(carts, 0) AS BIGINT) AS carts, CAST(COALESCE(wishlists, 0) AS BIGINT) AS wishlists,
       CAST(COALESCE(purchases, 0) AS BIGINT) AS purchases, CAST(COALESCE(users, 0) AS BIGINT) AS users,
       last_event_time
FROM (SELECT DISTINCT product_id FROM ({_DIM}) d) p LEFT JOIN f USING (product_id)
"""

INTERACTION_STRENGTHS_SQL = f"""
SELECT user_id, product_id,
       SUM(CASE event_type WHEN 'view' THEN 1 WHEN 'wishlist' THEN 2 WHEN 'add_to_cart' THEN 3
                           WHEN 'purchase' THEN 5 ELSE 0 END) AS strength
FROM ({CLEAN_EVENTS_SQL}) c
WHERE user_id IS NOT NULL AND product_id IN (SELECT asin FROM products)
GROUP BY ALL HAVING SUM(CASE event_type WHEN 'view' THEN 1 WHEN 'wishlist' THEN 2
                            WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END) > 0
"""

POPULAR_PRODUCTS_SQL = f"""
WITH p AS (SELECT product_id, SUM(strength) AS popularity FROM ({INTERACTION_STRENGTHS_SQL}) s
           GROUP BY product_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY popularity DESC, product_id) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, product_id, CAST(popularity AS BIGINT) AS popularity
FROM r WHERE rank <= 20
"""

SHARED_ADDRESSES_SQL = f"""
WITH a AS (SELECT ip_address, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
           FROM ({CLEAN_EVENTS_SQL}) c WHERE ip_address IS NOT NULL GROUP BY ip_address),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY users DESC, events DESC, ip_address) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, ip_address, CAST(users AS BIGINT) AS users,
       CAST(events AS BIGINT) AS events
FROM r WHERE rank <= 20
"""

ABANDONED_CARTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) x WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
carts AS (SELECT user_id, product_id, MAX(event_time) AS cart_time FROM c
          WHERE event_type = 'add_to_cart' GROUP BY ALL)
SELECT user_id, product_id, cart_time FROM carts k
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.event_type = 'purchase' AND c.user_id = k.user_id
                  AND c.product_id = k.product_id AND c.event_time >= k.cart_time
                  AND c.event_time <= k.cart_time + INTERVAL 24 HOUR)
"""

ALSO_VIEWED_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, product_id FROM ({CLEAN_EVENTS_SQL}) c
           WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL),
k AS (SELECT * FROM v WHERE user_id IN (SELECT user_id FROM v GROUP BY user_id HAVING COUNT(*) <= 500)),
p AS (SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS co_viewers
      FROM k a JOIN k b ON a.user_id = b.user_id AND a.product_id <> b.product_id
      GROUP BY ALL HAVING COUNT(*) >= 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY co_viewers DESC, other_product_id)
             AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, CAST(co_viewers AS BIGINT) AS co_viewers
FROM r WHERE rank <= 10
"""

USER_SESSIONS_SQL = f"""
WITH c AS (SELECT user_id, event_time, product_id, event_type FROM ({CLEAN_EVENTS_SQL}) x),
g AS (SELECT *, MAX(event_time) OVER (PARTITION BY user_id ORDER BY event_time
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev
      FROM c),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY event_time
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       bool_or(event_type = 'purchase') AS purchased
FROM s GROUP BY user_id, sid
"""


def category_funnel(spark, tables_dir):
    return an.category_funnel(clean(spark, tables_dir, columns=["product_id", "event_type"]),
                              dimension(spark, tables_dir))


def weekly_retention(spark, tables_dir):
    return an.weekly_retention(valid(spark, tables_dir, ["user_id", "event_time"]))


CATEGORY_FUNNEL_SQL = f"""
WITH f AS (SELECT product_id, COUNT(*) FILTER (WHERE event_type = 'view') AS views,
                  COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
                  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM ({CLEAN_EVENTS_SQL}) c
           WHERE product_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'purchase')
           GROUP BY product_id),
s AS (SELECT p.category, SUM(views) AS views, SUM(carts) AS carts, SUM(purchases) AS purchases
      FROM (SELECT DISTINCT category, product_id FROM ({_DIM}) d) p JOIN f USING (product_id)
      GROUP BY p.category)
SELECT category, CAST(views AS BIGINT) AS views, CAST(carts AS BIGINT) AS carts,
       CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / views END AS view_to_cart,
       CASE WHEN views > 0 THEN CAST(purchases AS DOUBLE) / views END AS view_to_purchase
FROM s
"""

WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week
           FROM ({CLEAN_EVENTS_SQL}) c),
f AS (SELECT user_id, MIN(week) AS cohort_week FROM a GROUP BY user_id)
SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS weeks_after,
       CAST(COUNT(*) AS BIGINT) AS active_users
FROM a JOIN f USING (user_id) GROUP BY ALL
"""

# Exact figures, which the estimates of audience_overlap must come near.
AUDIENCE_OVERLAP_SQL = f"""
WITH u AS MATERIALIZED (
  SELECT DISTINCT CAST(date_trunc('month', event_time) AS DATE) AS month, category, user_id
  FROM ({CLEAN_EVENTS_SQL}) c JOIN ({_DIM}) d USING (product_id) WHERE category IS NOT NULL),
n AS (SELECT month, category, COUNT(*) AS users FROM u GROUP BY ALL),
s AS (SELECT month, a.category AS category_a, b.category AS category_b, COUNT(*) AS shared
      FROM u a JOIN u b USING (month, user_id) WHERE a.category < b.category GROUP BY ALL)
SELECT a.month, a.category AS category_a, b.category AS category_b, a.users AS users_a, b.users AS users_b,
       COALESCE(s.shared, 0) AS shared_users
FROM n a JOIN n b ON a.month = b.month AND a.category < b.category
LEFT JOIN s ON s.month = a.month AND s.category_a = a.category AND s.category_b = b.category
"""

BASKET_RULES_SQL = f"""
WITH e AS MATERIALIZED (SELECT user_id, product_id, event_time FROM ({CLEAN_EVENTS_SQL}) c),
f AS (SELECT *, CASE WHEN event_time - LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                          < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM e),
b AS MATERIALIZED (SELECT DISTINCT user_id, session, product_id AS p FROM (
       SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM f) x
     WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(*) AS baskets FROM (SELECT DISTINCT user_id, session FROM b) x),
s AS MATERIALIZED (
  SELECT [p] AS items, COUNT(*) AS n FROM b GROUP BY ALL
  UNION ALL SELECT [x.p, y.p], COUNT(*) FROM b x JOIN b y USING (user_id, session) WHERE x.p < y.p GROUP BY ALL
  UNION ALL SELECT [x.p, y.p, z.p], COUNT(*) FROM b x JOIN b y USING (user_id, session) JOIN b z USING (user_id, session)
            WHERE x.p < y.p AND y.p < z.p GROUP BY ALL),
r AS (SELECT list_filter(items, lambda i: i <> consequent) AS antecedent, consequent, n
      FROM (SELECT items, unnest(items) AS consequent, n FROM s WHERE len(items) > 1 AND n >= 2) x)
SELECT antecedent, consequent, r.n AS baskets, r.n / baskets AS support, r.n / a.n AS confidence,
       (r.n / a.n) / (c.n / baskets) AS lift
FROM r JOIN s a ON a.items = r.antecedent JOIN s c ON c.items = [r.consequent], n WHERE r.n >= baskets / 10000
"""
