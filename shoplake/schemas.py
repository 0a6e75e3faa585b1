"""Declared schemas of the shop's tables and messages (no inference anywhere)."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("imgUrl", T.StringType()),
    T.StructField("productURL", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("listPrice", T.DoubleType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("isBestSeller", T.BooleanType()),
    T.StructField("boughtInLastMonth", T.LongType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS_DIMENSION = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("isBestSeller", T.BooleanType()),
    T.StructField("boughtInLastMonth", T.LongType()),
    T.StructField("category", T.StringType()),
])

# The JSON payload of a user event; every field is nullable and names are
# case-sensitive.
EVENT_PAYLOAD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
])

# Record layout of a message log (the columns a Kafka source produces).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CATALOG_UPDATES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "event_messages": MESSAGE,
    "notice_messages": MESSAGE,
    "users": USERS,
    "signups": SIGNUPS,
    "catalog_lines": CATALOG_LINES,
    "catalog_updates": CATALOG_UPDATES,
}
