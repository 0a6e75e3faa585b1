"""User events: parsing message logs, validation, the clean and quarantine layers.

The message log has the layout of a Kafka source (key, value, topic,
partition, offset, timestamp, timestampType). A row that repeats an earlier
(topic, partition, offset) is a landing copy of the same message.

Functions without an aggregation work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import decode_utf8_lenient, parse_event_json, parse_event_tolerantly

PAYLOAD_FIELDS = ["user_id", "event_type", "product_id", "timestamp", "ip_address"]
MESSAGE_ID = ["topic", "partition", "offset"]

# Interaction weights of implicit feedback by event type (other types weigh 0).
INTERACTION_WEIGHTS = {"view": 1, "wishlist": 2, "add_to_cart": 3, "purchase": 5}


def parse_payload(messages: DataFrame, keep: list[str] | None = None, parse=parse_event_json) -> DataFrame:
    """One parsed event per message: the five payload fields plus ``keep`` columns."""
    keep = list(keep or [])
    # The parse runs inside a generator (inline of a one-element array): a
    # filter on the parsed fields cannot be pushed below it, so Catalyst never
    # copies the JSON parse into each predicate; each payload is parsed once.
    parsed = parse(decode_utf8_lenient("value"))
    return messages.select(*keep, F.inline(F.array(parsed)))


def all_fields_null() -> Column:
    """True when all five payload fields are null (an unreadable message)."""
    present = F.col(PAYLOAD_FIELDS[0]).isNotNull()
    for f in PAYLOAD_FIELDS[1:]:
        present = present | F.col(f).isNotNull()
    return ~present


def quarantine_reason(message_time: Column | str = "message_time") -> Column:
    """Why a parsed message is not a clean event, or null when it is one.

    The first reason that applies: all five fields null, then a missing user,
    event type or timestamp, then a timestamp later than the message time.
    """
    mt = F.col(message_time) if isinstance(message_time, str) else message_time
    return (F.when(all_fields_null(), F.lit("unparsed"))
            .when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
            .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
            .when(F.col("timestamp") > mt, F.lit("future_timestamp")))


def normalized_event_type(c: Column | str = "event_type") -> Column:
    """Event type with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def parsed_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Parse a message log and label each message with its quarantine reason.

    Columns: topic, partition, offset, message_time, [value], the five payload
    fields and ``reason`` (null for a clean event). Parsing happens before any
    shuffle so that later shuffles move the narrow parsed fields, not the
    payload bytes.
    """
    keep = ["topic", "partition", "offset", F.col("timestamp").alias("message_time")]
    if keep_value:
        keep.append("value")
    parsed = parse_payload(messages, keep)
    return parsed.withColumn("reason", quarantine_reason("message_time"))


CLEAN_COLUMNS = ["partition", "offset", "user_id", "event_type", "product_id", "ip_address",
                 "event_time"]


def to_clean(labelled: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean events of labelled messages, in the clean-layer layout."""
    extra = list(extra or [])
    return (labelled.where(F.col("reason").isNull())
            .select("partition", "offset", "user_id",
                    normalized_event_type("event_type").alias("event_type"),
                    "product_id", "ip_address", F.col("timestamp").alias("event_time"),
                    *extra))


def recovered_events(refused: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean events from refused messages whose payload a tolerant parse can read."""
    keep = list(dict.fromkeys(["partition", "offset", "message_time", *(extra or [])]))
    parsed = parse_payload(refused, keep, parse_event_tolerantly)
    return to_clean(parsed.withColumn("reason", quarantine_reason("message_time")), extra)


def to_quarantine(labelled: DataFrame) -> DataFrame:
    """The refused messages with their raw payload and reason."""
    return labelled.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def clean_events(messages: DataFrame, extra: list[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Clean events of a (batch) message log: distinct offsets, valid, normalised.

    ``columns`` limits the output to the clean-layer columns a caller needs;
    ``extra`` adds columns of the labelled messages such as ``message_time``
    or ``value``. Copies of a message are identical rows, so repeated offsets
    are dropped by a hash ``distinct`` over the offset keys and just those
    columns: the validity filter runs first, the map side merges copies, and
    the shuffle moves only narrow parsed fields.
    """
    extra = list(extra or [])
    wanted = list(columns or CLEAN_COLUMNS) + [c for c in extra if c not in (columns or CLEAN_COLUMNS)]
    labelled = parsed_messages(messages, keep_value="value" in extra)
    clean = to_clean(labelled, extra + ["topic"])
    keys = [c for c in MESSAGE_ID if c not in wanted]
    return clean.select(*keys, *wanted).distinct().select(*wanted)


def valid_events(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the clean events with copies of a message kept.

    For results that copies cannot change (distinct counts, extremes); it needs
    no shuffle.
    """
    return to_clean(parsed_messages(messages)).select(*columns)


def distinct_messages(labelled: DataFrame, columns: list[str]) -> DataFrame:
    """Labelled messages with repeated offsets dropped, limited to ``columns``."""
    keys = [c for c in MESSAGE_ID if c not in columns]
    return labelled.select(*keys, *columns).distinct().select(*columns)


def ingest_events(messages: DataFrame) -> DataFrame:
    """The typed event table: one row per message with the five payload fields."""
    return parse_payload(messages)
