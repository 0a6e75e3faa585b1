"""Decoding of message payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake import schemas

NOTIFICATION_PREFIX = "New user created: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_to_string(value: Column | str) -> Column:
    """Message bytes as a string, without validation (invalid bytes kept as is)."""
    return _col(value).cast("string")


def decode_utf8_lenient(value: Column | str) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def decode_utf8_strict(value: Column | str) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


# ISO-8601 date and time with an optional fraction and an optional offset.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_LAST_SECOND = 9_000_000_000_000  # microseconds beyond this do not fit in a timestamp


def _event_timestamp(value: Column) -> Column:
    """The instant of a JSON value: ISO-8601 text (UTC without an offset) or whole epoch seconds."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    zoned = F.when(F.regexp_like(text, F.lit(r"(Z|[+-]\d{2}:\d{2})$")), text).otherwise(F.concat(text, F.lit("Z")))
    seconds = F.try_variant_get(value, "$", "bigint")
    return (F.when((kind == "STRING") & F.regexp_like(text, F.lit(_TIMESTAMP_TEXT)), zoned.try_cast("timestamp"))
            .when((kind == "BIGINT") & (F.abs(seconds) < _LAST_SECOND), F.timestamp_seconds(seconds)))


def _whole_object(text: Column, kind: str) -> Column:
    """The text as ``kind`` (a struct or map) if it is exactly one JSON object, else null."""
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # As elements of an array, text after the object makes the whole unreadable ...
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", strict)
    # ... unless it closes the array itself. Then it can't be right as the value of a field too.
    field = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    closes = F.regexp_like(text, F.lit(r"\}[^\]]*\]"))
    whole = F.when(~closes | field.isNotNull(), objects)
    return _once(whole, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_event_json(text: Column | str) -> Column:
    """Parse a user-event JSON object into the five-field payload struct.

    Text that is not exactly one JSON object gives all-null fields, a JSON
    number in a string field becomes its decimal text, and a timestamp that is
    neither ISO-8601 text nor integer epoch seconds nulls only that field.
    Text without a zone is read as UTC, whatever the session zone is.
    """
    fields = schemas.EVENT_PAYLOAD.fieldNames()
    kinds = ", ".join(f"`{f}` {'variant' if f == 'timestamp' else 'string'}" for f in fields)
    return _once(_whole_object(_col(text), f"struct<{kinds}>"), lambda one: F.struct(
        *[(_event_timestamp(one[f]) if f == "timestamp" else one[f]).alias(f) for f in fields]))


_FIRST_MILLISECONDS = 100_000_000_000  # numbers from here on count as milliseconds


def parse_event_tolerantly(text: Column | str) -> Column:
    """As ``parse_event_json``, for payloads that it refuses.

    An array that holds one object counts as that object. A field may be spelt
    in another case, unless several such spellings occur. A numeric timestamp may
    have a fraction, and large numbers count as epoch milliseconds.
    """
    one = F.regexp_replace(_col(text), r"^\s*\[([\s\S]*)\]\s*$", "$1")

    def pick(entries: Column, name: str) -> Column:
        exact = F.filter(entries, lambda e: e["key"] == name)
        other = F.filter(entries, lambda e: F.lower(e["key"]) == name)
        spellings = F.size(F.array_distinct(F.transform(other, lambda e: e["key"])))
        return F.when(F.size(exact) > 0, F.element_at(exact, -1)["value"]).when(
            spellings == 1, F.element_at(other, -1)["value"])

    def instant(value: Column) -> Column:
        number = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                        F.try_variant_get(value, "$", "decimal(38,12)"))
        micros = number * F.when(F.abs(number) >= _FIRST_MILLISECONDS, 1000).otherwise(1_000_000)
        micros = F.when(F.abs(micros) < _LAST_SECOND * 1_000_000, micros.cast("bigint"))
        return F.coalesce(F.timestamp_micros(micros), _event_timestamp(value))

    texts, values = (F.map_entries(_whole_object(one, f"map<string, {kind}>")) for kind in ("string", "variant"))
    return _once(F.struct(texts.alias("texts"), values.alias("values")), lambda both: F.struct(*[
        (_once(pick(both["values"], f), instant) if f == "timestamp" else pick(both["texts"], f)).alias(f)
        for f in schemas.EVENT_PAYLOAD.fieldNames()]))


def format_notification(email: Column | str) -> Column:
    """The announcement text for a new user; null when the e-mail is null."""
    return F.concat(F.lit(NOTIFICATION_PREFIX), _col(email))
