"""Column expressions shared by the jobs; all built-in Spark functions."""

from shoplake.functions.payload import (
    decode_utf8_lenient,
    decode_utf8_strict,
    format_notification,
    parse_event_json, parse_event_tolerantly,
    payload_to_string,
)
from shoplake.functions.time import utc_date, utc_hour, iso_weekday

__all__ = [
    "decode_utf8_lenient",
    "decode_utf8_strict",
    "format_notification",
    "parse_event_json", "parse_event_tolerantly",
    "payload_to_string",
    "utc_date",
    "utc_hour",
    "iso_weekday",
]
