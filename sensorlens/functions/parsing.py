"""Strict parsers for timestamps, numbers, CSV fields and JSON objects. Malformed input yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.functions.times import from_micros

# A date with an optional time of day (up to six fractional digits) and no time zone.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"
# A number in decimal or scientific notation, or positive or negative infinity.
NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|-?inf)\z"

_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "$"


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp, falling back to the first matching Spark datetime pattern in ``formats``."""
    # Parse as UTC so the session time zone and daylight saving time cannot affect the result.
    fallbacks = (
        F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} XXX"))
        for pattern in formats
    )
    iso_timestamp = F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return F.coalesce(
        iso_timestamp,
        *(from_micros(F.unix_micros(timestamp)) for timestamp in fallbacks),
    )


def parse_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. The slower regex runs only on lines containing a quote."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def csv_unquote(field: Column) -> Column:
    """Unquote a CSV field without trimming whitespace. Empty fields become null."""
    is_quoted = field.like('"%"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_json_members(text: Column) -> Column:
    """Parse a strict JSON object into a map of top-level members for :func:`get_json_member`; null if invalid.

    ``from_json`` alone cannot distinguish ``"1"`` from ``1`` and ignores trailing content. Every
    string is therefore prefixed with a marker before parsing, and the object must be followed directly
    by a sentinel that the input cannot forge because its key has no marker. Bare NaN and Infinity are
    accepted; the parser's alternative spellings of them are rejected.
    """
    marked = F.regexp_replace(text, _JSON_STRING, f'"\\{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":0}]'))
    parsed = F.from_json(
        wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )

    def extract_valid_object(items: Column) -> Column:
        is_complete = (F.size(items) == 2) & F.map_contains_key(F.get(items, 1), "end")
        return F.when(is_complete, F.get(items, 0))

    may_have_invalid_inf = text.contains("INF") | text.contains("+I")
    has_invalid_inf = may_have_invalid_inf & F.regexp_replace(
        text, _JSON_STRING, ""
    ).rlike(r"INF|\+I")
    return F.when(
        ~has_invalid_inf, F.transform(F.array(parsed), extract_valid_object)[0]
    )


def has_json_key(members: Column, key: str) -> Column:
    """Check whether the key is present, even if its value is JSON null."""
    return F.map_contains_key(members, _STRING_MARKER + key)


def get_json_member(members: Column, key: str) -> Column:
    """Look up a member for :func:`json_string` or :func:`json_scalar`. Duplicate keys resolve to the last value."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _STRING_MARKER + key
    ).cast("int")
    return F.get(F.reverse(F.map_values(members)), position_from_end - 1)


def json_string(member: Column) -> Column:
    """Return the unescaped value of a JSON string member, or null for other types."""
    return F.when(member.startswith(_STRING_MARKER), F.substr(member, F.lit(2)))


def json_scalar(member: Column) -> Column:
    """Return the value of a JSON string member, or the JSON text of any other member."""
    return F.coalesce(json_string(member), member)
