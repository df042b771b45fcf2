"""Strict parsing, casting and serialization of CSV fields.

Spark's CSV reader repairs malformed quoting, skips blank records and reads ``1,5`` as 15. A load must
reject such input and report the reason, so records are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import DATE, INT, MONEY, STRING, TIMESTAMP_NTZ

# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+'

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?"
_TYPE_PATTERNS = {
    INT: r"[+-]?\d+",
    MONEY: r"[+-]?\d+(\.\d+)?",
    TIMESTAMP_NTZ: _TIMESTAMP_PATTERN,
    DATE: _TIMESTAMP_PATTERN,
}


def split_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Returns null for malformed quoting or invalid UTF-8."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return (
        F.when(~F.is_valid_utf8(record), None)
        .when(is_plain, F.split(record, ","))
        .when(F.array_join(fields, ",") == record, fields)
    )


def join_record(values: Iterable[Column]) -> Column:
    """Serialize values to a CSV record that parses back to the same values. Fields are quoted only when needed."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(text.isNull(), "")
            .when((text == "") | text.rlike(r'[",\r\n]'), quoted)
            .otherwise(text)
        )

    return F.concat_ws(",", *[format_field(value.cast(STRING)) for value in values])


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null, whereas ``""`` becomes an empty string."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a valid field to ``data_type``. Money is rounded half away from zero and dates drop the time part."""
    if data_type == STRING:
        return text
    if data_type == DATE:
        return cast_field(text, TIMESTAMP_NTZ).cast(DATE)
    return F.trim(text).try_cast(data_type)


def is_invalid(text: Column, data_type: str) -> Column:
    """Return whether a field is non-null and not a valid ``data_type`` value."""
    if data_type == STRING:
        return F.lit(False)
    return text.isNotNull() & (
        ~text.rlike(rf"\A *{_TYPE_PATTERNS[data_type]} *\z")
        | cast_field(text, data_type).isNull()
    )
