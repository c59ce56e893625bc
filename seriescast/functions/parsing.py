"""Strict parsers for dates, numbers and CSV text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import as_column, finite

# Spark's casts also accept "2024-1-5", "21.5f", "0x1p3" and "NaN", so validate the format before casting.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_COUNT_PATTERN = r"\A\d{1,9}\z"
_BLANK_READING_PATTERN = r"\A\s*+(?:NaN)?\s*+\z"
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format. The year must be 1 or later."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional sign and exponent, ignoring surrounding ASCII whitespace."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_count(text: Column | str) -> Column:
    """Parse a non-negative integer of one to nine ASCII digits."""
    text = as_column(text)
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def parse_numbers(text: Column | str) -> Column:
    """Parse comma-separated numbers into an array, with null for each invalid token."""
    return F.transform(F.split(text, ","), parse_number)


def is_blank_reading(text: Column | str) -> Column:
    """Check whether a field represents a missing reading (blank or ``NaN``)."""
    return as_column(text).rlike(_BLANK_READING_PATTERN)


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed or carriage return."""
    return F.substring_index(F.substring_index(text, "\n", 1), "\r", 1)


def split_lines(text: Column | str) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    text = as_column(text)
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(F.split(body, r"[\r\n]+"), "")


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
