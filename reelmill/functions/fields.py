"""Strict parsers for the fields of a text line.

A plain cast is too permissive for raw input: it accepts ``NaN``, ``1.5d`` and hexadecimal numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for validating each field type.
IDENTIFIER_PATTERN = "[0-9]{1,18}"
CLASS_LABEL_PATTERN = "[0-9]{1,9}"
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"
RATING_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def padded(pattern: str) -> str:
    """Extend ``pattern`` to allow leading and trailing spaces."""
    return f" *+{pattern} *+"


def matches(text: Column, pattern: str) -> Column:
    """Return true if ``pattern`` matches the entire text."""
    return text.rlike(rf"^(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return F.trim(text) == ""


def text_field(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def decimal_field(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent, returning null if invalid."""
    value = text.try_cast("double")
    return F.when(
        matches(text, padded(DECIMAL_PATTERN)) & (F.abs(value) < float("inf")), value
    )


def label_field(text: Column) -> Column:
    """Parse a class label of up to nine digits, returning null if invalid."""
    return F.when(matches(text, padded(CLASS_LABEL_PATTERN)), text.try_cast("int"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds as a UTC TIMESTAMP_NTZ, returning null if invalid. Ignores the session time zone."""
    seconds = F.when(
        matches(text, padded(EPOCH_SECONDS_PATTERN)), text.try_cast("bigint")
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def unquote_csv_field(text: Column) -> Column:
    """Unquote a well-formed CSV field, returning null if the result is empty."""
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return text_field(F.when(text.startswith('"'), unquoted).otherwise(text))


def quote_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting values that might not otherwise round-trip.

    Besides delimiters and line breaks, this covers byte order marks, which readers strip at the start of a file.
    """
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(
        F.when(text.rlike(r'[",\x00-\x1f\ufeff]'), quoted), text, F.lit("")
    )
