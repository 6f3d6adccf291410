"""Splitting and typing comma-separated lines with built-in column functions.

A line splits on commas outside double quotes. A field enclosed in double quotes
loses them and ``""`` inside becomes one quote; other fields keep their spaces.
``\\N`` is NULL; an empty text field is empty text and an empty numeric field is
NULL. All of it runs as JVM expressions, with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma is outside quotes when an even number of quotes follows it (the line
# is first given an even number of quotes). The quantifiers are possessive: the
# matcher then neither backtracks nor recurses, however many quotes a line has.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
NULL_MARK = "\\N"

# Valid numeric field text; any number of leading zeros is fine.
PRICE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"
RATING_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
COUNT_PATTERN = r"\A-?[0-9]+\z"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def split_fields(line: Column, quotes: Column | None = None) -> Column:
    """Array of raw fields, split on commas outside double quotes.

    An unbalanced last quote opens a field that runs to the end of the line.
    ``quotes`` is the line's quote count, when already computed.
    """
    n = quote_count(line) if quotes is None else quotes
    odd = n % 2 == 1
    balanced = F.split(F.concat(line, F.lit('"')), _SPLIT_OUTSIDE_QUOTES, -1)
    unbalanced_fix = F.concat(
        F.slice(balanced, 1, F.size(balanced) - 1),
        F.array(F.regexp_replace(F.element_at(balanced, -1), r'"\z', "")),
    )
    # Lines without quotes, the common case, split on every comma.
    return (
        F.when(n == 0, F.split(line, ",", -1))
        .when(odd, unbalanced_fix)
        .otherwise(F.split(line, _SPLIT_OUTSIDE_QUOTES, -1))
    )


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes and turn ``""`` into ``"``."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def text_value(field: Column) -> Column:
    """Field text as a string value: ``\\N`` is NULL, empty stays empty."""
    return F.when(field != NULL_MARK, field)


def numeric_text(field: Column) -> Column:
    """Field text of a numeric column: ``\\N`` and empty are NULL."""
    return F.when((field != NULL_MARK) & (field != ""), field)


def is_valid_number(text: Column, pattern: str, data_type: str) -> Column:
    """True for NULL text, or text that matches the pattern and fits the column's type."""
    return text.isNull() | (text.rlike(pattern) & text.try_cast(data_type).isNotNull())
