"""Order date parsing and calendar attributes.

Order dates arrive as day-month-year text. Valid text is a day of one or two
digits, a dash, a month of one or two digits, a dash and a four-digit year that
together name a real calendar day. Everything else becomes NULL rather than an
error, so one bad row never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DATE_FORMAT = "d-M-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: Column | str, fmt: str = DATE_FORMAT, pattern: str = DATE_TEXT_PATTERN) -> Column:
    """Day-month-year text to a date; NULL for anything that is not a real day."""
    t = _col(text)
    return F.when(t.rlike(pattern), F.try_to_date(t, fmt))


def is_invalid_date_text(text: Column | str) -> Column:
    """True where the text is present but does not convert to a date."""
    t = _col(text)
    return t.isNotNull() & parse_order_date(t).isNull()


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    c = _col(d)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name, such as ``March``."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English weekday name, such as ``Sunday``."""
    return F.date_format(_col(d), "EEEE")
