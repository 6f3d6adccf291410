"""Column expressions shared by the operators."""

from starmart.functions.buckets import spend_bucket
from starmart.functions.dates import (
    day_name,
    is_invalid_date_text,
    month_name,
    parse_order_date,
    sunday_week,
)
from starmart.functions.numeric import mean, ratio
from starmart.functions.text import key_name, text_key, with_text_keys

__all__ = [
    "day_name",
    "is_invalid_date_text",
    "key_name",
    "mean",
    "month_name",
    "parse_order_date",
    "ratio",
    "spend_bucket",
    "sunday_week",
    "text_key",
    "with_text_keys",
]
