"""Column expressions: parsing raw text, calendar arithmetic and geometry."""

from martspark.functions.dates import calendar_days, month_start
from martspark.functions.parsing import (
    is_decimal_text,
    parse_coordinate,
    parse_integer,
    parse_money,
    parse_timestamp,
    trim_spaces,
)

__all__ = [
    "calendar_days",
    "month_start",
    "is_decimal_text",
    "parse_coordinate",
    "parse_integer",
    "parse_money",
    "parse_timestamp",
    "trim_spaces",
]
