"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shoplens.functions.dates import (
    last_day_of,
    month_ends,
    parse_date_text,
    parse_day_first_timestamp,
    parse_timestamp_text,
)
from shoplens.functions.money import MONEY, money, money_share, to_money
from shoplens.functions.text import clean_text, trim_spaces

__all__ = [
    "MONEY",
    "clean_text",
    "last_day_of",
    "money",
    "money_share",
    "month_ends",
    "parse_date_text",
    "parse_day_first_timestamp",
    "parse_timestamp_text",
    "to_money",
    "trim_spaces",
]
