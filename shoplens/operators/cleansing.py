"""Cleansing helpers for locale-formatted and nested inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day_first_timestamp, parse_timestamp_text
from shoplens.functions.parsing import parse_list_column, parse_percent_column
from shoplens.functions.text import clean_text, trim_spaces

__all__ = ["flatten_event_params", "normalize_locale", "parse_list_column",
           "parse_percent_column", "yes_no_flag", "EVENT_ROOTS", "EVENT_PARAMS"]

# Values read as "yes" in spreadsheet flags, after trimming and upper-casing.
YES_VALUES = ("SIM", "S", "TRUE", "1")


def yes_no_flag(col: Column) -> Column:
    """True for SIM/S/TRUE/1 (any case, trimmed), false for anything else."""
    return F.coalesce(F.upper(trim_spaces(col.cast("string"))).isin(*YES_VALUES), F.lit(False))


def normalize_locale(orders: DataFrame) -> DataFrame:
    """Order fields in one convention: timestamps read as ISO or day first,
    status lower-cased, action codes upper-cased, yes/no flags as booleans."""
    text = trim_spaces(F.col("order_date"))
    ts = F.coalesce(parse_timestamp_text(text), parse_day_first_timestamp(text))
    return orders.select(
        "order_id", ts.alias("order_ts"),
        F.lower(trim_spaces(F.col("order_status"))).alias("status"),
        F.upper(clean_text(F.col("action_code"))).alias("action_code"),
        yes_no_flag(F.col("free_shipping")).alias("free_shipping_flag"))


EVENT_ROOTS = ("event_date", "event_timestamp", "event_name", "user_id", "user_pseudo_id")
EVENT_PARAMS = ("ga_session_id", "product_id", "page_location", "source", "medium", "campaign",
                "campaign_id", "transaction_id")


def _param(name: str) -> Column:
    """The first event parameter with this key: its string value, else its
    integer value as text, else NULL."""
    hit = F.try_element_at(F.filter("event_params", lambda p: p["key"] == F.lit(name)), F.lit(1))
    return F.coalesce(hit["value"]["string_value"], hit["value"]["int_value"].cast("string"))


def flatten_event_params(nested: DataFrame) -> DataFrame:
    """Nested export events (a `geo` struct and an `event_params` key/value
    list) to the flat event schema; parameters are read with higher-order
    functions, row by row, with no explode and no shuffle."""
    return nested.select(*EVENT_ROOTS, F.col("geo.region").alias("region"),
                         *[_param(p).alias(p) for p in EVENT_PARAMS])
