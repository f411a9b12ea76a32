"""Parsers for loosely formatted spreadsheet cells, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import trim_spaces


# Text that Spark would also cast, such as nan, inf or 12d, is no number here.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def _plain_number(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_list_column(col: Column) -> Column:
    """'1; 2,x,,3.9' → [1, 2, 3]: split on ',' or ';', trim, drop blanks and
    junk, truncate decimals to integers. NULL gives an empty list."""
    parts = F.split(F.coalesce(col.cast("string"), F.lit("")), r"[,;]")
    numbers = F.transform(parts, lambda p: _plain_number(trim_spaces(p)))
    kept = F.filter(numbers, lambda x: x.isNotNull())
    return F.transform(kept, lambda x: F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long"))


def parse_percent_column(col: Column, default: float = 0.0) -> Column:
    """'12,5%' → 0.125, '50' → 0.5: a decimal comma is read as a point; a
    '%' divides by 100, and a value still above 1 is divided by 100 again;
    the result is clamped to [0, 1]. Blank or junk text gives `default`."""
    text = trim_spaces(col.cast("string"))
    has_pct = text.contains("%")
    number = _plain_number(trim_spaces(F.translate(F.regexp_replace(text, "%", ""), ",", ".")))
    once = F.when(has_pct, number / 100).otherwise(number)
    scaled = F.when(once > 1, once / 100).otherwise(once)
    # greatest/least skip NULLs, so clamp only parsed values.
    clamped = F.when(scaled.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))
    return F.coalesce(clamped, F.lit(float(default)))
