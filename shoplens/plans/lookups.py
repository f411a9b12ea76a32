"""Lookups that must not multiply rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_lookup(df: DataFrame, key: Sequence[str], values: Sequence[str], what: str) -> DataFrame:
    """`df` reduced to one row per key; a key that occurs twice makes the
    job fail with a clear message instead of multiplying the rows it is
    joined to. Rows with a NULL key part never match and are dropped."""
    present = df.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False)) \
        if len(key) > 1 else df.where(F.col(key[0]).isNotNull())
    grouped = present.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_lookup_rows"),
        *[F.min(v).alias(v) for v in values])
    msg = F.concat(F.lit(f"duplicated lookup key in {what}: "),
                   F.to_json(F.struct(*[F.col(k) for k in key])))
    guard = F.when(F.col("_lookup_rows") > 1, F.raise_error(msg))
    return grouped.select(*key, *[F.coalesce(guard, F.col(v)).alias(v) for v in values])
