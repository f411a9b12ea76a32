"""A table kept by month and brought up to date without rewriting what is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_written

MONTH = "month_end"


def month_prints(table: DataFrame) -> DataFrame:
    """Rows and a fingerprint per month. The fingerprint adds up row hashes, so the
    order of rows doesn't matter and repeated rows count."""
    columns = [c for c in table.columns if c != MONTH]
    return table.groupBy(MONTH).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("print"))


def refresh_by_month(spark: SparkSession, table: DataFrame, path: str, date_col: str) -> DataFrame:
    """Make the table kept at `path`, one folder per month of `date_col`, equal to
    `table` and rewrite only the months that differ; the first run writes them all.
    Returns each month's rows before and after and whether it was rewritten. Dates
    must not be missing."""
    new = table.withColumn(MONTH, F.last_day(date_col))
    before = month_prints(read_written(spark, path, new.schema))
    differs = ~(F.col("b.rows").eqNullSafe(F.col("a.rows")) & F.col("b.print").eqNullSafe(F.col("a.print")))
    months = before.alias("b").join(month_prints(new).alias("a"), MONTH, "full").select(
        MONTH, F.coalesce("b.rows", F.lit(0)).alias("rows_before"), F.coalesce("a.rows", F.lit(0)).alias("rows_after"), differs.alias("rewritten"))
    rows = months.collect()  # one per month
    changed = [r[MONTH] for r in rows if r.rewritten and r.rows_after]
    if changed:
        new.where(F.col(MONTH).isin(changed)).hint("rebalance", MONTH).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    for month in (r[MONTH] for r in rows if r.rewritten and not r.rows_after):
        new.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH}={month}")
    return spark.createDataFrame(rows, months.schema)
