"""Writing silver events with one output per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_by_file(df: DataFrame, path: str, file_col: str = "load_file",
                 time_col: str = "event_timestamp", partitions: int | None = None) -> None:
    """Overwrite `path` with one output folder per value of `file_col`, rows
    sorted by `time_col` (NULLs last) inside each output.

    Rows are range-partitioned on (file, time), so a very large file is
    split over several tasks, each writing a sorted, contiguous run of it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(file_col).asc(), F.col(time_col).asc_nulls_last()]
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(file_col).parquet(path))


def file_report(spark: SparkSession, path: str, file_col: str = "load_file",
                time_col: str = "event_timestamp") -> DataFrame:
    """Per written file: rows and the smallest and largest timestamp."""
    return spark.read.parquet(path).groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("min_ts"), F.max(time_col).alias("max_ts"))
