"""Intermediate tables that several steps read, kept where every executor sees them."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder. A local session without one gets a
    temporary folder; a cluster without one is refused, because its executors
    would not see each other's files."""
    folder = checkpoint_dir(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once as compressed Parquet in the shared folder and read it
    back: later steps see the same rows, whatever executors are lost. The files
    stay until the folder is cleared, since lazy results may still read them."""
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a stored table of a few numbers per row if it has at
    most `max_rows` rows, about 50 MB; otherwise leave the join to a shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table
