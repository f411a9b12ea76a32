"""Spark session settings the jobs are written for, and lineage helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume. With
    `master=None` the master comes from the environment (spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's content so that several consumers see the same rows.

    With a shared checkpoint folder the rows are written there and lineage is
    cut, which survives the loss of executors. Without one the rows are
    persisted to memory and disk; a lost block is then recomputed from the
    (deterministic) lineage.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession) is not None:
        # Persisting first lets the checkpoint write the rows computed for
        # its own count instead of computing them a second time.
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    kept.count()
    return kept


def output_root(spark: SparkSession, name: str) -> str:
    """A folder for tables written by a named job, under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/shoplens/{name}"
