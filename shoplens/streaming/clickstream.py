"""Incremental clickstream jobs: exactly-once deduplicated landing, and
daily funnel counts kept current as files arrive.

Both read a landing folder as a file stream (one export file, or one
`load_file=<name>` sub-folder, per day), keep their progress in a
checkpoint folder and can be stopped and restarted at any point. Lateness
is unbounded by design (an event may be re-delivered any number of days
later). Both jobs therefore keep their memory in tables partitioned by event
day, and each batch reads back only the days it touches: a batch costs what
it covers, however long the stream has run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import parse_date_text
from shoplens.functions.text import clean_text
from shoplens.plans.funnel import stage_name, stage_of, utc_day
from shoplens.sources.clickstream import CORRUPT, EVENT_SCHEMA
from shoplens.sources.tables import read_written

IDENTITY = [f.name for f in EVENT_SCHEMA.fields]
LANDING_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("load_file", T.StringType())])
SESSION_SCHEMA = T.StructType([T.StructField("event_day", T.DateType()), T.StructField("stage", T.IntegerType()),
                               T.StructField("ga_session_id", T.StringType()), T.StructField("user_pseudo_id", T.StringType())])
DEDUP_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("first_file", T.StringType())])


def read_landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 512) -> DataFrame:
    """The landing folder as a stream of rows, oldest files first. A flat
    file's name stands in for `load_file` when no sub-folder names it. A line
    that does not parse keeps its text in `_corrupt_record`."""
    stream = (spark.readStream.schema(T.StructType(LANDING_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())]))
              .option("columnNameOfCorruptRecord", CORRUPT)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false")
              .json(landing_root))
    return stream.withColumn("load_file", F.coalesce(F.col("load_file"), F.col("_metadata.file_name")))


def _event_day() -> Column:
    """Bronze partition key: the event's date when readable, else NULL."""
    return parse_date_text(clean_text(F.col("event_date")))


def _landed_rows(spark: SparkSession, bronze_path: str, days: list) -> DataFrame | None:
    """Identities already in bronze for the given event days; only those
    day partitions are read."""
    try:
        landed = spark.read.parquet(bronze_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing landed yet
    known = [d for d in days if d is not None]
    cond = F.col("event_day").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("event_day").isNull()
    return landed.where(cond).select(*IDENTITY)


def land_new_events(batch: DataFrame, bronze_path: str, rows_per_file: int = 2_000_000) -> None:
    """Write the batch's event identities that bronze does not hold yet.

    The batch's rows are grouped by identity together with those that bronze
    holds for the event days the batch touches. Copies inside the batch
    collapse to one row carrying the smallest file, and an identity already
    landed (by an earlier batch, or by an interrupted attempt at this one) is
    left out. Re-running a batch therefore writes nothing twice.

    Rows are dealt out by day, so that one shuffle serves both the grouping
    and the files: one file per day, or one per `rows_per_file` rows or so
    of a busier day.
    """
    spark = batch.sparkSession
    sizes = batch.groupBy(_event_day().alias("event_day")).agg(F.count(F.lit(1)).alias("n")).collect()  # days in one batch
    rows = batch.select(*IDENTITY, "load_file", F.lit(False).alias("_landed"))
    landed = _landed_rows(spark, bronze_path, [r.event_day for r in sizes])
    if landed is not None:
        rows = rows.unionByName(landed.select("*", F.lit(None).cast("string").alias("load_file"), F.lit(True).alias("_landed")))
    busy = [F.when(F.col("event_day").eqNullSafe(F.lit(r.event_day)), -(-r.n // rows_per_file)) for r in sizes if r.n > rows_per_file]
    share = F.pmod(F.xxhash64(*IDENTITY), F.coalesce(*busy, F.lit(1)))
    dealt = rows.withColumn("event_day", _event_day()).withColumn("_share", share).repartition("event_day", "_share")
    firsts = dealt.groupBy("event_day", "_share", *IDENTITY).agg(
        F.min("load_file").alias("first_file"), F.bool_or("_landed").alias("_landed"))
    (firsts.where(~F.col("_landed")).select(*IDENTITY, "first_file", "event_day")
     .write.mode("append").partitionBy("event_day").parquet(bronze_path))


def land_batch(batch: DataFrame, batch_id: int, bronze_path: str) -> None:
    """Land a batch's events, and keep lines that do not parse out of them: their
    text and file go to `<bronze_path>_rejected`, one folder per batch, which a
    repeated batch replaces."""
    batch = batch.persist()
    try:
        broken = batch.where(F.col(CORRUPT).isNotNull()).select("load_file", CORRUPT)
        if not broken.isEmpty():
            broken.write.mode("overwrite").parquet(f"{bronze_path.rstrip('/')}_rejected/batch={batch_id}")
        land_new_events(batch.where(F.col(CORRUPT).isNull()).drop(CORRUPT), bronze_path)
    finally:
        batch.unpersist()


def read_bronze_events(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The deduplicated bronze events, without their partition key."""
    return spark.read.parquet(bronze_path).select(*DEDUP_SCHEMA.fieldNames())


def run_clickstream_dedup(spark: SparkSession, landing_root: str, bronze_path: str,
                          checkpoint: str, files_per_batch: int = 512) -> None:
    """Land everything currently in the landing folder into bronze, each
    event identity exactly once with the first file that held it, and stop.
    Progress lives in the checkpoint, so a restart resumes where it left."""
    query = (read_landing_stream(spark, landing_root, files_per_batch)
             .writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, bronze_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def funnel_rows(stream: DataFrame) -> DataFrame:
    """Rows the clickstream gate accepts (a readable event date, no zero or
    negative campaign id), at a funnel stage, with their UTC day."""
    day = parse_date_text(clean_text(F.col("event_date")))
    ok = day.isNotNull() & (F.col("campaign_id").isNull() | (F.col("campaign_id") > 0))
    rows = stream.where(ok).select(
        stage_of(clean_text(F.col("event_name"))).alias("stage"),
        utc_day(F.col("event_timestamp")).alias("event_day"),
        clean_text(F.col("ga_session_id")).alias("ga_session_id"),
        clean_text(F.col("user_pseudo_id")).alias("user_pseudo_id"))
    return rows.where(F.col("stage").isNotNull() & F.col("event_day").isNotNull())


def count_new_sessions(batch: DataFrame, table_path: str) -> None:
    """Bring the daily funnel table up to date with a batch.

    A session counts once per day and stage however often its events are
    delivered. Those counted so far are kept by day in `<table_path>_sessions`. The
    batch is merged with those of its own days, which gives both the new counts of
    these days and the sessions to add. They are added last, so a batch that was cut
    off and runs again ends with the same counts.
    """
    spark, seen_path = batch.sparkSession, f"{table_path.rstrip('/')}_sessions"
    keys = SESSION_SCHEMA.fieldNames()
    reached = funnel_rows(batch).select(*keys).persist()
    try:
        days = [r[0] for r in reached.select("event_day").distinct().collect()]  # days in one batch
        touched = F.col("event_day").isin(days) if days else F.lit(False)
        seen = read_written(spark, seen_path, SESSION_SCHEMA).where(touched)
        sessions = reached.withColumn("_seen", F.lit(False)).unionByName(seen.withColumn("_seen", F.lit(True))).groupBy(*keys).agg(
            F.bool_or("_seen").alias("_seen")).persist()
        try:
            _write_daily_counts(sessions, table_path)
            sessions.where(~F.col("_seen")).drop("_seen").hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(seen_path)
        finally:
            sessions.unpersist()
    finally:
        reached.unpersist()


def _write_daily_counts(sessions: DataFrame, table_path: str) -> None:
    """Replace the daily funnel table's rows for the days of these sessions."""
    counts = sessions.groupBy("event_day", "stage").agg(F.count(F.lit(1)).alias("sessions"))
    counts.select("event_day", "stage", stage_name(F.col("stage")).alias("stage_name"), "sessions").hint("rebalance", "event_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(table_path)


def read_daily_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily funnel table: distinct sessions per UTC day and stage."""
    return read_written(spark, table_path, "event_day date, stage int, stage_name string, sessions bigint").select(
        "event_day", "stage", "stage_name", "sessions")


def run_daily_funnel(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                     files_per_batch: int = 512) -> None:
    """Bring the daily funnel table up to date with the landing folder and stop.
    Progress lives in the checkpoint, so a restart resumes where it left."""
    query = (read_landing_stream(spark, landing_root, files_per_batch)
             .writeStream.foreachBatch(lambda batch, batch_id: count_new_sessions(batch, table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
