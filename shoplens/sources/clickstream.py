"""Landing daily clickstream export files, and their per-file manifest."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import parse_date_text
from shoplens.functions.text import trim_spaces

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"

# The clickstream export's declared schema, as it lands (dates as text,
# epoch-microsecond timestamps, ids as text except user and campaign).
EVENT_SCHEMA = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ga_session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("page_location", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
])

MANIFEST_SCHEMA = "file string, status string, rows bigint, bad_rows bigint"


def landing_units(spark: SparkSession, landing_root: str, prefix: str = "load_file=") -> dict[str, str]:
    """Export files in a folder, by name: plain files, or Hive-style
    sub-folders `<prefix><name>` holding one export each."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    units = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory() and name.startswith(prefix):
            units[name.split("=", 1)[1]] = status.getPath().toString()
        elif status.isFile():
            units[name] = status.getPath().toString()
    return units


# What Spark's errors say of a file that is damaged, cut off or of another format.
UNREADABLE = ("FAILED_READ_FILE", "EOFException", "ZipException", "not a gzip file", "incorrect header check", "Unexpected end of input stream")


def read_event_files(spark: SparkSession, landing_root: str, paths: list[str],
                     schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read newline-delimited JSON exports with the declared schema; a line
    that does not parse keeps its text in `_corrupt_record`, and a file that
    cannot be read to its end fails the job. Each row carries the name of the export it came from in `source_file`."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (spark.read.schema(with_corrupt)
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .option("ignoreCorruptFiles", "false")
          .option("basePath", landing_root)
          .json(paths))
    name = F.col("load_file") if "load_file" in df.columns else F.col("_metadata.file_name")
    out = df.withColumn("source_file", name)
    return out.drop("load_file") if "load_file" in df.columns else out


def ingest_clickstream_files(spark: SparkSession, landing_root: str, bronze_path: str,
                             landed: Iterable[str] = ()) -> DataFrame:
    """Land each new export file of a landing folder as its own bronze
    output (a partition of `bronze_path`) and report it.

    Files whose name is in `landed`, or that bronze already holds as a
    partition, are skipped; each landed file's partition is replaced, not
    appended to (dynamic partition overwrite), so a retried or repeated run
    lands nothing twice. All new files are read by one distributed scan and
    written by one job; the manifest is computed from what was written. If
    that job fails, the files are halved until those that can't be read stand
    alone: they are reported as `failed`, nothing of them is landed, and the next
    run tries them again. An empty file is `ok` with 0 rows. No new file gives an
    empty report and a warning.
    """
    done = set(landed) | set(landing_units(spark, bronze_path, prefix="source_file="))
    todo = {n: p for n, p in landing_units(spark, landing_root).items() if n not in done}
    if not todo:
        log.warning("no new clickstream files to land under %s", landing_root)
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    failed = _land(spark, landing_root, bronze_path, sorted(todo.values()))
    report = spark.createDataFrame([(name, path in failed) for name, path in todo.items()], "file string, failed boolean")
    if landing_units(spark, bronze_path, prefix="source_file="):
        counts = spark.read.parquet(bronze_path).join(report.withColumnRenamed("file", "source_file"), "source_file").groupBy(
            F.col("source_file").cast("string").alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(CORRUPT).isNotNull()).alias("bad_rows"))
        report = report.join(counts, "file", "left")
    else:
        report = report.withColumns({"rows": F.lit(None).cast("long"), "bad_rows": F.lit(None).cast("long")})
    bad = F.coalesce("bad_rows", F.lit(0))
    return report.select("file", F.when(F.col("failed"), "failed").when(bad == 0, "ok").otherwise("partial").alias("status"),
                         F.coalesce("rows", F.lit(0)).alias("rows"), bad.alias("bad_rows"))


def _land(spark: SparkSession, landing_root: str, bronze_path: str, paths: list[str]) -> set[str]:
    """Write these files to bronze in one job; returns those that can't be read."""
    # The scan gives each task whole exports, or a part of a very large one, so
    # every export gets its own output without a shuffle.
    try:
        (read_event_files(spark, landing_root, paths)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(bronze_path))
    except Exception as error:
        if not any(sign in str(error) for sign in UNREADABLE):
            raise
        if len(paths) == 1:
            log.warning("could not read %s: %s", paths[0], str(error).split("\n")[0])
            return set(paths)
        half = len(paths) // 2
        return _land(spark, landing_root, bronze_path, paths[:half]) | _land(spark, landing_root, bronze_path, paths[half:])
    return set()


def ingest_manifest(events: DataFrame, file_col: str = "load_file") -> DataFrame:
    """Per landed file: rows, rows with an unreadable event date, the event
    date range, and rows dated before the day in the file name
    (`ga_export_yyyyMMdd...`)."""
    day = parse_date_text(trim_spaces(F.col("event_date")))
    file_day = F.try_to_date(F.regexp_extract(F.col(file_col), r"ga_export_(\d{8})", 1), "yyyyMMdd")
    return events.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day.isNull()).alias("bad_date_rows"),
        F.min(day).alias("first_event_date"),
        F.max(day).alias("last_event_date"),
        F.count_if(day < file_day).alias("late_rows"))
