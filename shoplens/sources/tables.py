"""Finding and registering contract tables, and reading drifting folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path (a file or a folder), from file metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """`<root>/<name>.parquet` if it exists (file or folder), else the folder
    `<root>/<name>/` read recursively, else None."""
    root = root.rstrip("/")
    single = f"{root}/{name}.parquet"
    if _exists(spark, single):
        return spark.read.parquet(single)
    folder = f"{root}/{name}"
    if _exists(spark, folder) and not _is_file(spark, folder):
        return scan_union_by_name(spark, folder)
    return None


def load_contract_tables(spark: SparkSession, root: str, names: Iterable[str],
                         view_prefix: str = "") -> dict[str, DataFrame]:
    """Register every table found under `root` as a temporary view named
    `<prefix><table>`; missing tables are skipped. Returns what was found."""
    found = {}
    for name in names:
        df = find_table(spark, root, name)
        if df is None:
            continue
        df.createOrReplaceTempView(f"{view_prefix}{name}")
        found[name] = df
    return found


def scan_union_by_name(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       recursive: bool = True) -> DataFrame:
    """Read a folder of Parquet files whose columns differ, aligning columns
    by name and filling a column a file lacks with NULL.

    Parquet schema merging does this in the scan itself when the files agree
    on each column's type.
    """
    reader = spark.read.option("mergeSchema", "true").option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def with_source_file(df: DataFrame, col: str = "source_file") -> DataFrame:
    """Add the name of the file each row was read from."""
    return df.withColumn(col, F.col("_metadata.file_name"))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a job keeps at `path`; without rows before the job's first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
