"""Column profiles: numeric summaries and categorical frequencies.

Quantiles are exact (linear interpolation between closest ranks, as pandas
computes them) and distributed: distinct values are counted, then ranked with
range partitions and offsets, so no task or driver ever holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

NUMERIC_PROFILE = ("column_name string, count bigint, mean double, std double, min double, "
                   "q25 double, q50 double, q75 double, max double")


def _long_form(df: DataFrame, cols: Sequence[str], cast: str) -> DataFrame:
    """(column_name, value) rows for the listed columns, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def value_ranks(values: DataFrame, group: str) -> DataFrame:
    """Each distinct `value` of a group with the ranks its rows take up when
    the group is sorted, `first_rank` to `last_rank` of `size`.

    Equal values are counted before anything is sorted, so a value that most
    rows share is one row here. Tasks then hold ranges of distinct values."""
    counted = values.groupBy(group, "value").agg(F.count("*").alias("_rows"))
    n = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counted.repartitionByRange(n, group, "value").withColumn("_part", F.spark_partition_id()))
    # One row per task, plus one per group.
    parts = ranged.groupBy(group, "_part").agg(F.sum("_rows").alias("_part_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_part_rows").over(Window.partitionBy(group)).alias("size"))
    so_far = Window.partitionBy(group, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_rows").over(so_far)
    return ranged.join(F.broadcast(parts), [group, "_part"]).select(
        group, "value", (last - F.col("_rows") + 1).alias("first_rank"), last.alias("last_rank"), "size")


def exact_quantiles(values: DataFrame, group: str, probs: Sequence[float]) -> DataFrame:
    """Per group, the p-quantiles of `value` by linear interpolation: the
    value at position p × (n − 1) of the sorted values."""
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("size") - 1) * F.lit(p)
        lo = F.floor(pos) + 1
        v_lo, v_hi = (F.max(F.when(rank.between(F.col("first_rank"), F.col("last_rank")), F.col("value")))
                      for rank in (lo, lo + 1))
        f = F.max(pos - F.floor(pos))
        aggs.append(F.when(v_hi.isNull(), v_lo).otherwise(v_lo + (v_hi - v_lo) * f).alias(f"_q{i}"))
    return value_ranks(values, group).groupBy(group).agg(*aggs)


def profile_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                    accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each
    numeric column (NULLs ignored).

    Quartiles are exact by default (a distributed sort). With `exact=False`
    they come from mergeable quantile sketches in the same aggregate: each
    is a value of the column whose rank is within count / `accuracy` of the
    exact position, which costs no sort at all on very large tables.
    """
    values = _long_form(df, cols, "double")
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    if exact:
        q = exact_quantiles(values, "column_name", (0.25, 0.5, 0.75))
    else:
        sketch = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
        q = values.groupBy("column_name").agg(sketch.alias("_qs")).select(
            "column_name", *[F.col("_qs")[i].alias(f"_q{i}") for i in range(3)])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q0").alias("q25"), F.col("_q1").alias("q50"), F.col("_q2").alias("q75"), "max")


CATEGORICAL_PROFILE = "column_name string, count bigint, distinct bigint, top string, freq bigint"


def profile_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties to the
    smallest, binary order) and its frequency, per text column."""
    values = _long_form(df, cols, "string")
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v")))
    stats = freq.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"), best.alias("_best"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.col("_best.v").alias("top"), (-F.col("_best.neg")).cast("bigint").alias("freq"))
