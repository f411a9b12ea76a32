"""A bounded sample of labelled texts for training a classifier."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, per_label: int) -> pd.DataFrame:
    """At most `per_label` texts of each label, with `weight`, the number of rows
    each stands for. `rows` has id, text and label; null texts and labels are
    left out. Every text of a label is as likely as any other, the same rows
    give the same sample, and no group of rows is gathered to draw it: each of
    `per_label` hash buckets keeps its smallest hash."""
    drawn = rows.where("text is not null and label is not null").withColumn("draw", F.xxhash64("id", "text"))
    buckets = drawn.groupBy("label", F.pmod("draw", F.lit(per_label)).alias("bucket")).agg(F.min("draw").alias("draw"), F.count("*").alias("n"))
    picked = buckets.select("label", "draw", "n")
    texts = drawn.select("label", "draw", "text").join(F.broadcast(picked), ["label", "draw"])
    sample = texts.groupBy("label", "draw").agg(F.first("text").alias("text"), F.first("n").alias("weight"))
    return sample.toPandas().sort_values(["label", "draw"], ignore_index=True)
