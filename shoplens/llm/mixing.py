"""Mix the documents of several sources to target weights, to the word.

A source's target is met by whole passes over the source and a remaining
budget. The remaining budget is spread over all document lengths in proportion,
and a bounded knapsack over the lengths still left closes the last gap. Which
documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

WORDS = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 12  # documents of one source and length are ranked in 4,096 slices


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`docs` with the columns mix_size (words), mix_source_size, mix_target (of
    its source, in words), mix_copies (how often the mix takes the document) and
    mix_taken (words taken).

    Sources in code-point order, null last, get `weights` in turn and share as
    many words as there are. No target exceeds `max_repeats` times its source;
    the excess is shared among the others by weight. Null and empty texts have
    no words and are taken 0 times. Repeated rows are documents of their own.
    The same rows and seed give the same mix.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    name = dict(zip(docs.columns, names, strict=True))
    rows = docs.toDF(*names).withColumns({
        "size": F.coalesce(F.regexp_count(name[text_col], F.lit(WORDS)), F.lit(0)).cast("long"),
        "origin": F.coalesce(F.concat(F.lit("="), F.col(name[source_col]).cast("string")), F.lit("")),
        "draw": F.xxhash64(F.lit(seed), name[id_col], name[text_col])}).withColumn(
        "slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS).cast("int"))

    slices = stored(rows.groupBy("origin", "size", "slice").agg(F.count("*").alias("n")))
    sources = _targets(slices.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats)
    lengths = slices.groupBy("origin", "size").agg(F.sum("n").alias("n")).join(sources, "origin")
    chosen = lengths.groupBy("origin").applyInPandas(
        _fit_lengths, "origin string, size long, source_size long, target double, passes long, extra long")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("origin", "size").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    # Slices are filled in order, so only the last one is taken in part.
    shares = slices.withColumn("before", before).join(chosen, ["origin", "size"]).withColumn(
        "share", F.col("extra") - F.col("before")).drop("n", "before", "extra")

    rank = F.row_number().over(Window.partitionBy("origin", "size", "slice").orderBy("draw"))
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("rank") <= F.col("share")).cast("long")).otherwise(0)
    return rows.withColumn("rank", rank).join(shares, ["origin", "size", "slice"]).withColumn("copies", copies).select(
        *[F.col(new).alias(old) for old, new in name.items()],
        F.col("size").alias("mix_size"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.col("copies").alias("mix_copies"), (F.col("copies") * F.col("size")).alias("mix_taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as `plan_mix` takes it, with the
    columns of `docs`."""
    return plan_mix(docs, **options).where("mix_copies > 0").withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def _targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add each source's target. The table has one row per source, so its
    windows run in one task.

    With sources sorted by the level (words per unit of weight) at which they
    run full, the common level is what the full ones leave, over the weight of
    the rest.
    """
    order = Window.orderBy(F.col("origin") == "", "origin")
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)).withColumn(
        "most", F.col("source_size") * max_repeats)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "origin")
    every = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return weighted.withColumn("level", (F.sum("source_size").over(every) - full) / rest).withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(every)).select(
        "origin", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _fit_lengths(lengths: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length a source gives. A source of n words has
    at most about sqrt(2 n) different lengths, so this table stays small."""
    lengths = lengths.sort_values("size", ascending=False, ignore_index=True)
    total, target = int(lengths.source_size[0]), float(lengths.target[0])
    passes = int(target // total) if total else 0
    budget = round(target) - passes * total
    extra = np.zeros(len(lengths), np.int64)
    wanted, used = 0.0, 0
    for i, (size, n) in enumerate(zip(lengths["size"], lengths.n, strict=True)):
        if size and budget > 0:
            wanted += budget / total * size * n
            extra[i] = min(n, max(0, int((wanted - used) // size)))
            used += int(extra[i]) * size
    if budget > used:
        extra += nearest_fill(lengths["size"].to_numpy(), lengths.n.to_numpy() - extra, budget - used)
    return lengths[["origin", "size", "source_size", "target"]].assign(passes=passes, extra=extra)


def nearest_fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take, at most `counts`, for a sum as near to
    `budget` as any (the lower of two). Bounded knapsack over reachable sums;
    counts are split in powers of two."""
    limit = 2 * budget
    reached = np.zeros(limit + 1, bool)
    reached[0] = True
    last = np.zeros(limit + 1, np.int32)  # the step that first reached a sum
    steps: list[tuple[int, int]] = []
    for i in np.argsort(sizes, kind="stable"):
        size = int(sizes[i])
        left, part = (min(int(counts[i]), limit // size), 1) if size else (0, 1)
        while left > 0 and not reached[budget]:
            many = min(part, left)
            new = np.flatnonzero(reached[:limit + 1 - many * size] & ~reached[many * size:]) + many * size
            reached[new], last[new] = True, len(steps)
            steps.append((int(i), many))
            left, part = left - many, part * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    taken = np.zeros(len(sizes), np.int64)
    while at:
        i, many = steps[last[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken
