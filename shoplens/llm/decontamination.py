"""Find benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds all the window's shingles (pairs of neighbouring words),
so one shingle is enough to find it: the rarest over all documents. Documents
are joined on these alone, the place of the shingle gives the place of the
window, and the words there are compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import broadcast_if_small, stored

# ASCII characters that no word holds, once A-Z are lower case.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same words before that


def word_list(text: Column | str) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def _pairs(words: str) -> Column:
    """A hash for each pair of neighbouring words; a single word stands alone."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """`docs` with bench_words (words of the document), bench_hit (those inside
    an occurrence of a window) and bench_items (ids of the items with occurring
    windows, as sorted strings).

    An item of fewer than `window` words, but not none, is one window. Null
    texts have no words. Items with a null id mark words but are not listed.
    Repeated rows are all returned. `benchmark` may share column names with
    `docs`; its text column is named as theirs.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    name = dict(zip(docs.columns, names, strict=True))
    rows = docs.toDF(*names).withColumns({"id": F.col(name[id_col]), "text_key": F.xxhash64(name[text_col])})
    texts = rows.select("id", "text_key", F.col(name[text_col]).alias("text"))

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), word_list(text_col).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = stored(items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words")).distinct())
    pairs = stored(windows.select("words").distinct().select("words", F.posexplode(_pairs("words")).alias("ahead", "pair")))
    wanted = stored(pairs.select("pair").distinct())
    shared = stored(_positions(texts, windows).join(broadcast_if_small(wanted), "pair"))

    found = shared.join(broadcast_if_small(_rarest_pairs(pairs, shared)), "pair").where(
        "place >= ahead and place - ahead + length <= n_words")
    spans = found.groupBy("id", "text_key").agg(F.collect_set(F.struct((F.col("place") - F.col("ahead")).alias("start"), "length")).alias("spans"))
    same = F.col("t.id").eqNullSafe(F.col("s.id")) & (F.col("t.text_key") == F.col("s.text_key"))
    placed = texts.alias("t").join(spans.alias("s"), same).select("t.id", "t.text_key", "spans", word_list("text").alias("words")).select("id", "text_key", F.inline(F.transform(
        "spans", lambda s: F.struct(s.start.alias("start"), F.slice("words", s.start + 1, s.length).alias("words")))))
    hits = placed.join(windows, "words").groupBy("id", "text_key").agg(
        F.collect_set(F.struct("start", F.size("words").alias("length"))).alias("hits"), F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.length - 1))))
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), F.size(covered).alias("hit"), "items")

    return rows.withColumn("n_words", F.regexp_count(F.coalesce(name[text_col], F.lit("")), F.lit(WORD))).join(
        hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        *[F.col(new).alias(old) for old, new in name.items()], F.col("n_words").cast("long").alias("bench_words"),
        F.coalesce("hit", F.lit(0)).cast("long").alias("bench_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("bench_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage."""
    return find_benchmark_passages(docs, benchmark, **options).where("bench_hit = 0").select(*[F.col(f"`{c}`") for c in docs.columns])


def _positions(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The place of every pair in every text. Single words are listed too if
    some window is a single word."""
    # The count is taken before the generator, which then needn't copy the words to every row.
    held = texts.withColumn("words", word_list("text")).withColumn("n_words", F.size("words"))
    pairs = held.select("id", "text_key", "n_words", F.posexplode(_pairs("words")).alias("place", "pair"))
    if windows.where(F.size("words") == 1).isEmpty():
        return pairs
    return pairs.union(held.select("id", "text_key", "n_words", F.posexplode(
        F.transform("words", lambda w: F.xxhash64(w))).alias("place", "pair")))


def _rarest_pairs(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """(pair, ahead, length): for each window the pair that documents hold least
    often, and the window's words ahead of it. A window with a pair that no
    document holds can't occur and has none."""
    counts = shared.groupBy("pair").count()
    return stored(pairs.join(counts, "pair", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "pair", "ahead")).alias("least")).where("least.count > 0").select(
        "least.pair", "least.ahead", F.size("words").alias("length")).distinct())
