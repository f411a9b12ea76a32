"""Near-duplicate classes by a grouped prefix join on word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold. Every set is put in one global order, rare shingles first. Linked
sets then share a shingle within a short prefix, so only prefixes are joined.
Sets with the same prefix and the same size form one group, which is joined as
one; length and position bounds drop group pairs before the members are
expanded. Sketches of the whole sets then rule out most pairs that only share
a few shingles, and the texts of the others are compared exactly.

Classes need every link's effect, not every link. A first pass compares each
list's members with one leader; members already in one class are not compared
again, so a thousand copies cost about a thousand comparisons. The second pass
compares everything in a list that is still in different classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.store import broadcast_if_small, stored
from shoplens.llm.wordhash import mix, shingle_hashes, word_hashes

BUCKETS = 1 << 16  # shingle frequencies are counted per hash bucket
SKETCH_BITS = 1 << 10  # at least; large sets get a bit per shingle or more


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `id_col`, n_shingles (distinct runs of `words`
    words; a shorter text is one run) and component_id, the smallest id that
    links of at least `percent` % similarity lead to.

    Texts that are null or have no words are linked with nothing. Repeated rows
    are linked with each other and all returned. Null ids take part; a class's
    component_id is null only when all its ids are. Other columns are ignored.
    """
    found = _classes(docs, id_col, text_col, words, percent)
    smallest = found.where("size > 0").groupBy("class").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "class", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each class: that of the smallest id. Texts that are
    null or have no words all stay."""
    found = _classes(docs, id_col, text_col, words, percent)
    best = found.where("size > 0").groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("best"))
    kept = found.groupBy("class", "size", "id", "text_key").agg(F.count("*").alias("n")).join(best, "class", "left").where(
        "size = 0 or (id <=> best.id and text_key = best.text_key)").select(
        "size", "n", F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    names = [f"c{i}" for i in range(len(docs.columns))]
    name = dict(zip(docs.columns, names, strict=True))
    text = F.coalesce(name[text_col], F.lit(""))
    rows = docs.toDF(*names).join(kept.distinct(), F.col(name[id_col]).eqNullSafe(F.col("kept_id")) & (F.xxhash64(text) == F.col("kept_key")))
    # Only rows that are repeated with id and text need a grouping.
    once, often = rows.where("n = 1 or size = 0"), rows.where("n > 1 and size > 0").dropDuplicates(["kept_id", "kept_key"])
    return once.union(often).select(*[F.col(new).alias(old) for old, new in name.items()])


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document id, text_key, size (of its shingle set) and class."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sets = stored(_prefixes(texts, _shingle_counts(texts, words), words, percent))
    records = sets.where("size > 0").groupBy("record", "text_key", "id").agg(
        F.min("grouped").alias("grouped"), F.min("size").alias("size"), F.count("*").alias("n")).groupBy("record").agg(
        F.min("grouped").alias("grouped"), F.min("size").alias("size"), F.min(F.struct("text_key", "id", "n")).alias("sample"))
    lists = stored(_shared_lists(sets, percent))
    members = stored(_members(lists, records))

    links = _verified(_leader_pairs(lists, members, percent), sets, members, texts, words, percent)
    first = stored(connected_components(links))
    rest = _verified(_open_pairs(lists, members, first, percent), sets, members, texts, words, percent)
    # What the second pass links are classes of the first.
    for side in ("a", "b"):
        rest = rest.join(first.withColumnRenamed("node", side), side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    joined = stored(connected_components(rest)).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    classes = first.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")).union(
        joined.join(first.select("component"), "component", "left_anti"))

    return sets.select("id", "text_key", "size", "record").join(classes.withColumnRenamed("node", "record"), "record", "left").select(
        "id", "text_key", "size", F.coalesce("component", "record").alias("class"))


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles fall in each hash bucket, over all texts. Frequent
    shingles stand out, which is all the order needs; any order is correct."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found, _ = shingle_hashes(*word_hashes(batch.column(0)), words)
            total += np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _prefixes(texts: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document the size, hash (`record`), prefix and sketch of its shingle
    set, and the hash of its prefix and size (`grouped`). A bit of the sketch says
    whether an odd number of shingles fall on it."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, first = shingle_hashes(*word_hashes(batch.column(2)), words)
            sizes, records, groups, heads, sketches = [], [], [], [], []
            for start, end in zip(first[:-1], first[1:], strict=True):
                own = np.unique(found[start:end])
                size = len(own)
                own = own[np.argsort(counts[(own % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")]
                head = own[:size - -(-size * percent // 100) + 1] if size else own
                sizes.append(size)
                records.append(mix(own).sum(dtype=np.uint64))
                groups.append(mix(mix(head).sum(dtype=np.uint64, keepdims=True) + np.uint64(size))[0])
                heads.append(head.tobytes())
                bits = max(SKETCH_BITS, 1 << size.bit_length())
                places = (own >> np.uint64(32)) % np.uint64(bits)
                sketches.append(np.packbits(np.bincount(places.astype(np.int64), minlength=bits) & 1).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                pa.array(np.array(records, np.uint64).view(np.int64)), pa.array(np.array(groups, np.uint64).view(np.int64)),
                pa.array(heads, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "text_key", "size", "record", "grouped", "prefix", "sketch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        prefixes, f"id {kind}, text_key long, size long, record long, grouped long, prefix binary, sketch binary")


def _shared_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(token, grouped, size, place) for the prefix shingles that more than one
    group has; place counts from 0 in the global order."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
            if not heads:
                continue
            n = np.array([len(x) for x in heads])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(heads)), pa.array(np.repeat(batch.column(0).to_numpy(), n)),
                pa.array(np.repeat(batch.column(1).to_numpy(), n).astype(np.int32)),
                pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in n]))],
                ["token", "grouped", "size", "place"])

    # The aggregate reads whole rows, so that it shares one shuffle with the join.
    tokens = sets.where("size > 0").select("grouped", "size", "prefix").mapInArrow(
        explode, "token long, grouped long, size int, place int").repartition("token")
    row = F.struct("grouped", "size", "place")
    shared = tokens.groupBy("token").agg(F.min(row).alias("low"), F.max(row).alias("high")).where("low.grouped <> high.grouped")
    return tokens.join(shared.select("token"), "token").distinct()


def _members(lists: DataFrame, records: DataFrame) -> DataFrame:
    """The distinct sets of each group that has company: another group in one of
    its lists, or another set in the group."""
    joined = lists.select("grouped").distinct().withColumn("listed", F.lit(True))
    groups = records.groupBy("grouped").agg(F.min("record").alias("head"), F.count("*").alias("sets"))
    kept = groups.join(joined, "grouped", "left").where("listed or sets > 1").select("grouped", "head")
    return records.join(kept, "grouped")


def _bodies(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One whole text for each member. Id and text together pick the row, so of a
    text's many copies only one is read on. Only rows that are repeated with
    their id need a grouping."""
    wanted = stored(members.select("record", F.col("sample.text_key").alias("key"), F.col("sample.id").alias("one"), "sample.n"))
    found = stored(texts.join(broadcast_if_small(wanted), (F.xxhash64("text") == F.col("key")) & F.col("id").eqNullSafe(F.col("one"))).select(
        "record", "text", "n"))
    return found.where("n = 1").union(found.where("n > 1").dropDuplicates(["record"])).select("record", "text")


def _may_link(percent: int) -> Column:
    """Whether sets a and b can reach the threshold, when the shingle at these
    places is the first that both have."""
    big, small = F.greatest("a.size", "b.size"), F.least("a.size", "b.size")
    rest = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
    return (small * 100 >= big * percent) & (rest * (100 + percent) >= (big + small) * percent)


def _leader_pairs(lists: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each group with the leader of its lists, and each member with the first
    set of its group. Leaders are chosen among sets of about one size. They are
    those with the fewest prefix shingles to themselves: an original has none,
    while each of its edited copies has some."""
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    own = lists.groupBy("grouped", "size").agg(F.count("*").alias("n")).select("grouped", (prefix - F.col("n")).alias("own"))
    sized = lists.join(own, "grouped").withColumn("band", F.log(1.25, "size").cast("int"))
    leaders = sized.groupBy("token", "band").agg(F.min(F.struct("own", "grouped", "size", "place")).alias("lead"))
    pairs = sized.alias("b").join(leaders.select("token", "band", "lead.grouped", "lead.size", "lead.place").alias("a"), ["token", "band"]).where(
        F.expr("a.grouped <> b.grouped") & _may_link(percent)).select(
        F.col("a.grouped").alias("x"), F.col("b.grouped").alias("y")).distinct()
    heads = members.select("grouped", "head").distinct()
    between = pairs.join(heads.select(F.col("grouped").alias("x"), F.col("head").alias("a")), "x").join(
        heads.select(F.col("grouped").alias("y"), F.col("head").alias("b")), "y").select("a", "b")
    return between.union(members.where("record <> head").select(F.col("head").alias("a"), F.col("record").alias("b")))


def _open_pairs(lists: DataFrame, members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of members that share a list or a group, may link and are in
    different classes. The largest class of a list is joined with the others
    only, never with itself."""
    classed = members.join(classes.select(F.col("node").alias("record"), "component"), "record", "left").withColumn(
        "class", F.coalesce("component", "record"))
    groups = classed.groupBy("grouped").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    # Lists whose groups all lie in one class are done.
    spread = lists.join(groups, "grouped").groupBy("token").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    listed = lists.join(spread.select("token"), "token").join(classed.select("grouped", "record", "class"), "grouped").select(
        "token", "record", "class", "size", "place")
    grouped = classed.join(groups.where("low <> high").select("grouped"), "grouped").select(
        F.col("grouped").alias("token"), "record", "class", F.col("size").cast("int"), F.lit(0).alias("place"))
    rows = stored(listed.union(grouped))
    main = rows.groupBy("token", "class").count().groupBy("token").agg(F.max_by("class", F.struct("count", "class")).alias("main"))
    rows = rows.join(main, "token")
    minor = rows.where("class <> main")
    return minor.alias("a").join(rows.alias("b"), "token").where(
        F.expr("a.class <> b.class and (b.class = b.main or a.record < b.record)") & _may_link(percent)).select(
        F.least("a.record", "b.record").alias("a"), F.greatest("a.record", "b.record").alias("b")).distinct()


def _rows_of(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of `table` whose record is an end of a pair."""
    ends = stored(pairs.select(F.col("a").alias("record")).union(pairs.select("b")).distinct())
    return table.join(broadcast_if_small(ends), "record", "left_semi")


def _within_reach(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out. Two sketches differ in
    no more bits than their sets differ in shingles, so no link is lost. The
    longer sketch is folded to the length of the other."""

    def words_of(sketches: pa.Array, length: int) -> np.ndarray:
        rows = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1, length // 8)
        return np.bitwise_xor.reduce(rows, axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([pc.binary_length(batch.column(c)).to_numpy() for c in ("x", "y")])
            for pair in np.unique(lengths, axis=1).T:
                same = batch.filter(pa.array((lengths == pair[:, None]).all(axis=0)))
                x, y = (words_of(same.column(c), int(pair.min())) for c in ("x", "y"))
                apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                sizes = same.column("sizes").to_numpy()
                yield same.select(["a", "b"]).filter(pa.array(100 * (sizes - apart) >= percent * (sizes + apart)))

    sketches = _rows_of(pairs, sets.select("record", "size", "sketch")).dropDuplicates(["record"])
    return pairs.join(sketches.select(F.col("record").alias("a"), F.col("size").alias("n"), F.col("sketch").alias("x")), "a").join(
        sketches.select(F.col("record").alias("b"), F.col("size").alias("m"), F.col("sketch").alias("y")), "b").select(
        "a", "b", (F.col("n") + F.col("m")).alias("sizes"), "x", "y").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' whole shingle sets reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, starts = shingle_hashes(*word_hashes(batch.column(2)), words)
            right, begins = shingle_hashes(*word_hashes(batch.column(3)), words)
            linked = []
            for i in range(batch.num_rows):
                x, y = np.unique(left[starts[i]:starts[i + 1]]), np.unique(right[begins[i]:begins[i + 1]])
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stored(_within_reach(stored(pairs), sets, percent))
    bodies = _bodies(texts, _rows_of(pairs, members))
    return pairs.join(bodies.select(F.col("record").alias("a"), F.col("text").alias("x")), "a").join(
        bodies.select(F.col("record").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(
        verify, "a long, b long")
