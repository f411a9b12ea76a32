"""Hard negatives for contrastive training, found in cover trees.

A hard negative scores close to a positive, but not so close that it may be an
unlabelled positive itself. Vectors are extended by one component that gives all of
them the same norm, and each block of them forms a cover tree. How far a node's
descendants lie from it bounds their inner products with an anchor, so a search
that opens the most promising node first can skip nodes outside its windows.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

SHRINK = 0.5  # how much closer the nodes of a level stand than those of the level above
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def grow_cover_tree(points: np.ndarray) -> pd.DataFrame:
    """Nodes of a cover tree, one for each row of `points`, the root first and the
    children of a node side by side: `row`, `first` and `last` (where its children
    start and end) and `radius`, within which all its descendants lie once the
    points are extended to equal norms."""
    norms = (points ** 2).sum(axis=1)
    reach = norms.max()
    extra = np.sqrt(reach - norms)
    # Equal norms turn inner products into distances.
    far = np.sqrt(np.maximum(2 * (reach - points @ points.T - np.outer(extra, extra)), 0))
    np.fill_diagonal(far, 0)
    radius, parent = np.zeros(len(points)), np.full(len(points), -1)
    open_nodes = [(0, np.arange(1, len(points)))]
    while open_nodes:
        node, under = open_nodes.pop()
        if not len(under):
            continue
        distance = far[node, under]
        radius[node] = max(radius[node], distance.max())
        cover = distance.max() * SHRINK
        if distance.max() <= 1e-6 * np.sqrt(reach):  # copies of one vector
            parent[under] = node
            continue
        open_nodes.append((node, under[distance <= cover]))
        rest = under[distance > cover]
        while len(rest):
            child, rest = rest[0], rest[1:]
            parent[child] = node
            near = far[child, rest] <= cover
            if near.any():
                open_nodes.append((child, rest[near]))
                rest = rest[~near]
    children = np.argsort(parent, kind="stable")[1:]  # the root, whose parent is -1, comes first
    row, first, last = [0], [], []
    starts = np.searchsorted(parent[children], np.arange(len(points)))
    ends = np.searchsorted(parent[children], np.arange(len(points)), side="right")
    for node in row:  # grows as it is read: a breadth-first walk
        first.append(len(row))
        row.extend(children[starts[node]:ends[node]].tolist())
        last.append(len(row))
    # A little slack covers what rounding takes from the distances.
    return pd.DataFrame({"row": row, "first": first, "last": last, "radius": radius[row] + 1e-6 * np.sqrt(reach)})


@dataclass
class CoverTree:
    """The nodes of one block in tree order."""

    points: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray

    def best(self, query: np.ndarray, fits: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window of scores from `low` to `high`, the places of the `k`
        greatest inner products with `query` among nodes that fit, ties to the
        smaller id. Whole numbers give exact products."""
        spread = float(np.sqrt((query ** 2).sum()))
        scores = np.full(len(self.ids), -np.inf)
        scores[0] = self.points[0] @ query
        found, floor = [np.zeros(0, int) for _ in low], low.copy()

        def verify(places: np.ndarray) -> None:
            for i in range(len(low)):
                new = places[(scores[places] >= floor[i]) & (scores[places] <= high[i])]
                if len(new):
                    both = np.concatenate([found[i], new])
                    found[i] = both[np.lexsort((self.ids[both], -scores[both]))[:k]]
                    if len(found[i]) == k:
                        floor[i] = scores[found[i][-1]]

        verify(np.flatnonzero(fits[:1]))
        heap = [(-scores[0] - spread * self.radius[0], scores[0] - spread * self.radius[0], 0)]
        while heap:
            most, least, node = heapq.heappop(heap)
            if -most < floor.min():
                break
            if not ((-most >= floor) & (least <= high)).any():
                continue
            a, b = self.first[node], self.last[node]
            scores[a:b] = self.points[a:b] @ query
            verify(a + np.flatnonzero(fits[a:b]))
            inner = a + np.flatnonzero(self.last[a:b] > self.first[a:b])
            top, bottom = scores[inner] + spread * self.radius[inner], scores[inner] - spread * self.radius[inner]
            useful = ((top[:, None] >= floor) & (bottom[:, None] <= high)).any(axis=1)
            for entry in zip((-top[useful]).tolist(), bottom[useful].tolist(), inner[useful].tolist(), strict=True):
                heapq.heappush(heap, entry)
        return found


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        block: int = 2048, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Scores are inner products with the anchor, exact for vectors of whole numbers;
    ties go to the smaller id. An anchor's positives are the `positives` best other
    rows of its label. A positive's negatives are the `negatives` best rows of other
    labels whose score is between the two percentages `window` of the positive's. A
    positive with a score below zero has none. If there are fewer of either, all are
    returned.

    Rows repeated exactly count once, and an anchor never meets rows of its own id.
    An id with several vectors or labels is searched for each of them. Null ids and
    labels, and vectors that are null, hold a null or non-finite component or are not
    of the commonest length take no part. Other columns are ignored. Every anchor
    meets every block of `block` vectors.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_anchor.alias("asked")).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)
    rows = rows.distinct().withColumn("draw", F.xxhash64("vec_id", "label", "vector"))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.count_if("asked").alias("asked")).orderBy(F.desc("rows"), "n").first()
    if lengths is None or not lengths["asked"]:
        return vectors.sparkSession.createDataFrame([], RESULT)
    rows = rows.where(F.size("vector") == lengths["n"])
    parts, asks = -(-lengths["rows"] // block), -(-lengths["asked"] // block)
    label = rows.schema["label"].dataType.simpleString()

    def plant(block: pd.DataFrame) -> pd.DataFrame:
        tree = grow_cover_tree(np.stack(block.vector.to_numpy()))
        return pd.concat([block[["part", "vec_id", "label", "vector"]].iloc[tree.row].reset_index(drop=True), tree[["first", "last", "radius"]]],
                         axis=1).assign(node=range(len(tree)))

    trees = stored(rows.select(F.pmod("draw", F.lit(parts)).cast("int").alias("part"), "vec_id", "label", "vector").groupBy("part").applyInPandas(
        plant, f"part int, vec_id long, label {label}, vector array<double>, first long, last long, radius double, node long"))
    entries = trees.withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asks - 1))))
    anchors = rows.where("asked").select("draw", F.col("vec_id").alias("anchor_id"), "label", "vector", F.pmod("draw", F.lit(asks)).cast("int").alias("ask"))

    def search(known: bool):
        """Search one tree for a block of anchors: rows of the same label or, for
        `known` positives, rows of other labels within each one's window."""
        def inner(asked: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            found, sizes, scores, ids = [], [], [np.zeros(0)], [np.zeros(0, int)]
            if len(asked) and len(nodes):
                nodes = nodes.sort_values("node")
                tree = CoverTree(np.stack(nodes.vector.to_numpy()), *(nodes[c].to_numpy() for c in ("vec_id", "first", "last", "radius")))
                labels = nodes.label.to_numpy()
                for one in asked.itertuples():
                    vector, same, others = np.asarray(one.vector), labels == one.label, tree.ids != one.anchor_id
                    if known:
                        goals = [*zip(one.positive_ids, one.positive_scores, strict=True)]
                        low, high = np.outer(window, one.positive_scores) / 100
                        best = tree.best(vector, others & ~same, low, high, negatives)
                    else:
                        goals = [(None, None)]
                        best = tree.best(vector, others & same, np.array([-np.inf]), np.array([np.inf]), positives)
                    for goal, places in zip(goals, best, strict=True):
                        found.append((one.draw, one.anchor_id, *goal))
                        sizes.append(len(places))
                        scores.append(tree.points[places] @ vector)
                        ids.append(tree.ids[places])
            out = pd.DataFrame(found, columns=["draw", "anchor_id", "positive_id", "positive_score"])
            return out.loc[out.index.repeat(sizes)].assign(vec_id=np.concatenate(ids), score=np.concatenate(scores))
        return inner

    def met(asked: DataFrame, known: bool) -> DataFrame:
        everywhere = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return everywhere.groupBy("part", "ask").cogroup(entries.groupBy("part", "ask")).applyInPandas(
            search(known), "draw long, anchor_id long, positive_id long, positive_score double, vec_id long, score double")

    def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)

    best = ranked(met(anchors, False), ["draw", "anchor_id"], positives).groupBy("draw").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("best"))
    with_best = anchors.join(best, "draw").select("*", F.col("best.vec_id").alias("positive_ids"), F.col("best.score").alias("positive_scores")).drop("best")
    hard = ranked(met(with_best, True), ["draw", "anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
