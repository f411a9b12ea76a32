"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of the vectors has a codebook of its own, so K centroids a half give
K * K cells. A query visits cells in order of the summed distance of their two
centroids, kept in a heap, until it has seen enough vectors, and reranks those
exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    books: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.books[0].shape[1]
        first, second = (_nearest(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books, strict=True))
        return first * len(self.books[1]) + second

    def visited(self, query: np.ndarray, enough: int) -> np.ndarray:
        """Whether the query visits each cell: cells come by rising summed
        distance (less inner product is farther) until they hold `enough`."""
        half = self.books[0].shape[1]
        far = [-(book @ part) for part, book in zip((query[:half], query[half:]), self.books, strict=True)]
        order = [np.argsort(d, kind="stable") for d in far]
        a, b = (d[o].tolist() for d, o in zip(far, order, strict=True))
        seen, out, width = 0, np.zeros(len(self.counts), bool), len(b)
        heap = [(a[0] + b[0], 0, 0)]
        while heap and seen < enough:
            _, i, j = heapq.heappop(heap)
            cell = order[0][i] * width + order[1][j]
            out[cell] = True
            seen += self.counts[cell]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return out


def _nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (points @ book.T - (book ** 2).sum(axis=1) / 2).argmax(axis=1)


def train_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """K-means centroids; as many as there are different points, if fewer."""
    distinct = np.unique(points, axis=0)
    book = distinct[np.random.default_rng(seed).permutation(len(distinct))[:size]].astype(np.float64)
    for _ in range(rounds):
        nearest = _nearest(points, book)
        sizes = np.bincount(nearest, minlength=len(book))
        sums = np.stack([np.bincount(nearest, x, minlength=len(book)) for x in points.T], axis=1)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.5, least: int = 5000,
                    centroids: int = 32, sample: int = 20_000, block: int = 8192,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest other vectors found for each row where `is_query` is true:
    query_id, rank (from 1), vec_id and score, the inner product in double
    precision. Ties go to the smaller id.

    A query sees `share` of all vectors, and at least `least`. The codebooks are
    trained on at most `sample` vectors; all are indexed. Rows repeated exactly
    count once. Null ids and vectors that are null, zero, hold a null or
    non-finite component, or are not of the commonest length take no part. An id
    with several vectors is searched for each of them. Other columns are ignored.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), is_query.alias("asked")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)).distinct()
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["n"]).withColumn("draw", F.xxhash64("vec_id", "vector"))

    drawn = np.array([r.vector for r in rows.orderBy("draw").limit(sample).select("vector").collect()])
    half = lengths["n"] // 2
    index = MultiIndex((train_codebook(drawn[:, :half], centroids), train_codebook(drawn[:, half:], centroids)), np.zeros(0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.asarray(batch.column(1).flatten(), np.float64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(points).astype(np.int32))], [*batch.schema.names, "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(assign, f"vec_id long, vector {kind}, asked boolean, draw long, cell int")
    counts = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # at most centroids ** 2 rows
        counts[cell] = n
    index = MultiIndex(index.books, counts)
    total = int(counts.sum())
    enough = max(int(share * total), least)

    # Blocks of vectors, drawn by hash so that a crowded cell is spread over all
    # of them, meet blocks of queries.
    blocks, asked = -(-total // block), -(-rows.where("asked").count() // block)
    stored_in = F.pmod("draw", F.lit(blocks)).cast("int")
    entries = placed.select(stored_in.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(max(asked, 1) - 1))).alias("ask"), "vec_id", "vector", "cell")
    queries = rows.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"),
                                         F.pmod("draw", F.lit(max(asked, 1))).cast("int").alias("ask"), "vec_id", "vector", "draw")

    def search(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            points = np.stack(entries.vector.to_numpy()).astype(np.float64)
            ids, cells = entries.vec_id.to_numpy(), entries.cell.to_numpy()
            for query, vector, draw in zip(queries.vec_id, queries.vector, queries.draw, strict=True):
                vector = np.asarray(vector, np.float64)
                own = np.flatnonzero(ids == query)
                seen = index.visited(vector, enough)[cells]
                seen[own[(points[own] == vector).all(axis=1)]] = False
                at = np.flatnonzero(seen)
                # Summed row by row, so that equal vectors have equal scores.
                scores = (points[at] * vector).sum(axis=1)
                if len(at) > k:
                    best = scores >= np.partition(scores, -k)[-k]
                    at, scores = at[best], scores[best]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "draw": draw, "vec_id": ids[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "draw": [], "vec_id": [], "score": []})

    near = queries.groupBy("part", "ask").cogroup(entries.groupBy("part", "ask")).applyInPandas(
        search, "query_id long, draw long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "draw").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
