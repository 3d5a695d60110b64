"""Approximate nearest neighbours by inner product with a permutation index.

A vector is represented by its nearest pivots in order. Each block of vectors
posts them in one inverted file per pivot. A query adds up, over the files of
its own pivots, how near the two places in the orders are, which ranks the
block by footrule distance between the orders. The best share of the block is
then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots in all (drawn from as many vectors), and how many of them represent a vector.
PIVOTS = 512
NEAREST = 64
#: Share of a block that is scored exactly after ranking.
RERANKED = 0.17
LEAST_RERANKED = 400
#: Vectors in a block, and queries that meet it in one task, about.
BLOCK_VECTORS = 16_000
BLOCK_QUERIES = 8_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, all components finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives all vectors the same length, so that inner products rank like distances."""
    missing = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.hstack([vectors, missing[:, None]])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


class PermutationIndex:
    """Inverted files of one block of vectors. Rows are in order of their ids, which settles ties."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float, nearest: int = NEAREST):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.nearest = min(nearest, len(pivots))
        orders = nearest_pivots(lengthened(self.vectors, longest), pivots, self.nearest)
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots)))[:-1]
        self.rows = np.split((by_pivot // self.nearest).astype(np.int32), ends)
        self.places = np.split((by_pivot % self.nearest).astype(np.int16), ends)

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, reranked: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best among the vectors ranked first, without the query's own row."""
        near = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            near[self.rows[pivot]] += self.nearest - np.abs(self.places[pivot] - np.int16(place))
        rank = near.astype(np.int64) * len(near) + np.arange(len(near))[::-1]
        rows = np.argpartition(-rank, reranked)[: reranked + 1] if reranked + 1 < len(near) else np.arange(len(near))
        rows = rows[self.ids[rows] != query_id]
        score = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, reranked: float = RERANKED) -> DataFrame:
    """The k nearest other vectors of each query by inner product.

    ``vectors`` has vec_id (long) and embedding (array of numbers). Returns
    query_id, rank from 1, vec_id and score, nearest first, ties to the smaller
    vec_id. Vectors that are null, zero or not finite take no part. Every row is
    indexed; queries meet the index block by block. Rows with one vec_id are all
    candidates, but never those of the query's own id.
    """
    usable_rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = usable_rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    n, queries, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.sqrt(F.max(squared))).first()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").collect()
    pivots = lengthened(np.array([r[0] for r in drawn]), longest) if drawn else np.empty((0, 1))
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def search(key: tuple, found: pa.Table) -> pa.Table:
        ids = found["vec_id"].to_numpy()
        matrix = found["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = found["asks"].to_numpy(zero_copy_only=False)
        out: list[tuple] = []
        if asks.any() and not asks.all():
            index = PermutationIndex(ids[~asks], matrix[~asks], pivots, longest)
            orders = nearest_pivots(np.hstack([matrix[asks], np.zeros((asks.sum(), 1))]), pivots, index.nearest)
            most = max(LEAST_RERANKED, int(reranked * len(index.ids)))
            for query_id, query, order in zip(ids[asks], matrix[asks], orders, strict=True):
                near, score = index.search(query_id, query, order, k, most)
                out.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    # Each block of vectors goes to every block of queries, and the other way round.
    number = F.xxhash64("vec_id", "embedding")
    own = lambda count: F.array(F.pmod(number, F.lit(count)))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    stored = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), own(blocks).alias("b"), every(query_blocks).alias("q"))
    asking = rows.where("is_query").select("vec_id", "embedding", F.lit(True).alias("asks"), every(blocks).alias("b"), own(query_blocks).alias("q"))
    met = stored.unionByName(asking).withColumn("b", F.explode("b")).withColumn("q", F.explode("q"))
    found = met.groupBy("b", "q").applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
