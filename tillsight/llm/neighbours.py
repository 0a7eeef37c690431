"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

Each tree gives every vector a string of 32 bits, the sides of 32 random planes it lies on,
and keeps the strings in a sorted array. Vectors that share a longer prefix with a query
tend to be nearer. A search finds the query's longest matches in all trees at once, and then
climbs all trees together, one bit at a time, to ever shorter prefixes and more
candidates. It ends at the level where a vector as near as the current last result
would have been missed by all trees with a probability of at most ``max_miss``: soon if
near neighbours exist, late (up to reading everything) if all vectors are about equally far.

The rows are dealt into blocks of bounded size, each with a forest of its own, and the
queries into batches; each task searches one block for one batch, and the best results of all
blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.common import read_table

TREES, BITS = 24, 32
BLOCK_ROWS, BATCH_QUERIES = 20_000, 2_000


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, max_miss: float = 0.03,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest other vectors, ties to the smaller id.

    ``score`` is the cosine in double precision. Every vector is indexed. Vectors that are NULL,
    empty, zero or hold NULL or non-finite components, and rows without an id, take no part;
    vectors of different lengths are never compared. Of rows that share an id, the one with
    the smallest vector counts. Other columns are ignored."""
    component_ok = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & F.forall("vector", component_ok) & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
            .withColumn("size", F.size("vector")))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, batches = (max(1, math.ceil(n / most)) for n, most in ((counts["all"], BLOCK_ROWS), (counts["asking"], BATCH_QUERIES)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("size", dealt(blocks).alias("block"), every(batches).alias("batch"), "id", "vector")
    queries = rows.where("asks").select("size", every(blocks).alias("block"), dealt(batches).alias("batch"), "id", "vector")
    key = ["size", "block", "batch"]
    found = queries.groupBy(*key).cogroup(indexed.groupBy(*key)).applyInArrow(
        _searcher(k, max_miss), "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(k: int, max_miss: float):
    def search(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        results = []
        if queries.num_rows and indexed.num_rows:
            ids, vectors = _arrays(indexed)
            asked, points = _arrays(queries)
            results = [(q, ids[r], s) for q, rows, scores in Forest(ids, vectors).search(asked, points, k, max_miss)
                       for r, s in zip(rows, scores)]
        columns = list(zip(*results)) or [(), (), ()]
        return pa.table({name: pa.array(values, kind) for name, values, kind in
                         zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})
    return search


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(table.num_rows, -1)


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.lengths[:, None]
        self.planes = np.random.default_rng(7).standard_normal((vectors.shape[1], TREES * BITS))
        strings = self._strings(self.units)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.strings = np.take_along_axis(strings, self.order.T, axis=0).T

    def _strings(self, units: np.ndarray) -> np.ndarray:
        sides = (units @ self.planes > 0).reshape(len(units), TREES, BITS)
        return sides @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def search(self, asked: np.ndarray, points: np.ndarray, k: int, max_miss: float):
        """Yield (query id, rows, scores) with at most ``k`` rows, nearest first."""
        lengths = np.sqrt((points * points).sum(axis=1))
        units = points / lengths[:, None]
        strings = self._strings(units)
        waiting = np.arange(len(asked))
        for level in range(BITS, -1, -1):
            step = np.uint64(BITS - level)
            first = (strings[waiting] >> step) << step
            ends = [(np.searchsorted(s, first[:, t]), np.searchsorted(s, first[:, t] + (np.uint64(1) << step)))
                    for t, s in enumerate(self.strings)]
            enough = sum(b - a for a, b in ends) > 2 * k if level else np.ones(len(waiting), bool)
            left = []
            for place, query in enumerate(waiting):
                best = None
                if enough[place]:
                    near = np.zeros(len(self.ids), bool)
                    for order, (a, b) in zip(self.order, ends):
                        near[order[a[place]:b[place]]] = True
                    near &= self.ids != asked[query]
                    best = self._best(np.flatnonzero(near), points[query], units[query], lengths[query], k)
                if level and (best is None or len(best[0]) < k or self._missed(best[1][-1], level) > max_miss):
                    left.append(query)
                elif best is not None:
                    yield asked[query], *best
            waiting = np.array(left, dtype=int)
            if not len(waiting):
                return

    @staticmethod
    def _missed(cosine: float, level: int) -> float:
        """How likely it is that no tree shares ``level`` bits with a vector of this cosine."""
        one_bit = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return (1 - one_bit ** level) ** TREES

    def _best(self, rows: np.ndarray, point: np.ndarray, unit: np.ndarray, length: float, k: int):
        rough = self.units[rows] @ unit
        if len(rows) > k:
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
        scores = (self.vectors[rows] * point).sum(axis=1) / (self.lengths[rows] * length)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
