"""Exact nearest vectors by inner product, with bounds from segment statistics at several resolutions.

A vector is cut into segments.  By the Cauchy-Schwarz inequality the inner product over a segment of ``m`` components
is at most ``m * (mean * mean' + deviation * deviation')``.  A task keeps the best ``k`` scores of each query seen so
far; a candidate whose bound over few long segments is below the worst of them is passed over, the rest are bounded
again over more and shorter segments, and only what survives all levels is scored exactly, in whole numbers.

Queries go in blocks of a fixed size, each sent to all tasks that scan the candidates; a block's best rows are
stored before the next block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.running import draw, running_total
from tildeflow.llm.staging import stage
from tildeflow.session import new_work_dir

LEVELS = (4, 16)
QUERIES_TOGETHER = 1024
CANDIDATES_TOGETHER = 256
SCALE = 1024
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: list[list[float]], size: int) -> np.ndarray:
    """Components times 1024, rounded down; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = np.floor(SCALE * np.asarray(vector, np.float64))
    return out


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, weighted so that the product of two rows bounds their inner product."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1)
    weights = [np.sqrt(p.shape[1]) for p in parts]
    means = [w * p.mean(axis=1) for w, p in zip(weights, parts) if p.shape[1]]
    deviations = [w * p.std(axis=1) for w, p in zip(weights, parts) if p.shape[1]]
    return np.stack([*means, *deviations], axis=1) if means else np.zeros((len(vectors), 1))


class Search:
    """The best ``k`` candidates of each query among those seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [statistics(vectors, level) for level in LEVELS]
        self.worst = np.full(len(ids), np.iinfo(np.int64).min, np.float64)
        self.found = np.empty((3, 0), np.int64)  # query, score, vector

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        open_pairs = self.ids[:, None] != ids[None, :]
        for known, level in zip(self.statistics, LEVELS):
            rows = np.flatnonzero(open_pairs.any(axis=0))
            bound = known @ statistics(vectors[rows], level).T
            open_pairs[:, rows] &= bound * (1 + 1e-9) + 1 >= self.worst[:, None]
        query, row = np.nonzero(open_pairs)
        score = np.empty(len(query), np.int64)
        for start in range(0, len(query), 50_000):
            part = slice(start, start + 50_000)
            score[part] = np.einsum("ij,ij->i", self.vectors[query[part]], vectors[row[part]])
        good = score >= self.worst[query]
        found = np.concatenate([self.found, np.stack([query[good], score[good], ids[row[good]]])], axis=1)
        # Repeated vectors of a query take one place, with the highest score.
        found = found[:, np.lexsort((-found[1], found[2], found[0]))]
        found = found[:, np.diff(found[::2], prepend=-1).any(axis=0)]
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        self.found = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.worst[last[0]] = last[1]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.  Scores are over components times
    1024, rounded down; equal scores go to the smaller vec_id.  A row is never its own result.  Rows without
    vec_id and vectors that are null or hold a null or non-finite component take no part; a repeated vec_id is
    one candidate, with the highest of its scores.  Fewer candidates than ``k`` are all returned, and an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite)
    queries = rows.filter(is_query).dropDuplicates(["vec_id"]).select("vec_id", "embedding")
    queries = stage(queries, "queries")
    ranked = running_total(queries.select("vec_id"), F.lit(1), draw("vec_id", seed=0), ["vec_id"]).drop("total")
    blocks = F.floor((F.col("running") - 1) / QUERIES_TOGETHER).alias("block")
    queries = stage(queries.join(ranked.select("vec_id", blocks), "vec_id"), "query-blocks")
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    candidates, path = rows.select("vec_id", "embedding"), new_work_dir(vectors.sparkSession, "found")
    vectors.sparkSession.createDataFrame([], FOUND).write.parquet(path)

    for block in range(-(-queries.count() // QUERIES_TOGETHER)):
        asked = queries.filter(F.col("block") == block).select("vec_id", "embedding").toArrow()
        ids, numbers = asked["vec_id"].to_numpy(), whole_numbers(asked["embedding"].to_pylist(), size)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, numbers=numbers) -> Iterator[pa.RecordBatch]:
            best = Search(ids, numbers, k)
            for batch in batches:
                for start in range(0, len(batch), CANDIDATES_TOGETHER):
                    part = batch.slice(start, CANDIDATES_TOGETHER)
                    best.see(part["vec_id"].to_numpy(), whole_numbers(part["embedding"].to_pylist(), size))
            query, score, found = best.found
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], [
                "query_id", "vec_id", "score"])

        candidates.mapInArrow(search, FOUND).write.mode("append").parquet(path)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.sparkSession.read.schema(FOUND).parquet(path)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
