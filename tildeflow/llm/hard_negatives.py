"""Hard negatives of anchor vectors: rows of other labels that score just below each of an anchor's positives.

Scores are exact inner products of whole numbers.  Anchors and candidates meet in tiles, which are multiplied by
Strassen's recursion: seven products of half the size instead of eight, with exact additions between them.  A tile gives
the best few candidates of each anchor, and these short lists are merged over all tiles.

Positives come first, from tiles of one label.  Their scores set the windows that the second search fills: for each
anchor and positive score it keeps the best rows of other labels whose score lies inside the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.cells import matrix, meet, usable
from tildeflow.llm.staging import stage

SCALE = 256
# Anchors and candidates of a tile, and the side of the blocks that are multiplied directly.
TILE = (1024, 4096)
LEAF = 32
# Rows of a tile whose candidates are ranked together.
RANKED_TOGETHER = 128
FOUND = "anchor_id long, bound long, vec_id long, score long"


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices of any shape, modulo 2**64.

    Sides are filled up with zeros until they can be halved as often as the shortest of them is longer than ``leaf``.
    """
    halvings = max(0, int(np.ceil(np.log2(max(1, min(*a.shape, b.shape[1])) / leaf))))
    step = 1 << halvings
    padded = [np.pad(m, [(0, -n % step) for n in m.shape]) for m in (a, b)]
    return _strassen(*padded, halvings)[: a.shape[0], : b.shape[1]]


def _strassen(a: np.ndarray, b: np.ndarray, halvings: int) -> np.ndarray:
    if not halvings:
        return a @ b
    rows, inner, columns = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:rows, :inner], a[:rows, inner:], a[rows:, :inner], a[rows:, inner:]
    b11, b12, b21, b22 = b[:inner, :columns], b[:inner, columns:], b[inner:, :columns], b[inner:, columns:]
    pairs = [
        (a11 + a22, b11 + b22), (a21 + a22, b11), (a11, b12 - b22), (a22, b21 - b11),
        (a11 + a12, b22), (a21 - a11, b11 + b12), (a12 - a22, b21 + b22),
    ]
    m1, m2, m3, m4, m5, m6, m7 = (_strassen(x, y, halvings - 1) for x, y in pairs)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def best_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; of equal scores, those further left."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    at = max(0, scores.shape[1] - k)
    enough = np.partition(masked, at, axis=1)[:, at]
    row, column = np.nonzero(allowed & (masked >= enough[:, None]))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tile(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Scores of a tile, and its candidates by rising vec_id."""
    candidates = candidates.sort_by("vec_id")
    vectors = [matrix(side["embedding"]) for side in (anchors, candidates)]
    inner = min(v.shape[1] for v in vectors)
    whole = [np.floor(SCALE * v[:, :inner]).astype(np.int64) for v in vectors]
    return strassen(whole[0], np.ascontiguousarray(whole[1].T)), candidates


def _search(k: int, same_label: bool, low: int, high: int):
    """The best ``k`` candidates of each anchor, or of each of its windows, within one tile."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = [[np.empty(0, np.int64)] * 4]
        if len(anchors) and len(candidates):
            scores, candidates = _tile(anchors, candidates)
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            windows = np.repeat(np.arange(len(anchors)), pc.list_value_length(anchors["bounds"]).to_numpy())
            bounds = pc.list_flatten(anchors["bounds"]).to_numpy()
            for start in range(0, len(windows), RANKED_TOGETHER):
                of, bound = (a[start : start + RANKED_TOGETHER, None] for a in (windows, bounds))
                found = scores[of[:, 0]]
                allowed = (anchor_labels[of] == labels) == same_label
                if same_label:
                    allowed &= anchor_ids[of] != ids
                else:
                    allowed &= (low * bound <= 100 * found) & (100 * found <= high * bound)
                row, column = best_of(found, allowed, k)
                parts.append([anchor_ids[of[row, 0]], bound[row, 0], ids[column], found[row, column]])
        return pa.table(dict(zip(("anchor_id", "bound", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return run


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of the short lists of all tiles, ranked from 1."""
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id and both scores.

    ``vectors`` has ``vec_id``, ``label`` (integers) and ``embedding``; other columns are ignored.  ``is_anchor`` picks the
    anchors.  Scores are inner products over components times 256, rounded down; equal scores go to the smaller vec_id.
    An anchor's positives are its ``positives`` best other rows of its label.  A negative has another label and a score
    from ``low`` to ``high`` per cent of the positive's; each positive gets the ``negatives`` best of them.

    Rows without vec_id or label, and vectors that are null or hold null or non-finite components, take no part.  Of rows
    that repeat a vec_id the one with the smallest label, then vector, counts.  Vectors of different length are compared
    over the shorter one's; scores have to stay below 2**56.  Anchors without positives, and positives with an empty window, give no rows.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = stage(rows, "negative-candidates")
    anchors = rows.filter("anchor").select("vec_id", "label", "embedding")
    candidates = rows.select("vec_id", "label", "embedding")

    def search(anchors: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
        return _merged(meet(anchors, candidates, group, ["vec_id"], TILE, _search(k, same_label, low, high), FOUND), k)

    # The search for positives has one window without bounds.
    best = stage(search(anchors.withColumn("bounds", F.expr("array(0L)")), ["label"], positives, True), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("bounds"))
    found = search(stage(anchors.join(windows, "vec_id"), "windows"), [], negatives, False)
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("bound"))
    return found.join(best, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("bound").alias("positive_score"), F.col("score").alias("negative_score"),
    )
