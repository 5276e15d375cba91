"""Near-duplicate vectors of one label, found with a flat, robustly pruned neighbour graph.

Equal vectors collapse to one representative first.  The others are dealt to the nearest of a few centres; near a border a
vector is also a guest of the neighbouring shard, so each finds all its partners in its home shard.

Each shard links a vector with its nearest members, pruned so that no two links lead the same way, and with a few random
ones.  The lists that a vector gets in its shards are united.  Every vector is then searched for in its home shard: a
greedy search from the shard's medoid and from the vector itself goes on while it finds closer members, and passes on
through every member in range.  What it reached is compared in double precision.

A bounded sample of vectors is compared with all others to measure how many links were found.  Below the demanded share,
the shards are compared in full instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.llm.cells import matrix, meet, usable
from tildeflow.llm.staging import stage
from tildeflow.operators.graph import components

# Vectors of a label for each centre, and the most centres there are; larger shards are cut into parts.
SHARD_ROWS = 4096
MOST_CENTRES = 1024
# Vectors that centres are fitted on, and vectors whose links are counted to measure recall.
FITTED, AUDITED = 20_000, 1024
# Pruned and random links of a vector, and how many of its nearest members the pruned ones are chosen from.
NEAR, FAR, POOL = 24, 8, 48
# How much longer a detour may be than the link that it saves.
DETOUR = 1.2
# Best members seen so far that a search goes on from.
BEAM = 16
TOGETHER = 256
# Single precision, in which searches run, may be off by this much.
SLACK = 1e-5
LINKS = "vec_id long, links long, joined long"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny)


def fit_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a sample of unit vectors by a few rounds of k-means."""
    centres = sample[:count]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(np.any(sums, axis=1, keepdims=True), units(sums), centres)
    return centres


def shards_of(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shard and whether it is the home of the row, for every shard that holds vectors within ``reach`` of the row.

    A vector that is nearer to another centre lies behind the plane halfway between the two centres.
    """
    likeness = vectors @ centres.T
    home = likeness.argmax(axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
    behind = likeness.max(axis=1, keepdims=True) - likeness
    row, shard = np.nonzero(behind <= reach * apart + SLACK)
    return row, shard, shard == home[row]


def pruned_links(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """For each unit vector, the places of its ``NEAR`` pruned and ``FAR`` random links; -1 fills up."""
    n = len(unit)
    links = np.full((n, NEAR + FAR), -1)
    links[:, NEAR:] = np.random.default_rng(seed).integers(0, n, (n, FAR))
    pool = min(POOL, n - 1)
    for start in range(0, n if pool else 0, TOGETHER):
        own = np.arange(start, min(n, start + TOGETHER))
        likeness = unit[own] @ unit.T
        likeness[own - start, own] = -2
        near = np.argpartition(-likeness, pool - 1, axis=1)[:, :pool]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)
        distance = 2 - 2 * np.take_along_axis(likeness, near, 1)
        between = 2 - 2 * unit[near] @ unit[near].transpose(0, 2, 1)
        left, rows = np.ones(near.shape, bool), np.arange(len(own))
        for place in range(min(NEAR, pool)):
            best = left.argmax(axis=1)
            links[own, place] = np.where(left.any(axis=1), near[rows, best], -1)
            left &= DETOUR**2 * between[rows, best] > distance
            left[rows, best] = False
    return links


def _build(members: pa.Table) -> pa.Table:
    ids = members["vec_id"].to_numpy()
    links = pruned_links(units(matrix(members["embedding"])).astype(np.float32))
    kept = links >= 0
    offsets = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
    return pa.table({"vec_id": ids, "neighbours": pa.ListArray.from_arrays(offsets, ids[links[kept]])})


class Shard:
    """The members of a shard with their links in both directions."""

    def __init__(self, members: pa.Table) -> None:
        members = members.sort_by("vec_id")
        self.ids, self.copies = members["vec_id"].to_numpy(), members["copies"].to_numpy()
        self.exact = units(matrix(members["embedding"]))
        self.unit = self.exact.astype(np.float32)
        self.medoid = int((self.unit @ self.unit.mean(axis=0)).argmax())
        row = np.repeat(np.arange(len(self.ids)), pc.list_value_length(members["neighbours"]).to_numpy())
        other, here = self.places(pc.list_flatten(members["neighbours"]).to_numpy())
        pairs = np.stack([np.concatenate([row[here], other[here]]), np.concatenate([other[here], row[here]])])
        pairs = np.unique(pairs, axis=1)
        self.links, self.stops = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.ids) + 1))

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id is among the members, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at, self.ids[at] == ids

    def reached(self, queries: np.ndarray, own: np.ndarray, inside: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Query and member of each pair in range that the search comes to; ``own`` is a query's place if it is ``inside``.

        A member is scored once.  The search goes on from it if it is in range or among the query's best so far; as that
        bar only rises, a member that misses it is never looked at again.
        """
        seen, last = np.zeros((len(queries), len(self.ids)), bool), np.empty((len(queries), len(self.ids)), np.int32)
        best = np.full((len(queries), BEAM), -2, np.float32)
        row = np.repeat(np.arange(len(queries)), 2)
        member = np.stack([np.full(len(queries), self.medoid), np.where(inside, own, self.medoid)], axis=1).ravel()
        found = [(row[:0], member[:0])]
        while len(row):
            # Of repeated pairs the last one stays.
            last.ravel()[row * len(self.ids) + member] = np.arange(len(row))
            new = last[row, member] == np.arange(len(row))
            row, member = row[new], member[new]
            seen[row, member] = True
            cuts = range(0, len(row), 50_000)
            parts = [np.einsum("ij,ij->i", queries[row[c : c + 50_000]], self.unit[member[c : c + 50_000]]) for c in cuts]
            scores = np.concatenate([best[0, :0], *parts])
            many = np.bincount(row, minlength=len(queries))
            ranked = np.full((len(queries), BEAM + many.max()), -2, np.float32)
            ranked[:, :BEAM] = best
            ranked[row, BEAM + np.arange(len(row)) - (np.cumsum(many) - many)[row]] = scores
            best = np.partition(ranked, -BEAM, axis=1)[:, -BEAM:]
            found.append((row[scores >= least], member[scores >= least]))
            go = scores >= np.minimum(best[:, 0], least)[row]
            row, member = row[go], member[go]
            many = self.stops[member + 1] - self.stops[member]
            at = np.arange(many.sum()) + np.repeat(self.stops[member] - np.cumsum(many) + many, many)
            row, member = np.repeat(row, many), self.links[at]
            new = ~seen.ravel()[row * len(self.ids) + member]
            row, member = row[new], member[new]
        row, member = (np.concatenate(f) for f in zip(*found))
        return row, member


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the numbers below ``size`` that each is connected with by the pairs (a, b)."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for side in (label[a], label[b], a, b):
            np.minimum.at(label, side, low)
        label = label[label]
        if (label == before).all():
            return label


def _search(threshold: float, full: bool):
    """Links of each query in one shard, and for each linked vector one that it is connected with."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return pa.table({n: pa.array([], pa.int64()) for n in ("vec_id", "links", "joined")})
        shard, ids = Shard(members), queries["vec_id"].to_numpy()
        exact = units(matrix(queries["embedding"], shard.exact.shape[1]))
        own, inside = shard.places(ids)
        links, size = np.zeros(len(ids), np.int64), len(shard.ids)
        # Numbers below ``size`` are members, the others queries.
        pairs = [np.flatnonzero(inside) + size, own[inside]]
        for start in range(0, len(ids), TOGETHER):
            at = slice(start, start + TOGETHER)
            if full:
                row, member = np.nonzero(exact[at] @ shard.exact.T >= threshold - SLACK)
            else:
                row, member = shard.reached(exact[at].astype(np.float32), own[at], inside[at], threshold - SLACK)
            other = ids[at][row] != shard.ids[member]
            row, member = row[other] + start, member[other]
            for first in range(0, len(row), 100_000):
                r, m = row[first : first + 100_000], member[first : first + 100_000]
                good = np.einsum("ij,ij->i", exact[r], shard.exact[m]) >= threshold
                links += np.bincount(r[good], shard.copies[m[good]], len(ids)).astype(np.int64)
                pairs = [np.concatenate(p) for p in zip(pairs, (r[good] + size, m[good]))]
            # One pair for each number says the same as all pairs so far.
            pairs = [np.arange(size + len(ids)), joined(*pairs, size + len(ids))]
        names = np.concatenate([shard.ids, ids])
        links = np.concatenate([np.zeros(size, np.int64), links])
        told = (pairs[1] != pairs[0]) | (links > 0)
        return pa.table({"vec_id": names[told], "links": links[told], "joined": names[pairs[1][told]]})

    return run


def _dealt(rows: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """Each row once for every shard that it is a member of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            row, shard, home = shards_of(units(matrix(table["embedding"], centres.shape[1])), centres, reach)
            yield from table.take(row).append_column("shard", pa.array(shard)).append_column("home", pa.array(home)).to_batches()

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{names}, shard long, home boolean")


def recall(rows: DataFrame, found: DataFrame, threshold: float, sample: int = AUDITED) -> float:
    """The share of links that ``found`` (vec_id, links) has, by a count over all rows for up to ``sample`` of them."""
    asked = rows.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    ids, labels, unit = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), units(matrix(asked["embedding"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = unit @ units(matrix(pa.chunked_array([batch["embedding"]]), unit.shape[1])).T >= threshold
            near &= (labels[:, None] == batch["label"].to_numpy()) & (ids[:, None] != batch["vec_id"].to_numpy())
            links += near @ batch["copies"].to_numpy()
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "expected": links})

    expected = rows.mapInArrow(run, "vec_id long, expected long").groupBy("vec_id").agg(F.sum("expected").alias("expected"))
    sums = expected.join(found, "vec_id", "left").agg(F.sum(F.least("links", "expected")), F.sum("expected")).first()
    return (sums[0] or 0) / sums[1] if sums[1] else 1.0


def near_links(rows: DataFrame, threshold: float, least_recall: float) -> DataFrame:
    """Links of different vectors: vec_id, links (copies counted) and joined, a vector that it is connected with.

    ``rows`` is stored and has vec_id, label, embedding and copies; no two rows of a label have the same vector.
    """
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(FITTED).toArrow()
    count = min(MOST_CENTRES, -(-largest // SHARD_ROWS), len(sample))
    if not count:
        return rows.sparkSession.createDataFrame([], LINKS)
    centres = fit_centres(units(matrix(sample["embedding"], width)), count)
    members = stage(_dealt(rows, centres, (2 - 2 * threshold) ** 0.5), "shard-members")
    shard = ["label", "shard"]
    parts = members.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("parts"))
    parts = members.join(stage(parts, "shard-parts"), shard).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    lists = parts.groupBy(*shard, "part").applyInArrow(_build, "vec_id long, neighbours array<long>")
    lists = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    linked = stage(members.join(lists, "vec_id"), "linked-members")
    queries = members.filter("home").select("vec_id", "embedding", *shard)
    for full in (False, True):
        found = meet(queries, linked, shard, ["vec_id"], (SHARD_ROWS, SHARD_ROWS), _search(threshold, full), LINKS)
        found = stage(found, "near-vectors")
        sums = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
        if full or recall(rows, sums, threshold) >= least_recall:
            return found


def near_vectors(vectors: DataFrame, threshold: float = 0.98, least_recall: float = 0.99) -> DataFrame:
    """Groups of vectors of the same label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``label`` (integers) and ``embedding``; other columns are ignored.  Returns one row per
    vec_id: vec_id, n_links (other vectors linked with it), component_id (the smallest vec_id reachable by links, itself
    included) and kept (true for that vector).

    Rows without label, and vectors that are null, zero or hold null or non-finite components, are linked with nothing.
    Of rows that repeat a vec_id the one with the smallest label, then vector, counts; rows without vec_id are left out.
    Vectors of different length are compared as if the shorter one ended in zeros.
    """
    rows = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    some = F.exists("embedding", lambda x: x != 0)
    rows = stage(rows.withColumn("takes_part", F.coalesce(F.col("label").isNotNull() & usable(F.col("embedding")) & some, F.lit(False))), "vectors")
    able = rows.filter("takes_part")
    copies = stage(able.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vector-copies")
    found = near_links(copies.withColumnRenamed("first", "vec_id"), threshold, least_recall)
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    edges = found.filter("joined != vec_id").select(F.col("vec_id").alias("a"), F.col("joined").alias("b"))
    groups = components(edges).select(F.col("node").alias("first"), F.col("label").alias("component_id"))
    repeated = stage(copies.filter("copies > 1"), "repeated-vectors")
    named = rows.join(repeated.withColumn("takes_part", F.lit(True)), ["label", "embedding", "takes_part"], "left")
    named = named.select("vec_id", F.coalesce("first", "vec_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
    named = named.join(links, "first", "left").join(groups, "first", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    return named.withColumn("kept", F.col("vec_id") == F.col("component_id"))
