"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

Sketching follows "Fast Similarity Sketching" (Dahlgaard, Knudsen, Thorup, 2017).  A sketch has ``t``
coordinates.  In round ``i`` each shingle is hashed to one coordinate and a value; a coordinate keeps the
smallest value of the first round that reached it.  After ``t`` rounds, round ``t + j`` sends every shingle to
coordinate ``j``, so each coordinate is certain to be filled.  A text of ``n`` shingles costs about
``n + t log t`` hashes instead of ``n * t``, and estimates concentrate as well as with independent hashes.

Linking.  Equal shingle sets collapse to one representative first.  The sketch is cut into bands; documents
that agree on a band share a bucket.  Each bucket compares its members with one pivot, its smallest document,
so a bucket of ``m`` near copies costs ``m`` comparisons, not ``m * m``.  Where that leaves a bucket in several
components, its members' own shingles are counted: those that no other member of an unfinished bucket has can be in no
intersection, which bounds the similarity of every pair.  Members that no partner could reach are finished; the one with
the largest shared part is the next pivot.  Buckets that are still in several components are finished by what sets
their members apart from the pivot: two members can only be linked if they share enough of these differences, so those
that share a rare one are compared (``_by_difference``), and no link between components is missed.
Every link is confirmed on the full sets.  With 32 bands of 5 rows, a pair at similarity 0.85 shares no bucket
with a probability of 1e-8 (0.8: 3e-6).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.staging import held_ids, in_parts, stage
from tildeflow.llm.words import GOLDEN, mix, seed, window_hashes, word_hashes
from tildeflow.operators.graph import components

BANDS = 32
ROWS = 5
# Bits of each coordinate that are kept to compare whole sketches, and the 64-bit numbers that hold one of them.
KEPT_BITS = 2
NUMBERS = -(-BANDS * ROWS // 64)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>"
SET_SCHEMA = "doc_id long, shingles array<long>"
# Texts sketched together; bounds the memory of one step.
TOGETHER_BYTES = 4_000_000


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one has none."""
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    out = np.full((len(sets), size), EMPTY)
    for i in range(2 * size):
        hashed = mix(values + seed(i + 1))
        low = hashed & np.uint64(0xFFFFFFFF)
        at = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if i < size else i - size
        np.minimum.at(out.reshape(-1), owner * size + at, low | np.uint64(i << 32))
        open_rows = (out == EMPTY).any(axis=1)
        left = open_rows[owner]
        if not left.any():
            break
        owner, values = owner[left], values[left]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch; equal coordinates in the same band give equal keys."""
    bands = sketches.reshape(len(sketches), BANDS, ROWS)
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN), bands.shape[:2])
    for r in range(ROWS):
        keys = mix(keys * GOLDEN + bands[:, :, r])
    return keys.view(np.int64)


def kept_bits(sketches: np.ndarray) -> np.ndarray:
    """The lowest bits of all coordinates of each sketch: first the last bit of each, then the one before it."""
    out = np.zeros((len(sketches), KEPT_BITS, NUMBERS * 64), bool)
    for bit in range(KEPT_BITS):
        out[:, bit, : sketches.shape[1]] = sketches >> np.uint64(bit) & np.uint64(1)
    return np.packbits(out.reshape(len(sketches), -1), axis=1).view(np.int64)


def may_link(a: str, b: str, percent: int) -> Column:
    """False for sketches that differ in more coordinates than a pair of ``percent`` similarity ever would.

    Such a pair is expected to differ in ``mean`` coordinates; six standard deviations more have a chance of 1e-7.
    """
    mean = BANDS * ROWS * (1 - percent / 100) * (1 - 0.5**KEPT_BITS)
    differ = F.lit(0)
    for n in range(NUMBERS):
        either = F.lit(0).cast("long")
        for at in range(n, KEPT_BITS * NUMBERS, NUMBERS):
            either = either.bitwiseOR(F.col(a)[at].bitwiseXOR(F.col(b)[at]))
        differ = differ + F.bit_count(either)
    return differ <= mean + 6 * mean**0.5


def _sketch_batch(batch: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    ids, texts = batch.column(0), batch.column(1)
    start, held, sets = 0, 0, []
    for at, text in enumerate(texts):
        text = text.as_py()
        sets.append(shingle_set(text, words))
        held += len(text or b"")
        if held >= TOGETHER_BYTES or at == len(texts) - 1:
            full = [s for s in sets if len(s)]
            drawn = sketch(full, BANDS * ROWS)
            keys, bits = iter(band_keys(drawn).tolist()), iter(kept_bits(drawn).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(start, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    pa.array([next(bits) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "bits"],
            )
            start, held, sets = at + 1, 0, []


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set digest, band keys and sketch bits of each document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sketch_batch(batch, words)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in part.column(1)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(sets))], ["doc_id", "shingles"]
            )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, SET_SCHEMA)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of documents ``one`` and ``other`` whose full sets are similar enough."""
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    ids = pairs.select(F.explode(F.array("one.doc_id", "other.doc_id")).alias("doc_id")).distinct()
    sets = sets.join(held_ids(ids, "near-compared"), "doc_id", "left_semi")
    # Joining the same table twice lets Spark shuffle it once.
    found = pairs.join(sets.alias("x"), F.col("one.doc_id") == F.col("x.doc_id")).join(
        sets.alias("y"), F.col("other.doc_id") == F.col("y.doc_id")
    )
    return found.filter(
        both * (100 + percent) >= percent * (F.size("x.shingles") + F.size("y.shingles"))
    ).select("one", "other")


def _with_shared(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``n_shared``: at most so many of a set's shingles are in any other of the sets.

    Shingles are told apart by 32 bits; a collision makes the bound looser, never wrong.  Members whose shared part is
    too small for any link are left out.
    """
    ids = held_ids(members.select("doc_id").distinct(), "near-unfinished")
    sets = sets.join(ids, "doc_id", "left_semi")
    shingle = F.col("shingle").bitwiseAND(F.lit(0xFFFFFFFF)).alias("shingle")
    owners = sets.select("doc_id", F.explode("shingles").alias("shingle")).select("doc_id", shingle).groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")
    )
    own = owners.filter("doc_id = last").groupBy("doc_id").agg(F.sum("n").alias("n_own"))
    # Where a doc_id has several sets, the sum tells nothing about one of them.
    own = own.join(sets.groupBy("doc_id").count().filter("count = 1"), "doc_id").select("doc_id", "n_own")
    members = members.drop("n_shared").join(stage(own, "near-own"), "doc_id", "left")
    members = members.withColumn("n_shared", F.col("n_shingles") - F.coalesce("n_own", F.lit(0))).drop("n_own")
    return members.filter(100 * F.col("n_shared") >= percent * F.col("n_shingles"))


def _unfinished(members: DataFrame, labels: DataFrame, least: int) -> DataFrame:
    """Members, with their labels and pivot, of the buckets that have ``least`` members or more in several components."""
    known = stage(members.join(labels, "doc_id"), "near-members")
    central = F.struct(F.col("n_shared") / F.col("n_shingles"), -F.col("doc_id"))
    buckets = known.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("doc_id", "label", "n_shingles", "bits", "n_shared"), central).alias("pivot"),
    )
    buckets = buckets.filter((F.col("low") < F.col("high")) & (F.col("n") >= least)).select("key", "pivot")
    return known.join(stage(buckets, "near-buckets"), "key")


def _with_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (one, other) of a member and its bucket's pivot that may be linked."""
    # The largest intersection that a pair can have.
    both = F.least("n_shared", "pivot.n_shared")
    pairs = members.filter(
        (F.col("label") != F.col("pivot.label"))
        & ((100 + percent) * both >= percent * (F.col("n_shingles") + F.col("pivot.n_shingles")))
    ).filter(may_link("bits", "pivot.bits", percent))
    return _pairs(pairs, F.struct("doc_id", "label"), F.struct("pivot.doc_id", "pivot.label"))


def _pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(F.least(a, b).alias("one"), F.greatest(a, b).alias("other")).distinct()


def _by_difference(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (one, other) that hold, with the links known so far, every link within a bucket.

    Let ``d(A)`` be the shingles that only one of ``A`` and the pivot ``P`` has.  ``A`` and ``B`` differ in
    ``|d(A)| + |d(B)| - 2 |d(A) & d(B)|`` shingles, and are linked if that is at most ``q (|A| + |B|)``, where ``q`` is
    ``(100 - percent) / (100 + percent)``.  So a linked pair shares at least half of ``excess(A) + excess(B)``
    differences, where ``excess(A) = |d(A)| - q |A|``.  Members with an excess of at most ``q |P|`` are linked with the
    pivot itself; any other link has a member beyond that, and a positive number of differences to share.  With the
    differences of each member in order of their frequency, the rarest one that both share has at least that number
    left in both.  Changes that copies do not share are rare, so few pairs of unlike copies are left.
    """
    met = members.select(
        F.col("pivot.doc_id").alias("pivot"), F.col("pivot.label").alias("pivot_label"), "doc_id", "label"
    ).distinct()
    met = stage(met, "near-met")
    pivots = held_ids(met.select(F.col("pivot").alias("doc_id")).distinct(), "near-pivots")
    # Any one set of the pivot will do where its doc_id has several.
    pivots = sets.join(pivots, "doc_id", "left_semi").groupBy(F.col("doc_id").alias("pivot")).agg(
        F.min("shingles").alias("reference")
    )
    scale = 100 + percent
    apart = met.join(sets, "doc_id").join(pivots, "pivot").select(
        "pivot", "pivot_label", "doc_id", "label", F.xxhash64("shingles").alias("set"), F.size("shingles").alias("size"),
        ((100 - percent) * F.size("reference")).alias("reach"),
        F.concat(F.array_except("shingles", "reference"), F.array_except("reference", "shingles")).alias("differences"),
    )
    # Excess and reach are multiplied by ``scale``, which keeps them whole numbers.
    excess = scale * F.size("differences") - (100 - percent) * F.col("size")
    apart = stage(apart.withColumn("excess", excess).drop("size"), "near-apart")
    other_label = F.col("label") != F.col("pivot_label")
    near = apart.filter(other_label & (F.col("excess") <= F.col("reach")))

    ranked = apart.withColumn("difference", F.explode("differences")).drop("differences")
    ranked = ranked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("pivot", "difference"))).filter("n > 1")
    order = Window.partitionBy("pivot", "doc_id", "set").orderBy(F.desc("n"), "difference")
    ranked = ranked.withColumn("left", 2 * scale * F.row_number().over(order)).drop("n")
    # No partner has an excess below the pivot's own, which is ``reach`` below zero.
    ranked = stage(ranked.filter("left >= excess - reach"), "near-differences")
    far = ranked.filter(other_label & (F.col("excess") > F.col("reach"))).alias("a")
    partners = ranked.filter("left >= excess + reach").alias("b")
    found = far.join(
        partners,
        (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.difference") == F.col("b.difference"))
        & (F.col("a.label") != F.col("b.label"))
        & (F.least("a.left", "b.left") >= F.col("a.excess") + F.col("b.excess")),
    )
    return _pairs(found, F.struct("a.doc_id", "a.label"), F.struct("b.doc_id", "b.label")).unionByName(
        _pairs(near, F.struct("doc_id", "label"), F.struct(F.col("pivot").alias("doc_id"), F.col("pivot_label").alias("label")))
    )


def _merged(labels: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``labels`` after the components of all pairs that are links became one."""
    links = stage(_confirmed(stage(pairs, "near-pairs"), sets, percent), "near-links")
    if links.isEmpty():
        return labels
    merged = components(links.select(F.col("one.label").alias("a"), F.col("other.label").alias("b")))
    merged = stage(merged.select(F.col("node").alias("label"), F.col("label").alias("to")), "near-merged")
    labels = labels.join(merged, "label", "left").select("doc_id", F.coalesce("to", "label").alias("label"))
    return stage(labels, "near-labels")


def _labels(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The component label of each document that shares a bucket: (doc_id, label).

    ``members`` has key, doc_id, n_shingles and bits.  Buckets whose members all have one label, or have all met, are
    finished and left out of later steps.
    """
    columns = ["key", "doc_id", "n_shingles", "bits", "n_shared"]
    labels = stage(members.select("doc_id", F.col("doc_id").alias("label")).distinct(), "near-labels")
    left = _unfinished(members.withColumn("n_shared", F.col("n_shingles")), labels, 2)
    labels = _merged(labels, _with_pivot(left, percent), sets, percent)
    # One pivot has met the only other member of a bucket of two.
    left = _unfinished(left.select(columns), labels, 3)
    if left.isEmpty():
        return labels
    # Members that are left out here may have been the pivot, so the last two of a bucket need not have met.
    left = _unfinished(_with_shared(left.select(columns), sets, percent), labels, 2)
    labels = _merged(labels, _with_pivot(left, percent), sets, percent)
    left = _unfinished(left.select(columns), labels, 3)
    return labels if left.isEmpty() else _merged(labels, _by_difference(left, sets, percent), sets, percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  Letters A-Z are lower-cased.  A
    document's set holds its runs of ``words`` words; a shorter text is one run.  Two documents are linked when
    100 * intersection >= ``percent`` * union.  Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (true for that document).

    Null, empty and all-white-space texts have an empty set and are linked with nothing.  Rows that repeat a
    doc_id each follow their own text; near links of one hold for all.  A row without doc_id joins the component
    of an equal set, if there is one, and is kept otherwise.
    """
    sketched = stage(sketches(docs, words), "near-sketches")
    copies = sketched.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    copies = held_ids(copies.filter("n > 1 and first is not null").select("set_key", "first"), "near-copies")
    rows = sketched.join(copies, "set_key", "left").withColumn("first", F.coalesce("first", "doc_id"))
    banded = rows.filter("doc_id = first").select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = held_ids(shared.filter("low < high").select("key"), "near-buckets")
    members = stage(banded.join(shared, "key"), "near-members")
    candidates = held_ids(members.select("doc_id").distinct(), "near-candidates")
    bits = sketched.join(candidates, "doc_id", "left_semi").select("doc_id", "n_shingles", "bits").distinct()
    members = members.join(bits, ["doc_id", "n_shingles"])
    sets = stage(shingle_sets(docs.join(candidates, "doc_id", "left_semi"), words), "near-sets")
    labels = _labels(members, sets, percent)
    named = rows.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "first").alias("component_id")
    )
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
