"""Which tokens of two tokenizers cover the same stretches of a text, and how firmly token ids go together.

Both tokenizers cut the same bytes, so a token is an interval of byte offsets.  All tokens of a batch of texts are sorted
by start, and the running maximum of their ends is kept: where a start reaches it, no earlier token goes on, and a new
group begins.  A token of one side is linked with every token of the other side that it overlaps; both lie in one group.

How often two ids are linked in the whole corpus takes every text into account, yet no link is shuffled.  Texts go in
blocks of a bounded size; a block lists its distinct pairs of ids once and its links as places in that list.  Pairs are
counted over all blocks, and each block gets the counts of its own pairs back.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tildeflow.llm.staging import stage
from tildeflow.llm.tokenizer import spaced_encoder, token_bytes

# Text of a block, whose links are numbers only; and text that is aligned at once, which takes about 90 times its size.
# Both bound the memory of a task unless a single text is longer.
BLOCK_BYTES = 8_000_000
TOGETHER_BYTES = 500_000
PAIR_BITS = 32

# A block has one row for each text, and one that holds its distinct pairs and how often each occurs in the block.
BLOCK_SCHEMA = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<int>, "
    "pairs array<long>, times array<long>"
)
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Side:
    """One tokenizer: its encoder, the bytes of its tokens, and their ids as text before the separators in use."""

    def __init__(self, path: str, last: str) -> None:
        self.encode, self.bytes = spaced_encoder(path), token_bytes(path)
        self.sizes = np.array([len(b) for b in self.bytes])
        self.names = np.array([f"{i}{end}" for end in (",", last) for i in range(len(self.bytes))], object)

    def ids(self, text: str, expected: bytes) -> np.ndarray | None:
        """Token ids of a space and ``text``, or None if their bytes are not exactly that."""
        ids = self.encode(text)
        return ids.astype(np.int64) if b"".join(map(self.bytes.__getitem__, ids.tolist())) == expected else None


@functools.lru_cache(maxsize=2)
def sides(path_a: str, path_b: str) -> tuple[Side, Side]:
    return Side(path_a, "|"), Side(path_b, ";")


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each interval's group; groups are cut where no interval goes on."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(fresh) - 1
    return groups


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each interval of ``a``, how many of ``b`` it overlaps; and the places of these in ``b``, one after the other."""
    first = np.searchsorted(b[1], a[0], "right")
    many = np.searchsorted(b[0], a[1], "left") - first
    before = np.cumsum(many) - many
    return many, np.arange(many.sum()) + np.repeat(first - before, many)


def align_texts(texts: list[str | None], a: Side, b: Side, digest: bool) -> tuple[dict[str, Sequence], np.ndarray]:
    """Columns of the texts' rows, and the pair of ids of each of their links."""
    found = []
    for text in texts:
        expected = f" {text}".encode() if text else b""
        ids = [side.ids(text, expected) if text else None for side in (a, b)]
        found.append(ids if all(i is not None for i in ids) else [np.empty(0, np.int64)] * 2)
    n_a, n_b = (np.array([len(ids[side]) for ids in found], np.int64) for side in (0, 1))
    ids_a, ids_b = (np.concatenate([ids[side] for ids in found]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    spans_a, spans_b = (ends_a - a.sizes[ids_a], ends_a), (ends_b - b.sizes[ids_b], ends_b)

    many, at = overlaps(spans_a, spans_b)
    keys = np.repeat(ids_a << PAIR_BITS, many) | ids_b[at]
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    n_links = np.bincount(text_of_a, weights=many, minlength=len(texts)).astype(np.int64)

    group = coalesce(*(np.concatenate(s) for s in zip(spans_a, spans_b)))
    n_groups = np.bincount(text_of_a[np.unique(group[: len(ids_a)], return_index=True)[1]], minlength=len(texts))
    # Tokens in the order of groups, those of the first side first; the last of a side in a group ends with its separator.
    run = 2 * group + np.repeat([0, 1], [len(ids_a), len(ids_b)])
    order = np.argsort(run, kind="stable")
    last = np.diff(run[order], append=-1) != 0
    token = np.concatenate([ids_a, ids_b])[order]
    of_a = order < len(ids_a)
    names = np.empty(len(order), object)
    for side, rows in ((a, of_a), (b, ~of_a)):
        names[rows] = side.names[token[rows] + last[rows] * len(side.bytes)]
    stops, shown = np.cumsum(n_a + n_b), []
    for start, stop in zip(stops - n_a - n_b, stops):
        text = "".join(names[start:stop].tolist())[:-1]
        shown.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": shown}, keys


def align_block(block: pa.RecordBatch, a: Side, b: Side, digest: bool) -> tuple[dict[str, Sequence], np.ndarray, np.ndarray]:
    """Columns of the rows of a block, and its distinct pairs of linked ids with their numbers of links."""
    parts = [align_texts(part.column(1).to_pylist(), a, b, digest) for part in _runs(block, TOGETHER_BYTES)]
    columns = {name: np.concatenate([found[name] for found, _ in parts]) for name in ("n_a", "n_b", "n_groups", "n_links")}
    columns["groups"] = [text for found, _ in parts for text in found["groups"]]
    pairs, links, times = np.unique(np.concatenate([keys for _, keys in parts]), return_inverse=True, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(columns["n_links"])]).astype(np.int32)
    return columns | {"links": pa.ListArray.from_arrays(offsets, links.astype(np.int32))}, pairs, times


def _runs(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``size`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = (np.cumsum(sizes) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str, digest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(path_a, path_b)
        schema = pa.schema([
            ("block", pa.int64()), ("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
            ("groups", pa.string()), ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
        ])
        block = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in _runs(batch, BLOCK_BYTES)):
            columns, pairs, times = align_block(part, a, b, digest)
            columns |= {"block": np.full(len(part), block), "doc_id": part.column(0)}
            absent = {name: pa.nulls(len(part), schema.field(name).type) for name in ("pairs", "times")}
            yield pa.RecordBatch.from_pydict({n: (columns | absent)[n] for n in schema.names}, schema)
            own = {"block": [block], "pairs": [pairs], "times": [times]}
            yield pa.RecordBatch.from_pydict({n: own.get(n, [None]) for n in schema.names}, schema)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_SCHEMA)


def _with_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Texts of a block with the corpus-wide counts of their links."""
    known, best = np.zeros((2, len(counts)), np.int64)
    known[counts["place"].to_numpy()] = counts["links"].to_numpy()
    best[counts["place"].to_numpy()] = counts["best"].to_numpy()
    at = texts["links"].combine_chunks()
    at = at.flatten().to_numpy() if len(texts) else np.empty(0, np.int32)
    stops = np.cumsum(texts["n_links"].to_numpy())
    starts = stops - texts["n_links"].to_numpy()
    sums = {}
    for name, of_pair in (("n_best", best), ("count_sum", known)):
        running = np.concatenate([[0], np.cumsum(of_pair[at])])
        sums[name] = pa.array(running[stops] - running[starts])
    names = [c.split()[0] for c in COUNTED.split(", ")]
    return pa.table({n: sums[n] if n in sums else texts[n] for n in names})


def align(docs: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers go together in each text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  ``path_a`` and ``path_b`` name byte-level
    ``.json`` or ``.model`` vocabularies; both encode a space and the text, with no special tokens.  Returns one row per
    input row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of overlapping tokens), n_best (links whose pair of
    ids is linked as often in all texts as any other pair with its second id), count_sum (how often the pairs of all its
    links are linked in all texts) and groups, ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in each group, or with
    ``digest`` its SHA-256 in hex.

    Null and empty texts, and texts that the tokens of one side do not give back byte for byte, have no tokens: all
    numbers are 0 and groups is ''.  Rows that repeat a doc_id or have none each count as a text of their own.
    """
    blocks = stage(aligned_blocks(docs, path_a, path_b, digest), "aligned-blocks")
    pairs = blocks.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of"))
    pairs = pairs.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    # A token of the second side is linked with no more ids than the first side has, which bounds the window.
    second = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("links"))
    best = F.col("links") == F.max("links").over(Window.partitionBy(second))
    counts = counts.select("pair", "links", best.cast("long").alias("best"))
    known = pairs.join(counts, "pair").select(F.col("block").alias("of_block"), "place", "links", "best")
    texts = blocks.filter("pairs is null").drop("pairs", "times")
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_with_counts, COUNTED)
