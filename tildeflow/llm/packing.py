"""Packing documents into sequences of a fixed number of tokens with as little padding as possible.

Only the length of a piece matters for packing, and there are at most ``capacity`` lengths.  So the plan is made
for counts of pieces by length, a table of at most ``capacity`` rows at any size of the corpus, and each piece finds
its sequence from its length and its rank among the pieces of that length.

The plan matches large items first: a piece of more than a third of the capacity shares its sequence with at most
one other such piece, so these are paired greedily, longest first, each with the longest that fits.  Smaller
pieces then go, longest first, into the tightest gap that holds them, and open new sequences when none does.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.llm.running import draw, running_total
from tildeflow.llm.staging import stage
from tildeflow.llm.tokenizer import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
Run = tuple[int, int, int, int]


def plan(counts: Mapping[int, int], capacity: int) -> dict[int, list[Run]]:
    """For each length, runs (first rank, pieces, first sequence, offset): rank ``r`` of a run that starts at rank
    ``a`` lies in sequence ``first sequence + r - a`` at ``offset``."""
    left, runs, placed = dict(counts), defaultdict(list), defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    sequences = 0

    def put(length: int, number: int, first: int, offset: int) -> None:
        runs[length].append((placed[length], number, first, offset))
        placed[length] += number
        left[length] -= number

    large = sorted(n for n in counts if 3 * n > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        fits = large[: bisect.bisect_right(large, capacity - longest)]
        partner = next((n for n in reversed(fits) if left[n] > (n == longest)), 0)
        number = left[longest] // 2 if partner == longest else min(left[longest], left[partner] if partner else left[longest])
        put(longest, number, sequences, 0)
        if partner:
            put(partner, number, sequences, longest)
        gaps[capacity - longest - partner].append((sequences, number))
        sequences += number

    rooms = sorted(room for room in gaps if room)
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                number = -(-left[length] // fit)
                gaps[capacity].append((sequences, number))
                rooms.append(capacity)
                sequences += number
            room = rooms[at]
            first, number = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(at)
            used = min(number, left[length])
            put(length, used, first, capacity - room)
            for rest, start, size in ((room - length, first, used), (room, first + used, number - used)):
                if rest and size:
                    if not gaps[rest]:
                        bisect.insort(rooms, rest)
                    gaps[rest].append((start, size))
    return runs


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token runs of each document with ``end_id`` after it; only documents over ``capacity`` are cut.

    Of a cut document, every piece but the first is full.  ``ids_crc32`` is the checksum of a piece's ids as
    little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for number, stop in enumerate(stops):
                    rows.append((doc_id, number, start, stop - start, zlib.crc32(ids[start:stop])))
                    start = stop
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [
                pa.array([], k) for k in kinds], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies: PIECES, sequence_id and offset.

    Null and empty texts are packed as their end token.  Repeated rows and rows without doc_id are packed like any
    others.  The same rows give the same sequences.
    """
    cut = stage(pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    runs, names = plan(counts, capacity), cut.columns
    order = draw("doc_id", "piece", "ids_crc32", seed=0)
    ranked = running_total(cut, F.lit(1), order, ["doc_id", "piece", "ids_crc32"], ["length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {length: np.asarray(found, np.int64).T for length, found in runs.items()}
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["running"].to_numpy() - 1
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                firsts, _, sequences, offsets = tables[int(length)]
                mine = lengths == length
                at = np.searchsorted(firsts, ranks[mine], side="right") - 1
                sequence[mine] = sequences[at] + ranks[mine] - firsts[at]
                offset[mine] = offsets[at]
            kept = [batch[name] for name in names]
            places = [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays([*kept, *places], [*names, "sequence_id", "offset"])

    return ranked.drop("total").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
