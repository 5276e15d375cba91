"""Removal of long word sequences that occur more than once in a corpus, by counting winnowed phrases.

The corpus is its own reference.  Its index holds phrases of ``PHRASE`` words: of each window of ``WINDOW`` words,
the phrase with the smallest hash.  That choice depends on the window's words alone, so equal windows anywhere
index the same phrase, and one phrase in about fifteen words serves every window.  The index is a table
partitioned by phrase, so a document is compared with the whole corpus by one join.

A phrase that occurs once serves no repeated window.  If a phrase has the same surroundings at every occurrence,
all windows it serves are repeated.  Where the surroundings differ between occurrences, the windows themselves are
counted.  The words that repeated windows cover are the ones removed.

Hot phrases are counted by partial aggregation and joined between plain shuffles, which adaptive execution can
split; occurrences are never paired with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tildeflow.llm.staging import in_parts, stage
from tildeflow.llm.words import count_words, mix, run_hashes, window_hashes, word_hashes

WINDOW = 35
PHRASE = 8


class Parsed:
    """The indexed phrases of a text: phrase ``i`` serves the windows that start at ``first[i]`` to ``last[i]``."""

    def __init__(self, text: bytes | None) -> None:
        self.words = (text or b"").split()
        self.hashes = word_hashes(self.words)
        self.n_windows = max(0, len(self.words) - WINDOW + 1)
        if not self.n_windows:
            self.first = self.last = np.empty(0, np.int64)
            self.phrases = self.contexts = np.empty(0, np.int64)
            return
        phrases = window_hashes(self.hashes, PHRASE)
        span = np.lib.stride_tricks.sliding_window_view(phrases, WINDOW - PHRASE + 1)
        at = np.arange(self.n_windows) + span.argmin(axis=1)
        self.first = np.flatnonzero(np.diff(at, prepend=-1))
        self.last = np.append(self.first[1:], self.n_windows) - 1
        at = at[self.first]
        self.phrases = phrases[at].view(np.int64)
        around = run_hashes(self.hashes, self.first, self.last + WINDOW)
        self.contexts = mix(around + (at - self.first).astype(np.uint64)).view(np.int64)

    def windows_of(self, phrases: np.ndarray) -> np.ndarray:
        """First words of all windows that the given phrases serve."""
        return np.concatenate([np.arange(self.first[i], self.last[i] + 1) for i in phrases] or [np.empty(0, np.int64)])

    def without(self, windows: np.ndarray) -> tuple[int, bytes]:
        """How many words the given windows cover, and the other words joined by one space."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, windows, 1)
        np.add.at(edges, windows + WINDOW, -1)
        kept = np.cumsum(edges[:-1]) == 0
        return int(len(kept) - kept.sum()), b" ".join(w for w, k in zip(self.words, kept) if k)


def _split_hits(hits: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that are repeated with equal surroundings, and those whose surroundings differ."""
    hits = np.unique(np.asarray(hits or [], np.int64))
    return hits[hits % 2 == 1] // 2, hits[hits % 2 == 0] // 2


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        parsed = [Parsed(t.as_py()) for t in batch["text"]]
        counts = [len(p.first) for p in parsed]
        yield pa.RecordBatch.from_arrays(
            [
                batch["place"].take(pa.array(np.repeat(np.arange(len(parsed)), counts))),
                pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in counts])),
                pa.array(np.concatenate([p.phrases for p in parsed])),
                pa.array(np.concatenate([p.contexts for p in parsed])),
            ],
            ["place", "at", "phrase", "context"],
        )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated words; texts with undecided windows stay as they are, n_removed null."""
    for batch in in_parts(batches):
        texts, words, removed = [], [], []
        for text, hits in zip(batch["text"], batch["hits"]):
            text = text.as_py()
            words.append(count_words(text or b""))
            whole, open_ends = _split_hits(hits.as_py())
            gone: int | None = 0
            if len(open_ends):
                gone = None
            elif len(whole):
                parsed = Parsed(text)
                gone, text = parsed.without(parsed.windows_of(whole))
            texts.append(text)
            removed.append(gone)
        yield _replaced(batch, texts, {"n_words": words, "n_removed": removed})


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        starts, hashes = [], []
        for text, hits in zip(batch["text"], batch["hits"]):
            parsed = Parsed(text.as_py())
            starts.append(parsed.windows_of(_split_hits(hits.as_py())[1]))
            hashes.append(run_hashes(parsed.hashes, starts[-1], starts[-1] + WINDOW).view(np.int64))
        rows = pa.array(np.repeat(np.arange(len(batch)), [len(s) for s in starts]))
        yield pa.RecordBatch.from_arrays(
            [batch["place"].take(rows), pa.array(np.concatenate(starts)), pa.array(np.concatenate(hashes))],
            ["place", "start", "window"],
        )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        texts, removed = [], []
        for text, hits, starts in zip(batch["text"], batch["hits"], batch["starts"]):
            text, parsed = text.as_py(), Parsed(text.as_py())
            found = np.asarray(starts.as_py() or [], np.int64)
            gone, rest = parsed.without(np.union1d(parsed.windows_of(_split_hits(hits.as_py())[0]), found))
            texts.append(rest if gone else text)
            removed.append(gone)
        yield _replaced(batch.drop_columns(["starts"]), texts, {"n_removed": removed})


def _replaced(batch: pa.RecordBatch, texts: list[bytes | None], counts: dict[str, list[int | None]]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.binary())}
    columns |= {name: pa.array(values, pa.int64()) for name, values in counts.items()}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words covered by a window of 35 words that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``.  Returns doc_id, text, n_words (before) and n_removed, and the other
    columns of ``docs`` in a struct named ``rest``.  Windows are judged on the input, within a document too, so every
    copy of a passage goes.  A text that loses words has the others joined by one space; any other text stays as it
    is.  Null, empty and short texts have no window and stay.  Rows that repeat a document count as copies.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("place"), F.col("text").cast("binary"),
        F.struct(*[F.col(f"`{c}`") for c in rest] or [F.lit(0).alias("none")]).alias("rest"),
    )
    place = texts.schema["place"].dataType.simpleString()
    phrases = texts.select("place", "text").mapInArrow(_phrases, f"place {place}, at int, phrase long, context long")
    phrases = stage(phrases, "phrases")
    index = phrases.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n"), (F.min("context") == F.max("context")).cast("int").alias("whole")
    )
    index = stage(index.filter("n > 1").select("phrase", "whole"), "phrase-index")
    hits = phrases.join(index, "phrase").groupBy("place").agg(
        F.collect_list(F.col("at").cast("long") * 2 + F.col("whole")).alias("hits")
    )
    matched = texts.join(hits, "place", "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in matched.schema)
    parsed = stage(matched.mapInArrow(_parse, f"{schema}, n_words long, n_removed long"), "parsed-texts")

    undecided = parsed.filter("n_removed is null")
    windows = undecided.select("place", "text", "hits").mapInArrow(
        _open_windows, f"place {place}, start long, window long"
    )
    windows = stage(windows, "open-windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    repeated = stage(repeated.filter("n > 1").select("window"), "repeated-windows")
    found = windows.join(repeated, "window").groupBy("place").agg(F.collect_list("start").alias("starts"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parsed.schema)
    decided = undecided.join(found, "place", "left").select(*parsed.columns, "starts").mapInArrow(_finish, schema)
    return parsed.filter("n_removed is not null").unionByName(decided).select(
        "place.doc_id", F.col("text").cast("string"), "n_words", "n_removed", "rest"
    )
