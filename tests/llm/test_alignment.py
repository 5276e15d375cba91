"""Token alignment against a plain search over all token pairs; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import spark_rows
from tildeflow.llm import alignment, tokenizer

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "  two  spaces\n\nand lines\t", "Internationalisation of tokenizers", "straße 漢字 🙂 naïve", "x" * 3000,
    "<|endoftext|> and <s> are text", "a▁b", "The cat sat on the mat. " * 40, "The cat sat on the mat. " * 40, "0123456789 1 22 333",
]


def brute_force(texts):
    library = Tokenizer.from_file(A)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=B)
    bytes_of = [tokenizer.token_bytes(path) for path in (A, B)]
    found = []
    for text in texts:
        both = [library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if text and any(b"".join(of[i] for i in ids) != f" {text}".encode() for of, ids in zip(bytes_of, both)):
            both = [[], []]
        spans = []
        for of, ids in zip(bytes_of, both):
            ends = [0]
            for i in ids:
                ends.append(ends[-1] + len(of[i]))
            spans.append(list(zip(ids, ends, ends[1:])))
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if before < end <= cut) for side in spans)
                          for before, cut in zip([0, *cuts], cuts))
        found.append((len(both[0]), len(both[1]), len(cuts), links, groups))
    counts = Counter(link for row in found for link in row[3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, n, links, groups in found]


@pytest.mark.parametrize("block_bytes", [500, 8_000_000])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rows = [(i if i != 3 else None, text, "x", 7) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, links int").repartition(3)
    expected = brute_force(TEXTS)
    wanted = [(row[0], *found) for row, found in zip(rows, expected)]
    assert sorted(map(str, spark_rows(alignment.align(docs, A, B)))) == sorted(map(str, wanted))
    digests = {r.doc_id: r.groups for r in alignment.align(docs, A, B, digest=True).collect()}
    assert digests[1] == "" and digests[4] == hashlib.sha256(expected[4][-1].encode()).hexdigest()


def test_memory_of_a_block(monkeypatch):
    """Aligning a block of many texts takes little more memory than its links, not what all its tokens would take at once."""
    monkeypatch.setattr(alignment, "TOGETHER_BYTES", 20_000)
    texts = [f"{i} " + "The cat sat on the mat, and internationalisation went on. " * 20 for i in range(800)]
    block = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    sides = alignment.sides(A, B)
    alignment.align_block(block.slice(0, 1), *sides, True)
    tracemalloc.start()
    columns, _, times = alignment.align_block(block, *sides, True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(columns["links"]) == len(texts) and times.sum() == columns["n_links"].sum()
    assert peak < 20 * sum(map(len, texts))


def test_empty_table(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
