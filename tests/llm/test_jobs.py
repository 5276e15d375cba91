"""Corpus jobs and the pipeline over a small stored folder, against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tildeflow.llm import jobs
from tildeflow.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, n_chars long, score string, row_ string"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    some = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(400)]
    passage = " ".join(draw.choices(some, k=60))
    texts = [None, "", " ", "é 漢字 <|endoftext|>", *[" ".join(draw.choices(some, k=draw.randint(40, 90))) for _ in range(60)]]
    texts += [f"{text} {passage}" for text in texts[4:8]] + [texts[20], texts[21], " ".join(draw.choices(some, k=900))]
    return [(i * 3, t, f"s{i % 3}" if i % 5 else None, len(t or ""), f"score{i}", f"row{i}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_token_counts_from_a_lasting_cache(spark, folder, rows):
    library, cache = Tokenizer.from_file(jobs.vocabulary()), f"{new_work_dir(spark, 't-cache')}/counts"
    counts = {r[0]: len(library.encode(r[1] or "").ids) for r in rows}
    expected = sorted((r[0], len((r[1] or "").encode()), counts[r[0]], counts[r[0]] > 512) for r in rows)
    assert any(r[3] for r in expected)
    for _ in range(2):
        assert sorted(map(tuple, jobs.document_token_counts(spark, folder, cache).collect())) == expected
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})


def test_repeated_passages_digest(spark, folder, rows):
    windows = Counter(tuple(w[i : i + 35]) for w in (words_of(r[1]) for r in rows) for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, jobs.repeated_passages(spark, folder).collect())) == expected


def test_edited_texts(spark, folder, rows):
    following = dict(zip([r[0] for r in rows], [rows[-1][1], *[r[1] for r in rows[:-1]]]))
    for row in jobs.edit_fingerprints(spark, folder).collect():
        text, after = next(r[1] or "" for r in rows if r[0] == row.doc_id), following[row.doc_id] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + after[:n]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (edited == text)


def test_mixed_shards_sizes(spark, folder, rows):
    got = jobs.mixed_shards(spark, folder).collect()
    expected = {r[0]: (len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == expected and len(got) == len(rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1


def test_training_order_from_shard_files(spark, folder, rows):
    library = Tokenizer.from_file(jobs.vocabulary())
    got = jobs.training_order_shards(spark, folder).collect()
    assert sorted(r.slot for r in got) == list(range(len(got))) and {r.shard for r in got} == {0}
    assert all(len(r.ids) == 2048 for r in got)
    held = Counter(i for r in got for i in np.frombuffer(r.ids, "<u2")[: r.n_tokens].tolist())
    assert held == Counter(i for r in rows for i in [*library.encode(r[1] or "").ids, 50256])


def test_pipeline_stages(spark, folder, rows, monkeypatch):
    """Columns called like internal ones survive, copies and shared passages go, and empty tables pass."""
    monkeypatch.setattr(jobs, "GOOD", 0.0)
    docs = spark.createDataFrame(rows, SCHEMA)
    own = {r[0]: r[2:3] + r[4:] for r in rows}
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stage(step(spark, docs, folder), name)
        assert docs.columns == before.columns and step(spark, before.limit(0), folder).count() == 0, name
        found = docs.collect()
        assert found and all((r.source, r.score, r.row_) == own[r.doc_id] for r in found), name
        if name == "near_duplicates":
            kept = [r.text for r in found if words_of(r.text)]
            assert len(kept) == len(set(kept)) == len({r[1] for r in rows if words_of(r[1])})
    packed = corpus_pipeline.packed_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
