"""Corpus operators against plain Python on small tables; all texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tildeflow.llm import fingerprints, mixture, near_dedup, packing, quality, sharding, substring_dedup
from tildeflow.llm import staging, token_counts, token_shards, vector_search
from tildeflow.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, running string, score string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    return (text or "").encode().split()


def texts():
    draw = random.Random(5)
    some = [f"w{i}" for i in range(300)]
    out = [None, "", " \t\n", "one", "One  word", "straße <|endoftext|> 漢字   x", "a " * 6000]
    passage = " ".join(draw.choices(some, k=50))
    for i in range(60):
        text = " ".join(draw.choices(some, k=draw.randint(20, 150)))
        out.append(text)
        if i % 3 == 0:
            out.append(text.upper())
            changed = text.split()
            changed[len(changed) // 2] = "changed"
            out.append("\n".join(changed))
        if i % 5 == 0:
            out.append(f"{text} {passage} tail{i}.")
    return out + out[:12]


@pytest.fixture(scope="module")
def rows():
    found = [(i, text, f"s{i % 4}" if i % 7 else None, "x", "y") for i, text in enumerate(texts())]
    return [*found, found[9], found[9], (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty, rows):
    def shingles(text):
        words = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows if doc_id is not None}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_links_between_any_members_of_a_bucket(spark):
    """One bucket of 60 documents in which only neighbours are similar: every pair must be found."""
    sets = [(i, [i // 2 * 100 + j for j in range(20)]) for i in range(60)]
    schema = "key long, doc_id long, n_shingles long, bits array<long>"
    members = spark.createDataFrame([(7, i, 20, [0] * 6) for i, _ in sets], schema)
    labels = near_dedup._labels(members, spark.createDataFrame(sets, near_dedup.SET_SCHEMA), 85)
    assert {r.doc_id: r.label for r in labels.collect()} == {i: i // 2 * 2 for i, _ in sets}


def test_large_group_of_near_copies(spark):
    """300 copies of one text with few or many words changed; only some are similar enough to any other."""
    draw = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(300):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([0, 1, 2, 3, 4, 6, 9]) if i else 5):
            words[at] = f"own{i}x{at}" if draw.random() < 0.8 else f"shared{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(148)} for t in texts]
    label = list(range(300))
    for a in range(300):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 185 * both >= 85 * (len(sets[a]) + len(sets[b])) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if v == old else v for v in label]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, words=3, percent=85).collect()}
    assert got == dict(enumerate(label)) and 20 < len(set(label)) < 280


def test_last_two_of_a_bucket_are_compared(spark):
    """The pivot has nothing in common with the others and is left out; the two that remain are still linked."""
    sets = [(0, list(range(100, 120))), (1, list(range(20))), (2, list(range(1, 20)))]
    members = spark.createDataFrame(
        [(7, i, len(s), [0] * 6) for i, s in sets], "key long, doc_id long, n_shingles long, bits array<long>"
    )
    labels = near_dedup._labels(members, spark.createDataFrame(sets, near_dedup.SET_SCHEMA), 85)
    assert {r.doc_id: r.label for r in labels.collect()} == {0: 0, 1: 1, 2: 1}


def test_copies_too_unlike_to_be_linked_make_few_pairs(spark, monkeypatch):
    """400 copies of one text, each with five words of its own: all are about alike, but hardly any two are linked."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(400):
        changed = set(draw.sample(range(200), 5))
        texts.append(" ".join(f"own{i}x{at}" if at in changed else word for at, word in enumerate(base)))
    compared = []
    confirmed = near_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, words=3, percent=85).collect()}
    sets = [{tuple(t.split()[i : i + 3]) for i in range(198)} for t in texts]
    for a in range(400):
        for b in range(a):
            if 185 * len(sets[a] & sets[b]) >= 85 * (len(sets[a]) + len(sets[b])):
                assert got[a] == got[b]
    # All pairs would be 79,800.
    assert sum(compared) < 79_800 / 4


def test_sketch_bits_let_similar_sets_pass(spark):
    draw = np.random.default_rng(1)
    shared, own = (draw.integers(1, 1 << 62, (200, n), np.uint64) for n in (85, 30))
    pairs = [np.concatenate([shared, own[:, i : i + 15]], axis=1)[:, : 85 + n] for i, n in ((0, 8), (15, 7))]
    a, b = (near_dedup.kept_bits(near_dedup.sketch(list(sets), 160)).tolist() for sets in pairs)
    similar = spark.createDataFrame(list(zip(a, b)), "a array<long>, b array<long>")
    others = spark.createDataFrame(list(zip(a, b[1:])), "a array<long>, b array<long>")
    assert similar.filter(near_dedup.may_link("a", "b", 85)).count() == 200
    assert others.filter(near_dedup.may_link("a", "b", 85)).count() == 0


def test_sketch_fills_every_coordinate():
    sets = [np.arange(1, n + 1, dtype=np.uint64) for n in (1, 3, 1000)]
    assert (near_dedup.sketch(sets, 40) != near_dedup.EMPTY).all()


def test_repeated_passages(docs, empty, rows):
    windows = Counter(tuple(w[i : i + 35]) for w in (words_of(r[1]) for r in rows) for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected.append((str(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in got) == sorted(expected)
    assert {r.text for r in got if r.doc_id == 0} == {None}
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_token_counts_and_cache(spark, docs, empty, rows):
    library, cache = Tokenizer.from_file(VOCABULARY), new_work_dir(spark, "cache")
    expected = sorted((str(r[0]), len((r[1] or "").encode()), len(library.encode(r[1] or "").ids)) for r in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, VOCABULARY, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts.count_tokens(empty, VOCABULARY, cache).count() == 0


def test_mixture_meets_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, 10 + i % 7) for i in range(5000)] + [(9999, "tiny", 5), (9998, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixture.mix(docs).collect()
    total, taken, targets = sum(r[2] or 0 for r in rows), Counter(), {}
    for row in got:
        taken[row.source] += row.size * row.copies
        targets[row.source] = row.target
        assert 0 <= row.copies <= 3 and row.target <= 3 * row.source_size
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["tiny"] == 15 and all(abs(taken[s] - targets[s]) <= 32 for s in targets)
    assert sorted(map(str, got)) == sorted(map(str, mixture.mix(docs).collect()))
    assert mixture.mix(docs.limit(0)).count() == 0


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_fingerprints(docs, empty, rows):
    found = fingerprints.with_next(fingerprints.fingerprints(docs), ["text", "fingerprint"]).collect()
    assert len(found) == len(rows)
    by_text = defaultdict(set)
    for row in found:
        by_text[row.text].add(row.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values()) and len({*map(str, by_text.values())}) == len(by_text)
    following = {r.doc_id: r.next.text for r in found}
    assert following[40] == (rows[39][1] or "") and following[12] == (rows[11][1] or "")
    assert fingerprints.with_next(fingerprints.fingerprints(empty), ["text"]).count() == 0


def test_likeness_of_an_edit(spark):
    text = " ".join(f"clause {i}, end {i}." for i in range(20))
    pairs = [(text, text), (text, text[:-10] + "something."), (text, "nothing in common."), ("", "")]
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(fingerprints.likeness(one, other)).collect()]
    assert got[0] == got[3] == 1 and 0.9 < got[1] < 1 and got[2] == 0


def test_places_of_edits(spark):
    lines = [f"line {i}" for i in range(30)]
    changed = [*lines[:3], "new", *lines[4:20], "new", *lines[21:]]
    cases = [
        (lines, lines, []),
        (lines, changed, [(3, 3), (20, 20)]),
        (lines, [*lines[:5], "new", *lines[5:]], [(None, 5)]),
        ([*lines[:5], "old", *lines[5:]], lines, [(5, None)]),
        (lines, [*lines, lines[-1]], [(None, 30)]),
        ([""], lines[:2], [(None, 0), (0, 1)]),
    ]
    table = spark.createDataFrame([(i, "\n".join(a), "\n".join(b)) for i, (a, b, _) in enumerate(cases)], "i int, a string, b string")
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    prints = table.select("i", one.alias("one"), other.alias("other"))
    got = prints.select("i", fingerprints.edited_paragraphs(F.col("one"), F.col("other")).alias("places")).orderBy("i").collect()
    assert [[tuple(p) for p in r.places] for r in got] == [expected for *_, expected in cases]


def test_long_lines_without_clause_ends_have_many_leaves(spark):
    draw = random.Random(3)

    def words(n, letters="abcdefghijklmnoprstuvw"):
        return ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n)]

    def cut(parts, by):
        at = len(parts) * 2 // 3
        return by.join(parts), by.join(parts[:at] + parts[at:][::-1])

    plain = words(300)
    inserted = " ".join(plain), " ".join([*plain[:20], "more", *plain[20:]])
    chinese = words(200, "天地玄黃宇宙洪荒日月盈昃辰宿列張")
    pairs = [cut(plain, " "), cut(words(300), ";"), cut(chinese, "，"), cut(chinese, ""), inserted, ("", "\n"), ("", "-" * 900)]
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(fingerprints.likeness(one, other)).collect()]
    assert min(got[:4]) > 0.5 and max(got[:5]) < 1 and got[4] > 0.8 and got[5:] == [1, 0], got


def test_shards_hold_the_same_mixture(docs, empty, rows):
    got = sharding.interleaved_shards(docs, 7).collect()
    shards, sources = defaultdict(list), defaultdict(Counter)
    for row in got:
        shards[row.shard].append(row.slot)
        sources[row.source][row.shard] += 1
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(max(c.values()) - min(c[i] for i in range(7)) <= 2 for c in sources.values())
    assert sharding.interleaved_shards(empty, 7).count() == 0


def test_packing_round_trip(docs, empty, rows):
    library = Tokenizer.from_file(VOCABULARY)
    got = packing.pack(docs, VOCABULARY, capacity=64).collect()
    bins, lengths, sums = defaultdict(list), Counter(), defaultdict(set)
    for row in got:
        bins[row.sequence_id].append((row.offset, row.length))
        lengths[row.doc_id] += row.length
        sums[row.doc_id].add((row.start, row.length, row.ids_crc32))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    ids = {r[0]: np.array([*library.encode(r[1] or "").ids, 2], "<u4") for r in rows}
    copies = Counter(r[0] for r in rows)
    assert lengths == {k: len(v) * copies[k] for k, v in ids.items()}
    assert all(zlib.crc32(ids[k][a : a + n]) == c for k, found in sums.items() for a, n, c in found)
    assert len(bins) <= 1.05 * sum(lengths.values()) / 64 + 1
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_permutation_is_a_bijection():
    for total in (1, 2, 3, 17, 1000, 4097):
        assert sorted(token_shards.permuted(np.arange(total), total, key=3)) == list(range(total))


def test_token_shards_round_trip(spark, docs, empty, rows):
    library, path = Tokenizer.from_file(VOCABULARY), new_work_dir(spark, "shards")
    ordered = token_shards.training_order(docs, VOCABULARY, length=32, slots_per_shard=50)
    token_shards.write_shards(ordered, path)
    slots = {r.slot: np.frombuffer(r.ids, "<u2") for r in ordered.collect()}
    assert sorted(slots) == list(range(len(slots)))
    for shard in range(-(-len(slots) // 50)):
        (file,) = glob.glob(f"{path.removeprefix('file://')}/shard={shard}/part-*")
        for at, record in enumerate(token_shards.read_slots(file, 32)):
            assert (record == slots[shard * 50 + at]).all()
    stored = Counter(np.concatenate(list(slots.values())).tolist())
    given = Counter(i for r in rows for i in library.encode(r[1] or "").ids)
    assert {k: v for k, v in stored.items() if k != 50256} == {k: v for k, v in given.items() if k != 50256}
    assert token_shards.training_order(empty, VOCABULARY).count() == 0


def test_token_ids_are_stored_and_sent_compressed(spark, monkeypatch):
    """Before they are in shard files, ids of 300 different words take well under the 16 bits that each has there."""
    draw = random.Random(3)
    rows = [(" ".join(f"{draw.choice('abcdefghijklmnopqrst')}{draw.randint(1, 15)}" for _ in range(400)),) for _ in range(400)]
    staged = []

    def stage(df, purpose, *options):
        staged.append(staging.stage(df, purpose, *options))
        return staged[-1]

    monkeypatch.setattr(token_shards, "stage", stage)
    ordered = token_shards.training_order(spark.createDataFrame(rows, "text string").coalesce(1), VOCABULARY)
    raw = 2048 * ordered.count()
    assert sum(os.path.getsize(file.removeprefix("file://")) for file in staged[0].inputFiles()) < 0.6 * raw
    sent = staged[0].select(F.length(token_shards.packed("ids")).alias("n")).agg(F.sum("n")).first()[0]
    assert sent < 0.7 * raw


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(0, 0.2, 20).astype("f4").tolist()) for i in range(600)]
    vectors[7] = (7, vectors[3][1])
    odd = [(900, None), (1000, [float("nan")] * 20), (1001, [None] * 20), (None, [0.5] * 20)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.asarray(v, "f8")).astype(int) for i, v in vectors}
    expected = []
    for query in range(0, 600, 100):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = vector_search.top_k(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, got)) == expected
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    vectors = [(0, [1.0, 0.0])] + [(1, [0.9, 0.0])] * 30 + [(2, [0.5 + i / 100, 0.0]) for i in range(30)]
    vectors += [(i, [0.4 - i / 100, 0.0]) for i in range(3, 20)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").coalesce(1)
    got = vector_search.top_k(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5] and got[1].score == int(1024 * 0.79) * 1024


def test_quality_on_held_out_texts(spark, empty):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(draw.randint(5, 60))]
        rows.append((i, " ".join(words) if i % 4 else "$$ ".join(words).upper(), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit(table.drop("quality"), table.drop("text"))
    scored = quality.score_quality(table, network).filter(quality.held_out("doc_id")).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scored) >= 0.95 * len(scored) > 50
    odd = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "z" * 300_000, None)], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, network).collect())
    assert quality.score_quality(empty, network).count() == 0
