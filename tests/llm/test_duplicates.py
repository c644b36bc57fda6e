"""Exact and near duplicates compared with brute force."""

import hashlib
import random

import numpy as np
import pytest

from runlens.llm import exact_dedup, near_dedup
from runlens.llm.texts import Scratch

SCHEMA = "doc_id long, text string, kept string, digest int"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies of growing distance, short and empty texts, repeated and null ids."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, None)]
    for group in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for copy in range(9):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    rows += [rows[20], (None, rows[30][1]), (None, "alone"), (None, "alone"), (rows[40][0], "same id")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("history_from", [None, -1, 10**9])
def test_exact_duplicates(docs, history_from):
    """All texts, none or some of them known before."""
    rows = docs.collect()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), i == keep, digest) for i in ids]
    got = exact_dedup.mark_duplicates(docs, history_from=history_from).drop("known").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(0).integers(0, 256, (5000, 32), np.uint8)
    levels = exact_dedup.build_hash(keys)
    assert sorted(exact_dedup.slots_of(levels, keys)) == list(range(len(keys)))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, size, percent):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = (r.text or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    component = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * len(sets[i] | sets[j]) and component[i] != component[j]:
                old = component[i]
                component = [component[j] if c == old else c for c in component]
    least = {c: min((r.doc_id for r, d in zip(rows, component) if d == c and r.doc_id is not None), default=None) for c in component}
    want = sorted(repr((r.doc_id, len(s), least[c], r.doc_id == least[c])) for r, s, c in zip(rows, sets, component))
    got = near_dedup.mark_near_duplicates(docs, size, percent).drop("text_hash").collect()
    assert sorted(repr(tuple(r)) for r in got) == want
    kept = near_dedup.drop_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns and kept.count() <= len(set(component)) + 2


@pytest.mark.parametrize("pairwise, block", [(4000, 512), (4000, 20), (30, 7)])
def test_near_copies_that_are_not_similar_enough(spark, monkeypatch, pairwise, block):
    """Many texts share buckets but no link; the few links among them are found without many rounds."""
    monkeypatch.setattr(near_dedup, "PAIRWISE", pairwise)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(150):
        text = list(base)
        for k, at in enumerate(rng.sample(range(1, 66), 8)):
            text[3 * at] = f"own{i}x{k}"  # made-up words, each of which changes three shingles
        texts.append(text)
    texts += [[*text, "more"] for text in texts[:40]]
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    stored, store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, name, df: stored.append(name) or store(self, name, df))
    got = {r.doc_id: r.component_id for r in near_dedup.mark_near_duplicates(docs, 3, 85).collect()}
    assert got == {i: i - 150 if i >= 150 else i for i in range(190)}
    assert stored.count("members") == 1 or pairwise < 150


def test_signature_estimates_similarity():
    rng = np.random.default_rng(4)
    a = np.unique(rng.integers(0, 2**63, 2000, np.uint64))
    b = np.concatenate([a[:1500], np.unique(rng.integers(0, 2**63, 500, np.uint64))])
    x, y = near_dedup.signatures([a, b], 1000)
    assert abs((x == y).mean() - 1500 / 2500) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.key: r.component for r in near_dedup.components(links, Scratch(spark)).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(none).count() == near_dedup.mark_near_duplicates(none).count() == 0
