"""Exact and near duplicates against brute-force versions on small made-up rows."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import components, embedding_dedup, exact_dedup, setsketch_dedup

RNG = np.random.default_rng(8)
WORDS = [f"w{k}" for k in range(400)]


def _text(n):
    return " ".join(RNG.choice(WORDS, n))


def _changed(text, share):
    words = text.split(" ")
    for k in RNG.choice(len(words), max(1, int(share * len(words))), replace=False):
        words[k] = "changed"
    return " ".join(words)


def _groups(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def _documents():
    base = [_text(n) for n in (3, 40, 120, 120, 400)]
    texts = base + [_changed(t, s) for t in base[2:] for s in (0.01, 0.02, 0.04, 0.06, 0.1)]
    # Odd rows: null, empty, blank, copies that differ in case or spacing, one word, a long text.
    texts += [None, "", " \n", base[2].upper(), base[3].replace(" ", "\n"), "one", "ONE", "é É", "é é", _text(30_000)]
    return [(k, t, "extra") for k, t in enumerate(texts)]


def _word_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = _documents()
    rows += rows[2:4]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = setsketch_dedup.near_duplicates(docs, setsketch_dedup.NearDuplicates(size=size)).collect()
    sets = {k: _word_set(t, size) for k, t, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(sets, links)
    assert len(links) > 5 and len(got) == len(rows)
    for row in got:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
        assert row.kept == (row.component_id == row.doc_id)


def test_near_duplicates_of_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in setsketch_dedup.near_duplicates(docs).collect()} == \
        {(None, None, True), (1, 1, True)}
    assert setsketch_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_leftover_links_join_what_belongs_together():
    sets = [np.unique(RNG.integers(0, 300, 250)).astype(np.uint64) for _ in range(40)]
    want = [(a, b) for a, b in combinations(range(40), 2) if setsketch_dedup.similar(sets[a], sets[b], 40)]
    found = setsketch_dedup.links_between(sets, np.arange(40), 40)
    assert _groups(range(40), found) == _groups(range(40), want)


def test_sketches_merge_by_maximum():
    first, second = (RNG.integers(0, 2**63, 500, dtype=np.uint64) for _ in range(2))
    both = setsketch_dedup.sketch(np.concatenate([first, second]), 130)
    assert (both == np.maximum(setsketch_dedup.sketch(first, 130), setsketch_dedup.sketch(second, 130))).all()


def test_exact_duplicates(spark):
    texts = ["a", "b", "a", None, "", "a ", "c" * 50_000, "c" * 50_000, "a"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(8, "a", "x")]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, salt string")
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):  # the second one collides
        got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
        assert len(got) == len(rows)
        for row in got:
            own = [k for k, t, _ in rows if (t or "") == (texts[row.doc_id] or "")]
            assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
    kept = exact_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_embedding_duplicates_equal_brute_force(spark):
    base = RNG.standard_normal((30, 16))
    vectors = [b + RNG.standard_normal(16) * s for b in base for s in (0, 0.15, 0.3)] + [base[0] * 3, base[0] * 3]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(len(vectors) + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = _groups(range(len(rows)), list(zip(*np.nonzero(near), strict=True)))
    for row in embedding_dedup.embedding_duplicates(table).collect():
        links = near[row.vec_id].sum() - 1 if row.vec_id < len(vectors) else 0
        assert (row.n_links, row.component_id) == (links, want[row.vec_id])
    assert embedding_dedup.embedding_duplicates(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    edges = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    want = _groups({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}
