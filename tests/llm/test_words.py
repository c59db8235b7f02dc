"""Repeated runs, spelling variants and the hidden Markov model against plain computation."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hidden_markov, setsketch_dedup, spelling_variants, word_runs
from shelfwise.llm.bpe import Bpe
from shelfwise.llm.vector_packing import read_tokenizer


def _plain_runs(words, shortest):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            stop = place
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[place:stop + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if stop > place and len(run) >= max(shortest, 2 * period) and not smaller:
                found.add((place, len(run), period))
            place = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    chosen = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(chosen.randint(0, 4)):
            words = [chosen.choice("abc"[:chosen.randint(1, 3)]) for _ in range(chosen.randint(0, 30))]
            part = words[:chosen.randint(0, 9)]
            texts.append(words + part * chosen.randint(0, 5) + words[:5])
        codes = np.array([ord(w) for t in texts for w in t], dtype=np.int64)
        ends = np.cumsum([0, *map(len, texts)])
        want = [[s + int(ends[k]), n, p] for k, t in enumerate(texts) for s, n, p in _plain_runs(t, 4)]
        assert word_runs.find_runs(codes, ends, 4).tolist() == want


def test_runs_of_odd_texts(spark):
    long = " ".join(f"w{k % 7000}" for k in range(20_000))
    texts = [None, "", " \t\n", "one", "a " * 12, "\n x  a b c a b c a b c a b c y ", "A a " * 6, long, "a " * 12]
    docs = spark.createDataFrame([(None if k == 5 else k, t, "own", 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, collapsed int")
    found = {r.doc_id: r for r in word_runs.repeated_runs(docs).collect()}
    runs = {k: [tuple(x) for x in r.runs] for k, r in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 12, 1)], None: [(1, 12, 3)], 6: [(0, 12, 2)],
                    7: [(0, 20_000, 7000)], 8: [(0, 12, 1)]}
    assert [found[k].collapsed for k in (0, 2, 3, 4, None, 6)] == ["", "", "one", "a", "x a b c y", "A a"]
    assert len(found[7].collapsed.split()) == 7000
    digests = {r.doc_id: r for r in word_runs.run_digests(word_runs.repeated_runs(docs)).collect()}
    assert tuple(digests[7])[1:6] == (1, 0, 20_000, 7000, 2857) and tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert word_runs.repeated_runs(docs.limit(0)).count() == 0


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def test_spelling_variants_equal_plain_search(spark):
    chosen = random.Random(8)
    times = {"".join(chosen.choice("abé" if chosen.random() < 0.2 else "ab") for _ in range(chosen.randint(3, 8))):
             chosen.choice([1, 2, 2, 3, 9, 11, 50, 300]) for _ in range(150)}
    rows = [(w, None) for w, n in times.items() for _ in range(n)] + [(None, 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    got = {tuple(r) for r in spelling_variants.spelling_variants(words, shortest=4, least=2).collect()}
    kept = {w: n for w, n in times.items() if len(w) >= 4 and n >= 2}
    near = {w: [x for x in kept if _one_edit(w, x)] for w in kept}
    form = {w: min(found, key=lambda x: (-kept[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in form.items() if kept[x] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert got == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(form.get(x) for x in form.values())  # some forms lead on to others
    assert spelling_variants.spelling_variants(words.limit(0)).count() == 0


def test_letters_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éa B-c×d1e ĀzZ"), (2, None), (3, ""), (None, "x" * 50_000)], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.letter_words(docs).collect()] == [
        (1, "Éa"), (1, "b"), (1, "c×d"), (1, "e"), (1, "zz"), (None, "x" * 50_000)]


def _plain_likelihood(model, symbols):
    """Sum over all paths of states."""
    total = 0.0
    for path in itertools.product(range(len(model.start)), repeat=len(symbols)):
        p = model.start[path[0]]
        for k, state in enumerate(path):
            p *= model.emit[symbols[k], state] * (model.move[path[k - 1], state] if k else 1)
        total += p
    return total


def _random_model(states, symbols):
    rng = np.random.default_rng(3)
    parts = rng.random(states), rng.random((states, states)), rng.random((symbols, states))
    return hidden_markov.Model(parts[0] / parts[0].sum(), parts[1] / parts[1].sum(axis=1)[:, None],
                               parts[2] / parts[2].sum(axis=0))


def test_forward_recursion_sums_over_all_paths():
    model = _random_model(2, 4)
    texts = [[0], [1, 2, 0], [3, 3, 1, 2, 1, 0, 2, 1, 1, 3, 0], [2, 0]]
    logs = hidden_markov.log_likelihoods(model, np.array(sum(texts, [])), np.array([len(t) for t in texts]))
    assert logs == pytest.approx([math.log(_plain_likelihood(model, t)) for t in texts])


def test_expected_counts_raise_the_likelihood():
    model, rng = _random_model(3, 6), np.random.default_rng(4)
    lengths = np.array([5, 1, 40, 17])
    symbols = rng.integers(0, 6, lengths.sum())
    before = -np.inf
    for _ in range(8):
        now = hidden_markov.log_likelihoods(model, symbols, lengths).sum()
        assert now > before
        before = now
        counts = hidden_markov.expected_counts(model, symbols, lengths)
        assert counts.emit.sum(axis=1) == pytest.approx(np.bincount(symbols, minlength=6))
        assert counts.move.sum() == pytest.approx((lengths - 1).sum()) and counts.start.sum() == pytest.approx(4)
        model = hidden_markov.Model(counts.start / 4, counts.move / counts.move.sum(axis=1)[:, None],
                                    counts.emit / counts.emit.sum(axis=0))


def test_text_scores(spark):
    # Two made-up languages: states can tell them apart, single words can not.
    chosen = random.Random(2)
    words = [[f"{c}{k}" for k in range(12)] for c in "Ab"]
    rows = [(k, " ".join(chosen.choice(words[k % 2]) for _ in range(30)), k % 5 > 0, 0.5) for k in range(200)]
    rows += [(200, None, True, 0.5), (201, "", False, 0.5), (201, "", False, 0.5), (None, "new words only", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ok boolean, score double")
    shape = hidden_markov.Shape(states=2, symbols=20, held=22, sample=50)
    found = hidden_markov.score_texts(docs, F.col("ok"), shape).collect()
    counts = Counter(w for _, t, ok, _ in rows if ok for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in found:
        tokens = [*(texts[row.doc_id] or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(tokens), total, sum(counts[w] > 0 for w in tokens))
        assert row.base_score == pytest.approx(base)
    unseen = [r for r in found if not r.learned and r.n_tokens == 31]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)
    assert hidden_markov.score_texts(docs.limit(0), F.col("ok"), shape).count() == 0
    assert all(math.isfinite(r.score) for r in hidden_markov.score_texts(docs, F.lit(False), shape).collect())


def _alike(letters, doublings=11):
    """Two words of the same letters, different at every place, whose polynomial hashes modulo 2**64 are equal."""
    word, other = letters
    for _ in range(doublings):
        word, other = word + other, other + word
    return word, other


def test_crafted_words_are_told_apart(spark):
    pair = _alike("ab")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        bpe = Bpe(read_tokenizer(None, name))
        ids, ends = bpe.encode([" ".join(pair)])
        assert ids.tolist() == bpe.library.encode(" ".join(pair), add_special_tokens=False).ids
    docs = spark.createDataFrame(list(enumerate([*pair, pair[0]])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in setsketch_dedup.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0}
