"""Toxicity by a small recurrent network over overlapping windows of words.

A word enters with what its characters embed to and with how often labelled toxic
and other documents hold it or words that begin alike.  A bidirectional gated recurrent network reads each
window, attention pools its states, and the document's score is its worst
window's.  The network is trained here with NumPy on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import mix, slices, utf8, word_hashes, words
from shelfwise.llm.bpe import PairTable
from shelfwise.llm.samples import held_out, labelled
from shelfwise.sources.tables import read_table

_SLICE_BYTES = 1 << 20
_WINDOW, _STEP = 32, 24
_HIDDEN, _CHARS = 8, 6
_STEMS = (4, 6)
_DOUBT = 4.0  # so many documents of the usual mix are added to what is known of a word


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_keys(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's key and those of its beginnings: its first bytes tell inflected forms of one stem."""
    chars, lengths = word_bytes(data, starts)
    firsts = np.cumsum(lengths) - lengths
    lower = np.where((chars >= 65) & (chars <= 90), chars + 32, chars).astype(np.uint64)
    keys, begun = [hashes], np.zeros(len(starts), dtype=np.uint64)
    for k in range(max(_STEMS)):
        longer = lengths > k
        begun[longer] |= lower[firsts[longer] + k] << np.uint64(8 * k)
        if k + 1 in _STEMS:
            keys.append(mix(begun + np.uint64((k + 1) << 56)))
    return np.stack(keys, axis=1)


class WordEvidence:
    """How many labelled documents of each label hold a word, or words that begin alike."""

    def __init__(self, docs: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        """``counts`` has a row of the two labels' documents per key."""
        self.docs = docs
        self.table = PairTable(keys, np.arange(len(keys), dtype=np.int32))
        self.counts = np.concatenate([counts, np.zeros((1, 2))]).astype(np.float32)  # the last: unknown

    def features(self, keys: np.ndarray, own_label: np.ndarray | None = None) -> np.ndarray:
        """Log-odds per key; ``own_label`` takes one document of that label out of each row's counts."""
        counts = self.counts[self.table.find(keys.ravel())].reshape(*keys.shape, 2)
        if own_label is not None:
            counts = np.maximum(counts - np.eye(2, dtype=np.float32)[own_label][:, None], 0)
        usual = (self.docs / self.docs.sum()).astype(np.float32)
        return np.log((counts[..., 1] + _DOUBT * usual[1]) * usual[0] / ((counts[..., 0] + _DOUBT * usual[0]) * usual[1]))


def window_rows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each text's words: positions (-1 past the end) and windows per text."""
    counts = np.diff(ends)
    windows = 1 + np.maximum(0, -(-(counts - _WINDOW) // _STEP))
    text = np.repeat(np.arange(len(counts)), windows)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * _STEP
    inside = first[:, None] + np.arange(_WINDOW)
    return np.where(inside < counts[text][:, None], ends[:-1][text][:, None] + inside, -1), windows


class Network:
    """The network's weights, its forward pass and its gradients."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"chars": (256, _CHARS), "inputs": (_CHARS + 1 + len(_STEMS), 6 * _HIDDEN), "bias": (6 * _HIDDEN,),
                  "forth": (_HIDDEN, 3 * _HIDDEN), "back": (_HIDDEN, 3 * _HIDDEN),
                  "attend": (2 * _HIDDEN, _HIDDEN), "focus": (_HIDDEN,), "out": (2 * _HIDDEN,), "base": (1,)}
        self.weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        self.weights["base"][:] = 0

    def gates(self, chars: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates of both directions; the last row is padding."""
        w = self.weights
        out = np.concatenate([chars, evidence], axis=1) @ w["inputs"] + w["bias"]
        padding = np.zeros((1, 6 * _HIDDEN), dtype=np.float32)
        padding[0, _HIDDEN:2 * _HIDDEN] = padding[0, 4 * _HIDDEN:5 * _HIDDEN] = 30  # keep the state
        return np.concatenate([out, padding])

    def _read(self, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each step of one direction; inputs are step by window by gate."""
        h = np.zeros((inputs.shape[1], _HIDDEN), dtype=np.float32)
        states = np.empty((*inputs.shape[:2], _HIDDEN), dtype=np.float32)
        for t, x in enumerate(inputs):
            u = h @ recurrent
            rz = _sigmoid(x[:, :2 * _HIDDEN] + u[:, :2 * _HIDDEN])
            r, z = rz[:, :_HIDDEN], rz[:, _HIDDEN:]
            n = np.tanh(x[:, 2 * _HIDDEN:] + r * u[:, 2 * _HIDDEN:])
            if trace is not None:
                trace.append((h, u[:, 2 * _HIDDEN:], r, z, n))
            h = n + z * (h - n)
            states[t] = h
        return states

    def forward(self, gates: np.ndarray, which: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """A logit per window; ``which`` holds the distinct word at each step (-1: none) by window."""
        w, steps = self.weights, np.ascontiguousarray(which.T)
        first, second = ([], []) if trace is not None else (None, None)
        forth = self._read(gates[:, :3 * _HIDDEN][steps], w["forth"], first)
        back = self._read(gates[:, 3 * _HIDDEN:][steps[::-1]], w["back"], second)[::-1]
        states = np.concatenate([forth, back], axis=2)
        seen = np.tanh(states @ w["attend"])
        focus = np.where(steps >= 0, seen @ w["focus"], np.float32(-30))
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if trace is not None:
            trace.update(first=first, second=second, states=states, seen=seen, share=share, pooled=pooled, steps=steps)
        return pooled @ w["out"] + w["base"]

    def _unread(self, trace: list, pull: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's inputs and recurrent weights from those of its states."""
        inputs = np.empty((*pull.shape[:2], 3 * _HIDDEN), dtype=np.float32)
        weights, carried = np.zeros_like(recurrent), np.zeros_like(pull[0])
        for t in range(len(trace) - 1, -1, -1):
            h, un, r, z, n = trace[t]
            d = pull[t] + carried
            dn = d * (1 - z) * (1 - n * n)
            inputs[t] = np.concatenate([dn * un * r * (1 - r), d * (h - n) * z * (1 - z), dn], axis=1)
            du = inputs[t].copy()
            du[:, 2 * _HIDDEN:] *= r
            weights += h.T @ du
            carried = d * z + du @ recurrent.T
        return inputs, weights

    def gradients(self, chars: np.ndarray, evidence: np.ndarray, which: np.ndarray, labels: np.ndarray,
                  weight: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weighted log loss, and those of the distinct words' character inputs."""
        w, t = self.weights, {}
        miss = ((_sigmoid(self.forward(self.gates(chars, evidence), which, t)) - labels) * weight / len(labels))
        miss = miss.astype(np.float32)
        out = {"out": t["pooled"].T @ miss, "base": miss.sum(keepdims=True)}
        pooled = miss[:, None] * w["out"]
        along = (t["states"] * pooled).sum(axis=2)
        focus = t["share"] * (along - (t["share"] * along).sum(axis=0))
        seen = focus[:, :, None] * w["focus"] * (1 - t["seen"] ** 2)
        out["focus"] = np.einsum("tnk,tn->k", t["seen"], focus)
        out["attend"] = np.einsum("tni,tnk->ik", t["states"], seen)
        states = t["share"][:, :, None] * pooled + seen @ w["attend"].T
        forth, out["forth"] = self._unread(t["first"], states[:, :, :_HIDDEN], w["forth"])
        back, out["back"] = self._unread(t["second"], states[::-1, :, _HIDDEN:], w["back"])
        inputs = np.zeros((len(chars) + 1, 6 * _HIDDEN), dtype=np.float32)
        np.add.at(inputs, t["steps"], np.concatenate([forth, back[::-1]], axis=2))
        inputs = inputs[:-1]
        out["inputs"] = np.concatenate([chars, evidence], axis=1).T @ inputs
        out["bias"] = inputs.sum(axis=0)
        return out, inputs @ w["inputs"][:_CHARS].T


def word_bytes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the given words, white space after them left out, and how many each has."""
    white = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    stops = np.append(white, len(data))[np.searchsorted(white, starts)]
    lengths = stops - starts
    firsts = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - firsts, lengths) + np.arange(int(lengths.sum()))], lengths


def embedded(table: np.ndarray, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The mean of each word's embedded characters."""
    if not len(lengths):
        return np.zeros((0, table.shape[1]), dtype=np.float32)
    return np.add.reduceat(table[chars], np.cumsum(lengths) - lengths) / lengths[:, None].astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: WordEvidence
    network: Network

    def score(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        data, offsets = utf8(column)
        starts, ends = words(data, offsets)
        found, one, which = np.unique(word_hashes(data, starts), return_index=True, return_inverse=True)
        chars = embedded(self.network.weights["chars"], *word_bytes(data, starts[one]))
        gates = self.network.gates(chars, self.evidence.features(word_keys(data, starts[one], found)))
        rows, windows = window_rows(ends)
        rows = np.append(which, -1)[rows]
        logits = np.concatenate([self.network.forward(gates, rows[k:k + 2048]) for k in range(0, len(rows), 2048)])
        return _sigmoid(np.maximum.reduceat(logits.astype(np.float64), np.cumsum(windows) - windows))


def train_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 12, rate: float = 0.02) -> ToxicityModel:
    """Train on whole labelled texts; each adds the window its words speak most against, and an even one."""
    docs = np.bincount(labels, minlength=2)[:2]
    if docs.min() == 0:  # nothing to tell apart
        none = WordEvidence(np.ones(2), np.zeros(0, dtype=np.uint64), np.zeros((0, 2)))
        model = ToxicityModel(none, Network())
        model.network.weights["out"][:] = 0
        model.network.weights["base"][:] = 4.0 if docs[1] else -4.0
        return model
    data, offsets = utf8(pa.array(texts, pa.string()))
    starts, ends = words(data, offsets)
    found, one, which = np.unique(word_hashes(data, starts), return_index=True, return_inverse=True)
    keys = word_keys(data, starts[one], found)
    held = [np.unique(keys[np.unique(which[a:b])]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    known, place = np.unique(np.concatenate(held), return_inverse=True)
    label_of = np.repeat(labels, [len(h) for h in held])
    counts = np.stack([np.bincount(place[label_of == k], minlength=len(known)) for k in (0, 1)], axis=1)
    often = counts.sum(axis=1) > 1
    evidence, net = WordEvidence(docs, known[often], counts[often]), Network()
    chars, lengths = word_bytes(data, starts[one])
    begins = np.cumsum(lengths) - lengths
    rng = np.random.default_rng(3)
    rows, windows = window_rows(ends)
    firsts = np.cumsum(windows) - windows
    picked, targets = [], []
    for k, label in enumerate(labels):
        own = rows[firsts[k]:firsts[k] + windows[k]]
        word = which[ends[k]:ends[k + 1]]
        odds = np.append(evidence.features(keys[word], np.full(len(word), label)).max(axis=1), -9)
        picked.append(own[odds[np.where(own >= 0, own - ends[k], -1)].max(axis=1).argmax()])
        targets.append(label)
        if not label:
            picked.append(own[rng.integers(len(own))])
            targets.append(0)
    picked, targets = np.array(picked), np.array(targets)
    weight = np.where(targets, (targets == 0).sum() / targets.sum(), 1.0) ** 0.5
    first, second, step, batch = {}, {}, 0, 128
    for _ in range(rounds * max(1, 1500 // len(picked))):
        order = rng.permutation(len(picked))
        for at in range(0, len(order), batch):
            take = order[at:at + batch]
            filled = picked[take] >= 0
            word = which[picked[take][filled]]
            features = evidence.features(keys[word], np.repeat(targets[take], filled.sum(axis=1)))
            ids = np.full(filled.shape, -1)
            ids[filled] = np.arange(len(word))
            sizes = lengths[word]
            letters = chars[np.repeat(begins[word] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]
            grads, pull = net.gradients(embedded(net.weights["chars"], letters, sizes), features, ids,
                                        targets[take], weight[take])
            grads["chars"] = np.zeros_like(net.weights["chars"])
            np.add.at(grads["chars"], letters, np.repeat(pull / sizes[:, None], sizes, axis=0).astype(np.float32))
            step += 1
            for name, grad in grads.items():
                first[name] = 0.9 * first.get(name, 0) + 0.1 * grad
                second[name] = 0.99 * second.get(name, 0) + 0.01 * grad * grad
                pace = rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                net.weights[name] = (net.weights[name] * (1 - 1e-4) - pace).astype(np.float32)
    return ToxicityModel(evidence, net)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = 1200,
                 longest: int = 20_000) -> ToxicityModel:
    """Learn from at most ``most`` documents of each label, none longer than ``longest`` characters."""
    rows = labelled(docs, labels, label_col, most).where(F.length("text") <= longest).collect()
    rows.sort(key=lambda r: (r._key, r.text))
    return train_toxicity([r.text for r in rows], np.array([r.label for r in rows], dtype=np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """All columns of ``docs`` plus a toxicity score from 0 to 1, from the whole text alone.

    A null text counts as empty and is scored as one window without words.  With
    labels of one kind only, every score is close to that kind's.  A column named
    like the new one is replaced.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    where = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, where, _SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column(where)))],
                                                 names=[*part.schema.names, into])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(into)).schema)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
