"""Document quality by votes of the nearest labelled neighbours.

Documents become counts of hashed three-byte runs and the share of words that
repeat the word before them, weighted by rarity and reduced to a few latent dimensions by a truncated singular value decomposition
of a labelled sample.  The labelled vectors are broadcast; every document's
exact cosines with all of them are computed in blocks, and its nearest
neighbours vote with weights that grow with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices, utf8, word_hashes, words
from shelfwise.llm.samples import held_out, labelled
from shelfwise.sources.tables import read_table

_RUNS = 2048
_BINS = _RUNS + 2  # the last two: repeated and other words
_SLICE_BYTES = 1 << 20


def run_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped shares of hashed three-byte runs, of repeated and of other words per text."""
    out = np.zeros((len(offsets) - 1, _BINS), dtype=np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        codes = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)
        codes = ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 11)
        runs = np.maximum(np.diff(offsets) - 2, 0)
        text = np.repeat(np.arange(len(runs)), runs)
        at = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(runs) - runs), runs)
        counts = np.bincount(text * _RUNS + codes[at], minlength=len(runs) * _RUNS).reshape(-1, _RUNS)
        out[:, :_RUNS] = np.sqrt(counts / np.maximum(runs, 1)[:, None])
    starts, ends = words(data, offsets)
    hashes = word_hashes(data, starts)
    same = np.zeros(len(hashes) + 1, dtype=np.int64)
    same[1:-1] = hashes[1:] == hashes[:-1]
    same[ends[:-1]] = 0  # a text's first word repeats nothing
    repeated = np.diff(np.concatenate([[0], np.cumsum(same)])[ends]) / np.maximum(np.diff(ends), 1)
    out[:, _RUNS], out[:, _RUNS + 1] = np.sqrt(repeated), np.sqrt(1 - repeated)
    return out


@dataclass
class Neighbours:
    """Labelled latent vectors and what is needed to place other documents among them."""

    weights: np.ndarray  # rarity of each run, then its latent directions
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int = 15
    sharpness: float = 30.0

    def place(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the weighted vote; 0.5 where nothing is labelled."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.nearest, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        close = np.take_along_axis(cosines, near, axis=1).astype(np.float64)
        votes = np.exp(self.sharpness * (close - close.max(axis=1, keepdims=True)))
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def latent_neighbours(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> Neighbours:
    """Fit the latent space on labelled documents by a randomised decomposition."""
    if not len(labels):
        return Neighbours(np.ones(_BINS), np.zeros((_BINS, 1)), np.zeros((0, 1)), labels)
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(labels)) / (1 + seen)).astype(np.float32) + 1
    rows = counts * weights
    rng = np.random.default_rng(11)
    basis = rng.standard_normal((_BINS, min(dimensions + 16, _BINS))).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    model = Neighbours(weights, basis @ turned[:dimensions].T, np.zeros((0, 1)), labels.astype(np.float64))
    model.vectors = model.place(counts)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 1500) -> Neighbours:
    """Learn from at most ``most`` documents of each label that are not held out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, _SLICE_BYTES):
                counts = run_counts(*utf8(part.column(0))).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.tobytes() for c in counts], pa.binary()), part.column(1), part.column(2)],
                    names=["counts", "label", "_key"])

    rows = labelled(docs, labels, label_col, most).mapInArrow(count, "counts binary, label int, _key long").collect()
    rows.sort(key=lambda r: (r._key, r.counts))
    counts = np.frombuffer(b"".join(r.counts for r in rows), dtype=np.float16).reshape(-1, _BINS)
    return latent_neighbours(counts.astype(np.float32), np.array([r.label for r in rows], dtype=np.int64))


def score_quality(docs: DataFrame, model: Neighbours, text_col: str = "text", into: str = "score") -> DataFrame:
    """All columns of ``docs`` plus a quality score from 0 to 1, from the text alone.

    Null counts as an empty text; it lies at the origin, equally far from all
    neighbours, and gets the plain share of label 1 among some of them.  With no
    labelled documents every score is 0.5.  A column named like the new one is replaced.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    where = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, where, _SLICE_BYTES):
                scores = shared.value.score(run_counts(*utf8(part.column(where))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, into])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(into)).schema)


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    found = score_quality(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
