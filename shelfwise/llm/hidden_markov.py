"""Scores texts by a hidden Markov language model trained on the corpus itself.

Spark counts every word of the training texts.  The model's latent states emit
symbols: the end of a text, each frequent word, and one symbol for all others,
which a word's own count divides among them.  Baum-Welch rounds run over all
training texts: each task sums the expected counts of its texts, Spark sums
those of all tasks, and the new model goes out with the next round.  The
likelihood of a whole text is exact, by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices, utf8
from shelfwise.llm.word_table import word_table
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import read_table

END = b""
#: ``known`` tokens of a text have held counts; ``logs`` sums the logarithms of those counts plus one, and
#: ``other_logs`` of those without a symbol of their own.  ``rare`` words are looked up by a join.
CODED = ("row long, doc_id long, learned boolean, n_tokens long, known long, logs double, other_logs double, "
         "symbols binary, rare array<struct<word:binary,times:long>>")
_TEXT_BYTES, _SYMBOL_BYTES = 2 << 20, 1 << 20


@dataclass(frozen=True)
class Shape:
    """Size of the model: ``symbols`` frequent words have a symbol; counts of ``held`` words travel to every task.

    Training cuts texts into sequences of ``piece`` tokens.  ``sample`` of them
    give the starting values in ``warm`` rounds; ``rounds`` use all texts.
    """

    states: int = 8
    symbols: int = 30_000
    held: int = 200_000
    piece: int = 128
    sample: int = 3000
    warm: int = 25
    rounds: int = 3


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the most frequent words, most frequent first, and of all words together."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    ends: int
    symbols: int

    @property
    def other_mass(self) -> int:
        """Tokens and distinct words without a symbol of their own, and one for unseen words."""
        own = self.counts[:self.symbols]
        return self.tokens - self.ends - int(own.sum()) + self.distinct - (self.ends > 0) - len(own) + 1

    def shares(self) -> np.ndarray:
        """Each symbol's share of all tokens: the end, frequent words, all others."""
        mass = np.concatenate([[self.ends + 1], self.counts[:self.symbols] + 1, [self.other_mass]]).astype(np.float64)
        return mass / mass.sum()


@dataclass(frozen=True)
class Model:
    """Probabilities of the first state, of each next state, and of each symbol (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a column of texts, A-Z in lower case; ``END`` once per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 4 * _TEXT_BYTES):
                table = word_table(*utf8(part.column(0)), lower=True)
                words = pa.concat_arrays([table.distinct, pa.array([END], pa.large_binary())]).cast(pa.binary())
                times = np.append(np.bincount(table.codes, minlength=len(table.distinct)), part.num_rows)
                yield pa.RecordBatch.from_arrays([words, pa.array(times, pa.int64())], names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()


def frequent(counts: DataFrame, shape: Shape) -> Vocabulary:
    """The vocabulary to send to tasks; whole levels of frequency are taken, so only chosen words reach the driver."""
    totals = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    levels = counts.where(F.col("word") != END).withColumn("level", F.floor(F.log2("n") * 16))
    least, held = None, 0
    for level, words in levels.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += words
        if held > shape.held:
            break
        least = level
    rows = [] if least is None else levels.where(F.col("level") >= least).select("word", "n").collect()
    rows.sort(key=lambda r: (-r.n, r.word))
    return Vocabulary(pa.array([bytes(r.word) for r in rows], pa.large_binary()), np.array([r.n for r in rows], dtype=np.int64),
                      totals[0] or 0, totals[1], totals[2] or 0, min(len(rows), shape.symbols))


def encode_symbols(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows ``(doc_id, learned, text)`` as symbols, with sums over the words whose counts are held (see ``CODED``)."""
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()),
        ("known", pa.int64()), ("logs", pa.float64()), ("other_logs", pa.float64()), ("symbols", pa.binary()),
        ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))])
    own, logs = vocabulary.symbols, np.append(np.log10(vocabulary.counts + 1.0), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, 2, _TEXT_BYTES):
                count = part.num_rows
                table = word_table(*utf8(part.column(2)), lower=True)
                texts = np.repeat(np.arange(count), np.diff(table.ends))
                place = pc.fill_null(pc.index_in(table.distinct, value_set=vocabulary.words), -1).to_numpy()[table.codes]
                held, other = place >= 0, (place < 0) | (place >= own)
                # Symbol 0 ends a text, the last one stands for all words without one.
                symbols = np.insert(np.where(other, own + 1, place + 1).astype("<u2"), table.ends[1:], 0)
                ends = table.ends + np.arange(count + 1)
                width = max(len(table.distinct), 1)
                keys, times = np.unique(texts[~held] * width + table.codes[~held], return_counts=True)
                rare = pa.StructArray.from_arrays([table.distinct.take(pa.array(keys % width)).cast(pa.binary()),
                                                   pa.array(times, pa.int64())], names=["word", "times"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(count)), part.column(0), part.column(1), pa.array(np.diff(ends)),
                    pa.array(np.bincount(texts[held], minlength=count)),
                    pa.array(np.bincount(texts, logs[place], count)),
                    pa.array(np.bincount(texts, np.where(other, logs[place], 0.0), count)),
                    pa.array([symbols[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(keys, np.arange(count + 1) * width), pa.int32()),
                                             rare)], schema=schema)
                row += count

    return docs.mapInArrow(encode, CODED)


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> Model:
    """Expected counts (the E step) over sequences laid end to end: of first states, moves and emissions."""
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    live = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]
    alphas, emits, scales = [], [], []
    for t in range(steps):
        emit = model.emit[symbols[begins[:live[t]] + t]]
        alpha = emit * (alphas[-1][:live[t]] @ model.move if t else model.start)
        scale = alpha.sum(axis=1, keepdims=True)
        alphas.append(alpha / scale)
        emits.append(emit)
        scales.append(scale)
    states = np.zeros((len(symbols), len(model.start)))
    moves = np.zeros_like(model.move)
    beta = np.ones((0, len(model.start)))
    for t in reversed(range(steps)):
        if t + 1 < steps:
            onward = emits[t + 1] * beta / scales[t + 1]
            moves += alphas[t][:live[t + 1]].T @ onward
            beta = np.concatenate([onward @ model.move.T, np.ones((live[t] - live[t + 1], len(model.start)))])
        else:
            beta = np.ones((live[t], len(model.start)))
        states[begins[:live[t]] + t] = alphas[t] * beta
    emit = np.stack([np.bincount(symbols, states[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return Model(states[begins].sum(axis=0), moves * model.move, emit)


def maximise(counts: Model, shares: np.ndarray, prior: float = 100.0) -> Model:
    """The model that fits expected counts best (the M step), each state smoothed by the symbols' own shares."""
    emit = counts.emit + prior * shares[:, None]
    return Model((counts.start + 1) / (counts.start + 1).sum(), (counts.move + 1) / (counts.move + 1).sum(axis=1)[:, None],
                 emit / emit.sum(axis=0))


def _pieces(column: pa.Array, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbol sequences cut into pieces: all symbols, and the pieces' lengths."""
    sizes = pc.binary_length(column).to_numpy() // 2
    symbols = np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").astype(np.int64)
    cuts = np.unique(np.concatenate([np.cumsum(sizes), *(np.arange(a, b, piece) for a, b in zip(
        np.cumsum(sizes) - sizes, np.cumsum(sizes), strict=True))]))
    return symbols, np.diff(cuts)


def train(coded: DataFrame, vocabulary: Vocabulary, shape: Shape) -> Model:
    """Baum-Welch over the learned rows of ``coded``."""
    shares, states = vocabulary.shares(), shape.states
    noise = np.random.default_rng(17).uniform(0.5, 1.5, (len(shares), states)) * shares[:, None]
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                  noise / noise.sum(axis=0))
    learned = coded.where("learned")
    # One piece from anywhere in each sampled text.
    pieces = F.ceil(F.octet_length("symbols") / (2 * shape.piece))
    begin = (F.pmod(F.xxhash64("row", F.lit(1)), pieces) * 2 * shape.piece + 1).cast("int")
    sample = (learned.select("row", F.substring("symbols", begin, F.lit(2 * shape.piece)).alias("piece"))
              .orderBy(F.xxhash64("row"), "row").limit(shape.sample).select("piece").toArrow().column(0))
    symbols, lengths = _pieces(pa.array(sample.to_pylist(), pa.binary()), shape.piece)
    for _ in range(shape.warm):
        model = maximise(expected_counts(model, symbols, lengths), shares)
    for _ in range(shape.rounds):
        model = maximise(corpus_counts(learned, model, shape.piece), shares)
    return model


def corpus_counts(learned: DataFrame, model: Model, piece: int) -> Model:
    """Expected counts over all texts: summed within each task, then between tasks per symbol."""
    size, states = model.emit.shape
    names = [f"s{k}" for k in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first rows hold emissions per symbol, then moves per state, then first states.
        total = np.zeros((size + states + 1, states))
        for batch in batches:
            for part in slices(batch, 0, _SYMBOL_BYTES):
                found = expected_counts(model, *_pieces(part.column(0), piece))
                total += np.concatenate([found.emit, found.move, found.start[None]])
        there = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(total[there, k]) for k in range(states))],
                                         names=["place", *names])

    sums = (learned.select("symbols").mapInArrow(expect, "place long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    total = np.zeros((size + states + 1, states))
    total[sums.column("place").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
    return Model(total[-1], total[size:-1], total[:size])


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each whole sequence's probability; all sequences step together."""
    order = np.argsort(-lengths, kind="stable")
    begins, longest = (np.cumsum(lengths) - lengths)[order], lengths[order]
    state = np.tile(model.start, (len(lengths), 1))
    logs = np.zeros(len(lengths))
    live = len(lengths)
    for t in range(int(longest[0]) if len(longest) else 0):
        while longest[live - 1] <= t:
            live -= 1
        now = state[:live] @ model.move if t else state
        now *= model.emit[symbols[begins[:live] + t]]
        if t % 8 == 7:
            scale = now.sum(axis=1)
            logs[:live] += np.log(scale)
            now /= scale[:, None]
        state[:live] = now
    out = np.empty(len(lengths))
    out[order] = logs + np.log(state.sum(axis=1))
    return out


def score_texts(docs: DataFrame, learn: Column, shape: Shape = Shape(), id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` is true.

    Tokens are words parted by white space, A-Z in lower case, and one end per
    text.  Returns one row per input row: ``doc_id, learned, n_tokens, n_known``
    (tokens seen in training), ``train_tokens, base_score`` (each token alone, its
    count plus one) and ``score`` (the hidden Markov model).

    * A null text counts as an empty one, whose only token is the end.
    * Rows with repeated or null ids are each scored for themselves.
    * Other columns are ignored; an empty input gives an empty result.
    * Without any training text all words are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.col(text_col).alias("text"))
    counts = word_counts(rows.where("learned").select("text"))
    vocabulary = frequent(counts, shape)
    folder = new_run_folder(spark, "symbols")
    encode_symbols(rows, vocabulary).write.parquet(folder)
    coded = spark.read.parquet(folder)
    model = train(coded, vocabulary, shape)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SYMBOL_BYTES):
                symbols = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype="<u2")
                lengths = pc.binary_length(part.column(1)).to_numpy() // 2
                others = np.add.reduceat(symbols == vocabulary.symbols + 1, np.cumsum(lengths) - lengths, dtype=np.int64)
                logs = log_likelihoods(model, symbols, lengths) / np.log(10) - others * np.log10(vocabulary.other_mass)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(logs)], names=["row", "sequence"])

    rare = (coded.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"),
                                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    ends = vocabulary.ends
    return (coded.drop("symbols", "rare")
            .join(coded.select("row", "symbols").mapInArrow(score, "row long, sequence double"), "row")
            .join(rare, "row", "left")
            .select("doc_id", "learned", "n_tokens",
                    (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") + logs + float(np.log10(ends + 1))
                     - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
                    (F.col("sequence") + F.col("other_logs") + logs).alias("score")))


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
