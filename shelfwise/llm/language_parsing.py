"""Language identification by cross-parsing.

A suffix automaton of sample text is built per language.  A document is parsed
into phrases, each the longest match that starts where the last one ended; the
language whose sample needs the fewest phrases is the document's.  Dividing by
the text's length makes the count an entropy estimate in phrases per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices, utf8
from shelfwise.llm.samples import held_out
from shelfwise.sources.tables import read_table

UNKNOWN = "und"
#: Random letters take log2(27) = 4.8 bits each.  Texts in a learned language take about 2.5 bits per byte, and noisy
#: ones up to 4.6; most texts in other languages take more than 5.
FOREIGN_BITS = 5.0
#: So many phrases are not counted against a text, as short ones say little about their language.
_FREE_PHRASES = 4
_SLICE_BYTES = 4 << 20
#: Texts are parsed in pieces of this many bytes side by side; each piece starts a phrase.
_PIECE = 256

#: Letters of ASCII in lower case; digits, punctuation and white space are one class, a gap.
_LOWER = np.full(256, 32, dtype=np.uint8)
_LOWER[65:91] = np.arange(97, 123)
_LOWER[97:123] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings, -1 where there is none."""
    moves, links, depths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        links.append(0)
        depths.append(depths[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if depths[target] != depths[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                depths.append(depths[at] + 1)
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
                links[target] = copy
                target = copy
            links[state] = target
        last = state
    table = np.full((len(moves), alphabet), -1, dtype=np.int32)
    for state, targets in enumerate(moves):
        table[state, list(targets)] = list(targets.values())
    return table


def parsing_table(sample: bytes, classes: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions for parsing: where no match goes on, the byte starts the next phrase.

    Entries are ``2 * alphabet * next state``, plus 1 if a phrase began.  The last
    class is padding, which changes nothing.
    """
    table = suffix_automaton(classes[_LOWER[np.frombuffer(sample, dtype=np.uint8)]].tolist(), alphabet)
    begins = table < 0
    begins[0] = True
    out = np.where(begins, np.maximum(table[0], 0), table) * (2 * alphabet) + begins
    out[:, alphabet - 1] = np.arange(len(table)) * (2 * alphabet)
    return out.astype(np.int32).ravel()


class Parser:
    """Counts the phrases each language needs for texts; ``samples`` maps languages to text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        coded = {k: samples[k].encode() for k in self.languages}
        seen = np.unique(np.concatenate([_LOWER[np.frombuffer(c, dtype=np.uint8)] for c in coded.values()]
                                        or [np.zeros(0, dtype=np.uint8)]))
        self.alphabet = len(seen) + 2  # class 0 is what no sample holds
        self.classes = np.zeros(256, dtype=np.uint8)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.tables = [parsing_table(coded[k], self.classes, self.alphabet) for k in self.languages]
        # A phrase names a place in the sample; repeated passages offer no further places.
        self.phrase_bits = np.log2([1 + len({c[i:i + 8] for i in range(len(c))}) for c in coded.values()])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per text and language."""
        counts = np.diff(offsets)
        pieces = -(-counts // _PIECE)
        ends = np.concatenate([[0], np.cumsum(pieces)])
        width = int(ends[-1])
        symbols = np.full(width * _PIECE, self.alphabet - 1, dtype=np.uint8)
        symbols[np.arange(len(data)) + np.repeat(ends[:-1] * _PIECE - offsets[:-1], counts)] = \
            self.classes[_LOWER[data]]
        steps = np.ascontiguousarray(symbols.reshape(width, _PIECE).T).astype(np.int32)
        out = np.zeros((len(counts), len(self.languages)))
        for k, table in enumerate(self.tables):
            at = np.zeros(width, dtype=np.int32)
            begun = np.zeros(width, dtype=np.int32)
            for step in steps:
                found = table.take(at + step)
                begun += found & 1
                at = found >> 1
            total = np.concatenate([[0], np.cumsum(begun)])
            out[:, k] = total[ends[1:]] - total[ends[:-1]]
        return out


def language_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     most_docs: int = 200, most_chars: int = 40_000) -> dict[str, str]:
    """Sample text per language from labelled documents that are not held out.

    Bounded by about ``most_docs`` documents, each adding at most its share of
    ``most_chars`` characters, so that no document speaks for a whole language.
    Rows without an id are left out.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()
                       & ~held_out(id_col))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most_docs / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_003)) / 1_000_003
    each = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, -(-most_chars // min(most_docs, n)) + 1)])
    # Ids that repeat could bring in more documents than were drawn.
    few = Window.partitionBy("lang").orderBy("draw", "text")
    rows = (known.where(draw < share[F.col(lang_col)])
            .select(F.col(lang_col).alias("lang"), draw.alias("draw"),
                    F.substring(text_col, F.lit(1), each[F.col(lang_col)]).alias("text"))
            .withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= 2 * most_docs)
            .orderBy("lang", "text").select("lang", "text").collect())
    out: dict[str, list[str]] = {k: [] for k in counts}
    for row in rows:
        out[row.lang].append(row.text)
    return {k: " ".join(texts)[:most_chars] for k, texts in out.items() if texts}


def _has_letter(part: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in part.to_pylist()], dtype=bool)


def identify_language(docs: DataFrame, samples: dict[str, str], text_col: str = "text",
                      into: tuple[str, str] = ("lang_pred", "score"), most_bits: float | None = None) -> DataFrame:
    """All columns of ``docs`` plus the predicted language and a score from 0 to 1.

    Phrases cost about ``log2`` of the sample's size in bits, which makes the
    scores posterior probabilities under equal priors.

    * Null texts and texts without a letter get ``und`` and score 0, as does
      everything when there is no sample.
    * With ``most_bits``, so do texts that need more bits per byte from every sample; ``FOREIGN_BITS`` suits this.
    * Ties go to the language that sorts first.
    * Existing columns named like the two new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(*into)
    shared = spark.sparkContext.broadcast(Parser(samples))
    schema = docs.select("*", F.lit("").alias(into[0]), F.lit(0.0).alias(into[1])).schema
    where = docs.columns.index(text_col)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        names = np.array([*parser.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch, where, _SLICE_BYTES):
                data, offsets = utf8(part.column(where))
                best = np.full(part.num_rows, len(names) - 1)
                score = np.zeros(part.num_rows)
                known = _has_letter(part.column(where))
                if parser.languages and known.any():
                    bits = parser.phrases(data, offsets)
                    if most_bits is not None:
                        least = (np.maximum(bits - _FREE_PHRASES, 0) * parser.phrase_bits).min(axis=1)
                        known &= least <= most_bits * np.diff(offsets)
                    bits = (bits - bits.min(axis=1, keepdims=True)) * 10
                    likely = np.exp2(-np.minimum(bits, 1000))
                    best[known] = bits.argmin(axis=1)[known]
                    score[known] = (1 / likely.sum(axis=1))[known]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*part.schema.names, *into])

    return docs.mapInArrow(identify, schema)


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), language_samples(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
