"""Encoding and decoding with a word lexicon compiled to a minimal acyclic transducer.

The most frequent words of the corpus are counted with Spark, encoded once and
compiled into an automaton whose states are shared between words with equal
endings.  The number of words below each transition adds up, along a word's
path, to the word's place in the lexicon, which gives its ids.  Tasks map the
compiled file into memory.  Words outside the lexicon are merged exactly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices
from shelfwise.llm.bpe import Bpe, PairTable, shared_bpe
from shelfwise.llm.files import map_array, write_bytes
from shelfwise.llm.vector_packing import read_tokenizer
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import read_table

ENCODED = "doc_id long, ids binary, decoded string"
_SLICE_BYTES = 2 << 20


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = 50_000) -> list[str]:
    """Up to ``most`` runs of letters, in lower case, that occur most often in all texts, twice at least.

    Words are taken by levels of frequency, an eighth of a doubling each, as long
    as whole levels fit, so only the chosen words reach the driver.
    """
    word = F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")
    counts = (docs.select(word).where("word != '' AND length(word) <= 20").groupBy("word").count()
              .where("count > 1").select("word", F.floor(F.log2("count") * 8).alias("level")).checkpoint())
    least, total = None, 0
    for level, words in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += words
        if total > most:
            break
        least = level
    return [] if least is None else [r.word for r in counts.where(F.col("level") >= least).select("word").collect()]


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The minimal automaton of sorted distinct words, as (state, byte, target, words before) rows.

    Also gives which states end a word.  A state is frozen as soon as no later
    word can pass through it, and equal frozen states become one.
    """
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    finals: list[bool] = []
    edges: list[tuple[int, int, int, int]] = []
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]  # (ends a word, [(byte, target)])
    last = b""

    def freeze(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, targets = path.pop()
            key = (final, tuple(targets))
            state = register.get(key)
            if state is None:
                state = register[key] = len(sizes)
                before = int(final)
                for char, target in targets:
                    edges.append((state, char, target, before))
                    before += sizes[target]
                sizes.append(before)
                finals.append(final)
            if path:
                path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        freeze(shared)
        path.extend((False, []) for _ in range(len(word) - shared))
        path[-1] = (True, path[-1][1])
        last = word
    freeze(-1)
    return np.array(edges, dtype=np.int32).reshape(-1, 4), np.array(finals, dtype=bool)


def compile_lexicon(words: list[str], bpe: Bpe) -> bytes:
    """One array: sizes, then transitions, final states, and each word's ids with their offsets."""
    coded = sorted({w.encode() for w in words})
    edges, finals = compile_words(coded)
    lengths = np.array([len(w) for w in coded], dtype=np.int64)
    ids, counts = bpe.merge(np.frombuffer(b"".join(coded), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths)
    head = np.array([len(edges), len(finals), len(counts)], dtype=np.int32)
    return np.concatenate([head, edges.ravel(), finals, np.cumsum(counts), ids]).astype("<i4").tobytes()


class Lexicon:
    """A compiled lexicon; called with words, it gives the ids of those it knows."""

    def __init__(self, array: np.ndarray):
        edges, states, words = array[:3].tolist()
        rows, rest = array[3:3 + 4 * edges].reshape(-1, 4), array[3 + 4 * edges:]
        self.root = states - 1
        self.next = PairTable(rows[:, 0].astype(np.uint64) << np.uint64(8) | rows[:, 1].astype(np.uint64),
                              np.arange(edges, dtype=np.int32))
        self.target, self.before = rows[:, 2], rows[:, 3]
        self.finals, self.ends, self.ids = rest[:states], rest[states:states + words], rest[states + words:]

    def places(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, -1 where it is not in it.  All words step together."""
        place = np.full(len(starts), -1, dtype=np.int64)
        if not len(self.ends):
            return place
        state = np.full(len(starts), self.root, dtype=np.int64)
        number = np.zeros(len(starts), dtype=np.int64)
        open_ = np.arange(len(starts))
        step = 0
        while len(open_):
            done = lengths[open_] == step
            over = open_[done]
            good = over[self.finals[state[over]] == 1]
            place[good] = number[good]
            open_ = open_[~done]
            chars = data[starts[open_] + step].astype(np.uint64)
            edge = self.next.find(state[open_].astype(np.uint64) << np.uint64(8) | chars)
            open_, edge = open_[edge >= 0], edge[edge >= 0]
            number[open_] += self.before[edge]
            state[open_] = self.target[edge]
            step += 1
        return place

    def __call__(self, data, starts, lengths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = self.places(data, starts, lengths)
        known = place >= 0
        place = place[known]
        ends = self.ends[place].astype(np.int64)
        sizes = ends - np.where(place > 0, self.ends[place - 1], 0)
        total = np.cumsum(sizes)
        at = np.repeat(ends - total, sizes) + np.arange(int(total[-1]) if len(total) else 0)
        return known, self.ids[at], sizes


def encode_documents(docs: DataFrame, tokenizer_json: str, lexicon_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each text's token ids (little-endian unsigned 32-bit) and the text they decode to.

    Decoding joins the tokens' strings with spaces, as the tokenizer file, which
    names no decoder, defines.  A null text counts as empty and has no ids; null
    and repeated document ids are carried through; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(tokenizer_json, lexicon_path, lambda: Lexicon(map_array(lexicon_path)))
        tokens = token_strings(tokenizer_json)
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                ids, ends = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                coded = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([x.astype("<u4").tobytes() for x in coded], pa.binary()),
                    pa.array([" ".join(tokens[x]) for x in coded], pa.string())], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, ENCODED)


def token_strings(tokenizer_json: str) -> np.ndarray:
    """The string of each id."""
    spec = json.loads(tokenizer_json)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = np.full(max(ids.values()) + 1, "", dtype=object)
    for token, k in ids.items():
        out[k] = token
    return out


def build_lexicon(spark: SparkSession, docs: DataFrame, tokenizer_json: str, most: int = 50_000) -> str:
    """Count the corpus, compile its most frequent words and write them to the shared folder."""
    compiled = compile_lexicon(frequent_words(docs, most=most), Bpe(tokenizer_json))
    name = hashlib.sha256(compiled).hexdigest()[:16]
    return write_bytes(f"{new_run_folder(spark, 'lexicon')}/{name}.bin", compiled)


def run_encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents")
    tokenizer_json = read_tokenizer(tokenizer_dir, "word_bpe_49k.json")
    coded = encode_documents(docs, tokenizer_json, build_lexicon(spark, docs, tokenizer_json))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
