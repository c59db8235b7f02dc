"""Packing token sequences for training by vector bin packing.

Each document becomes its token ids and one end id.  Full-length pieces fill
sequences of their own.  What is left of each document is packed under three
limits at once: tokens, segments and loss-bearing tokens per sequence.  An open
sequence takes, of the waiting pieces that fit, the one whose needs have the
largest dot product with the room that is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices
from shelfwise.llm.bpe import Bpe, shared_bpe
from shelfwise.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.

    A segment's first token has nothing before it to be predicted from, so a
    segment of n tokens bears n - 1 losses at most.  ``shortest_cut`` is the least room
    for which a piece is cut in two; ``waiting`` is how many pieces a task
    holds at once to choose from.
    """

    tokens: int = 2048
    segments: int = 64
    losses: int = 2048
    shortest_cut: int = 32
    waiting: int = 2048


def losses_of(start: int, stop: int, borne: np.ndarray | None) -> int:
    """Loss-bearing tokens of a segment; ``borne`` counts its document's up to each token, None means all bear loss."""
    return stop - start - 1 if borne is None else int(borne[stop] - borne[start + 1])


def longest_segment(start: int, tokens: int, losses: int, borne: np.ndarray | None) -> int:
    """How many tokens a segment from ``start`` on may have within both limits."""
    if borne is None:
        return min(tokens, losses + 1)
    stop = int(np.searchsorted(borne, borne[start + 1] + losses, side="right")) - 1
    return tokens if stop == len(borne) - 1 else min(tokens, stop - start)


class Packer:
    """Places the pieces of one task's documents; sequence ids count up from ``first_id``."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens, borne)
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, borne: np.ndarray | None = None) -> None:
        """Cut full sequences off a document; the rest waits to be packed."""
        total, start = len(ids) // 4, 0
        while start < total:
            most = longest_segment(start, self.limits.tokens, self.limits.losses, borne)
            if total - start < most:
                self.waiting.append((doc_id, start, ids[4 * start:], total, borne))
                break
            self._emit([(doc_id, start, ids[4 * start:4 * (start + most)], total, borne)])
            start += most

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total, _ in pieces:
            length = len(ids) // 4
            self.out.append((doc_id, start, length, ids, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def pack(self, least: int = 0) -> None:
        """Fill sequences until no more than ``least`` pieces wait."""
        if len(self.waiting) <= least:
            return
        limits = self.limits
        pieces = self.waiting
        full = np.array([limits.tokens, limits.segments, limits.losses], dtype=np.float64)
        sizes = np.array([len(p[2]) // 4 for p in pieces], dtype=np.float64)
        losses = [losses_of(start, start + len(ids) // 4, borne) for _, start, ids, _, borne in pieces]
        needs = np.stack([sizes, np.ones_like(sizes), np.array(losses, dtype=np.float64)])
        here = np.ones(len(pieces), dtype=bool)
        left = len(pieces)
        while left > least:
            room, chosen = full.copy(), []
            while left:
                fits = here & (needs <= room[:, None]).all(axis=0)
                score = np.where(fits, (room / full**2) @ needs, -1.0)
                best = int(score.argmax())
                if score[best] >= 0:
                    chosen.append(pieces[best])
                    room -= needs[:, best]
                    here[best] = False
                    left -= 1
                    continue
                longest = int(np.where(here, needs[0], -1.0).argmax())
                doc_id, start, ids, total, borne = pieces[longest]
                cut = longest_segment(start, int(room[0]), int(room[2]), borne)
                if room[1] < 1 or cut < limits.shortest_cut:
                    break
                chosen.append((doc_id, start, ids[:4 * cut], total, borne))
                pieces[longest] = (doc_id, start + cut, ids[4 * cut:], total, borne)
                needs[0, longest] -= cut
                needs[2, longest] = losses_of(start + cut, start + len(ids) // 4, borne)
                break
            if room[0] < limits.shortest_cut:
                self._emit(chosen)
            else:
                self._in_powers(chosen)
        self.waiting = [p for p, k in zip(pieces, here, strict=True) if k]

    def _in_powers(self, pieces: list[tuple]) -> None:
        """Pieces that leave much room as sequences whose lengths are powers of two, which need no padding.

        These are a task's last ones, and those that reach the limit on segments or losses first.
        """
        left = sum(len(p[2]) for p in pieces) // 4
        pieces = pieces[::-1]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                doc_id, start, ids, total, borne = pieces.pop()
                length = min(room, len(ids) // 4)
                part.append((doc_id, start, ids[:4 * length], total, borne))
                if 4 * length < len(ids):
                    pieces.append((doc_id, start + length, ids[4 * length:], total, borne))
                room -= length
            self._emit(part)

    def take(self) -> list[tuple]:
        out, self.out = self.out, []
        return out


def borne_losses(text: str, spans: list[dict], encoder: Bpe) -> np.ndarray:
    """Loss-bearing tokens up to each token of a text and its end id, which counts with the last character."""
    marked = np.zeros(len(text) + 1, dtype=np.int64)
    for span in spans:
        marked[span["start"]:span["end"]] = 1
    marked[-1] = marked[-2] if text else 0
    before = np.concatenate([[0], np.cumsum(marked)])
    places = [*encoder.library.encode(text, add_special_tokens=False).offsets, (len(text), len(text) + 1)]
    first, last = np.array(places).T
    return np.concatenate([[0], np.cumsum(before[last] > before[first])])


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text", loss_col: str | None = None) -> DataFrame:
    """Pack every document into training sequences; one row per piece (see ``PIECES``).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers,
    ``start`` its document's tokens before it and ``offset`` its place in the
    sequence.  Each token lies in exactly one piece.  Every task packs the
    documents it reads, so nothing is shuffled.

    ``loss_col`` names a column of character spans (``array<struct<start:int,end:int>>``,
    as ``chat_windows`` gives them) whose tokens bear loss; without it, or where it
    is null, all do.

    * A null or empty text is its end id alone.
    * Rows that repeat an id are packed each for themselves.
    * A null id is carried through.
    * Other columns are ignored; an empty input gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows_of(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*pieces, strict=True), schema, strict=True)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_bpe(tokenizer_json)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                ids, ends = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                spans = part.column(2).to_pylist() if loss_col else [None] * part.num_rows
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    borne = None
                    if spans[k] is not None:
                        borne = borne_losses(part.column(1)[k].as_py() or "", spans[k], encoder)
                    packer.add(doc_id, ids[ends[k]:ends[k + 1]].astype("<u4").tobytes() + end, borne)
                    if len(packer.waiting) >= limits.waiting:
                        packer.pack(limits.waiting // 2)
                if packer.out:
                    yield rows_of(packer.take())
        packer.pack()
        if packer.out:
            yield rows_of(packer.take())

    columns = [F.col(id_col).cast("long"), F.col(text_col), *([F.col(loss_col)] if loss_col else [])]
    return docs.select(columns).mapInArrow(pack, PIECES)


def read_tokenizer(folder: str | None, name: str) -> str:
    """A tokenizer file's text; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence and its ids' CRC-32."""
    pieces = pack_documents(read_table(spark, folder, "documents"),
                            read_tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
