"""Texts as NumPy arrays: bytes, words and word sequences of whole Arrow batches.

Functions here run inside Spark tasks.  They work on all texts of a slice at
once, so the cost per document is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_rng = np.random.default_rng(20240229)
_BYTE_KEYS = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_KEYS[65:91] = _BYTE_KEYS[97:123]  # A-Z count as a-z
_BYTE_KEYS[list(SPACES)] = 0
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(SPACES)] = False
_STEP = 0x9E3779B97F4A7C15
_WINDOW = 1 << 19
_powers: dict[str, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``max_bytes``, one text at least."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of each text; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(ends) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and those of its inverse."""
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(max(size, _WINDOW), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data``, and the offsets of each text's words."""
    solid = _SOLID[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit number per word, equal for words that differ only in the case of A-Z."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _WINDOW, side="left")))
        begin = starts[first]
        end = starts[last] if last < len(starts) else len(data)
        up, down = _powers_to(end - begin)
        keys = _BYTE_KEYS[data[begin:end]]
        keys *= up[:end - begin]
        at = starts[first:last] - begin
        out[first:last] = np.add.reduceat(keys, at) * down[at]
        first = last
    return mix(out)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number per run of ``size`` words of each text, and the offsets per text.

    A text with fewer words has one run, the whole sequence; one without words has none.
    """
    keys = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], runs)
    lengths = np.repeat(np.minimum(counts, size), runs)
    out = lengths.astype(np.uint64) * np.uint64(_STEP)
    short = len(counts) > 0 and bool((runs[counts < size] > 0).any())
    for k in range(size):
        if short:
            there = lengths > k
            out[there] += hashes[at[there] + k] * keys[k]
        else:
            out += hashes[at + k] * keys[k]
    return mix(out), ends
