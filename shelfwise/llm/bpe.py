"""Byte-pair encoding of whole batches of texts with NumPy.

Texts are cut into words by the tokenizer's own rules, equal words are encoded
once per slice, and all distinct words are merged side by side, each always at
its lowest-ranked pair.  The ids are those the tokenizer file defines.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

SPACE, LETTER, NUMBER, OTHER, NONE = range(5)
#: Longer words, rare and often not words at all, go to the tokenizer library one by one.
LONGEST_WORD = 64
_NEVER = np.int32(2**31 - 1)
_ASCII = np.full(256, OTHER, dtype=np.uint8)
_ASCII[[9, 10, 11, 12, 13, 32]] = SPACE
_ASCII[[*range(65, 91), *range(97, 123)]] = LETTER
_ASCII[48:58] = NUMBER
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe these are words of their own


def _kind(code: int) -> int:
    char = chr(code)
    category = unicodedata.category(char)[0]
    return SPACE if char.isspace() else {"L": LETTER, "N": NUMBER}.get(category, OTHER)


def kinds_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """The kind of character each byte belongs to, and which bytes begin one (None: all)."""
    kinds = _ASCII[data]
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return kinds, None
    first = data[leads].astype(np.int64)
    sizes = 2 + (first >= 0xE0) + (first >= 0xF0)
    codes = first & np.array([0, 0, 0x1F, 0x0F, 0x07])[sizes]
    for k in range(1, 4):
        longer = sizes > k
        codes[longer] = codes[longer] << 6 | (data[leads[longer] + k] & 0x3F)
    found, which = np.unique(codes, return_inverse=True)
    own = np.array([_kind(c) for c in found.tolist()], dtype=np.uint8)[which]
    for k in range(4):
        kinds[leads[sizes > k] + k] = own[sizes > k]
    return kinds, (data & 0xC0) != 0x80


def word_starts(data: np.ndarray, offsets: np.ndarray, keep_spaces: bool) -> np.ndarray:
    """Where each word begins, white space included as words of its own.

    With ``keep_spaces`` a single space belongs to the word after it; else every
    number character is a word.
    """
    kinds, begins = kinds_of(data)
    before = np.empty_like(kinds)
    before[1:] = kinds[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[firsts] = NONE
    starts = kinds != before
    if keep_spaces:
        after = np.empty_like(kinds)
        after[:-1] = kinds[1:]
        after[firsts - 1] = SPACE  # the end of a text, also of the last one
        blank = data == 32
        joined = np.zeros_like(starts)
        joined[1:] = blank[:-1]
        joined[firsts] = False
        space = kinds == SPACE
        if begins is not None:
            for at in np.flatnonzero(space & (data >= 0xC0)):
                after[at] = after[at + (2 if data[at] >= 0xE0 else 1)]
        starts &= space | ~joined
        starts |= space & (after != SPACE)
    else:
        starts |= kinds == NUMBER
    if begins is not None:
        starts &= begins
    marks = np.flatnonzero((data == 39) & starts)
    if len(marks):
        padded = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
        ends = offsets[np.searchsorted(offsets, marks, side="right")]
        for ending in _ENDINGS:
            stop = marks + 1 + len(ending)
            fits = stop <= ends
            for k, char in enumerate(ending.encode()):
                fits &= padded[marks + 1 + k] == char
            starts[marks[fits] + 1] = False
            stop = stop[fits]
            starts[stop[stop < ends[fits]]] = True
    return np.flatnonzero(starts)


class PairTable:
    """A fixed map from 64-bit keys to numbers, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(8, int(np.ceil(np.log2(len(keys) * 4 + 1))))
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, 2**64 - 1, dtype=np.uint64)
        self.values = np.full(1 << bits, -1, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, one = np.unique(np.where(free, slots, -1), return_index=True)
            one = one[free[one]]
            self.keys[slots[one]], self.values[slots[one]] = keys[one], values[one]
            rest = np.ones(len(keys), dtype=bool)
            rest[one] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where it is unknown."""
        slots = self._slots(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.values[slots], np.int32(-1))
        open_ = np.flatnonzero((there != keys) & (there != np.uint64(2**64 - 1)))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.last
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != np.uint64(2**64 - 1))]
        return out


def byte_chars() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Bpe:
    """Encodes lists of texts with the vocabulary and merges of a tokenizer file.

    Two kinds of file are understood: byte-level ones that keep spaces, and ones
    that lower the case, drop white space and mark the ends of words.  ``lookup``
    may give the ids of some words at once (see ``bpe_lexicon``).
    """

    def __init__(self, tokenizer_json: str, lookup: Callable | None = None):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.keep_spaces = not suffix
        self.lookup = lookup
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, both = (np.array([vocab[f(p)] for p in pairs], dtype=np.uint64)
                             for f in (lambda p: p[0], lambda p: p[1], lambda p: p[0] + p[1]))
        self.merged = both.astype(np.int32)
        self.ranks = PairTable(left << np.uint64(32) | right, np.arange(len(pairs), dtype=np.int32))
        chars = byte_chars()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int32)
        self.final = np.array([vocab[c + suffix] for c in chars], dtype=np.int32)

    def _order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number, the lowest to merge first."""
        rank = self.ranks.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        return np.where(rank < 0, _NEVER, rank * LONGEST_WORD + place)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        if not len(starts):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        total, begins = int(begins[-1]), begins[:-1]
        place = np.arange(total) - np.repeat(begins, lengths)
        chars = data[np.repeat(starts, lengths) + place]
        ids = np.append(self.inner[chars], np.int32(0))
        lasts = begins + lengths - 1
        ids[lasts] = self.final[chars[lasts]]
        after, prior = np.arange(1, total + 2), np.arange(-1, total)
        after[lasts], prior[begins] = total, total
        place = place.astype(np.int32)
        order = self._order(ids[:total], ids[after[:total]], place)
        order[lasts] = _NEVER
        alive = np.ones(total, dtype=bool)
        while True:
            best = np.minimum.reduceat(order, begins)
            open_ = best != _NEVER
            if not open_.any():
                return ids[:total][alive], np.add.reduceat(alive.astype(np.int64), begins)
            best = best[open_]
            at = begins[open_] + best % LONGEST_WORD
            ids[at] = self.merged[best // LONGEST_WORD]
            gone = after[at]
            alive[gone] = False
            order[gone] = _NEVER
            next_ = after[gone]
            after[at] = next_
            order[at] = _NEVER
            inside = next_ < total
            here, next_ = at[inside], next_[inside]
            prior[next_] = here
            order[here] = self._order(ids[here], ids[next_], place[here])
            back = prior[at]
            inside = back < total
            here, back = at[inside], back[inside]
            order[back] = self._order(ids[back], ids[here], place[back])

    def distinct(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their counts of distinct words, from the lexicon where it has them."""
        counts = np.zeros(len(starts), dtype=np.int64)
        known = np.zeros(len(starts), dtype=bool)
        parts = []
        if self.lookup is not None:
            known, ids, sizes = self.lookup(data, starts, lengths)
            counts[known] = sizes
            parts.append((known, ids))
        long = ~known & (lengths > LONGEST_WORD)
        short = ~known & ~long
        ids, counts[short] = self.merge(data, starts[short], lengths[short])
        parts.append((short, ids))
        if long.any():
            each = [np.array(self.library.encode(data[s:s + n].tobytes().decode(), add_special_tokens=False).ids,
                             dtype=np.int32) for s, n in zip(starts[long], lengths[long], strict=True)]
            counts[long] = [len(x) for x in each]
            parts.append((long, np.concatenate(each)))
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        for which, ids in parts:
            sizes = counts[which]
            first = (ends - counts)[which]
            out[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))] = ids
        return out, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text's ids."""
        if self.specials and any(self.specials.search(t) for t in texts if "<" in t):
            return self._encode_with_specials(texts)
        if not self.keep_spaces:
            texts = [self.normal(t) for t in texts]
        coded = [t.encode() for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in coded], dtype=np.int64)]).astype(np.int64)
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        starts = word_starts(data, offsets, self.keep_spaces)
        lengths = np.diff(starts, append=len(data))
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        codes = coded.dictionary_encode().indices.to_numpy()
        if not self.keep_spaces:
            solid = kinds_of(data)[0][starts] != SPACE
            starts, lengths, codes = starts[solid], lengths[solid], codes[solid]
        found = np.flatnonzero(np.bincount(codes))
        which = np.searchsorted(found, codes)
        one = np.empty(len(found), dtype=np.int64)
        one[which] = np.arange(len(which))
        ids, counts = self.distinct(data, starts[one], lengths[one])
        firsts = np.cumsum(counts) - counts
        sizes = counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = ids[np.repeat(firsts[which] - ends[:-1], sizes) + np.arange(int(ends[-1]))]
        return out, ends[np.searchsorted(starts, offsets)]

    @staticmethod
    def normal(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def _encode_with_specials(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Special tokens' strings inside texts become their ids; what lies between is encoded."""
        cut = [self.specials.split(t) for t in texts]
        ids, ends = self.encode([p for parts in cut for p in parts[::2]])
        out, offsets, at = [], [0], 0
        for parts in cut:
            size = 0
            for k, part in enumerate(parts):
                if k % 2:
                    out.append(np.array([self.special[part]], dtype=np.int32))
                else:
                    out.append(ids[ends[at]:ends[at + 1]])
                    at += 1
                size += len(out[-1])
            offsets.append(offsets[-1] + size)
        return np.concatenate(out), np.array(offsets)


_made: dict[tuple, Bpe] = {}


def shared_bpe(tokenizer_json: str, key: str = "", lookup: Callable | None = None) -> Bpe:
    """The encoder of this worker process, kept from task to task."""
    own = (hash(tokenizer_json), key)
    if own not in _made:
        _made.clear()
        _made[own] = Bpe(tokenizer_json, lookup() if lookup else None)
    return _made[own]
