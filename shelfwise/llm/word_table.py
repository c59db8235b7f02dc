"""The words of many texts as numbers, equal exactly when the words are equal byte by byte."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.arrays import SPACES, words

_SOLID = np.ones(256, dtype=bool)
_SOLID[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordTable(NamedTuple):
    """``codes`` holds each word's place in ``distinct``, ``ends`` the offsets of each text's words."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_table(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> WordTable:
    """Number the words of texts given as UTF-8 bytes and offsets; ``lower`` turns A-Z into a-z first."""
    starts, ends = words(data, offsets)
    solid = _SOLID[data]
    places = np.concatenate([[0], np.cumsum(solid)])
    bounds = np.append(places[starts], places[-1]).astype(np.int64)
    letters = data[solid]
    if lower:
        letters = _LOWER[letters]
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return WordTable(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts, ends)
