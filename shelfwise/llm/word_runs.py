"""Finds stretches of words that repeat with a period, and removes the repetitions.

Every stretch of 1, 2, 4, ... words gets a number, equal for equal stretches of
one text (a dictionary of basic factors).  Occurrences of a stretch that lie
close together form arithmetic progressions.  The distances from one
progression's members to the next one's first, and from its last to the next
one's members, propose periods.  Comparing numbers of falling lengths extends
each proposal to both sides as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import slices, utf8
from shelfwise.llm.word_table import word_table

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_SLICE_BYTES = 1 << 20


class Factors:
    """Numbers of the repeated stretches of each power-of-two length; -1 marks one that does not repeat."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        texts = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        self.size = len(codes)
        self.names: list[np.ndarray] = []
        self.proposals: list[np.ndarray] = []
        last = np.repeat(ends[1:], np.diff(ends))
        at = np.arange(self.size)
        keys = texts * (int(codes.max(initial=0)) + 1) + codes
        length = 1
        while len(at):
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            same = keys[1:] == keys[:-1]
            many = np.zeros(len(at), dtype=bool)
            many[1:] |= same
            many[:-1] |= same
            if not many.any():
                break
            first = np.ones(len(at), dtype=bool)
            first[1:] = ~same
            at, first = at[many], first[many]
            groups = np.cumsum(first) - 1
            # One entry more, so that places before the first word and after the last one repeat nothing.
            names = np.full(self.size + 1, -1, dtype=np.int64)
            names[at] = groups
            self.names.append(names)
            self.proposals.append(_propose(at, groups, length))
            at = np.sort(at)
            at = at[at + 2 * length <= last[at]]
            at = at[names[at + length] >= 0]
            keys = names[at] * (int(groups[-1]) + 1) + names[at + length]
            length *= 2

    def extend(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before, and from, two places of a text are equal."""
        a, b = left.copy(), right.copy()
        c, d = left.copy(), right.copy()
        for k in reversed(range(len(self.names))):
            names, length = self.names[k], 1 << k
            found = names[a]
            step = np.where((found >= 0) & (found == names[b]), length, 0)
            a += step
            b += step
            found = names[np.maximum(c - length, -1)]
            step = np.where((found >= 0) & (found == names[np.maximum(d - length, -1)]), length, 0)
            c -= step
            d -= step
        return left - c, a - left


def _propose(at: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Pairs (place, period) with ``length <= period < 2 * length`` from one length's sorted occurrences.

    Occurrences at most half a length apart are one progression.  A run whose
    period is in that range has a pair of occurrences one period apart of which
    the earlier ends a progression or the later begins one: otherwise the run
    would have the progression's step as a shorter period.  Progressions begin
    more than half a length apart, so three on each side are enough.
    """
    close = (groups[1:] == groups[:-1]) & (np.diff(at) < 2 * length)
    near = np.zeros(len(at), dtype=bool)
    near[1:] |= close
    near[:-1] |= close
    if not near.any():
        return np.zeros((0, 2), dtype=np.int64)
    at, groups = at[near], groups[near]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (groups[1:] != groups[:-1]) | (2 * np.diff(at) > length)
    chain = np.cumsum(begins) - 1
    firsts = np.flatnonzero(begins)
    lasts = np.append(firsts[1:], len(at)) - 1
    found = []
    for step in range(1, 4):
        here = np.flatnonzero(chain + step < len(firsts))
        found.append((here, firsts[chain[here] + step]))
        here = np.flatnonzero(chain >= step)
        found.append((lasts[chain[here] - step], here))
    early, late = (np.concatenate(side) for side in zip(*found, strict=True))
    period = at[late] - at[early]
    good = (groups[early] == groups[late]) & (period >= length) & (period < 2 * length)
    return np.stack([at[early][good], period[good]], axis=1)


def find_runs(codes: np.ndarray, ends: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Runs of many texts' words as rows (start, length, period), sorted by start and period.

    Starts count from the first word of all texts.  A run has at least
    ``shortest`` words and twice its smallest period, and neither neighbour
    would continue it.
    """
    factors = Factors(codes, ends)
    pairs = np.concatenate([np.zeros((0, 2), dtype=np.int64), *factors.proposals])
    # Neighbouring places with one period belong to one run; the first of them stands for all.
    keys = np.unique(pairs[:, 1] * (len(codes) + 1) + pairs[:, 0])
    keys = keys[np.diff(keys, prepend=-2) != 1]
    period, place = keys // (len(codes) + 1), keys % (len(codes) + 1)
    before, after = factors.extend(place, place + period)
    start, length = place - before, before + period + after
    long = length >= np.maximum(shortest, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort([period, length, start])
    runs = np.stack([start, length, period], axis=1)[order]
    # A multiple of the smallest period covers the same words.
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapse(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without those that repeat a run's first period."""
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(edges[:-1]) > 0
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    # A word keeps its letters and one blank behind it; blanks before a text's first word go.
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[heads] = ~blank[heads]
    if dropped.any():
        begins = np.zeros(len(data) + 1, dtype=np.int64)
        stops = np.append(starts[1:], len(data))
        begins[starts[dropped]] += 1
        np.add.at(begins, stops[dropped], -1)
        keep &= np.cumsum(begins[:-1]) == 0
    places = np.concatenate([[0], np.cumsum(keep)])[offsets]
    joined = np.where(blank, np.uint8(32), data)[keep].tobytes()
    return [joined[a:b].rstrip(b" ") for a, b in zip(places[:-1], places[1:], strict=True)]


def repeated_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's periodic runs of words, and the text without the repetitions (see ``RUNS``).

    A run is a stretch of words with smallest period ``period`` that is at least
    ``shortest`` words and two periods long and as long as it can be; its
    ``start`` counts from word 0.  ``collapsed`` joins the words that stay by one
    space: a word goes if it lies in any run behind that run's first period.

    * Words are parted by spaces, tabs and line breaks; upper and lower case differ.
    * A null or empty text has no runs and collapses to an empty one.
    * Rows with repeated or null ids are each treated for themselves.
    * Runs that start together are listed by period.
    * Other columns are ignored; an empty input gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                data, offsets = utf8(part.column(1))
                table = word_table(data, offsets)
                runs = find_runs(table.codes, table.ends, shortest)
                texts = collapse(data, offsets, table.starts, runs)
                bounds = np.searchsorted(runs[:, 0], table.ends)
                owner = np.searchsorted(table.ends, runs[:, 0], side="right") - 1
                columns = [pa.array(runs[:, 0] - table.ends[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
                rows = pa.StructArray.from_arrays(columns, fields=list(run))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                    pa.array(texts, pa.binary()).cast(pa.string())], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(find, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """Per text the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_best.start").alias("start"),
        (-F.col("_best.rank")).alias("length"), F.col("_best.period").alias("period"),
        F.floor(-1000 * F.col("_best.rank") / F.col("_best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
