"""Near-duplicate documents by SetSketch registers and exact verification.

A document is the set of its word sequences.  Its sketch keeps, per register,
the smallest of as many exponential values as the set has members, rounded to
an exponential scale and truncated; sketches of parts merge by the maximum.
Documents that agree in a band of registers are candidates.  A joint likelihood
of both sketches rules out pairs that are clearly less similar than asked, and
the full sets decide about the rest.

Within a bucket every document is first compared with the smallest one, which
joins most of a large group in as many comparisons as it has members.  Buckets
that still hold several components are then searched in full, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import shingles, slices, utf8
from shelfwise.llm.components import connected_components, in_blocks, runs
from shelfwise.llm.word_table import word_table
from shelfwise.sources.tables import read_table

_SLICE_BYTES = 1 << 20
_BASE = 1.13  # a register step is 13 %
_RATE = 20.0


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near duplicate: ``percent`` of shared sequences of ``size`` words.

    With 26 bands of 5 registers, a pair at 80 % is missed once in 50,000 times.
    """

    size: int = 5
    percent: int = 80
    bands: int = 26
    width: int = 5
    #: A pair is ruled out when ``percent`` is exp(slack) times less likely than the best estimate.
    slack: float = 12.0

    @property
    def registers(self) -> int:
        return self.bands * self.width


def sketch(members: np.ndarray, registers: int) -> np.ndarray:
    """The registers of a non-empty set of 64-bit numbers."""
    keys = np.random.default_rng(97).integers(1, 2**63, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(registers, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(members), 2048):
        np.minimum(least, (members[start:start + 2048, None] * keys).min(axis=0), out=least)
    return to_registers(least)


def to_registers(least: np.ndarray) -> np.ndarray:
    """Smallest hash values as exponential minima on the register scale."""
    smallest = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.00001) / _RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(_BASE)), 0, 255).astype(np.uint8)


def may_be_similar(first: np.ndarray, second: np.ndarray, sizes: tuple[np.ndarray, np.ndarray],
                   rule: NearDuplicates) -> np.ndarray:
    """Whether pairs of sketches (rows) with known set sizes may reach the similarity asked for."""
    above = (first > second).sum(axis=1)[:, None]
    below = (first < second).sum(axis=1)[:, None]
    n, m = (s.astype(np.float64)[:, None] for s in sizes)
    u, v = n / (n + m), m / (n + m)
    grid = np.linspace(0, 1, 51)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)

    more, less = chance(u - v * grid), chance(v - u * grid)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = ((above, more), (below, less), (first.shape[1] - above - below, 1 - more - less))
        likely = sum(np.where(k > 0, k * np.log(np.maximum(p, 1e-9)), 0.0) for k, p in parts)
    near = np.where(grid >= rule.percent / 100 - 0.02, likely, -np.inf).max(axis=1)
    return near >= likely.max(axis=1) - rule.slack


def text_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of word sequences of each text as sorted 64-bit numbers."""
    table = word_table(*utf8(column), lower=True)
    # No text can be written so that two of its words get one number.
    digests = b"".join(hashlib.blake2b(word, digest_size=8).digest() for word in table.distinct.to_pylist())
    members, ends = shingles(np.frombuffer(digests, dtype="<u8")[table.codes], table.ends, size)
    for start, stop in zip(ends[:-1], ends[1:], strict=True):
        yield np.unique(members[start:stop])


def sketches(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Per row of ``(doc_id, text)``: its set's size, digest and registers (null for an empty set)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("registers", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE_BYTES):
                sets = list(text_sets(part.column(1), rule.size))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.array([sketch(s, rule.registers).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], schema=schema)

    return docs.mapInArrow(build, "doc_id long, n_shingles long, digest binary, registers binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def likely_pairs(pairs: DataFrame, nodes: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Those of ``(pivot, node)`` whose sketches do not rule them out."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = tuple(batch.column(k).to_numpy() for k in (2, 3))
                good = may_be_similar(_registers(batch.column(4)), _registers(batch.column(5)), sizes, rule)
                yield batch.select([0, 1]).filter(pa.array(good))

    own = [nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                        F.col("registers").alias(f"r_{name}")) for name in ("pivot", "node")]
    least = F.least("n_pivot", "n_node") * 100 >= F.greatest("n_pivot", "n_node") * rule.percent
    return (pairs.join(own[0], "pivot").join(own[1], "node").where(least)
            .select("pivot", "node", "n_pivot", "n_node", "r_pivot", "r_node")
            .mapInArrow(keep, "pivot long, node long").distinct())


def verified(pairs: DataFrame, docs: DataFrame, rule: NearDuplicates, together: int = 64) -> DataFrame:
    """Those of ``(pivot, node)`` whose full sets are similar enough.

    The texts of a pivot's partners stream past its set, ``together`` in one
    group, so memory holds one set and one slice of texts.
    """
    groups = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / together).alias("groups"))
    members = (pairs.join(groups, "pivot")
               .select("pivot", F.pmod(F.xxhash64("node"), "groups").alias("part"), F.col("node").alias("doc_id")))
    pivots = members.select("pivot", "part", F.col("pivot").alias("doc_id")).distinct()
    texts = (members.unionByName(pivots).join(docs, "doc_id")
             .select("pivot", "part", "doc_id", "text")
             .repartition("pivot", "part")
             .sortWithinPartitions("pivot", "part", F.col("doc_id") != F.col("pivot")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own = None, []
        for batch in batches:
            for part in slices(batch, 3, _SLICE_BYTES):
                found = []
                keys = zip(*(part.column(k).to_pylist() for k in range(3)), strict=True)
                for (pivot, salt, doc), members in zip(keys, text_sets(part.column(3), rule.size), strict=True):
                    if (pivot, salt) != group:
                        group, own = (pivot, salt), []
                    if doc == pivot:
                        own.append(members)
                    elif any(similar(members, other, rule.percent) for other in own):
                        found.append((pivot, doc))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                                                 names=["pivot", "node"])

    return texts.mapInArrow(compare, "pivot long, node long")


def similar(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    if min(len(first), len(second)) * 100 < max(len(first), len(second)) * percent:
        return False
    both = np.sort(np.concatenate([first, second]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def links_between(sets: list[np.ndarray], component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join different components, enough to join all that belong together.

    An index from members to sets gives each set's overlap with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    members, owner = members[order], np.repeat(np.arange(len(sets)), sizes)[order]
    found, component = [], component.copy()
    values, counts = np.unique(component, return_counts=True)
    for at in np.flatnonzero(component != values[counts.argmax()]):
        first = np.searchsorted(members, sets[at], side="left")
        spans = np.searchsorted(members, sets[at], side="right") - first
        spots = np.repeat(first - (np.cumsum(spans) - spans), spans) + np.arange(int(spans.sum()))
        shared = np.bincount(owner[spots], minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[at] - shared)
        for other in np.flatnonzero(near & (component != component[at])):
            if component[other] != component[at]:
                found.append((int(at), int(other)))
                component[component == component[other]] = component[at]
    return found


def remaining_links(members: DataFrame, docs: DataFrame, rule: NearDuplicates, most: int = 1_500_000) -> DataFrame:
    """Links of buckets whose documents the comparisons with the smallest one have left apart.

    ``members`` has ``bucket, node, component, n_shingles``.  All documents of a block
    are compared by their full sets; a block holds about ``most`` set members per side.
    """
    blocks = (in_blocks(members, "bucket", "node", most, "n_shingles").withColumnRenamed("node", "doc_id")
              .join(docs, "doc_id").select("bucket", "_left", "_right", "doc_id", "component", "text")
              .repartition("bucket", "_left", "_right").sortWithinPartitions("bucket", "_left", "_right"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            node, component = (block.column(k).to_numpy() for k in (3, 4))
            sets = [s for part in slices(block, 5, _SLICE_BYTES) for s in text_sets(part.column(5), rule.size)]
            found = links_between(sets, component, rule.percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(node[[f[k] for f in found]]) for k in (0, 1)],
                                                 names=["pivot", "node"])

    return blocks.mapInArrow(search, "pivot long, node long")


def near_duplicates(docs: DataFrame, rule: NearDuplicates = NearDuplicates(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near duplicates of each document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document that has it.  One row is returned per input row.

    * Null, empty and blank texts are linked with nothing and kept.
    * Texts of fewer words than a sequence are one sequence.
    * Rows that share an id count as one document and get one group.
    * A row with a null id is linked with nothing, kept, and has a null group.
    * Other columns are ignored; an empty input gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = sketches(docs, rule).checkpoint()
    known = rows.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sets = known.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = (known.join(sets.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi")
             .select(F.col("doc_id").alias("node"), "n_shingles", "registers").distinct().checkpoint())
    bands = F.array(*[F.substring("registers", k * rule.width + 1, rule.width) for k in range(rule.bands)])
    members = (nodes.select("node", "n_shingles", F.posexplode(bands).alias("band", "part"))
               .select(F.xxhash64("band", "part").alias("bucket"), "node", "n_shingles"))
    pivots = (members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("most"),
                                            F.count(F.lit(1)).alias("members"))
              .where("pivot != most").drop("most"))
    shared = members.join(pivots, "bucket").checkpoint()
    first = likely_pairs(shared.where("node != pivot").select("pivot", "node").distinct(), nodes, rule)
    links = verified(first, docs, rule).checkpoint()
    found = connected_components(links)

    # What the comparisons with the smallest document of each bucket have left apart.
    labelled = (shared.where("members > 2").join(found, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    apart = (labelled.where("node != pivot").groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high"))
    apart = labelled.join(apart, "bucket", "left_semi").select("bucket", "node", "component", "n_shingles")
    more = remaining_links(apart, docs, rule).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    # A document's set leads to the set's smallest document, and that to its component.
    ids = (known.select("doc_id", "digest").join(sets, "digest").join(found, "node", "left")
           .select("doc_id", F.coalesce("component", "node").alias("component_id"))
           .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    out = rows.select("doc_id", "n_shingles").join(ids, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_representatives(docs: DataFrame, rule: NearDuplicates = NearDuplicates(), id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document stays, one document per group, with all columns."""
    gone = (near_duplicates(docs, rule, id_col, text_col).where("NOT kept")
            .select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word sequences."""
    return near_duplicates(read_table(spark, folder, "documents"), NearDuplicates(size=4))
