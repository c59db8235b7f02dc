"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Equal vectors are combined first.  A vector's sketch holds one bit per random
hyperplane: the side it lies on.  In each of several tables a few of these bits
are its key.  Sketches that share a key are compared first; only vectors whose
sketch lies near another one are then sent to that table and compared exactly,
block by block.  A pair that shares several keys counts in the first such table
only, so links are counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfwise.llm.components import connected_components, in_blocks, runs
from shelfwise.sources.tables import read_table

_STRIP = 256


@dataclass(frozen=True)
class Hashing:
    """Tables, hyperplanes per table and sketches, chosen so that each misses a pair at ``cosine`` once in a million."""

    cosine: float = 0.95
    planes: int = 8
    miss: float = 1e-6

    @property
    def apart(self) -> float:
        """How likely a hyperplane lies between two vectors at ``cosine``."""
        return math.acos(self.cosine) / math.pi

    @property
    def tables(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-(1 - self.apart) ** self.planes))

    @property
    def bits(self) -> int:
        """Bits of a sketch: those of all keys, 256 at least, in whole 64-bit words."""
        return max(256, -(-self.tables * self.planes // 64) * 64)

    @property
    def most_bits_apart(self) -> int:
        """How many bits the sketches of a pair at ``cosine`` may differ in, from the binomial distribution."""
        k = np.arange(1, self.bits + 1)
        steps = np.log((self.bits - k + 1) / k * self.apart / (1 - self.apart))
        chances = np.exp(self.bits * math.log1p(-self.apart) + np.concatenate([[0.0], np.cumsum(steps)]))
        return int(np.searchsorted(np.cumsum(chances), 1 - self.miss))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes per vector."""
        axes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], self.bits))
        return np.packbits(vectors @ axes > 0, axis=1)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """One number per sketch and table."""
        sides = np.unpackbits(sketches, axis=1, count=self.tables * self.planes)
        sides = sides.reshape(len(sketches), self.tables, self.planes).astype(np.int32)
        return (sides << np.arange(self.planes, dtype=np.int32)).sum(axis=2, dtype=np.int32)


def planes_for(vectors: int) -> int:
    """Hyperplanes that leave about 2,000 evenly spread vectors to a key."""
    return min(24, max(4, round(math.log2(max(vectors, 1) / 2000 + 1))))


def _number_type(rows: DataFrame, vector_col: str) -> type:
    """Single-precision vectors are sent as they are, all others as doubles."""
    return np.float32 if isinstance(rows.schema[vector_col].dataType.elementType, FloatType) else np.float64


def packed_vectors(rows: DataFrame, number: type = np.float64) -> DataFrame:
    """``(vec_id, vector)`` with vectors as binary numbers; null where a vector has no direction."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            values = column.flatten().cast(pa.from_numpy_dtype(number)).to_numpy(zero_copy_only=False)  # null: NaN
            values = values.astype(number) + number(0)  # one zero
            stops = np.cumsum(sizes)
            out = []
            for start, stop in zip(stops - sizes, stops, strict=True):
                own = values[start:stop]
                out.append(own.tobytes() if len(own) and np.isfinite(own).all() and own.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return rows.mapInArrow(pack, "vec_id long, vector binary")


def _table_of(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def _unit(column: pa.Array, number: type) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    rows = _table_of(column, number).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sketched(groups: DataFrame, hashing: Hashing, number: type = np.float64) -> DataFrame:
    """A sketch per distinct vector and table; vectors of different lengths never share a bucket."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                sketches = hashing.sketches(_unit(own.column(1), number))
                keys = hashing.keys(sketches)
                packed = pa.array([s.tobytes() for s in sketches], pa.binary())
                for table in range(hashing.tables):
                    bucket = (np.int64(length) << 38) + (np.int64(table) << 26) + keys[:, table]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), own.column(0), packed],
                                                     names=["bucket", "node", "sketch"])

    return groups.select("node", "vector").mapInArrow(sketch, "bucket long, node long, sketch binary")


def _table_number(block: pa.RecordBatch) -> int:
    return (block.column(0)[0].as_py() >> 26) & 4095


def _strips(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows of a block to compare with one another, some at a time; the last says if both sides are the same."""
    same = block.column(1)[0].as_py() == block.column(2)[0].as_py()
    side = block.column(3).to_numpy()
    lefts = np.flatnonzero(side == 0)
    rights = lefts if same else np.flatnonzero(side == 1)
    for start in range(0, len(lefts), _STRIP):
        yield lefts[start:start + _STRIP], rights, same


def near_sketches(blocks: DataFrame, hashing: Hashing) -> DataFrame:
    """The buckets' members whose sketch lies near another one that they meet there first.

    ``blocks`` is sorted by bucket and block (see ``in_blocks``).
    """
    most = hashing.most_bits_apart

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            if block.num_rows < 2:
                continue
            table, sketches = _table_number(block), _table_of(block.column(5), np.uint8)
            keys, words = hashing.keys(sketches), sketches.view(np.uint64)
            near = np.zeros(block.num_rows, dtype=bool)
            for strip, rights, same in _strips(block):
                apart = np.zeros((len(strip), len(rights)), dtype=np.uint16)
                for word in words.T:
                    apart += np.bitwise_count(word[strip][:, None] ^ word[rights])
                a, b = np.nonzero(apart <= most)
                a, b = strip[a], rights[b]
                if same:
                    a, b = a[a < b], b[a < b]
                new = (keys[a] == keys[b]).argmax(axis=1) == table
                near[a[new]] = near[b[new]] = True
            if near.any():
                yield pa.RecordBatch.from_arrays([block.column(k).filter(pa.array(near)) for k in (0, 4, 5)],
                                                 names=["bucket", "node", "sketch"])

    return blocks.mapInArrow(compare, "bucket long, node long, sketch binary")


def block_links(blocks: DataFrame, hashing: Hashing, number: type = np.float64) -> DataFrame:
    """Per block and linked vector: how many others it is linked with, and a link towards its group's smallest.

    ``blocks`` is sorted by bucket and block (see ``in_blocks``).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, 3):
            node, copies = block.column(4).to_numpy(), block.column(6).to_numpy()
            table, keys = _table_number(block), hashing.keys(_table_of(block.column(5), np.uint8))
            unit = _unit(block.column(7), number)
            links, parent = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            firsts, seconds = [], []
            for strip, rights, same in _strips(block):
                a, b = np.nonzero(unit[strip] @ unit[rights].T >= hashing.cosine)
                a, b = strip[a], rights[b]
                if same:
                    a, b = a[a < b], b[a < b]
                new = (keys[a] == keys[b]).argmax(axis=1) == table
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                firsts.append(a)
                seconds.append(b)
                parent = _joined_parents(parent, a, b)
            if links.any():
                a, b = np.concatenate(firsts), np.concatenate(seconds)
                while (parent[a] != parent[b]).any():
                    parent = _joined_parents(parent, a, b)
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[linked]), pa.array(links[linked]), pa.array(node[parent[linked]])],
                    names=["node", "links", "parent"])

    return blocks.mapInArrow(compare, "node long, links long, parent long")


def _joined_parents(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hang the larger of two linked rows' parents under the smaller one, and shorten paths."""
    parent = parent.copy()
    low = np.minimum(parent[a], parent[b])
    for rows in (parent[a], parent[b], a, b):
        np.minimum.at(parent, rows, low)
    return parent[parent]


def _side_by_side(members: DataFrame, most: int, *more: str) -> DataFrame:
    """Members of each bucket in blocks of at most about ``most``, each block in one task."""
    return (in_blocks(members, "bucket", "node", most, check_size=True)
            .select("bucket", "_left", "_right", "_side", "node", "sketch", *more)
            .repartition("bucket", "_left", "_right").sortWithinPartitions("bucket", "_left", "_right"))


def embedding_duplicates(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                         vector_col: str = "embedding", planes: int | None = None) -> DataFrame:
    """Links and groups of vectors with at least this cosine: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable.  One row is returned per input row.

    * Vectors that are null, empty, zero or hold a null or non-finite number are
      linked with nothing; so are vectors of different lengths with each other.
    * Rows that repeat an id are vectors of their own and count as links.
    * A row with a null id is linked with nothing and kept.
    * Other columns are ignored; an empty input gives an empty result.
    """
    number = _number_type(rows, vector_col)
    packed = packed_vectors(rows.select(F.col(id_col).cast("long"), F.col(vector_col)), number)
    groups = (packed.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector")
              .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    hashing = Hashing(cosine, planes or planes_for(groups.count()))
    near = near_sketches(_side_by_side(sketched(groups, hashing, number), 8000), hashing).distinct().checkpoint()
    links = block_links(_side_by_side(near.join(groups, "node"), 2000, "copies", "vector"), hashing, number).checkpoint()
    found = connected_components(links.select("node", "parent"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    digest = F.unhex(F.sha2("vector", 256))
    each = (groups.select("node", "copies", digest.alias("digest")).join(totals, "node", "left")
            .join(found, "node", "left")
            .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id")))
    # Joined by digest only where an id is known; the rest is linked with nothing.
    out = packed.select("vec_id", F.when(F.col("vec_id").isNotNull(), digest).alias("digest")).join(each, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
