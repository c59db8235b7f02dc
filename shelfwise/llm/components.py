"""Connected components of links, and groups of rows that lie side by side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEW = 500_000  # rows of two numbers that are broadcast at most


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, component)``.

    ``edges`` has two columns of ids.  Each round hangs every node's larger
    neighbours, then all its parents, under the smallest of them, until nothing
    changes; long chains shrink quickly and stars are done at once.  Rounds are
    checkpointed, and only a count and a checksum reach the driver.  Smallest
    nodes of components are not listed.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
             .where("node != parent").distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == seen or state[0] == 0:
            return links.withColumnRenamed("parent", "component")
        seen = state
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        low = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = (both.where("parent > node").join(low, "node")
                .select(F.col("parent").alias("node"), F.col("low").alias("parent")))
        least = hung.groupBy("node").agg(F.min("parent").alias("low"))
        moved = (hung.join(least, "node").where("parent != low")
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent")))
        links = moved.unionByName(least.withColumnRenamed("low", "parent")).distinct().checkpoint()


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches in groups that agree in the first ``keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)])
        cuts = np.flatnonzero((own[:, 1:] != own[:, :-1]).any(axis=0)) + 1
        starts = [0, *cuts.tolist(), batch.num_rows]
        if last is not None and (own[:, 0] != last).any():
            yield _joined(held)
            held = []
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            if start and held:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = own[:, -1]
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(parts) == 1:
        return parts[0]
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def in_blocks(members: DataFrame, bucket: str, member: str, most: int, weight: str = "1",
              check_size: bool = False) -> DataFrame:
    """Spread the members of each bucket over blocks so that any two meet in one of them.

    Adds ``_left``, ``_right`` and ``_side``: a bucket that weighs up to ``most`` is
    one block; a heavier one is cut into parts, and each pair of parts is a block
    whose two sides are to be compared.  With ``check_size`` the heavy buckets are
    counted first and broadcast if they are few, which spares a shuffle of all members.
    """
    heavy = members.groupBy(bucket).agg(F.sum(F.expr(weight)).alias("_weight")).where(F.col("_weight") > most)
    if check_size:
        heavy = heavy.checkpoint()
        if heavy.count() <= _FEW:
            heavy = F.broadcast(heavy)
    parts = F.coalesce(F.ceil(F.col("_weight") / most).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    return (members.join(heavy, bucket, "left").withColumn("_parts", parts).drop("_weight")
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("_left", F.least("_own", "_other")).withColumn("_right", F.greatest("_own", "_other"))
            .withColumn("_side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_parts", "_own", "_other"))
