"""Numbering rows within groups without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task; a store holding a third of all movement lines would
then be sorted by a single core.  Here the rows are range-partitioned on
(group, order) instead, so a hot group spreads over many partitions:

1. range-partition and sort on the group and order keys;
2. in each partition, number the rows of each group run locally (a
   vectorised pass over Arrow batches);
3. per partition, keep only the first and the last group and the last
   group's row count - one row per partition;
4. a group's rows in earlier partitions are always the tail of those
   partitions, so the carry of a partition's first group is the sum of the
   last-group counts of earlier partitions that end in the same group;
5. add the carry (a table with one row per partition, safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

_PART = "_part"
_LOCAL = "_local"


def _same_as_previous(frame: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    same = np.ones(len(frame), dtype=bool)
    for c in columns:
        s = frame[c]
        prev = s.shift(1)
        eq = (s == prev).to_numpy(dtype=bool) | (s.isna() & prev.isna()).to_numpy(dtype=bool)
        same &= eq
    return same


def _key_of(frame: pd.DataFrame, columns: Sequence[str], row: int) -> tuple:
    return tuple(None if pd.isna(frame[c].iloc[row]) else frame[c].iloc[row] for c in columns)


def _local_numbering(groups: Sequence[str]):
    """Arrow batch function adding the partition id and the in-partition run position."""

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        previous_key = None
        run_length = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column(_PART, pa.array([], pa.int32())) \
                           .append_column(_LOCAL, pa.array([], pa.int64()))
                continue
            keys = pa.Table.from_batches([batch]).select(list(groups)).to_pandas()
            same = _same_as_previous(keys, groups)
            same[0] = previous_key is not None and previous_key == _key_of(keys, groups, 0)
            starts = ~same
            idx = np.arange(n, dtype=np.int64)
            start_at = np.maximum.accumulate(np.where(starts, idx, 0))
            local = idx - start_at + 1
            continuing = np.cumsum(starts) == 0
            local[continuing] += run_length
            run_length = int(local[-1])
            previous_key = _key_of(keys, groups, n - 1)
            yield batch.append_column(_PART, pa.array(np.full(n, part, dtype=np.int32))) \
                       .append_column(_LOCAL, pa.array(local, pa.int64()))

    return run


def _carries(summary: list, groups: Sequence[str]) -> list[tuple]:
    """Per partition: (partition, first group's key values..., rows of that group before it)."""
    ordered = sorted(summary, key=lambda r: r[_PART])
    out = []
    for i, row in enumerate(ordered):
        first = tuple(row["first_key"])
        carry = 0
        j = i - 1
        while j >= 0 and tuple(ordered[j]["last"]["k"]) == first:
            carry += ordered[j]["last"]["n"]
            if tuple(ordered[j]["first_key"]) != first:
                break
            j -= 1
        if carry:
            out.append((row[_PART], *first, carry))
    return out


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                         name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... over each group's rows in ``order``.

    ``order`` holds sort expressions (``F.col(c).asc_nulls_first()`` ...).
    Rows that tie on every order key take consecutive numbers in any order.
    The locally numbered rows are checkpointed once (to the session's
    checkpoint folder), so the range shuffle and the numbering pass run once;
    the per-partition summary (one row per partition) is read on the driver.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    schema = StructType(ranged.schema.fields + [StructField(_PART, IntegerType(), False),
                                                StructField(_LOCAL, LongType(), False)])
    numbered = ranged.mapInArrow(_local_numbering(list(groups)), schema).checkpoint(eager=True)

    key = F.struct(*[F.col(g) for g in groups])
    summary = numbered.groupBy(_PART).agg(
        F.min(key).alias("first_key"),
        F.max(F.struct(key.alias("k"), F.col(_LOCAL).alias("n"))).alias("last"),
    ).collect()
    key_fields = [ranged.schema[g] for g in groups]
    carry_schema = StructType([StructField("_p", IntegerType(), False)]
                              + [StructField(f"_fk_{f.name}", f.dataType, True) for f in key_fields]
                              + [StructField("_carry", LongType(), False)])
    carries = spark.createDataFrame(_carries(summary, groups), carry_schema)
    # One row at most per partition, so the carry table is always small.
    joined = numbered.join(F.broadcast(carries), F.col(_PART) == F.col("_p"), "left")
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_fk_{g}"))
    carried = F.when(F.col("_p").isNotNull() & same, F.col("_carry")).otherwise(F.lit(0))
    return joined.withColumn(name, F.col(_LOCAL) + carried) \
        .drop(_PART, _LOCAL, "_p", "_carry", *[f"_fk_{g}" for g in groups])
