"""Keeping one row per key by an explicit order, as a combining aggregate.

Both the first arrival of a movement line and the newest publication of a
master row are expressed as ``min``/``max`` over a struct whose leading field
is the order.  Unlike a window, the aggregate combines map-side before the
shuffle, so exact repeats and hot keys shrink to one row per key and task
before anything crosses the network.  Combining has to sort each task's whole
input, though.  Where nearly every row has a key of its own that gains nothing
and spills once a file is large; ``rare_repeats`` leaves it out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"
_ORDER = "_order"


def _pick(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None,
          newest: bool, rare_repeats: bool = False) -> DataFrame:
    payload = [c for c in (columns or df.columns) if c not in keys]
    df = df.select(*keys, order.alias(_ORDER), *payload)
    if rare_repeats:
        df = df.repartition(*keys)
    packed = F.struct(_ORDER, *payload)
    best = F.max(packed) if newest else F.min(packed)
    picked = df.groupBy(*keys).agg(best.alias(_WINNER))
    return picked.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                  columns: Sequence[str] | None = None, rare_repeats: bool = False) -> DataFrame:
    """One row per key: the row with the smallest ``order``; null keys group together.

    ``rare_repeats`` suits keys that few rows share.
    """
    return _pick(df, keys, order, columns, newest=False, rare_repeats=rare_repeats)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order``; null keys group together."""
    return _pick(df, keys, order, columns, newest=True)
