"""Key sets of dimensions, to test which keys are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_set(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys of a dimension with a constant true ``flag`` column."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
