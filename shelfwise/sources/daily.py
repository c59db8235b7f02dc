"""Tables stored by event day, of which single days can be replaced in one step.

Every write goes to a folder of its own, with one folder per day.  A small list
says which write holds the current rows of each day; a new version of that list
makes a write visible as a whole.  Readers see the days as they were before or
after it, never a mix, and files that a running query reads stay in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelfwise.session import path_exists

DAY = "event_day"
VERSION = "version"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions below a folder, which Spark marks when a write commits."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    found = [int(n.removeprefix(f"{VERSION}-")) for n in names if n.startswith(f"{VERSION}-")]
    return sorted(v for v in found if path_exists(spark, f"{path}/{VERSION}-{v}/_SUCCESS"))


class DailyTable:
    """A table below ``path`` with rows of ``schema``, stored by the UTC day of ``time_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time_col: str = "date_time"):
        self.spark, self.path, self.schema, self.time_col = spark, path.rstrip("/"), schema, time_col

    def days(self) -> dict[dt.date | None, int]:
        """Which write holds each day's rows; null stands for rows without a time."""
        kept = complete_versions(self.spark, f"{self.path}/days")
        if not kept:
            return {}
        rows = self.spark.read.parquet(f"{self.path}/days/{VERSION}-{kept[-1]}").collect()
        return {r[DAY]: r.write for r in rows}

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The current rows; with bounds, only the folders of those days are read."""
        chosen = {day: write for day, write in self.days().items()
                  if (first is None or (day is not None and day >= first))
                  and (last is None or (day is not None and day <= last))}
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/write={write}/{DAY}={day or _NO_DAY}" for day, write in chosen.items()]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> None:
        """Make ``rows`` the contents of the days from ``first`` to ``last``; without them, of the whole table.

        Rows of other days are left out, and days without rows become empty.
        """
        held = self.days()
        day = F.to_date(self.time_col)
        if first is not None and last is not None:
            rows = rows.where(day.between(F.lit(first), F.lit(last)))
            held = {d: w for d, w in held.items() if d is None or not first <= d <= last}
        else:
            held = {}
        versions = complete_versions(self.spark, f"{self.path}/days")
        write = versions[-1] + 1 if versions else 0
        target = f"{self.path}/rows/write={write}"
        # Rows of a busy day are spread by their time, so that no task writes a whole one.
        (rows.select(*self.schema.names, day.alias(DAY)).repartitionByRange(DAY, self.time_col)
         .sortWithinPartitions(DAY, self.time_col).write.mode("overwrite").partitionBy(DAY).parquet(target))
        # The folders just written tell the days; asking ``rows`` again would compute them again.
        layout = StructType().add(DAY, DateType())
        fresh = [r[0] for r in self.spark.read.schema(layout).parquet(target).distinct().collect()]
        current = [*held.items(), *((d, write) for d in fresh)]
        (self.spark.createDataFrame(current, f"{DAY} date, write int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/days/{VERSION}-{write}"))
