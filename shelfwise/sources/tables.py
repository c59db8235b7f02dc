"""Reading the raw tables of one data folder, with their arrival order.

A data folder holds one Parquet table per entity, ``<folder>/<name>.parquet``
(a file or a folder of part files).  Several rules depend on the order rows
arrived in: the newest publication of a master row wins, the first arrival of
a movement line wins.  Arrival order is the Parquet row position inside each
file (``_metadata.row_index``), with files taken in path order, so it needs no
extra pass and survives any repartitioning that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.entities import TRANSACTIONS

ARRIVAL = "_arrival"

# Movement channels in the order the feed delivers them.
CHANNELS = ("instore_transactions", "online_transactions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A table's path for a file stream, which takes a single file only through a pattern."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table as it was written."""
    return spark.read.parquet(table_path(folder, name))


def with_arrival(df: DataFrame, name: str, channel: int = 0) -> DataFrame:
    """Add ``_arrival``: (channel, file path within the table, row position), ascending = earlier.

    Must be applied directly to a Parquet scan, where ``_metadata`` exists.  The
    path leaves out the table's own folder, which every row would carry along.
    """
    path, table = F.col("_metadata.file_path"), f"/{name}.parquet"
    return df.withColumn(
        ARRIVAL,
        F.struct(
            F.lit(channel).alias("channel"),
            F.when(path.endswith(table), "").otherwise(F.substring_index(path, f"{table}/", -1)).alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_ordered(spark: SparkSession, folder: str, name: str, channel: int = 0) -> DataFrame:
    """A raw table with its arrival order attached."""
    return with_arrival(read_table(spark, folder, name), name, channel)


def union_channels(instore: DataFrame, online: DataFrame) -> DataFrame:
    """The store and web-shop movement feeds as one feed, every row kept.

    Columns are matched by name; no column is added or dropped.
    """
    cols = TRANSACTIONS.columns
    return instore.select(*cols).unionByName(online.select(*cols))


def read_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Both movement channels with arrival order: all store rows, then web shop."""
    parts = [read_ordered(spark, folder, name, channel)
             for channel, name in enumerate(CHANNELS)]
    return parts[0].unionByName(parts[1])
