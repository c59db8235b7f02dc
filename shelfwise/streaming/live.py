"""Live views kept up to date by streaming aggregations over the silver feed.

The feed's silver rows are read as a stream (new files of the silver table)
and joined with the static dimensions and counts (stream-static joins, the
static side broadcast when small).  The aggregation state lives in Spark's
state store and survives restarts with the checkpoint; each micro-batch
publishes the whole view as a new version folder of the result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, IntegerType

from shelfwise.entities import TRANSACTIONS
from shelfwise.plans import gold
from shelfwise.plans.silver import Silver
from shelfwise.streaming.silver import LOAD_BATCH

VERSION = "version"


def silver_feed_stream(spark: SparkSession, table: str, columns: Sequence[str] = TRANSACTIONS.columns) -> DataFrame:
    """Rows committed to a deduplicating silver load, as a stream."""
    probe = spark.read.parquet(table)
    schema = StructType([f for f in probe.schema.fields if f.name != LOAD_BATCH]
                        + [StructField(LOAD_BATCH, IntegerType())])
    return spark.readStream.schema(schema).parquet(table).select(*columns)


def _publish_versions(table: str, finish):
    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).withColumn(VERSION, F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(table)
    return publish


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest published version of a live view."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == newest).drop(VERSION)


def start_live_inventory(feed: DataFrame, silver: Silver, table: str, checkpoint: str,
                         trigger: dict) -> StreamingQuery:
    """Current stock per counted pair: latest count plus streamed movements at or after it."""
    base = (gold.baseline_snapshots(silver.snapshots, latest=True)
            .join(gold.store_names(silver), "store_id")
            .join(gold.item_names(silver), "item_id"))
    counted = base.select("store_id", "item_id", F.col("date_time").alias("count_time"))
    moves = (feed.join(gold.store_names(silver), "store_id")
             .join(gold.change_type_names(silver), "change_type_id")
             .where(~gold.is_online_pickup())
             .join(counted, ["store_id", "item_id"])
             .where(F.col("date_time") >= F.col("count_time")))
    sums = moves.groupBy("store_id", "item_id").agg(F.sum("quantity").alias("moved"),
                                                    F.max("date_time").alias("last_move"))

    def finish(batch: DataFrame) -> DataFrame:
        joined = base.join(batch, ["store_id", "item_id"], "left")
        moved = F.coalesce(F.col("moved"), F.lit(0).cast("bigint"))
        return joined.select("store_id", "item_id", "store_name", "item_name",
                             F.col("quantity").alias("snapshot_quantity"),
                             moved.alias("transactions_quantity"),
                             (F.col("quantity") + moved).alias("current_inventory"),
                             F.greatest(F.col("date_time"), F.col("last_move")).alias("date_time"))

    return (sums.writeStream.outputMode("complete").foreachBatch(_publish_versions(table, finish))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_live_latest_transaction(feed: DataFrame, silver: Silver, table: str, checkpoint: str,
                                  trigger: dict, since=None) -> StreamingQuery:
    """Each store name's newest movement line after the cutoff, pickups excluded."""
    since = gold.utc_timestamp(gold.LATEST_SINCE) if since is None else since
    lines = (feed.join(gold.store_names(silver), "store_id")
             .join(gold.item_names(silver), "item_id")
             .join(gold.change_type_names(silver), "change_type_id")
             .where(~gold.is_online_pickup())
             .where(F.col("date_time") > since))
    newest = lines.groupBy("store_name").agg(F.min(F.struct(
        (-F.unix_micros("date_time")).alias("order"), "trans_id", "item_id", "store_id",
        "item_name", "date_time", "quantity", "change_type")).alias("w"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("store_name", *[F.col(f"w.{c}").alias(c) for c in
                                            ("trans_id", "item_name", "date_time", "quantity",
                                             "change_type")])

    return (newest.writeStream.outputMode("complete").foreachBatch(_publish_versions(table, finish))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_hourly_net_movement(feed: DataFrame, silver: Silver, table: str, checkpoint: str,
                              trigger: dict, lateness: str = "1 hour") -> StreamingQuery:
    """Net units and lines per store and change type in hourly event-time windows.

    Windows are appended once the watermark has passed their end.
    """
    lines = (feed.where(F.col("date_time").isNotNull() & F.col("quantity").isNotNull())
             .withWatermark("date_time", lateness)
             .join(gold.store_names(silver), "store_id")
             .join(gold.change_type_names(silver), "change_type_id"))
    windows = lines.groupBy(F.window("date_time", "1 hour"), "store_id", "change_type").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    out = windows.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         "store_id", "change_type", "quantity", "lines")
    return (out.writeStream.outputMode("append").format("parquet").option("path", table)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())

