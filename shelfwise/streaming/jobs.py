"""Streaming jobs over a data folder, each run to completion in a fresh run folder.

Every job starts the same Structured Streaming query a live deployment runs,
lets it consume everything that has arrived (back-to-back micro-batches, or
catch-up-then-stop), stops it and returns the table it wrote.  Tables and
checkpoints live under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.entities import SNAPSHOTS, TRANSACTIONS
from shelfwise.plans.messages import LOG_TABLE
from shelfwise.plans.silver import silver_tables
from shelfwise.session import new_run_folder, use_utc
from shelfwise.sources.tables import ARRIVAL, stream_path
from shelfwise.sources.topics import LOG_COLUMNS, file_topic_stream
from shelfwise.streaming import live
from shelfwise.streaming.alerts import ALERTS, start_low_stock_alerts
from shelfwise.streaming.bronze import (
    BACK_TO_BACK,
    CATCH_UP,
    bronze_stream,
    read_bronze,
    start_bronze_load,
)
from shelfwise.streaming.silver import (
    load_silver_transactions,
    movement_file_stream,
    read_silver,
)

BRONZE_COLUMNS = ["avro_value", "schema_id", "partition", "offset"]
MARKER_ID = -(2 ** 31)


def run_to_end(query, trigger: dict) -> None:
    """Let a query consume everything available, then stop it; re-raise its failure."""
    if trigger.get("availableNow"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def log_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """A topic of the folder's message log, whether that is one file or a folder of part files."""
    return file_topic_stream(spark, stream_path(folder, LOG_TABLE), topic)


def load_bronze(spark: SparkSession, messages: DataFrame, entity, run: str, trigger: dict) -> str:
    """Run one bronze load of a topic stream into ``run``; return the table path."""
    table = f"{run}/bronze/{entity.name}"
    query = start_bronze_load(messages, entity, table, f"{run}/checkpoints/bronze_{entity.name}",
                              trigger)
    run_to_end(query, trigger)
    return table


def run_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions topic to bronze with back-to-back micro-batches."""
    use_utc(spark)
    run = new_run_folder(spark, "bronze-stream")
    table = load_bronze(spark, log_topic(spark, folder, TRANSACTIONS.topic), TRANSACTIONS, run,
                        BACK_TO_BACK)
    return read_bronze(spark, table).select(*BRONZE_COLUMNS)


def run_bronze_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots topic to bronze: catch up, stop; a second run finds nothing new."""
    use_utc(spark)
    run = new_run_folder(spark, "bronze-batch")
    stream = log_topic(spark, folder, SNAPSHOTS.topic)
    table = load_bronze(spark, stream, SNAPSHOTS, run, CATCH_UP)
    load_bronze(spark, log_topic(spark, folder, SNAPSHOTS.topic), SNAPSHOTS, run, CATCH_UP)
    return read_bronze(spark, table).select(*BRONZE_COLUMNS)


def run_topic_source(spark: SparkSession, folder: str, topic: str = SNAPSHOTS.topic) -> DataFrame:
    """Every message of one topic, read as a stream from the earliest offset."""
    use_utc(spark)
    run = new_run_folder(spark, "topic-source")
    query = (log_topic(spark, folder, topic).writeStream.format("parquet")
             .option("path", f"{run}/messages").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(**CATCH_UP).start())
    run_to_end(query, CATCH_UP)
    return spark.read.parquet(f"{run}/messages").select(*LOG_COLUMNS)


def run_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Both movement files as one stream, cleaned and deduplicated into silver."""
    use_utc(spark)
    run = new_run_folder(spark, "silver-transactions")
    table = f"{run}/silver/inventory_transactions"
    load_silver_transactions(movement_file_stream(spark, folder), table, f"{run}/checkpoints/silver_transactions")
    return read_silver(spark, table)


def run_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival per cleaned (trans_id, item_id), remembered for good, no lateness filter."""
    use_utc(spark)
    run = new_run_folder(spark, "stream-dedup")
    table = f"{run}/deduplicated"
    load_silver_transactions(movement_file_stream(spark, folder), table, f"{run}/checkpoint", lateness_seconds=None)
    return read_silver(spark, table)


def feed_arrival(bronze_rows: DataFrame) -> DataFrame:
    """Flat movement columns of bronze rows, arrival = (broker time, partition, offset)."""
    return bronze_rows.select(
        *[F.col(f"avro_value.{c}").alias(c) for c in TRANSACTIONS.columns],
        F.struct("timestamp", "partition", "offset").alias(ARRIVAL))


def load_feed_silver(spark: SparkSession, folder: str, run: str) -> str:
    """Live transactions feed: log to bronze, then bronze to silver, both as streams."""
    bronze = load_bronze(spark, log_topic(spark, folder, TRANSACTIONS.topic), TRANSACTIONS, run,
                         CATCH_UP)
    table = f"{run}/silver/inventory_transactions"
    load_silver_transactions(feed_arrival(bronze_stream(spark, bronze, TRANSACTIONS)), table,
                             f"{run}/checkpoints/silver_transactions")
    return table


def run_feed_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "feed-to-silver")
    return read_silver(spark, load_feed_silver(spark, folder, run))


def run_streaming_current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock kept live from the file counts and the streamed feed movements."""
    use_utc(spark)
    run = new_run_folder(spark, "live-inventory")
    feed = load_feed_silver(spark, folder, run)
    query = live.start_live_inventory(live.silver_feed_stream(spark, feed), silver_tables(spark, folder),
                                      f"{run}/live/current_inventory", f"{run}/checkpoints/live",
                                      CATCH_UP)
    run_to_end(query, CATCH_UP)
    return live.read_latest_version(spark, f"{run}/live/current_inventory")


def run_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed movements that take a pair's stock below its safety stock."""
    use_utc(spark)
    run = new_run_folder(spark, "low-stock")
    feed = live.silver_feed_stream(spark, load_feed_silver(spark, folder, run), [*TRANSACTIONS.columns, ARRIVAL])
    query = start_low_stock_alerts(feed, silver_tables(spark, folder), f"{run}/alerts", f"{run}/checkpoints/alerts",
                                   CATCH_UP)
    run_to_end(query, CATCH_UP)
    return spark.read.schema(ALERTS).parquet(f"{run}/alerts")


def run_streaming_latest_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each store name's newest feed movement line, kept live."""
    use_utc(spark)
    run = new_run_folder(spark, "live-latest")
    feed = load_feed_silver(spark, folder, run)
    query = live.start_live_latest_transaction(live.silver_feed_stream(spark, feed),
                                               silver_tables(spark, folder),
                                               f"{run}/live/latest_store_transaction",
                                               f"{run}/checkpoints/live", CATCH_UP)
    run_to_end(query, CATCH_UP)
    return live.read_latest_version(spark, f"{run}/live/latest_store_transaction")


def run_streaming_hourly_net_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows of the feed, each appended once the watermark closes it.

    After the feed is consumed, two end-of-input marker rows with a far-future
    time move the watermark past every window.  A marker's own window lies
    beyond any watermark it can cause, so it is never emitted; its ids are
    set (to the smallest int) because filters not on the event time, such as
    the join's not-null test, run before the watermark and would drop it.
    """
    use_utc(spark)
    run = new_run_folder(spark, "live-hourly")
    feed = load_feed_silver(spark, folder, run)
    clock = f"{run}/clock"
    marker = spark.createDataFrame(
        [("", MARKER_ID, MARKER_ID, None, 0, MARKER_ID)],
        "trans_id string, item_id int, store_id int, date_time string, quantity int, "
        "change_type_id int").withColumn("date_time", F.to_timestamp(F.lit("9999-12-31 00:00:00")))
    marker.write.mode("append").parquet(clock)
    stream = live.silver_feed_stream(spark, feed).unionByName(
        spark.readStream.schema(marker.schema).parquet(clock))
    table = f"{run}/live/hourly_net_movement"
    query = live.start_hourly_net_movement(stream, silver_tables(spark, folder), table,
                                           f"{run}/checkpoints/live", BACK_TO_BACK)
    query.processAllAvailable()
    marker.write.mode("append").parquet(clock)
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(table)
