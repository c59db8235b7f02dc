"""What a one-hour watermark does to the live feed, replayed over the message log.

The live loads read the feed in micro-batches; here each broker-time hour of
the log is one micro-batch.  A batch's watermark is the newest event time of
all earlier batches minus the allowed lateness.  These jobs answer, over
the whole log at once, which messages that watermark drops (so they can be
replayed), and what a bounded-memory deduplication keeps.

Plan shape: the per-hour newest event times form a table with one row per
hour of the log (bounded by the log's time span, not by its volume); a
running maximum over it gives every batch's watermark, and it is broadcast
back onto the messages.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfwise.entities import TRANSACTIONS
from shelfwise.operators.dedup import first_per_key
from shelfwise.plans.messages import bronze_rows, floor_seconds, read_log
from shelfwise.plans.silver import clean_transactions
from shelfwise.session import new_run_folder, use_utc

LATENESS_SECONDS = 3600


def feed_rows(log: DataFrame) -> DataFrame:
    """Decoded, cleaned movement messages with their broker hour (no deduplication)."""
    rows = bronze_rows(log.where(F.col("topic") == TRANSACTIONS.topic), TRANSACTIONS)
    flat = rows.select(*[F.col(f"avro_value.{c}").alias(c) for c in TRANSACTIONS.columns],
                       "partition", "offset", "timestamp")
    return clean_transactions(flat).withColumn("batch_hour", F.date_trunc("hour", "timestamp"))


def batch_watermarks(rows: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """One row per broker hour: the watermark its micro-batch runs with (null for the first)."""
    newest = rows.groupBy("batch_hour").agg(F.max(F.unix_micros("date_time")).alias("newest"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    wm = F.max("newest").over(earlier) - F.lit(lateness_seconds * 1_000_000)
    return newest.select("batch_hour", F.timestamp_micros(wm).alias("watermark"))


def with_watermark(rows: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    marks = batch_watermarks(rows, lateness_seconds)
    late = F.col("date_time").isNotNull() & F.col("watermark").isNotNull() \
        & (F.col("date_time") <= F.col("watermark"))
    return rows.join(F.broadcast(marks), "batch_hour").withColumn("late", late)


def watermark_late_drop(log: DataFrame) -> DataFrame:
    """Messages the watermark keeps: event time after the batch's watermark, or null."""
    return with_watermark(feed_rows(log)).where(~F.col("late")).select(
        "partition", "offset", *TRANSACTIONS.columns)


def late_rows_report(log: DataFrame) -> DataFrame:
    """Messages the watermark drops, with the watermark and how far behind it they were."""
    late = with_watermark(feed_rows(log)).where(F.col("late"))
    lag = floor_seconds(F.unix_micros("watermark") - F.unix_micros("date_time"))
    return late.select("partition", "offset", "store_id", "date_time", "watermark",
                       lag.alias("lag_seconds"))


def _emit_in_order(lateness_micros: int):
    def emit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["batch_hour_us", "ts_us", "partition", "offset"])
        kept, last_times = [], []
        for wm, t in zip(frame["wm_us"], frame["t_us"]):
            horizon = None if pd.isna(wm) else wm - lateness_micros
            remembered = any(pd.isna(x) or horizon is None or x >= horizon for x in last_times)
            if remembered:
                kept.append(False)
            else:
                kept.append(True)
                last_times.append(t)
        return pd.DataFrame({"partition": frame["partition"].to_numpy(),
                             "offset": frame["offset"].to_numpy(), "emit": kept})
    return emit


def dedup_within_watermark(log: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Bounded-memory deduplication of the feed, as the hourly micro-batches would run it.

    On-time rows are emitted unless an earlier emitted row of the same cleaned
    (trans_id, item_id) has an event time at or after the batch's watermark
    minus the lateness (or a null time).  Within one hour only a key's first
    on-time row can be emitted, so rows are first reduced to that one; a busy key
    then has as many rows as the log has hours.  Keys seen in one hour are emitted
    directly; the others are ordered, per key, in a grouped pandas function.
    """
    rows = with_watermark(feed_rows(log), lateness_seconds).where(~F.col("late"))
    keys = ["trans_id", "item_id"]
    rows = first_per_key(rows, [*keys, "batch_hour"], F.struct("timestamp", "partition", "offset"))
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    single = counted.where(F.col("_n") == 1).drop("_n")
    repeated = counted.where(F.col("_n") > 1).drop("_n")
    ordered = repeated.select(
        *keys, "partition", "offset",
        F.unix_micros("batch_hour").alias("batch_hour_us"), F.unix_micros("timestamp").alias("ts_us"),
        F.unix_micros("watermark").alias("wm_us"), F.unix_micros("date_time").alias("t_us"))
    schema = StructType([StructField("partition", ordered.schema["partition"].dataType),
                         StructField("offset", LongType()), StructField("emit", BooleanType())])
    decisions = ordered.groupBy(*keys).applyInPandas(_emit_in_order(lateness_seconds * 1_000_000),
                                                    schema)
    emitted = repeated.join(decisions.where("emit").drop("emit"), ["partition", "offset"])
    return single.unionByName(emitted).select(*TRANSACTIONS.columns)


# ------------------------------------------------------- entry points by folder

def dropped_per_batch(log: DataFrame) -> DataFrame:
    """Per broker-hour micro-batch: its watermark, messages in and messages dropped as late."""
    rows = with_watermark(feed_rows(log))
    return rows.groupBy("batch_hour", "watermark").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("late"), True)).alias("dropped_by_watermark"))


def run_watermark_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Kept messages; the per-batch drop counts are written beside them as a report."""
    use_utc(spark)
    log = read_log(spark, folder)
    dropped_per_batch(log).write.parquet(f"{new_run_folder(spark, 'watermark-drops')}/per_batch")
    return watermark_late_drop(log)


def run_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return late_rows_report(read_log(spark, folder))


def run_stream_dedup_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return dedup_within_watermark(read_log(spark, folder))
