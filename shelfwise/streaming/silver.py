"""Restartable, deduplicating load of movement lines into the silver table.

The load has two steps, each a streaming query with its own checkpoint:

1. ``OnTimeLoad`` drops the rows of a micro-batch that are at or behind the
   watermark, the newest event time of all earlier micro-batches minus the
   allowed lateness; null times are never late.  What is left goes to the table
   ``<silver>_on_time``, late rows and each batch's figures beside it.
2. ``start_first_arrivals`` appends the first arrival of each new key, with all
   keys in Spark's state store.

A late row thus never stands for its key, also where rows on time follow in the
same micro-batch, and each micro-batch looks up its own keys only, however long
the history is.  The surviving row is chosen by an explicit arrival order, so it
never depends on how a shuffle interleaves tasks.

Spark's checkpoint replays an unfinished micro-batch with the same id and
the same rows after a failure.  If that batch's partition is already there, it
stays as it is, so a restart neither loses nor repeats rows, and streams that
read the table don't see them twice.

``FirstArrivalLoad`` is the bounded form: it forgets a key once its event time
has fallen behind the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from shelfwise.entities import TRANSACTIONS
from shelfwise.operators.dedup import first_per_key
from shelfwise.plans.silver import TRANSACTION_KEY, clean_transactions
from shelfwise.session import path_exists
from shelfwise.sources.tables import ARRIVAL, CHANNELS, stream_path, with_arrival
from shelfwise.streaming.bronze import CATCH_UP, LOADED

LOAD_BATCH = "load_batch"
PROGRESS = "_progress"
LATE = "_late"

#: All keys of the history are kept, more than executors have memory for.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # The count of rows costs another look-up for every key that is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; those with a checkpoint go on with the store it names."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether a micro-batch's rows are in the table, from a run that failed later on.

    The partition appears as a whole when its write commits.  Its files must
    stay as they are: a stream that reads the table would take new ones for new rows.
    """
    return path_exists(spark, f"{table}/{LOAD_BATCH}={batch_id}")


class OnTimeLoad:
    """``foreachBatch`` function appending the rows that are not behind the watermark."""

    def __init__(self, table: str, order: str, columns: Sequence[str], event_time: str = "date_time",
                 lateness_seconds: int = 3600):
        self.table = table.rstrip("/")
        self.order = order
        self.columns = list(columns)
        self.event_time = event_time
        self.lateness = lateness_seconds

    def _newest(self, spark: SparkSession, batch_id: int) -> int | None:
        """Newest event time of all earlier micro-batches, in microseconds."""
        progress = _read_or_none(spark, f"{self.table}/{PROGRESS}")
        if progress is None:
            return None
        return progress.where(F.col(LOAD_BATCH) < batch_id).agg(F.max(F.unix_micros("max_event_time"))).first()[0]

    def _before(self, newest: int, times: int = 1) -> Column:
        """That many times the allowed lateness before the newest event time; once gives the watermark."""
        return F.timestamp_micros(F.lit(newest - times * self.lateness * 1_000_000))

    def chosen(self, rows: DataFrame, batch_id: int, newest: int | None) -> DataFrame:
        """Which of the rows on time are appended."""
        return rows

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        (rows.withColumn(LOAD_BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_BATCH).parquet(path))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, time = batch.sparkSession, F.col(self.event_time)
        newest = self._newest(spark, batch_id)
        late = F.lit(False) if newest is None else time.isNotNull() & (time <= self._before(newest))
        # The figures are observed while the batch is read for the load itself: one pass, no cache.
        stats = Observation(f"on_time_{batch_id}")
        observed = batch.observe(stats, F.max(F.unix_micros(time)).alias("newest"), F.count(F.lit(1)).alias("rows_in"),
                                 F.count(F.when(late, True)).alias("late"))
        if batch_committed(spark, self.table, batch_id):
            observed.write.format("noop").mode("overwrite").save()  # for the figures alone
        else:
            rows = self.chosen(observed.where(~late), batch_id, newest)
            self._write(rows.select(*self.columns, self.order), batch_id, self.table)
        seen = stats.get
        if seen["late"]:
            self._write(batch.where(late).withColumn("watermark", self._before(newest)), batch_id,
                        f"{self.table}/{LATE}")
        progress = spark.createDataFrame([(seen["newest"], seen["rows_in"], seen["late"])],
                                         "newest long, rows_in long, rows_late long")
        self._write(progress.select(F.timestamp_micros("newest").alias("max_event_time"), "rows_in", "rows_late"),
                    batch_id, f"{self.table}/{PROGRESS}")


class FirstArrivalLoad(OnTimeLoad):
    """Appends the first arrival of each key that is not in the table with a recent event time."""

    def __init__(self, table: str, keys: Sequence[str], order: str, columns: Sequence[str],
                 event_time: str = "date_time", lateness_seconds: int = 3600):
        super().__init__(table, order, columns, event_time, lateness_seconds)
        self.keys = list(keys)

    def chosen(self, rows: DataFrame, batch_id: int, newest: int | None) -> DataFrame:
        firsts = first_per_key(rows, self.keys, F.col(self.order), self.columns + [self.order], rare_repeats=True)
        prior = _read_or_none(rows.sparkSession, self.table)
        if prior is None:
            return firsts
        prior = prior.where(F.col(LOAD_BATCH) < batch_id)
        if newest is not None:
            time = F.col(self.event_time)
            prior = prior.where(time.isNull() | (time >= self._before(newest, times=2)))
        seen = prior.select(*self.keys)
        same = [firsts[k].eqNullSafe(seen[k]) for k in self.keys]
        return firsts.join(seen, reduce(and_, same), "left_anti")


def read_silver(spark: SparkSession, table: str, columns: Sequence[str] = TRANSACTIONS.columns) -> DataFrame:
    """The rows a deduplicating load has committed."""
    return spark.read.parquet(table).select(*columns)


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    """Per micro-batch: newest event time, rows in and rows dropped as late."""
    return spark.read.parquet(f"{table}/{PROGRESS}")


def daily_load_figures(spark: SparkSession, bronze: str, table: str, lateness_seconds: int = 3600) -> DataFrame:
    """What each day's messages came to, for a feed loaded in one batch per UTC day of broker time.

    ``messages = undecodable + late + repeated + written``; ``watermark`` is what the
    day's rows were held against and ``keys_held`` counts the keys remembered after
    it.  All figures come from the stored tables, so any session can ask for them.
    """
    day = F.to_date(f"{ARRIVAL}.timestamp").alias("day")
    came = (spark.read.parquet(bronze).groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("load_status") != LOADED).alias("undecodable")))
    timely = (spark.read.parquet(f"{table}_on_time").groupBy(day)
              .agg(F.count(F.lit(1)).alias("timely"), F.max("date_time").alias("newest")))
    added = spark.read.parquet(table).groupBy(day).agg(F.count(F.lit(1)).alias("written"))
    # One row per day from here on, so the windows stay small.
    days = came.join(timely, "day", "left").join(added, "day", "left").fillna(0, ["timely", "written"])
    order = Window.orderBy("day")
    newest = F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return days.select(
        "day", "messages", "undecodable", (newest - F.make_dt_interval(secs=F.lit(lateness_seconds))).alias("watermark"),
        (F.col("messages") - F.col("undecodable") - F.col("timely")).alias("late"),
        (F.col("timely") - F.col("written")).alias("repeated"), "written",
        F.sum("written").over(order).alias("keys_held"))


def movement_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw movement files of a data folder as one stream, with arrival order.

    Store lines arrive before web-shop lines; within a file, row order.
    """
    reader = spark.readStream.schema(TRANSACTIONS.schema)
    instore, online = (with_arrival(reader.parquet(stream_path(folder, name)), name, channel)
                       for channel, name in enumerate(CHANNELS))
    return instore.unionByName(online)


def load_silver_transactions(stream: DataFrame, table: str, checkpoint: str, lateness_seconds: int | None = 3600,
                             keys: Sequence[str] = TRANSACTION_KEY, keep_unbraced: bool = False) -> None:
    """Clean the raw movement lines (with ``_arrival``) that are waiting and load them into silver.

    Called again with the same table and checkpoint, it loads what has arrived
    since.  Without a lateness no row is too late.  ``keys`` defaults to the
    cleaned (trans_id, item_id); adding store_id keeps one line per store as
    well.  Changing the keys or the lateness needs a new checkpoint and table.
    A load that never ends runs ``start_on_time_rows`` and ``start_first_arrivals``
    side by side.
    """
    cleaned, columns, order = clean_transactions(stream, keep_unbraced), TRANSACTIONS.columns, [ARRIVAL]
    if lateness_seconds is not None:
        on_time = f"{table}_on_time"
        start_on_time_rows(cleaned, on_time, f"{checkpoint}/on_time", CATCH_UP, lateness_seconds).awaitTermination()
        schema = cleaned.select(*columns, ARRIVAL).schema.add(LOAD_BATCH, IntegerType())
        cleaned, order = stream.sparkSession.readStream.schema(schema).parquet(on_time), [LOAD_BATCH, ARRIVAL]
    start_first_arrivals(cleaned, table, f"{checkpoint}/first_arrivals", CATCH_UP, keys, columns, order,
                         "silver_inventory_transactions").awaitTermination()


def start_on_time_rows(cleaned: DataFrame, table: str, checkpoint: str, trigger: dict,
                       lateness_seconds: int = 3600) -> StreamingQuery:
    """Append the rows of a cleaned stream that are not behind the watermark on ``date_time``."""
    load = OnTimeLoad(table, ARRIVAL, TRANSACTIONS.columns, lateness_seconds=lateness_seconds)
    return cleaned.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_bounded_deduplication(stream: DataFrame, table: str, checkpoint: str, trigger: dict,
                                lateness_seconds: int = 3600, keys: Sequence[str] = TRANSACTION_KEY) -> StreamingQuery:
    """The silver load with a bounded memory: a key counts as new again once the watermark has passed it."""
    load = FirstArrivalLoad(table, keys, ARRIVAL, TRANSACTIONS.columns, lateness_seconds=lateness_seconds)
    return (clean_transactions(stream).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_first_arrivals(cleaned: DataFrame, table: str, checkpoint: str, trigger: dict, keys: Sequence[str],
                         columns: Sequence[str], order: Sequence[str] = (ARRIVAL,),
                         query_name: str | None = None) -> StreamingQuery:
    """Append the first arrival of each new key of a stream to a table, with all keys in Spark's state store.

    ``cleaned`` has ``columns`` and those of ``order``, ``_arrival`` among them.
    Null keys count as equal.  A key is new when the micro-batch that saw it first
    is also the one that saw it last.  Rows meet their key's state by one shuffle,
    without being combined before it: few of them share a key.
    """
    table = table.rstrip("/")
    payload = [c for c in columns if c not in keys]
    # The state's own number of partitions, so that one shuffle serves both.
    partitions = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cleaned.select(*order, *columns, F.current_timestamp().alias("_seen")).repartition(partitions, *keys)
    per_key = rows.groupBy(*keys).agg(
        F.min(F.struct(*order, *payload)).alias("_first"),
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))

    def append(batch: DataFrame, batch_id: int) -> None:
        if not batch_committed(batch.sparkSession, table, batch_id):
            new = batch.where("_first_seen = _last_seen").select(*keys, "_first.*")
            (new.select(*columns, ARRIVAL, F.lit(batch_id).alias(LOAD_BATCH)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_BATCH).parquet(table))

    writer = (per_key.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if query_name:
        writer = writer.queryName(query_name)
    with state_on_disk(cleaned.sparkSession):
        return writer.start()
