"""Streaming loads and live views against batch and plain-Python references."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.entities import SNAPSHOTS, TRANSACTIONS
from shelfwise.plans import lateness, messages, silver
from shelfwise.session import new_run_folder
from shelfwise.streaming import jobs
from shelfwise.streaming.silver import (FirstArrivalLoad, load_silver_transactions, movement_file_stream, read_silver,
                                         )
from tests import feed_reference as feed
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_stream_matches_reference(spark, scale):
    folder = _folder(scale)
    want = rows_of_duck(duck_views(folder), silver.SILVER_TRANSACTIONS_SQL)
    assert_same_rows(rows_of_spark(jobs.run_silver_transactions(spark, folder)), want)
    assert_same_rows(rows_of_spark(jobs.run_stream_dedup(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_loads_match_batch_decode(spark, scale):
    folder = _folder(scale)
    log = messages.read_log(spark, folder)
    for job, entity in ((jobs.run_bronze_stream, TRANSACTIONS), (jobs.run_bronze_batch, SNAPSHOTS)):
        want = messages.bronze_rows(log.where(F.col("topic") == entity.topic), entity) \
            .select(*jobs.BRONZE_COLUMNS)
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_spark(want))
    topic = log.where(F.col("topic") == SNAPSHOTS.topic)
    assert_same_rows(rows_of_spark(jobs.run_topic_source(spark, folder)), rows_of_spark(topic))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_to_silver_matches_python_replay(spark, scale):
    folder = _folder(scale)
    want = [feed.as_tuple(r) for r in feed.first_per_key(feed.feed_rows(folder))]
    assert_same_rows(rows_of_spark(jobs.run_feed_to_silver(spark, folder)), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_watermark_jobs_match_python_replay(spark, scale):
    folder = _folder(scale)
    rows = feed.with_watermarks(feed.feed_rows(folder))
    kept = [(r["partition"], r["offset"], *feed.as_tuple(r)) for r in rows if not r["late"]]
    late = [(r["partition"], r["offset"], r["store_id"], r["date_time"], r["watermark"],
             int((r["watermark"] - r["date_time"]).total_seconds() // 1)) for r in rows if r["late"]]
    assert_same_rows(rows_of_spark(lateness.run_watermark_late_drop(spark, folder)), kept)
    assert_same_rows(rows_of_spark(lateness.run_late_rows_report(spark, folder)), late)
    deduped = [feed.as_tuple(r) for r in feed.dedup_within_watermark(rows)]
    assert_same_rows(rows_of_spark(lateness.run_stream_dedup_within_watermark(spark, folder)), deduped)


def test_silver_load_keeps_late_and_timely_rows_of_a_key_apart(spark, tmp_path):
    """Three loads of made-up lines, compared with a plain replay row by row."""
    portions = [
        [("{a}", 1, "2024-01-01 10:00:00", 1), ("{a}", 1, "2024-01-01 10:00:00", 2), ("{n}", 1, None, 3),
         ("{m}", None, "2024-01-01 12:00:00", 4)],
        # Behind the watermark of 11:00: b and d for now, c for good.  b is on time again in the same load.
        [("{b}", 1, "2024-01-01 09:00:00", 5), ("{b}", 1, "2024-01-01 12:30:00", 6), ("{b}", 1, None, 7),
         ("{c}", 1, "2024-01-01 11:00:00", 8), ("{d}", 1, "2024-01-01 08:00:00", 9), ("{a}", 1, None, 10)],
        [("{d}", 1, "2024-01-01 13:00:00", 11), ("{m}", None, "2024-01-01 13:00:00", 12), ("{e}", 1, None, 13)],
    ]
    landing, table, checkpoint = (str(tmp_path / part) for part in ("landing", "silver", "checkpoint"))
    want, known, newest = [], set(), None
    for rows in portions:
        frame = spark.createDataFrame(rows, "trans_id string, item_id int, date_time string, quantity int")
        frame = frame.select("trans_id", "item_id", F.lit(7).alias("store_id"), "date_time", "quantity",
                             F.lit(1).alias("change_type_id"), F.col("quantity").alias("_arrival"))
        frame.write.mode("append").parquet(landing)
        load_silver_transactions(spark.readStream.schema(frame.schema).parquet(landing), table, checkpoint)
        times = {q: feed.parse_time(t) for _, _, t, q in rows}
        for trans, item, _, quantity in rows:
            at = times[quantity]
            on_time = newest is None or at is None or at > newest - dt.timedelta(hours=1)
            if on_time and (trans, item) not in known:
                known.add((trans, item))
                want.append(quantity)
        newest = max([t for t in times.values() if t] + ([newest] if newest else []))
    assert sorted(r.quantity for r in read_silver(spark, table).collect()) == want == [1, 3, 4, 6, 11, 13]


def test_a_replayed_batch_leaves_its_files_alone(spark):
    """A stream on the table would read new files as new rows."""
    table = f"{new_run_folder(spark, 'replay')}/silver"
    load = FirstArrivalLoad(table, ["k"], "at", ["k", "date_time"])
    rows = spark.createDataFrame([("a", "2024-01-01 00:00:00", 1), ("a", "2024-01-01 00:00:00", 2),
                                  ("b", None, 3)], "k string, date_time string, at int") \
        .withColumn("date_time", F.to_timestamp("date_time"))
    load(rows, 0)
    files = sorted(spark.read.parquet(table).inputFiles())
    load(rows, 0)
    assert sorted(spark.read.parquet(table).inputFiles()) == files
    load(rows, 1)
    assert spark.read.parquet(table).count() == 2


def test_keys_of_the_silver_load_are_kept_on_disk(spark, small):
    run, provider = new_run_folder(spark, "state"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    load_silver_transactions(movement_file_stream(spark, small), f"{run}/silver", f"{run}/checkpoint", lateness_seconds=None)
    assert "RocksDBStateStoreProvider" in "".join(r[0] for r in spark.read.text(f"{run}/checkpoint/first_arrivals/offsets").collect())
    assert spark.conf.get(provider) == before
