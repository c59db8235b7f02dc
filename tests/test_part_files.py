"""Tables stored as folders of part files, and folders that grow within a session."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from shelfwise.functions import parse_event_time
from shelfwise.streaming import jobs

TABLES = ("stores", "products", "inventory_types", "instore_transactions", "online_transactions",
          "inventory_snapshots", "topic_messages")


@pytest.fixture(scope="module")
def parted(small, tmp_path_factory):
    """A copy of the small folder with the growing tables cut into unequal parts."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name in TABLES:
        source, target = os.path.join(small, f"{name}.parquet"), f"{folder}/{name}.parquet"
        if name in TABLES[:3]:
            shutil.copy(source, target)
            continue
        rows = pq.read_table(source)
        os.makedirs(target)
        cut = len(rows) // 5
        for k, part in enumerate((rows[:cut], rows[cut:])):
            pq.write_table(part, f"{target}/part-{k}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.run_silver_transactions, jobs.run_bronze_stream, jobs.run_bronze_batch,
                                 jobs.run_topic_source, jobs.run_feed_to_silver])
def test_streams_read_part_files(spark, small, parted, job):
    whole, parts = (sorted(map(repr, job(spark, folder).collect())) for folder in (small, parted))
    assert whole and whole == parts


def test_event_time_with_a_line_break_is_none(spark):
    texts = spark.createDataFrame([("2024-03-01\n",), ("2024-03-01",)], "text string")
    assert [r[0] is None for r in texts.select(parse_event_time("text")).collect()] == [True, False]
