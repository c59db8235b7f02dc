"""Low-stock alerts against a plain replay, in one run and with a stop in between."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.entities import TRANSACTIONS
from shelfwise.plans import gold
from shelfwise.plans.silver import silver_tables
from shelfwise.session import new_run_folder
from shelfwise.sources.tables import ARRIVAL
from shelfwise.streaming import jobs
from shelfwise.streaming.alerts import ALERTS, follow_stock, start_low_stock_alerts
from shelfwise.streaming.bronze import CATCH_UP


def _replay(silver, feed):
    stores = {r.store_id: r.name for r in silver.stores.collect()}
    kinds = {r.change_type_id: r.change_type for r in silver.change_types.collect()}
    safety = {r.item_id: r.safety_stock_quantity for r in silver.items.collect()}
    counted = {(r.store_id, r.item_id): r.date_time for r in gold.baseline_snapshots(silver.snapshots, latest=True).collect()}
    stock = {(r.store_id, r.item_id): r.current_inventory for r in gold.current_inventory_corrected(silver).collect()
             if r.current_inventory is not None}
    alerts = []
    for row in sorted(feed, key=lambda r: tuple(r[ARRIVAL])):
        pair = (row.store_id, row.item_id)
        if row.store_id not in stores or row.change_type_id not in kinds or pair not in stock:
            continue
        if (stores[row.store_id], kinds[row.change_type_id]) == ("online", "bopis") or safety[row.item_id] is None:
            continue
        if row.date_time is None or row.quantity is None or counted[pair] is None or row.date_time < counted[pair]:
            continue
        before, stock[pair] = stock[pair], stock[pair] + row.quantity
        if before >= safety[row.item_id] > stock[pair]:
            alerts.append((*pair, row.trans_id, row.date_time, row.quantity, stock[pair], safety[row.item_id]))
    return Counter(alerts)


@pytest.fixture(scope="module")
def feed_table(spark, medium):
    return jobs.load_feed_silver(spark, medium, new_run_folder(spark, "test-alerts"))


def test_alerts_equal_a_replay_across_a_restart(spark, medium, feed_table):
    silver = silver_tables(spark, medium)
    rows = spark.read.parquet(feed_table).select(*TRANSACTIONS.columns, ARRIVAL)
    want = _replay(silver, rows.collect())
    assert len(want) > 4
    run = new_run_folder(spark, "test-alerts")
    early = F.col(f"{ARRIVAL}.timestamp") < F.to_timestamp(F.lit("2024-03-28 00:00:00"))
    seen = []
    for part in (rows.where(early), rows.where(~early)):
        part.write.mode("append").parquet(f"{run}/feed")
        stream = spark.readStream.schema(rows.schema).parquet(f"{run}/feed")
        jobs.run_to_end(start_low_stock_alerts(stream, silver, f"{run}/alerts", f"{run}/checkpoint", CATCH_UP), CATCH_UP)
        seen.append(Counter(map(tuple, spark.read.schema(ALERTS).parquet(f"{run}/alerts").collect())))
    # Each of the two starts worked out the stock of every pair once.
    assert spark.read.parquet(f"{run}/checkpoint_stock/*").groupBy("store_id", "item_id").count().where("count <> 2").isEmpty()
    assert seen[1] == want and 0 < seen[0].total() < want.total() and not seen[0] - seen[1]


class _State:
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_pair_alerts_again_only_after_it_has_recovered():
    # Movements made up for the test, out of order and in two micro-batches.
    state = _State()

    def alerts(quantities):
        rows = pd.DataFrame({"offset": range(len(quantities)), "quantity": quantities})
        rows = rows.assign(store_id=1, item_id=2, trans_id="t", date_time=pd.Timestamp(0), start=10, sent=0, partition=0,
                           safety_stock_quantity=8).sample(frac=1, random_state=3)
        return pd.concat(follow_stock((1, 2), iter([rows[:2], rows[2:]]), state))["stock"].tolist()

    assert alerts([-2, -1, -1, 3, -3]) == [7, 6]
    assert alerts([-4, 1, 20, -17]) == [6]
