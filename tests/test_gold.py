"""Gold views against their reference SQL, at two scales."""

from __future__ import annotations

import pytest

from shelfwise.plans import gold
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views

CASES = [
    (gold.run_baseline_snapshots, gold.BASELINE_SNAPSHOTS_SQL),
    (gold.run_baseline_snapshots_latest, gold.BASELINE_SNAPSHOTS_LATEST_SQL),
    (gold.run_enrich_transactions, gold.ENRICH_TRANSACTIONS_SQL),
    (gold.run_exclude_online_pickup, gold.EXCLUDE_ONLINE_PICKUP_SQL),
    (gold.run_current_inventory, gold.CURRENT_INVENTORY_SQL),
    (gold.run_current_inventory_corrected, gold.CURRENT_INVENTORY_CORRECTED_SQL),
    (gold.run_latest_store_transaction, gold.LATEST_STORE_TRANSACTION_SQL),
    (gold.run_latest_store_transaction_rolling, gold.LATEST_STORE_TRANSACTION_ROLLING_SQL),
    (gold.run_transaction_history, gold.TRANSACTION_HISTORY_SQL),
    (gold.run_transaction_history_rolling, gold.TRANSACTION_HISTORY_ROLLING_SQL),
    (gold.run_movements_since_baseline, gold.MOVEMENTS_SINCE_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck_views(folder), sql)
    assert_same_rows(got, want)


def test_current_inventory_is_newest_first(spark, medium):
    times = [r.date_time for r in gold.run_current_inventory(spark, medium).collect()]
    assert times == sorted(times, reverse=True)
