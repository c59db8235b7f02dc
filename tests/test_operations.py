"""Store operations reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import operations
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views

CASES = [
    (operations.run_shrink_rate_by_item, operations.SHRINK_RATE_BY_ITEM_SQL),
    (operations.run_items_bought_together, operations.ITEMS_BOUGHT_TOGETHER_SQL),
    (operations.run_implausible_quantities, operations.IMPLAUSIBLE_QUANTITIES_SQL),
    (operations.run_stockout_periods, operations.STOCKOUT_PERIODS_SQL),
    (operations.run_transfer_reconciliation, operations.TRANSFER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of_spark(job(spark, folder))
    assert_same_rows(got, rows_of_duck(duck_views(folder), sql))
