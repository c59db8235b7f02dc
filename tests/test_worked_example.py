"""The gold views over a few stores, items and movements whose results were worked out by hand."""

from __future__ import annotations

import pytest

from shelfwise.plans import gold
from shelfwise.plans.silver import silver_from_frames

# Made up for this test: apples exist under two ids, and one count is corrected later.
COUNTS = [
    (10, 7, 1, "2021-01-01 00:00:00", 100),
    (10, 7, 1, "2021-02-01 00:00:00", 80),
    (11, 7, 1, "2021-02-01 00:00:00", 50),
    (10, 8, 0, "2021-02-01 00:00:00", 500),
    (10, 9, 2, "2021-02-01 00:00:00", 30),
    (12, 9, 2, "2021-02-01 00:00:00", 30),
    (13, 9, 2, "2021-02-01 00:00:00", 4),  # never moves
]
MOVEMENTS = [
    ("{A}", 10, 1, "2021-01-25 09:00:00", -5, 1),  # between the two counts
    ("{B}", 10, 1, "2021-02-01 00:00:00", -2, 1),  # exactly at a count
    ("{C}", 10, 1, "2021-02-02 10:00:00", -3, 1),
    ("{C}", 10, 1, "2021-02-02 10:00:00", -3, 1),  # a repeat
    ("{C}", 11, 1, "2021-02-02 10:00:00", -1, 1),
    ("{D}", 10, 0, "2021-02-03 12:00:00", -4, 4),  # web-shop pickup
    ("{E}", 10, 1, "2021-02-03 15:00:00", -4, 4),  # store pickup
    ("{F}", 10, 0, "2021-02-01 00:00:00", -6, 1),  # exactly at the cutoff of the latest movements
    ("{G}", 10, 2, "2021-02-02 11:00:00", -1, 1),
    ("{G}", 12, 2, "2021-02-02 11:00:00", -2, 1),
    ("{H}", 11, 2, "2021-02-04 07:00:00", 20, 3),  # never counted
    ("{I}", 99, 1, "2021-02-05 09:00:00", -1, 1),  # unknown item
]


@pytest.fixture(scope="module")
def silver(spark):
    tables = silver_from_frames(
        spark.createDataFrame([(0, "online"), (1, "north"), (2, "south")], "store_id int, name string"),
        spark.createDataFrame([(10, "apple", 1, 5), (11, "bread", 1, 5), (12, "apple", 2, 5), (13, "salt", 2, 5)],
                              "item_id int, name string, supplier_id int, safety_stock_quantity int"),
        spark.createDataFrame([(1, "sale"), (2, "shrink"), (3, "restock"), (4, "bopis")],
                              "change_type_id int, change_type string"),
        spark.createDataFrame(MOVEMENTS, "trans_id string, item_id int, store_id int, date_time string, "
                                         "quantity int, change_type_id int"),
        spark.createDataFrame(COUNTS, "item_id int, employee_id int, store_id int, date_time string, quantity int"))
    assert tables.transactions.count() == 11
    return tables


def _rows(df):
    return [tuple(r) for r in df.withColumn("date_time", df["date_time"].cast("string")).collect()]


def test_baselines(silver):
    without = {False: 80, True: 100}
    for latest, quantity in without.items():
        got = _rows(gold.baseline_snapshots(silver.snapshots, latest=latest))
        assert sorted(got) == sorted(c for c in COUNTS if c[4] != quantity)


def test_current_inventory(silver):
    assert _rows(gold.current_inventory(silver)) == [
        ("north", "apple", 100, -14, 86, "2021-02-03 15:00:00"),
        ("south", "apple", 30, -3, 27, "2021-02-02 11:00:00"),
        ("north", "bread", 50, -1, 49, "2021-02-02 10:00:00"),
        ("online", "apple", 500, -6, 494, "2021-02-01 00:00:00"),
    ]


def test_current_inventory_corrected(silver):
    assert sorted(_rows(gold.current_inventory_corrected(silver))) == [
        (0, 10, "online", "apple", 500, -6, 494, "2021-02-01 00:00:00"),
        (1, 10, "north", "apple", 80, -9, 71, "2021-02-03 15:00:00"),
        (1, 11, "north", "bread", 50, -1, 49, "2021-02-02 10:00:00"),
        (2, 10, "south", "apple", 30, -1, 29, "2021-02-02 11:00:00"),
        (2, 12, "south", "apple", 30, -2, 28, "2021-02-02 11:00:00"),
        (2, 13, "south", "salt", 4, 0, 4, "2021-02-01 00:00:00"),
    ]


def test_latest_movement_per_store(silver):
    assert sorted(_rows(gold.latest_store_transaction(silver))) == [
        ("north", "E", "apple", "2021-02-03 15:00:00", -4, "bopis"),
        ("south", "H", "bread", "2021-02-04 07:00:00", 20, "restock"),
    ]


def test_history(silver):
    assert sorted(_rows(gold.transaction_history(silver))) == [
        ("2021-01-25 09:00:00", "north", "apple", "sale", -5),
        ("2021-02-01 00:00:00", "north", "apple", "sale", -2),
        ("2021-02-01 00:00:00", "online", "apple", "sale", -6),
        ("2021-02-02 10:00:00", "north", "apple", "sale", -3),
        ("2021-02-02 10:00:00", "north", "bread", "sale", -1),
        ("2021-02-02 11:00:00", "south", "apple", "sale", -3),
        ("2021-02-03 12:00:00", "online", "apple", "bopis", -4),
        ("2021-02-03 15:00:00", "north", "apple", "bopis", -4),
        ("2021-02-04 07:00:00", "south", "bread", "restock", 20),
    ]
