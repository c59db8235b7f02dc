"""Silver tables: the raw feeds cleaned, typed and deduplicated.

The rules are written once as DataFrame functions and shared by the batch
loads, the streaming load and every downstream view:

* dimensions keep the newest publication of each id (the last row in arrival
  order), values unchanged;
* stock counts get a parsed UTC time and keep the first arrival of each
  (item_id, store_id, date_time), nulls counting as equal;
* movement lines get a cleaned id and a parsed UTC time and keep the first
  arrival of each (trans_id, item_id) across both channels.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.entities import CHANGE_TYPES, ITEMS, SNAPSHOTS, STORES, TRANSACTIONS, Entity
from shelfwise.functions import extract_transaction_id, parse_event_time
from shelfwise.operators.dedup import first_per_key, last_per_key
from shelfwise.session import files_stamp, new_run_folder, partition_for_size
from shelfwise.sources.tables import ARRIVAL, CHANNELS, read_movements, read_ordered, table_path

TRANSACTION_KEY = ("trans_id", "item_id")
SNAPSHOT_KEY = ("item_id", "store_id", "date_time")


def newest_publication(raw: DataFrame, entity: Entity) -> DataFrame:
    """One row per id: the last one in arrival order (``_arrival`` required)."""
    return last_per_key(raw, list(entity.key), F.col(ARRIVAL), entity.columns)


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Parse the count time; other columns pass unchanged."""
    return raw.withColumn("date_time", parse_event_time("date_time"))


def clean_transactions(raw: DataFrame, keep_unbraced: bool = False) -> DataFrame:
    """Strip braces from the id and parse the event time, keeping column order."""
    return raw.withColumns({
        "trans_id": extract_transaction_id("trans_id", keep_unbraced),
        "date_time": parse_event_time("date_time"),
    })


def first_snapshots(cleaned: DataFrame) -> DataFrame:
    """First arrival per (item_id, store_id, date_time); repeats and late corrections drop."""
    return first_per_key(cleaned, list(SNAPSHOT_KEY), F.col(ARRIVAL), SNAPSHOTS.columns) \
        .select(*SNAPSHOTS.columns)


def first_transactions(cleaned: DataFrame) -> DataFrame:
    """First arrival per cleaned (trans_id, item_id), whatever the later rows hold."""
    return first_per_key(cleaned, list(TRANSACTION_KEY), F.col(ARRIVAL), TRANSACTIONS.columns, rare_repeats=True) \
        .select(*TRANSACTIONS.columns)


@dataclass(frozen=True)
class Silver:
    """The five silver tables of one data folder, as lazy DataFrames."""

    stores: DataFrame
    items: DataFrame
    change_types: DataFrame
    snapshots: DataFrame
    transactions: DataFrame


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    return newest_publication(read_ordered(spark, folder, "stores"), STORES).select(*STORES.columns)


def silver_items(spark: SparkSession, folder: str) -> DataFrame:
    return newest_publication(read_ordered(spark, folder, "products"), ITEMS).select(*ITEMS.columns)


def silver_change_types(spark: SparkSession, folder: str) -> DataFrame:
    return newest_publication(read_ordered(spark, folder, "inventory_types"), CHANGE_TYPES) \
        .select(*CHANGE_TYPES.columns)


def silver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return first_snapshots(clean_snapshots(read_ordered(spark, folder, "inventory_snapshots")))


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return first_transactions(clean_transactions(read_movements(spark, folder)))


def in_arrival_order(df: DataFrame) -> DataFrame:
    """``df`` with an ``_arrival`` column: kept if present, else the frame's own row order."""
    if ARRIVAL in df.columns:
        return df
    return df.withColumn(ARRIVAL, F.monotonically_increasing_id())


def silver_from_frames(stores: DataFrame, items: DataFrame, change_types: DataFrame,
                       transactions: DataFrame, snapshots: DataFrame) -> Silver:
    """Silver tables from raw frames produced elsewhere (another loader, a feed).

    Frames without ``_arrival`` are taken in their own row order.
    """
    return Silver(
        stores=newest_publication(in_arrival_order(stores), STORES).select(*STORES.columns),
        items=newest_publication(in_arrival_order(items), ITEMS).select(*ITEMS.columns),
        change_types=newest_publication(in_arrival_order(change_types), CHANGE_TYPES)
        .select(*CHANGE_TYPES.columns),
        snapshots=first_snapshots(clean_snapshots(in_arrival_order(snapshots))),
        transactions=first_transactions(clean_transactions(in_arrival_order(transactions))),
    )


def build_silver(spark: SparkSession, folder: str) -> Silver:
    """Silver tables computed from the raw tables of ``folder`` (nothing runs yet)."""
    return Silver(
        stores=silver_stores(spark, folder),
        items=silver_items(spark, folder),
        change_types=silver_change_types(spark, folder),
        snapshots=silver_snapshots(spark, folder),
        transactions=silver_transactions(spark, folder),
    )


RAW_TABLES = ("stores", "products", "inventory_types", "inventory_snapshots", *CHANNELS)
BUILDERS = {"stores": silver_stores, "items": silver_items, "change_types": silver_change_types,
            "snapshots": silver_snapshots, "transactions": silver_transactions}
#: Order of rows within each file.  Movement lines are sorted by event time, so
#: row-group statistics let time cutoffs skip most of a file.
FILE_ORDER = {"transactions": ("date_time",), "snapshots": ("store_id", "item_id")}

_written: dict[tuple[str, str], tuple[tuple, WrittenSilver]] = {}
_written_lock = threading.Lock()


class WrittenSilver:
    """The silver tables of ``folder``, each written under ``out`` when it is first needed.

    Gold views then scan typed Parquet tables: times are real timestamps, so
    time cutoffs reach the scan as pushed filters, and only the columns a
    view needs are read.  Has the same fields as ``Silver``.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str):
        self._spark, self._folder, self._out = spark, folder, out
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in BUILDERS:
            raise AttributeError(name)
        with self._lock:
            if name not in self._tables:
                table = BUILDERS[name](self._spark, self._folder)
                if name in FILE_ORDER:
                    table = table.sortWithinPartitions(*FILE_ORDER[name])
                table.write.parquet(f"{self._out}/{name}")
                self._tables[name] = self._spark.read.parquet(f"{self._out}/{name}")
            return self._tables[name]


def silver_tables(spark: SparkSession, folder: str) -> WrittenSilver:
    """The written silver tables of ``folder``, kept for later jobs of this application.

    They are written anew once any raw file of the folder has been added or changed.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    stamp = files_stamp(spark, [table_path(folder, name) for name in RAW_TABLES])
    partition_for_size(spark, sum(length for _, length, _ in stamp))
    with _written_lock:
        if key not in _written or _written[key][0] != stamp:
            _written[key] = stamp, WrittenSilver(spark, folder, new_run_folder(spark, "silver"))
        return _written[key][1]


# Reference SQL (DuckDB dialect) for the silver rules, over the raw tables
# registered as views under their own names.  Arrival order is the scan
# order of each table.  Used by the tests to check the Spark jobs; written as
# common table expressions that the other reference queries extend.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?"
    "(Z|[+-][0-9]{{2}}:[0-9]{{2}}))?$') "
    "THEN CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
    "THEN CAST(try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
    "ELSE try_cast({c} AS TIMESTAMP) END END"
)

TRANSACTION_ID_SQL = "regexp_extract({c}, '(?s)\\{{(.*)\\}}', 1)"

SILVER_TABLES_SQL = f"""
s_stores_raw AS (SELECT *, row_number() OVER () AS rn FROM stores),
s_stores AS (SELECT store_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rn DESC) AS k FROM s_stores_raw)
    WHERE k = 1),
s_items_raw AS (SELECT *, row_number() OVER () AS rn FROM products),
s_items AS (SELECT item_id, name, supplier_id, safety_stock_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY rn DESC) AS k FROM s_items_raw)
    WHERE k = 1),
s_types_raw AS (SELECT *, row_number() OVER () AS rn FROM inventory_types),
s_types AS (SELECT change_type_id, change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY change_type_id ORDER BY rn DESC) AS k FROM s_types_raw)
    WHERE k = 1),
s_tx_raw AS (
    SELECT *, 0 AS ch, row_number() OVER () AS rn FROM instore_transactions
    UNION ALL
    SELECT *, 1 AS ch, row_number() OVER () AS rn FROM online_transactions),
s_tx_clean AS (
    SELECT {TRANSACTION_ID_SQL.format(c='trans_id')} AS trans_id, item_id, store_id,
           {EVENT_TIME_SQL.format(c='date_time')} AS date_time, quantity, change_type_id, ch, rn
    FROM s_tx_raw),
s_transactions AS (SELECT trans_id, item_id, store_id, date_time, quantity, change_type_id FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id, item_id ORDER BY ch, rn) AS k FROM s_tx_clean)
    WHERE k = 1),
s_snap_raw AS (SELECT *, row_number() OVER () AS rn FROM inventory_snapshots),
s_snap_clean AS (
    SELECT item_id, employee_id, store_id, {EVENT_TIME_SQL.format(c='date_time')} AS date_time,
           quantity, rn
    FROM s_snap_raw),
s_snapshots AS (SELECT item_id, employee_id, store_id, date_time, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, store_id, date_time ORDER BY rn) AS k
    FROM s_snap_clean)
    WHERE k = 1)"""

SILVER_ITEMS_SQL = f"WITH {SILVER_TABLES_SQL} SELECT * FROM s_items"
SILVER_SNAPSHOTS_SQL = f"WITH {SILVER_TABLES_SQL} SELECT * FROM s_snapshots"
SILVER_TRANSACTIONS_SQL = f"WITH {SILVER_TABLES_SQL} SELECT * FROM s_transactions"
