"""Gold views: baseline counts, current stock, latest movement and history.

Current stock of a store and item is its baseline count plus every movement
at or after the count, leaving out the web shop's pickup lines (those units
are already counted at the pickup store).  Two flavours exist:

* *as written* - the earliest count is the baseline, only pairs that moved
  appear, and rows are keyed by store name and item name, so items sharing a
  name pool their movements;
* *corrected* - the latest count is the baseline, counted pairs that never
  moved stay with zero movement, and rows are keyed by ids.

Plan shape: the count side is reduced to one row per (store_id, item_id)
with a combining aggregate before it meets the movements, so the range join
(same ids, movement time at or after count time) never fans out; movements
are summed per pair map-side, and names are attached to the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.entities import ONLINE_STORE, PICKUP_TYPE
from shelfwise.operators.dedup import first_per_key
from shelfwise.plans.silver import SILVER_TABLES_SQL, Silver, silver_tables
from shelfwise.session import use_utc

SNAPSHOT_COLUMNS = ["item_id", "employee_id", "store_id", "date_time", "quantity"]
ENRICHED_COLUMNS = ["trans_id", "item_id", "store_id", "date_time", "quantity",
                    "change_type_id", "store_name", "item_name", "change_type"]
CURRENT_COLUMNS = ["store_name", "item_name", "snapshot_quantity", "transactions_quantity",
                   "current_inventory", "date_time"]
CORRECTED_COLUMNS = ["store_id", "item_id", "store_name", "item_name", "snapshot_quantity",
                     "transactions_quantity", "current_inventory", "date_time"]
LATEST_COLUMNS = ["store_name", "trans_id", "item_name", "date_time", "quantity", "change_type"]
HISTORY_COLUMNS = ["date_time", "store_name", "item_name", "change_type", "quantity"]

# Fixed cutoffs of the latest-movement and history views: only lines strictly
# after midnight UTC of these dates count.
LATEST_SINCE = "2021-02-01 00:00:00"
HISTORY_SINCE = "2021-01-24 00:00:00"


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read in the session zone, which jobs pin to UTC."""
    return F.to_timestamp(F.lit(text))


# ---------------------------------------------------------------- dimensions

def store_names(silver: Silver) -> DataFrame:
    return silver.stores.select("store_id", F.col("name").alias("store_name"))


def item_names(silver: Silver) -> DataFrame:
    return silver.items.select("item_id", F.col("name").alias("item_name"))


def change_type_names(silver: Silver) -> DataFrame:
    return silver.change_types.select("change_type_id", "change_type")


# ----------------------------------------------------------------- baselines

def baseline_snapshots(snapshots: DataFrame, latest: bool = False) -> DataFrame:
    """One count per (store_id, item_id): the earliest, or with ``latest`` the newest.

    Earliest: a null time ranks before every time.  Latest: null times rank
    after every time, so they win only when no count of the pair has one.
    Ties go to the lower employee_id, then the lower quantity, nulls first.
    """
    t, emp, qty = F.col("date_time"), F.col("employee_id"), F.col("quantity")
    if latest:
        time_order = [t.isNull(), -F.unix_micros(t)]
    else:
        time_order = [t.isNotNull(), t]
    order = F.struct(*time_order, emp.isNotNull(), emp, qty.isNotNull(), qty)
    return first_per_key(snapshots, ["store_id", "item_id"], order, SNAPSHOT_COLUMNS) \
        .select(*SNAPSHOT_COLUMNS)


# ----------------------------------------------------------------- movements

def is_online_pickup() -> Column:
    """True exactly for web-shop pickup lines; case and white space matter."""
    return F.col("store_name").eqNullSafe(ONLINE_STORE) & F.col("change_type").eqNullSafe(PICKUP_TYPE)


def exclude_online_pickup(enriched: DataFrame) -> DataFrame:
    """Drop lines whose store is exactly 'online' and type exactly 'bopis'."""
    return enriched.where(~is_online_pickup())


def enrich_transactions(silver: Silver) -> DataFrame:
    """Movement lines whose store, item and change type are all known, with their names."""
    return (silver.transactions
            .join(store_names(silver), "store_id")
            .join(item_names(silver), "item_id")
            .join(change_type_names(silver), "change_type_id")
            .select(*ENRICHED_COLUMNS))


def counted_movements(silver: Silver) -> DataFrame:
    """Movements that change stock: known store and type, web-shop pickups removed."""
    return (silver.transactions
            .join(store_names(silver), "store_id")
            .join(change_type_names(silver), "change_type_id")
            .where(~is_online_pickup())
            .select("store_id", "item_id", "store_name", "date_time", "quantity"))


def since_baseline(base: DataFrame, moves: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each count with the same pair's movements at or after its time.

    ``base`` holds at most one row per (store_id, item_id), so each movement
    meets at most one count.  The time test is a residual of the equi-join;
    null times never pair.
    """
    b = base.alias("b")
    m = moves.alias("m")
    cond = ((F.col("b.store_id") == F.col("m.store_id"))
            & (F.col("b.item_id") == F.col("m.item_id"))
            & (F.col("m.date_time") >= F.col("b.date_time")))
    return b.join(m, cond, how)


# ------------------------------------------------------------- gold queries

def current_inventory(silver: Silver) -> DataFrame:
    """Stock per store name and item name as the pipeline computes it, newest first."""
    base = baseline_snapshots(silver.snapshots, latest=False)
    pairs = since_baseline(base, counted_movements(silver))
    per_pair = pairs.groupBy(
        F.col("b.store_id").alias("store_id"), F.col("b.item_id").alias("item_id"),
        F.col("m.store_name").alias("store_name"),
        F.col("b.quantity").alias("snapshot_quantity"),
        F.col("b.date_time").alias("snapshot_time"),
    ).agg(F.sum("m.quantity").alias("moved"), F.max("m.date_time").alias("last_move"))
    named = per_pair.join(item_names(silver), "item_id")
    pooled = named.groupBy("store_name", "item_name").agg(
        F.min(F.struct("store_id", "item_id", "snapshot_quantity", "snapshot_time")).alias("first"),
        F.sum("moved").alias("moved"),
        F.max("last_move").alias("last_move"),
    )
    moved = F.coalesce(F.col("moved"), F.lit(0).cast("bigint"))
    return pooled.select(
        "store_name", "item_name",
        F.col("first.snapshot_quantity").alias("snapshot_quantity"),
        moved.alias("transactions_quantity"),
        (F.col("first.snapshot_quantity") + moved).alias("current_inventory"),
        F.greatest(F.col("first.snapshot_time"), F.col("last_move")).alias("date_time"),
    ).orderBy(F.desc("date_time"), "store_name", "item_name")


def current_inventory_corrected(silver: Silver, counts: DataFrame | None = None,
                                moves: DataFrame | None = None) -> DataFrame:
    """Stock per store and item id from the latest count, unmoved pairs kept.

    ``counts`` and ``moves`` default to the silver snapshots and the counted
    movements; other callers pass counts or movements from the live feed.
    """
    counts = silver.snapshots if counts is None else counts
    moves = counted_movements(silver) if moves is None else moves
    base = (baseline_snapshots(counts, latest=True)
            .join(store_names(silver), "store_id")
            .join(item_names(silver), "item_id"))
    # Movements meet their count in an inner join, which adaptive execution
    # can split when one pair is hot, and are summed per pair; only that
    # one-row-per-pair sum is then joined back to keep the unmoved pairs.
    pairs = since_baseline(base.select("store_id", "item_id", "date_time"),
                           moves.select("store_id", "item_id", "date_time", "quantity"))
    moved = pairs.groupBy(F.col("b.store_id").alias("store_id"), F.col("b.item_id").alias("item_id")) \
        .agg(F.sum("m.quantity").alias("moved"), F.max("m.date_time").alias("last_move"))
    joined = base.join(moved, ["store_id", "item_id"], "left")
    total = F.coalesce(F.col("moved"), F.lit(0).cast("bigint"))
    return joined.select(
        "store_id", "item_id", "store_name", "item_name",
        F.col("quantity").alias("snapshot_quantity"),
        total.alias("transactions_quantity"),
        (F.col("quantity") + total).alias("current_inventory"),
        F.greatest(F.col("date_time"), F.col("last_move")).alias("date_time"),
    )


def latest_store_transaction(silver: Silver, since: Column | None = None) -> DataFrame:
    """Each store name's newest movement line strictly after ``since``, pickups excluded.

    Ties go to the lower trans_id, item_id, then store_id.  The newest time of
    each store comes first, from an aggregate that combines map-side without a
    sort; only the lines of that time are then compared as a whole.
    """
    since = utc_timestamp(LATEST_SINCE) if since is None else since
    lines = exclude_online_pickup(enrich_transactions(silver)).where(F.col("date_time") > since)
    # One row per store name, so it is always small enough to broadcast.
    newest = F.broadcast(lines.groupBy(F.col("store_name").alias("_store")).agg(F.max("date_time").alias("_newest")))
    lines = lines.join(newest, F.col("store_name").eqNullSafe(F.col("_store")) & (F.col("date_time") == F.col("_newest")))
    order = F.struct("trans_id", "item_id", "store_id")
    return first_per_key(lines, ["store_name"], order,
                         ["trans_id", "item_name", "date_time", "quantity", "change_type"]) \
        .select(*LATEST_COLUMNS)


def transaction_history(silver: Silver, since: Column | None = None) -> DataFrame:
    """Net quantity per exact time, store name, item name and change type after ``since``.

    Web-shop pickups stay in the history.
    """
    since = utc_timestamp(HISTORY_SINCE) if since is None else since
    lines = enrich_transactions(silver).where(F.col("date_time") > since)
    return lines.groupBy("date_time", "store_name", "item_name", "change_type") \
        .agg(F.sum("quantity").alias("quantity")).select(*HISTORY_COLUMNS)


def rolling_since(as_of: str, lookback: str) -> Column:
    """``as_of`` minus a lookback interval such as '1 hour' or '7 days'."""
    return utc_timestamp(as_of) - F.expr(f"INTERVAL {lookback}")


def movements_since_baseline(silver: Silver) -> DataFrame:
    """Every (earliest count, movement) pair of the same store and item."""
    base = baseline_snapshots(silver.snapshots, latest=False)
    moves = exclude_online_pickup(enrich_transactions(silver))
    return since_baseline(base, moves).select(
        F.col("b.store_id").alias("store_id"), F.col("b.item_id").alias("item_id"),
        F.col("b.date_time").alias("baseline_time"), F.col("b.quantity").alias("baseline_quantity"),
        F.col("m.trans_id").alias("trans_id"), F.col("m.date_time").alias("date_time"),
        F.col("m.quantity").alias("quantity"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# ------------------------------------------------------- entry points by folder

def _silver(spark: SparkSession, folder: str) -> Silver:
    use_utc(spark)
    return silver_tables(spark, folder)


def run_baseline_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(baseline_snapshots(_silver(spark, folder).snapshots), "baseline_snapshots")


def run_baseline_snapshots_latest(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_snapshots(_silver(spark, folder).snapshots, latest=True)


def run_current_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(current_inventory(_silver(spark, folder)), "current_inventory")


def run_current_inventory_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return current_inventory_corrected(_silver(spark, folder))


def run_latest_store_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(latest_store_transaction(_silver(spark, folder)), "latest_store_transaction")


def run_latest_store_transaction_rolling(spark: SparkSession, folder: str,
                                         as_of: str = "2024-03-20 18:00:00") -> DataFrame:
    return latest_store_transaction(_silver(spark, folder), rolling_since(as_of, "1 hour"))


def run_transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(transaction_history(_silver(spark, folder)), "transaction_history")


def run_transaction_history_rolling(spark: SparkSession, folder: str,
                                    as_of: str = "2024-03-20 18:00:00") -> DataFrame:
    return transaction_history(_silver(spark, folder), rolling_since(as_of, "7 days"))


def run_enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_transactions(_silver(spark, folder))


def run_exclude_online_pickup(spark: SparkSession, folder: str) -> DataFrame:
    return exclude_online_pickup(enrich_transactions(_silver(spark, folder)))


def run_movements_since_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return movements_since_baseline(_silver(spark, folder))


# Reference SQL (DuckDB dialect) for the gold views, built on the silver
# reference tables.  The tests compare each view with its Spark job.
GOLD_TABLES_SQL = SILVER_TABLES_SQL + """,
g_earliest AS (SELECT item_id, employee_id, store_id, date_time, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, item_id
        ORDER BY date_time ASC NULLS FIRST, employee_id ASC NULLS FIRST, quantity ASC NULLS FIRST) AS k
    FROM s_snapshots) WHERE k = 1),
g_latest AS (SELECT item_id, employee_id, store_id, date_time, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, item_id
        ORDER BY date_time DESC NULLS LAST, employee_id ASC NULLS FIRST, quantity ASC NULLS FIRST) AS k
    FROM s_snapshots) WHERE k = 1),
g_enriched AS (
    SELECT x.trans_id, x.item_id, x.store_id, x.date_time, x.quantity, x.change_type_id,
           s.name AS store_name, i.name AS item_name, t.change_type
    FROM s_transactions x
    JOIN s_stores s ON s.store_id = x.store_id
    JOIN s_items i ON i.item_id = x.item_id
    JOIN s_types t ON t.change_type_id = x.change_type_id),
g_kept AS (SELECT * FROM g_enriched
    WHERE NOT (store_name IS NOT DISTINCT FROM 'online' AND change_type IS NOT DISTINCT FROM 'bopis')),
g_moves AS (
    SELECT x.store_id, x.item_id, x.date_time, x.quantity, s.name AS store_name
    FROM s_transactions x
    JOIN s_stores s ON s.store_id = x.store_id
    JOIN s_types t ON t.change_type_id = x.change_type_id
    WHERE NOT (s.name IS NOT DISTINCT FROM 'online' AND t.change_type IS NOT DISTINCT FROM 'bopis'))"""

BASELINE_SNAPSHOTS_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM g_earliest"
BASELINE_SNAPSHOTS_LATEST_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM g_latest"
ENRICH_TRANSACTIONS_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM g_enriched"
EXCLUDE_ONLINE_PICKUP_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM g_kept"

CURRENT_INVENTORY_SQL = f"""WITH {GOLD_TABLES_SQL},
named AS (
    SELECT b.store_id, b.item_id, b.quantity AS sq, b.date_time AS st, m.store_name,
           i.name AS item_name, m.quantity, m.date_time
    FROM g_earliest b
    JOIN g_moves m ON m.store_id = b.store_id AND m.item_id = b.item_id AND m.date_time >= b.date_time
    JOIN s_items i ON i.item_id = b.item_id),
firsts AS (SELECT store_name, item_name, sq, st FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name, item_name ORDER BY store_id, item_id) AS k
    FROM named) WHERE k = 1),
sums AS (SELECT store_name, item_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tq,
                max(date_time) AS mt
         FROM named GROUP BY store_name, item_name)
SELECT s.store_name, s.item_name, f.sq AS snapshot_quantity, s.tq AS transactions_quantity,
       f.sq + s.tq AS current_inventory, greatest(f.st, s.mt) AS date_time
FROM sums s JOIN firsts f
  ON f.store_name IS NOT DISTINCT FROM s.store_name AND f.item_name IS NOT DISTINCT FROM s.item_name"""

CURRENT_INVENTORY_CORRECTED_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT b.store_id, b.item_id, s.name AS store_name, i.name AS item_name,
       b.quantity AS snapshot_quantity,
       CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS transactions_quantity,
       b.quantity + CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS current_inventory,
       CASE WHEN max(m.date_time) IS NULL THEN b.date_time
            WHEN b.date_time IS NULL THEN max(m.date_time)
            ELSE greatest(b.date_time, max(m.date_time)) END AS date_time
FROM g_latest b
JOIN s_stores s ON s.store_id = b.store_id
JOIN s_items i ON i.item_id = b.item_id
LEFT JOIN g_moves m ON m.store_id = b.store_id AND m.item_id = b.item_id AND m.date_time >= b.date_time
GROUP BY b.store_id, b.item_id, s.name, i.name, b.quantity, b.date_time"""

_LATEST_SQL = """WITH {ctes}
SELECT store_name, trans_id, item_name, date_time, quantity, change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name
        ORDER BY date_time DESC, trans_id, item_id, store_id) AS k
    FROM g_kept WHERE date_time > {since}) WHERE k = 1"""
LATEST_STORE_TRANSACTION_SQL = _LATEST_SQL.format(
    ctes=GOLD_TABLES_SQL, since="TIMESTAMP '2021-02-01 00:00:00'")
LATEST_STORE_TRANSACTION_ROLLING_SQL = _LATEST_SQL.format(
    ctes=GOLD_TABLES_SQL, since="TIMESTAMP '2024-03-20 18:00:00' - INTERVAL 1 HOUR")

_HISTORY_SQL = """WITH {ctes}
SELECT date_time, store_name, item_name, change_type, CAST(sum(quantity) AS BIGINT) AS quantity
FROM g_enriched WHERE date_time > {since}
GROUP BY date_time, store_name, item_name, change_type"""
TRANSACTION_HISTORY_SQL = _HISTORY_SQL.format(
    ctes=GOLD_TABLES_SQL, since="TIMESTAMP '2021-01-24 00:00:00'")
TRANSACTION_HISTORY_ROLLING_SQL = _HISTORY_SQL.format(
    ctes=GOLD_TABLES_SQL, since="TIMESTAMP '2024-03-20 18:00:00' - INTERVAL 7 DAY")

MOVEMENTS_SINCE_BASELINE_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT b.store_id, b.item_id, b.date_time AS baseline_time, b.quantity AS baseline_quantity,
       m.trans_id, m.date_time, m.quantity
FROM g_earliest b
JOIN g_kept m ON m.store_id = b.store_id AND m.item_id = b.item_id AND m.date_time >= b.date_time"""
