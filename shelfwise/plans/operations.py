"""Reports for running the stores: losses, offers, empty shelves and transfers.

Movements come from the written silver tables.  Every report needs one shuffle
per grouping, and sums shrink before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import parse_event_time
from shelfwise.plans.analytics import SALE, SHRINK_TYPES
from shelfwise.plans.gold import GOLD_TABLES_SQL, enrich_transactions, exclude_online_pickup
from shelfwise.plans.silver import EVENT_TIME_SQL, SILVER_TABLES_SQL, Silver, silver_tables
from shelfwise.session import first_partitions, use_utc
from shelfwise.sources.tables import read_table

TRANSFER_KEY = ["transfer_id", "item_id", "from_store_id", "to_store_id"]


def shrink_rate_by_item(silver: Silver) -> DataFrame:
    """Units lost to shrink and damage over units sold, per item and UTC month.

    The rate is null where nothing was sold.
    """
    lines = enrich_transactions(silver).where(
        F.col("date_time").isNotNull() & F.col("quantity").isNotNull()
        & F.col("change_type").isin(SALE, *SHRINK_TYPES))
    sale = F.col("change_type") == SALE

    def units(of: Column) -> Column:
        return (-F.sum(F.when(of, F.col("quantity")).otherwise(0))).cast("bigint")

    return (lines.groupBy("item_id", F.to_date(F.date_trunc("month", "date_time")).alias("month"))
            .agg(units(~sale).alias("units_lost"), units(sale).alias("units_sold"))
            .withColumn("shrink_rate", F.when(F.col("units_sold") > 0, F.col("units_lost") / F.col("units_sold"))))


def items_bought_together(silver: Silver, min_baskets: int = 10) -> DataFrame:
    """Pairs of items that share at least ``min_baskets`` baskets, and their lift.

    Lift is how many times more often the two are bought together than they
    would be if shoppers chose them independently.  Items in too few baskets
    can be in no such pair and leave before baskets are paired up, which keeps
    the work to pairs within one basket.
    """
    # Silver keeps one line per (trans_id, item_id), so lines are distinct items.
    lines = enrich_transactions(silver).where((F.col("change_type") == SALE) & (F.col("trans_id") != "")) \
        .select("trans_id", "item_id")
    per_item = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_baskets)
    common = lines.join(per_item, "item_id", "left_semi")
    pairs = (common.withColumnRenamed("item_id", "item_a").join(common.withColumnRenamed("item_id", "item_b"), "trans_id")
             .where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    all_baskets = lines.agg(F.count_distinct("trans_id").cast("double").alias("n")).scalar()
    with_a = per_item.select(F.col("item_id").alias("item_a"), F.col("held").alias("held_a"))
    with_b = per_item.select(F.col("item_id").alias("item_b"), F.col("held").alias("held_b"))
    by_chance = F.col("held_a").cast("double") * F.col("held_b")
    return pairs.join(with_a, "item_a").join(with_b, "item_b").select(
        "item_a", "item_b", "baskets", (F.col("baskets") * all_baskets / by_chance).alias("lift"))


def implausible_quantities(silver: Silver, factor: float = 50) -> DataFrame:
    """Movement lines of more than ``factor`` times the usual size for their kind, such as typing errors.

    The usual size is the exact median without signs.  It is taken from the
    number of lines per size, so a common kind of movement shrinks before the
    shuffle.
    """
    lines = silver.transactions.where("quantity IS NOT NULL").withColumn("size", F.abs(F.col("quantity").cast("bigint")))
    usual = (lines.groupBy("change_type_id", "size").agg(F.count(F.lit(1)).alias("lines"))
             .groupBy(F.col("change_type_id").alias("kind")).agg(F.percentile("size", 0.5, F.col("lines")).alias("usual_size")))
    return (lines.join(usual, F.col("change_type_id").eqNullSafe(F.col("kind")))
            .where(F.col("size") > factor * F.col("usual_size"))
            .select(*silver.transactions.columns, "usual_size"))


def stockout_periods(silver: Silver) -> DataFrame:
    """Periods in which a counted store and item had no stock, from first empty moment to refill.

    Every count resets the stock, and movements at or after it add to it; all
    that shares a time takes effect together.  A pair's history is sorted within
    one task, which spills if it must.
    """
    known = F.col("date_time").isNotNull() & F.col("quantity").isNotNull()
    counts = silver.snapshots.where(known).select(
        "store_id", "item_id", "date_time", F.col("quantity").cast("bigint").alias("counted"),
        F.lit(0).cast("bigint").alias("moved"))
    moves = exclude_online_pickup(enrich_transactions(silver)).where(known).select(
        "store_id", "item_id", "date_time", F.lit(None).cast("bigint").alias("counted"),
        F.col("quantity").cast("bigint").alias("moved"))
    # Partitioned by pair once, the grouping and all windows need no further shuffle.  Their sorts take far more
    # memory than the packed rows; with the number given, adaptive execution doesn't join partitions by packed size.
    moments = (counts.unionByName(moves).repartition(first_partitions(counts.sparkSession), "store_id", "item_id")
               .groupBy("store_id", "item_id", "date_time")
               .agg(F.max("counted").alias("counted"), F.sum("moved").alias("moved")))
    pair = Window.partitionBy("store_id", "item_id").orderBy("date_time")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("total")
    levels = (moments.withColumn("total", F.sum("moved").over(so_far))
              .withColumn("base", F.last(F.col("counted") - (total - F.col("moved")), ignorenulls=True).over(so_far))
              .where(F.col("base").isNotNull())
              .withColumn("stock", F.col("base") + total).withColumn("empty", F.col("stock") <= 0))
    turned = ~F.col("empty").eqNullSafe(F.lag("empty").over(pair))
    periods = (levels.withColumn("turned", turned.cast("int"))
               .withColumn("period", F.sum("turned").over(so_far))
               .groupBy("store_id", "item_id", "period")
               .agg(F.min("date_time").alias("start_time"), F.min("stock").alias("lowest"),
                    F.bool_and("empty").alias("empty")))
    following = Window.partitionBy("store_id", "item_id").orderBy("period")
    return (periods.withColumn("end_time", F.lead("start_time").over(following)).where("empty")
            .select("store_id", "item_id", "start_time", "end_time", "lowest"))


def transfer_reconciliation(lines: DataFrame) -> DataFrame:
    """What was sent from store to store against what arrived, per transfer and item.

    Repeated papers count once.  Status is ``open`` (nothing arrived yet),
    ``unannounced`` (nobody recorded the sending), ``short``, ``over`` or
    ``complete``.
    """
    columns = [*TRANSFER_KEY, "event", "date_time", "quantity"]
    rows = (lines.where(F.col("event").isin("sent", "received")).select(*columns)
            .repartition(*TRANSFER_KEY).distinct().withColumn("time", parse_event_time("date_time")))
    sent, received = F.col("event") == "sent", F.col("event") == "received"

    def units(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("quantity"))), F.lit(0)).cast("bigint")

    sums = rows.groupBy(*TRANSFER_KEY).agg(
        units(sent).alias("sent"), units(received).alias("received"),
        F.min(F.when(sent, F.col("time"))).alias("sent_time"),
        F.max(F.when(received, F.col("time"))).alias("received_time"),
        F.bool_or(sent).alias("_announced"), F.bool_or(received).alias("_arrived"))
    status = (F.when(~F.col("_arrived"), "open").when(~F.col("_announced"), "unannounced")
              .when(F.col("received") < F.col("sent"), "short")
              .when(F.col("received") > F.col("sent"), "over").otherwise("complete"))
    return sums.withColumn("status", status).drop("_announced", "_arrived")


# ------------------------------------------------------- entry points by folder

def _silver(spark: SparkSession, folder: str) -> Silver:
    use_utc(spark)
    return silver_tables(spark, folder)


def run_shrink_rate_by_item(spark, folder):
    return shrink_rate_by_item(_silver(spark, folder))


def run_implausible_quantities(spark, folder):
    return implausible_quantities(_silver(spark, folder))


def run_items_bought_together(spark, folder):
    return items_bought_together(_silver(spark, folder))


def run_stockout_periods(spark, folder):
    return stockout_periods(_silver(spark, folder))


def run_transfer_reconciliation(spark, folder):
    use_utc(spark)
    return transfer_reconciliation(read_table(spark, folder, "transfer_lines"))


# Reference SQL (DuckDB dialect).
SHRINK_RATE_BY_ITEM_SQL = f"""WITH {GOLD_TABLES_SQL},
units AS (
    SELECT item_id, CAST(date_trunc('month', date_time) AS DATE) AS month,
           CAST(coalesce(-sum(quantity) FILTER (change_type <> 'sale'), 0) AS BIGINT) AS units_lost,
           CAST(coalesce(-sum(quantity) FILTER (change_type = 'sale'), 0) AS BIGINT) AS units_sold
    FROM g_enriched
    WHERE date_time IS NOT NULL AND quantity IS NOT NULL AND change_type IN ('sale', 'shrink', 'damage')
    GROUP BY ALL)
SELECT *, CASE WHEN units_sold > 0 THEN units_lost / units_sold END AS shrink_rate FROM units"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {GOLD_TABLES_SQL},
b AS MATERIALIZED (SELECT DISTINCT trans_id, item_id FROM g_enriched WHERE change_type = 'sale' AND trans_id <> ''),
held AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
pairs AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets
          FROM b x JOIN b y ON x.trans_id = y.trans_id AND x.item_id < y.item_id
          GROUP BY ALL HAVING count(*) >= 10)
SELECT item_a, item_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT trans_id) FROM b) / (p.n * q.n) AS lift
FROM pairs JOIN held p ON p.item_id = item_a JOIN held q ON q.item_id = item_b"""

# The empty moments of a period are those that share their next refill.
STOCKOUT_PERIODS_SQL = f"""WITH {GOLD_TABLES_SQL},
counts AS MATERIALIZED (SELECT store_id, item_id, date_time, quantity FROM s_snapshots
           WHERE date_time IS NOT NULL AND quantity IS NOT NULL),
moves AS MATERIALIZED (SELECT store_id, item_id, date_time, quantity FROM g_kept
          WHERE date_time IS NOT NULL AND quantity IS NOT NULL),
moments AS (SELECT store_id, item_id, date_time AS t FROM counts
            UNION SELECT store_id, item_id, date_time FROM moves),
based AS (SELECT m.*, c.date_time AS since, c.quantity AS counted
          FROM moments m ASOF JOIN counts c
            ON m.store_id = c.store_id AND m.item_id = c.item_id AND m.t >= c.date_time),
levels AS MATERIALIZED (
    SELECT b.store_id, b.item_id, b.t, CAST(b.counted + coalesce(sum(v.quantity), 0) AS BIGINT) AS stock
    FROM based b LEFT JOIN moves v ON v.store_id = b.store_id AND v.item_id = b.item_id
                                  AND v.date_time >= b.since AND v.date_time <= b.t
    GROUP BY b.store_id, b.item_id, b.t, b.counted),
refilled AS (SELECT e.store_id, e.item_id, e.t, e.stock, min(f.t) AS end_time
             FROM levels e LEFT JOIN levels f ON f.store_id = e.store_id AND f.item_id = e.item_id
                                             AND f.t > e.t AND f.stock > 0
             WHERE e.stock <= 0 GROUP BY ALL)
SELECT store_id, item_id, min(t) AS start_time, end_time, min(stock) AS lowest
FROM refilled GROUP BY store_id, item_id, end_time"""

TRANSFER_RECONCILIATION_SQL = f"""WITH papers AS (
    SELECT DISTINCT transfer_id, item_id, from_store_id, to_store_id, event, date_time, quantity,
           {EVENT_TIME_SQL.format(c='date_time')} AS t
    FROM transfer_lines WHERE event IN ('sent', 'received')),
sums AS (
    SELECT transfer_id, item_id, from_store_id, to_store_id,
           CAST(coalesce(sum(quantity) FILTER (event = 'sent'), 0) AS BIGINT) AS sent,
           CAST(coalesce(sum(quantity) FILTER (event = 'received'), 0) AS BIGINT) AS received,
           min(t) FILTER (event = 'sent') AS sent_time, max(t) FILTER (event = 'received') AS received_time,
           count(*) FILTER (event = 'sent') AS papers_out, count(*) FILTER (event = 'received') AS papers_in
    FROM papers GROUP BY ALL)
SELECT transfer_id, item_id, from_store_id, to_store_id, sent, received, sent_time, received_time,
       CASE WHEN papers_in = 0 THEN 'open' WHEN papers_out = 0 THEN 'unannounced'
            WHEN received < sent THEN 'short' WHEN received > sent THEN 'over' ELSE 'complete' END AS status
FROM sums"""

IMPLAUSIBLE_QUANTITIES_SQL = f"""
WITH {SILVER_TABLES_SQL},
lines AS (SELECT *, abs(CAST(quantity AS BIGINT)) AS size FROM s_transactions WHERE quantity IS NOT NULL),
usual AS (SELECT change_type_id AS kind, CAST(median(size) AS DOUBLE) AS usual_size FROM lines GROUP BY ALL)
SELECT trans_id, item_id, store_id, date_time, quantity, change_type_id, usual_size
FROM lines JOIN usual ON change_type_id IS NOT DISTINCT FROM kind WHERE size > 50 * usual_size"""
