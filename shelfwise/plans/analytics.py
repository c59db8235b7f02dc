"""Stock and movement analytics for replenishment and the movement dashboard.

Every report aggregates before anything is ranked or windowed: movement
lines are first summed per store, item and day (or per basket), which the
aggregate combines map-side, so a busy store reaches the shuffle as a
handful of partial sums per task.  Windows only run over those sums, whose
groups are bounded by the calendar or the item catalogue, not by traffic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.entities import ONLINE_STORE, PICKUP_TYPE
from shelfwise.plans.gold import (
    GOLD_TABLES_SQL,
    baseline_snapshots,
    current_inventory_corrected,
    enrich_transactions,
    exclude_online_pickup,
    since_baseline,
)
from shelfwise.plans.silver import Silver, silver_tables
from shelfwise.session import use_utc

SALE = "sale"
SHRINK_TYPES = ("shrink", "damage")


def _day(c: str = "date_time"):
    return F.to_date(F.col(c))


def daily_stock_levels(silver: Silver) -> DataFrame:
    """End-of-day stock per counted pair from its earliest count and later movements.

    One row for the count's day and for each day with a movement at or after
    the count; ``level`` is the count plus all such movements before the
    next midnight.
    """
    base = baseline_snapshots(silver.snapshots).where(
        F.col("date_time").isNotNull() & F.col("quantity").isNotNull())
    moves = exclude_online_pickup(enrich_transactions(silver)) \
        .select("store_id", "item_id", "date_time", "quantity")
    moved = since_baseline(base, moves).groupBy(
        F.col("b.store_id").alias("store_id"), F.col("b.item_id").alias("item_id"),
        F.col("b.quantity").alias("base_quantity"), F.to_date(F.col("m.date_time")).alias("day"),
    ).agg(F.coalesce(F.sum("m.quantity"), F.lit(0)).cast("bigint").alias("moved"))
    count_days = base.select("store_id", "item_id", F.col("quantity").alias("base_quantity"),
                             _day().alias("day"), F.lit(0).cast("bigint").alias("moved"))
    days = moved.unionByName(count_days).groupBy("store_id", "item_id", "base_quantity", "day") \
        .agg(F.sum("moved").alias("moved"))
    running = Window.partitionBy("store_id", "item_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("store_id", "item_id", "day", "moved",
                       (F.col("base_quantity") + F.sum("moved").over(running)).alias("level"))


def count_variance(silver: Silver) -> DataFrame:
    """Each recount against the previous count plus the movements in between.

    The movements between two counts are found with a bucketed range join:
    each count interval is repeated once per UTC day it touches, and a
    movement meets only the intervals of its own store, item and day, so the
    work stays linear however many recounts a pair has.
    """
    counts = silver.snapshots.where(F.col("date_time").isNotNull())
    order = [F.col("date_time").asc_nulls_first(), F.col("employee_id").asc_nulls_first(),
             F.col("quantity").asc_nulls_first()]
    # A pair is counted now and then, so its counts are few.
    pair = Window.partitionBy("store_id", "item_id").orderBy(*order)
    recounts = (counts.withColumn("prev_time", F.lag("date_time").over(pair))
                .withColumn("prev_quantity", F.lag("quantity").over(pair)).where(F.col("prev_time").isNotNull()))
    days = recounts.withColumn("day", F.explode(F.sequence(F.to_date("prev_time"),
                                                            F.to_date("date_time")))).alias("c")
    moves = (exclude_online_pickup(enrich_transactions(silver))
             .select("store_id", "item_id", "date_time", "quantity", _day().alias("day")).alias("m"))
    between = ((F.col("m.store_id") == F.col("c.store_id")) & (F.col("m.item_id") == F.col("c.item_id"))
               & (F.col("m.day") == F.col("c.day"))
               & (F.col("m.date_time") >= F.col("c.prev_time"))
               & (F.col("m.date_time") < F.col("c.date_time")))
    # Inner join (splittable when a pair is hot), summed per count, then the
    # one-row-per-count sums are joined back so counts without movement stay.
    moved = days.join(moves, between).groupBy(
        F.col("c.store_id").alias("store_id"), F.col("c.item_id").alias("item_id"),
        F.col("c.date_time").alias("date_time")).agg(F.sum("m.quantity").alias("moved"))
    summed = recounts.join(moved, ["store_id", "item_id", "date_time"], "left")
    expected = F.col("prev_quantity") + F.coalesce(F.col("moved"), F.lit(0).cast("bigint"))
    return summed.select("store_id", "item_id", "date_time", "quantity",
                         expected.alias("expected"),
                         (F.col("quantity") - expected).alias("variance"))


def below_safety_stock(silver: Silver) -> DataFrame:
    """Pairs whose corrected current stock is below the item's safety stock."""
    safety = silver.items.select("item_id", "safety_stock_quantity") \
        .where(F.col("safety_stock_quantity").isNotNull())
    stock = current_inventory_corrected(silver).where(F.col("current_inventory").isNotNull())
    return (stock.join(safety, "item_id")
            .where(F.col("current_inventory") < F.col("safety_stock_quantity"))
            .select("store_id", "item_id", "current_inventory", "safety_stock_quantity",
                    (F.col("safety_stock_quantity") - F.col("current_inventory")).alias("shortfall")))


def negative_stock(silver: Silver) -> DataFrame:
    """Corrected current-stock rows below zero."""
    return current_inventory_corrected(silver).where(F.col("current_inventory") < 0)


def daily_movement_by_type(silver: Silver) -> DataFrame:
    """Lines and net units per UTC day, store and change type; pickups stay."""
    return (enrich_transactions(silver).where(F.col("date_time").isNotNull())
            .groupBy(_day().alias("day"), "store_id", "change_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))


def shrink_by_store_week(silver: Silver) -> DataFrame:
    """Units lost to shrink and damage per store and Monday-starting UTC week."""
    lines = enrich_transactions(silver).where(
        F.col("date_time").isNotNull() & F.col("quantity").isNotNull()
        & F.col("change_type").isin(*SHRINK_TYPES))
    week = F.to_date(F.date_trunc("week", F.col("date_time")))
    return lines.groupBy("store_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), (-F.sum("quantity")).alias("units_lost"))


def bopis_pickups_by_store(silver: Silver) -> DataFrame:
    """Units handed out per pickup store and day for buy-online-pick-up-in-store orders."""
    lines = enrich_transactions(silver).where(
        F.col("date_time").isNotNull() & F.col("quantity").isNotNull()
        & (F.col("change_type") == PICKUP_TYPE) & ~F.col("store_name").eqNullSafe(ONLINE_STORE))
    return lines.groupBy("store_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), (-F.sum("quantity")).alias("units"))


def top_moving_items(silver: Silver, top: int = 10) -> DataFrame:
    """Each store's ``top`` best-selling items by units sold, ties by item_id."""
    sold = (enrich_transactions(silver)
            .where(F.col("quantity").isNotNull() & (F.col("change_type") == SALE))
            .groupBy("store_id", "item_id", "item_name")
            .agg((-F.sum("quantity")).alias("units")))
    ranking = Window.partitionBy("store_id").orderBy(F.desc("units"), F.asc("item_id"))
    return (sold.withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= top)
            .select("store_id", F.col("rank").cast("int"), "item_id", "item_name", "units"))


def baskets(silver: Silver) -> DataFrame:
    """Per non-empty cleaned trans_id: lines, items, stores, net units and lowest store."""
    lines = silver.transactions.where(F.col("trans_id") != "")
    # Silver keeps one line per (trans_id, item_id), so a basket's lines are
    # its distinct items; stores per basket are few, so a set is small.
    return lines.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("item_id").alias("items"),
        F.size(F.collect_set("store_id")).cast("bigint").alias("stores"),
        F.sum("quantity").alias("quantity"),
        F.min("store_id").alias("first_store"),
    )


def basket_sizes(silver: Silver) -> DataFrame:
    return baskets(silver).select("trans_id", "lines", "items", "stores", "quantity")


def stock_by_supplier(silver: Silver) -> DataFrame:
    """Counted pairs and units held per supplier and store."""
    suppliers = silver.items.select("item_id", "supplier_id")
    return (current_inventory_corrected(silver)
            .join(suppliers, "item_id")
            .groupBy("supplier_id", "store_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("current_inventory").alias("units")))


def approx_distinct_items_per_store_day(silver: Silver, rsd: float = 0.01) -> DataFrame:
    """Lines and a HyperLogLog estimate of distinct items per store and UTC day."""
    lines = silver.transactions.where(F.col("date_time").isNotNull())
    agg = lines.groupBy("store_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("item_id", rsd).alias("estimate"))
    return agg.select("store_id", "day", "lines",
                      F.least(F.col("estimate"), F.col("lines")).cast("double").alias("distinct_items"))


def approx_basket_size_quantiles(silver: Silver, accuracy: int = 10_000) -> DataFrame:
    """Basket count and approximate median and 90th percentile of lines per basket, per store.

    A basket belongs to the lowest store id among its lines.
    """
    q = F.percentile_approx("lines", [0.5, 0.9], accuracy)
    agg = baskets(silver).groupBy(F.col("first_store").alias("store_id")).agg(
        F.count(F.lit(1)).alias("baskets"), q.alias("q"))
    return agg.select("store_id", "baskets", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"))


def frequent_items(silver: Silver, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of their store's movement lines.

    Lines are counted per (store_id, item_id) with a combining aggregate;
    store totals come from a window over those counts, whose groups hold one
    row per item.  Counts are exact, so the threshold is applied exactly.
    """
    per_item = silver.transactions.groupBy("store_id", "item_id").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("store_id"))
    return per_item.withColumn("total", total) \
        .where(F.col("lines") >= F.lit(min_share) * F.col("total")) \
        .select("store_id", "item_id", "lines")


def newest_trading_day(sales: DataFrame, least_share: float = 0.05) -> date | None:
    """The newest ``day`` with at least ``least_share`` of a usual day's sale lines.

    A till with a wrong clock can date a line in the future; such days have few
    lines and don't count.  Only one row per calendar day is gathered.
    """
    days = sales.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
    known = days.agg(F.median("lines").alias("usual"), F.collect_list(F.struct("day", "lines")).alias("days"))
    busy = F.filter("days", lambda d: d["lines"] >= F.col("usual") * least_share)
    return known.select(F.array_max(F.transform(busy, lambda d: d["day"]))).first()[0]


def item_demand_forecast(silver: Silver, horizon_days: int = 7, history_days: int = 28,
                         last_day: str | None = None) -> DataFrame:
    """Daily unit sales forecast per store and item for the days after ``last_day``.

    The rate is the item's mean daily units sold at the store over the last
    ``history_days`` (days without sales count as zero), scaled by the store's
    weekday profile over the same days; both are floored at zero.
    ``last_day`` defaults to the newest trading day in the data.
    """
    # A sale takes units out of stock; sale lines with zero or positive
    # quantities are keying errors and say nothing about demand.
    sales = (enrich_transactions(silver)
             .where(F.col("date_time").isNotNull() & (F.col("quantity") < 0)
                    & (F.col("change_type") == SALE))
             .select("store_id", "item_id", _day().alias("day"), (-F.col("quantity")).alias("units")))
    if last_day is None:
        newest = newest_trading_day(sales)
        if newest is None:
            return sales.sparkSession.createDataFrame(
                [], "store_id int, item_id int, forecast_day date, forecast_units double")
        last_day = newest.isoformat()
    end = F.to_date(F.lit(last_day))
    recent = sales.where((F.col("day") > F.date_sub(end, history_days)) & (F.col("day") <= end))
    rates = recent.groupBy("store_id", "item_id").agg((F.sum("units") / history_days).alias("rate"))
    by_weekday = recent.groupBy("store_id", F.dayofweek("day").alias("weekday")) \
        .agg(F.sum("units").alias("units"))
    weekly = Window.partitionBy("store_id")
    profile = by_weekday.withColumn(
        "factor", F.col("units") * 7 / F.sum("units").over(weekly)).select("store_id", "weekday", "factor")
    days = rates.withColumn("forecast_day", F.explode(
        F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days)))) \
        .withColumn("weekday", F.dayofweek("forecast_day"))
    return (days.join(profile, ["store_id", "weekday"], "left")
            .select("store_id", "item_id", "forecast_day",
                    (F.greatest(F.col("rate"), F.lit(0.0))
                     * F.greatest(F.coalesce(F.col("factor"), F.lit(0.0)), F.lit(0.0)))
                    .alias("forecast_units")))


def count_accuracy_by_employee(silver: Silver, tolerance_units: int = 5,
                               tolerance_share: float = 0.1) -> DataFrame:
    """How well each counting employee's recounts agree with the books.

    Per employee: recounts checked, recounts that matched exactly, recounts
    off by more than ``tolerance_units`` or ``tolerance_share`` of the
    expected stock (whichever is larger), and the mean absolute variance.
    """
    variance = count_variance(silver).where(F.col("variance").isNotNull())
    who = silver.snapshots.where(F.col("date_time").isNotNull()) \
        .select("store_id", "item_id", "date_time", "employee_id")
    checked = variance.join(who, ["store_id", "item_id", "date_time"])
    limit = F.greatest(F.lit(tolerance_units).cast("double"),
                       F.abs(F.col("expected")) * F.lit(tolerance_share))
    return checked.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("recounts"),
        F.count(F.when(F.col("variance") == 0, True)).alias("exact"),
        F.count(F.when(F.abs(F.col("variance")) > limit, True)).alias("off"),
        F.avg(F.abs(F.col("variance"))).alias("mean_abs_variance"))


def replenishment_orders(silver: Silver, horizon_days: int = 7) -> DataFrame:
    """Suggested order per store and item below safety stock, grouped by supplier.

    The order restores the safety stock and covers the forecast sales of the
    next ``horizon_days``: shortfall plus forecast units, rounded up.
    """
    short = below_safety_stock(silver)
    demand = item_demand_forecast(silver, horizon_days=horizon_days) \
        .groupBy("store_id", "item_id").agg(F.sum("forecast_units").alias("forecast_units"))
    suppliers = silver.items.select("item_id", "supplier_id")
    forecast = F.coalesce(F.col("forecast_units"), F.lit(0.0))
    return (short.join(demand, ["store_id", "item_id"], "left").join(suppliers, "item_id")
            .select("supplier_id", "store_id", "item_id", "current_inventory",
                    "safety_stock_quantity", forecast.alias("forecast_units"),
                    (F.col("shortfall") + F.ceil(forecast)).cast("bigint").alias("order_quantity")))


def stock_turnover(silver: Silver) -> DataFrame:
    """Units sold over average stock per store, item and calendar month.

    Stock between two listed days of ``daily_stock_levels`` holds at the
    earlier day's level, from the pair's count day to the newest day of the
    data.  Each level interval is split over the months it touches, so the
    average weighs every day once; groups are one pair's listed days.  Sales
    before the count are left out, as the stock then is unknown.
    """
    levels = daily_stock_levels(silver).checkpoint()  # read twice
    last_day = levels.agg(F.max("day")).first()[0]
    if last_day is None:
        return silver.snapshots.sparkSession.createDataFrame(
            [], "store_id int, item_id int, month date, days int, average_stock double, "
                "units_sold bigint, turnover double")
    following = Window.partitionBy("store_id", "item_id").orderBy("day")
    spans = levels.select("store_id", "item_id", "level", F.col("day").alias("start"),
                          F.coalesce(F.lead("day").over(following),
                                     F.date_add(F.lit(last_day.isoformat()).cast("date"), 1))
                          .alias("stop"))
    months = spans.withColumn("month", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc(F.date_sub("stop", 1), "month"), F.expr("INTERVAL 1 MONTH"))))
    month_end = F.add_months(F.col("month"), 1)
    overlap = F.datediff(F.least("stop", month_end), F.greatest("start", "month"))
    weighted = months.withColumn("days", overlap).groupBy("store_id", "item_id", "month").agg(
        F.sum("days").cast("int").alias("days"),
        (F.sum(F.col("level") * F.col("days")) / F.sum("days")).alias("average_stock"))
    sales = enrich_transactions(silver).where((F.col("quantity") < 0) & (F.col("change_type") == SALE))
    sold = (since_baseline(baseline_snapshots(silver.snapshots), sales)
            .groupBy(F.col("b.store_id").alias("store_id"), F.col("b.item_id").alias("item_id"),
                     F.trunc("m.date_time", "month").alias("month"))
            .agg((-F.sum("m.quantity")).alias("units_sold")))
    joined = weighted.join(sold, ["store_id", "item_id", "month"], "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    return joined.select("store_id", "item_id", "month", "days", "average_stock",
                         units.alias("units_sold"),
                         F.when(F.col("average_stock") > 0, units / F.col("average_stock"))
                         .alias("turnover"))


def stock_days_of_cover(silver: Silver, horizon_days: int = 7) -> DataFrame:
    """Days the current stock of each counted pair lasts at its forecast sales rate.

    The rate is the mean forecast daily units over the next ``horizon_days``;
    pairs without forecast sales have no cover figure (null), and stock at or
    below zero covers zero days.  Sorting by cover ranks replenishment urgency.
    """
    stock = current_inventory_corrected(silver).where(F.col("current_inventory").isNotNull())
    rate = item_demand_forecast(silver, horizon_days=horizon_days) \
        .groupBy("store_id", "item_id").agg((F.sum("forecast_units") / horizon_days).alias("daily_rate"))
    joined = stock.join(rate, ["store_id", "item_id"], "left")
    cover = (F.when(F.col("current_inventory") <= 0, F.lit(0.0))
             .when(F.col("daily_rate") > 0, F.col("current_inventory") / F.col("daily_rate")))
    return joined.select("store_id", "item_id", "current_inventory",
                         F.coalesce(F.col("daily_rate"), F.lit(0.0)).alias("daily_rate"),
                         cover.alias("days_of_cover"))


def slow_movers(silver: Silver, window_days: int = 28, as_of: str | None = None) -> DataFrame:
    """Counted pairs with stock on hand and no sale in the ``window_days`` up to ``as_of``.

    ``as_of`` defaults to the newest sale day in the data; ``last_sale_day``
    is null for items the store never sold.
    """
    sales = (enrich_transactions(silver)
             .where(F.col("date_time").isNotNull() & (F.col("quantity") < 0)
                    & (F.col("change_type") == SALE))
             .groupBy("store_id", "item_id").agg(F.max(_day()).alias("last_sale_day")))
    if as_of is None:
        newest = sales.agg(F.max("last_sale_day")).first()[0]
        as_of = newest.isoformat() if newest is not None else "1970-01-01"
    end = F.to_date(F.lit(as_of))
    stock = current_inventory_corrected(silver).where(F.col("current_inventory") > 0)
    joined = stock.join(sales, ["store_id", "item_id"], "left")
    idle = F.col("last_sale_day").isNull() | (F.col("last_sale_day") <= F.date_sub(end, window_days))
    return joined.where(idle).select(
        "store_id", "item_id", "current_inventory", "last_sale_day",
        F.datediff(end, F.col("last_sale_day")).alias("days_since_sale"))


# ------------------------------------------------------- entry points by folder

def _silver(spark: SparkSession, folder: str) -> Silver:
    use_utc(spark)
    return silver_tables(spark, folder)


def run_daily_stock_levels(spark, folder):
    return daily_stock_levels(_silver(spark, folder))


def run_count_variance(spark, folder):
    return count_variance(_silver(spark, folder))


def run_below_safety_stock(spark, folder):
    return below_safety_stock(_silver(spark, folder))


def run_negative_stock(spark, folder):
    return negative_stock(_silver(spark, folder))


def run_daily_movement_by_type(spark, folder):
    return daily_movement_by_type(_silver(spark, folder))


def run_shrink_by_store_week(spark, folder):
    return shrink_by_store_week(_silver(spark, folder))


def run_bopis_pickups_by_store(spark, folder):
    return bopis_pickups_by_store(_silver(spark, folder))


def run_top_moving_items(spark, folder):
    return top_moving_items(_silver(spark, folder))


def run_basket_sizes(spark, folder):
    return basket_sizes(_silver(spark, folder))


def run_stock_by_supplier(spark, folder):
    return stock_by_supplier(_silver(spark, folder))


def run_approx_distinct_items_per_store_day(spark, folder):
    return approx_distinct_items_per_store_day(_silver(spark, folder))


def run_approx_basket_size_quantiles(spark, folder):
    return approx_basket_size_quantiles(_silver(spark, folder))


def run_approx_frequent_items(spark, folder):
    return frequent_items(_silver(spark, folder))


def run_item_demand_forecast(spark, folder):
    return item_demand_forecast(_silver(spark, folder))


def run_count_accuracy_by_employee(spark, folder):
    return count_accuracy_by_employee(_silver(spark, folder))


def run_replenishment_orders(spark, folder):
    return replenishment_orders(_silver(spark, folder))


def run_stock_turnover(spark, folder):
    return stock_turnover(_silver(spark, folder))


def run_stock_days_of_cover(spark, folder):
    return stock_days_of_cover(_silver(spark, folder))


def run_slow_movers(spark, folder):
    return slow_movers(_silver(spark, folder))


# Reference SQL (DuckDB dialect) for the exact reports.
DAILY_STOCK_LEVELS_SQL = f"""WITH {GOLD_TABLES_SQL},
base AS (SELECT * FROM g_earliest WHERE date_time IS NOT NULL AND quantity IS NOT NULL),
days AS (
    SELECT b.store_id, b.item_id, b.quantity AS bq, CAST(m.date_time AS DATE) AS day,
           coalesce(sum(m.quantity), 0) AS moved
    FROM base b JOIN g_kept m ON m.store_id = b.store_id AND m.item_id = b.item_id
                              AND m.date_time >= b.date_time
    GROUP BY ALL
    UNION ALL
    SELECT store_id, item_id, quantity, CAST(date_time AS DATE), 0 FROM base),
per_day AS (SELECT store_id, item_id, bq, day, CAST(sum(moved) AS BIGINT) AS moved FROM days GROUP BY ALL)
SELECT store_id, item_id, day, moved,
       CAST(bq + sum(moved) OVER (PARTITION BY store_id, item_id ORDER BY day) AS BIGINT) AS level
FROM per_day"""

COUNT_VARIANCE_SQL = f"""WITH {GOLD_TABLES_SQL},
c AS (SELECT *, lag(date_time) OVER w AS prev_time, lag(quantity) OVER w AS prev_quantity,
             row_number() OVER w AS n
      FROM s_snapshots WHERE date_time IS NOT NULL
      WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date_time, employee_id NULLS FIRST,
                   quantity NULLS FIRST)),
r AS (SELECT c.store_id, c.item_id, c.date_time, c.quantity, c.prev_quantity,
             CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS moved
      FROM c LEFT JOIN g_kept m ON m.store_id = c.store_id AND m.item_id = c.item_id
                                AND m.date_time >= c.prev_time AND m.date_time < c.date_time
      WHERE c.n > 1 GROUP BY ALL)
SELECT store_id, item_id, date_time, quantity, prev_quantity + moved AS expected,
       quantity - (prev_quantity + moved) AS variance FROM r"""

_CORRECTED_CTE = """corrected AS (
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
    LEFT JOIN g_moves m ON m.store_id = b.store_id AND m.item_id = b.item_id
                       AND m.date_time >= b.date_time
    GROUP BY b.store_id, b.item_id, s.name, i.name, b.quantity, b.date_time)"""

BELOW_SAFETY_STOCK_SQL = f"""WITH {GOLD_TABLES_SQL}, {_CORRECTED_CTE}
SELECT c.store_id, c.item_id, c.current_inventory, i.safety_stock_quantity,
       i.safety_stock_quantity - c.current_inventory AS shortfall
FROM corrected c JOIN s_items i ON i.item_id = c.item_id
WHERE c.current_inventory IS NOT NULL AND i.safety_stock_quantity IS NOT NULL
  AND c.current_inventory < i.safety_stock_quantity"""

NEGATIVE_STOCK_SQL = f"""WITH {GOLD_TABLES_SQL}, {_CORRECTED_CTE}
SELECT * FROM corrected WHERE current_inventory < 0"""

STOCK_BY_SUPPLIER_SQL = f"""WITH {GOLD_TABLES_SQL}, {_CORRECTED_CTE}
SELECT i.supplier_id, c.store_id, count(*) AS pairs, CAST(sum(c.current_inventory) AS BIGINT) AS units
FROM corrected c JOIN s_items i ON i.item_id = c.item_id GROUP BY i.supplier_id, c.store_id"""

DAILY_MOVEMENT_BY_TYPE_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT CAST(date_time AS DATE) AS day, store_id, change_type, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM g_enriched WHERE date_time IS NOT NULL GROUP BY ALL"""

SHRINK_BY_STORE_WEEK_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT store_id, CAST(date_trunc('week', date_time) AS DATE) AS week_start, count(*) AS lines,
       CAST(-sum(quantity) AS BIGINT) AS units_lost
FROM g_enriched
WHERE date_time IS NOT NULL AND quantity IS NOT NULL AND change_type IN ('shrink', 'damage')
GROUP BY ALL"""

BOPIS_PICKUPS_BY_STORE_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT store_id, CAST(date_time AS DATE) AS day, count(*) AS lines,
       CAST(-sum(quantity) AS BIGINT) AS units
FROM g_enriched
WHERE date_time IS NOT NULL AND quantity IS NOT NULL AND change_type = 'bopis'
  AND store_name IS DISTINCT FROM 'online'
GROUP BY ALL"""

TOP_MOVING_ITEMS_SQL = f"""WITH {GOLD_TABLES_SQL},
sold AS (SELECT store_id, item_id, item_name, CAST(-sum(quantity) AS BIGINT) AS units
         FROM g_enriched WHERE quantity IS NOT NULL AND change_type = 'sale' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item_id)
                          AS INTEGER) AS rank FROM sold)
SELECT store_id, rank, item_id, item_name, units FROM ranked WHERE rank <= 10"""

BASKET_SIZES_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT trans_id, count(*) AS lines, count(DISTINCT item_id) AS items,
       count(DISTINCT store_id) AS stores, CAST(sum(quantity) AS BIGINT) AS quantity
FROM s_transactions WHERE trans_id <> '' GROUP BY trans_id"""

SLOW_MOVERS_SQL = f"""WITH {GOLD_TABLES_SQL}, {_CORRECTED_CTE},
sales AS (SELECT store_id, item_id, max(CAST(date_time AS DATE)) AS last_sale_day
          FROM g_enriched WHERE date_time IS NOT NULL AND quantity < 0 AND change_type = 'sale'
          GROUP BY store_id, item_id),
as_of AS (SELECT max(last_sale_day) AS d FROM sales)
SELECT c.store_id, c.item_id, c.current_inventory, s.last_sale_day,
       CAST(datediff('day', s.last_sale_day, (SELECT d FROM as_of)) AS INTEGER) AS days_since_sale
FROM corrected c LEFT JOIN sales s ON s.store_id = c.store_id AND s.item_id = c.item_id
WHERE c.current_inventory > 0
  AND (s.last_sale_day IS NULL OR s.last_sale_day <= (SELECT d FROM as_of) - INTERVAL 28 DAY)"""
