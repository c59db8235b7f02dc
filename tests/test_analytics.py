"""Stock and movement analytics against reference SQL or exact brute force."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import analytics
from shelfwise.plans.silver import silver_from_frames
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views

CASES = [
    (analytics.run_daily_stock_levels, analytics.DAILY_STOCK_LEVELS_SQL),
    (analytics.run_count_variance, analytics.COUNT_VARIANCE_SQL),
    (analytics.run_below_safety_stock, analytics.BELOW_SAFETY_STOCK_SQL),
    (analytics.run_negative_stock, analytics.NEGATIVE_STOCK_SQL),
    (analytics.run_stock_by_supplier, analytics.STOCK_BY_SUPPLIER_SQL),
    (analytics.run_daily_movement_by_type, analytics.DAILY_MOVEMENT_BY_TYPE_SQL),
    (analytics.run_shrink_by_store_week, analytics.SHRINK_BY_STORE_WEEK_SQL),
    (analytics.run_bopis_pickups_by_store, analytics.BOPIS_PICKUPS_BY_STORE_SQL),
    (analytics.run_top_moving_items, analytics.TOP_MOVING_ITEMS_SQL),
    (analytics.run_basket_sizes, analytics.BASKET_SIZES_SQL),
    (analytics.run_slow_movers, analytics.SLOW_MOVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck_views(folder), sql)
    assert_same_rows(got, want)


def _silver_tx_sql(body):
    from shelfwise.plans.gold import GOLD_TABLES_SQL
    return f"WITH {GOLD_TABLES_SQL} {body}"


def test_distinct_items_within_bounds(spark, medium):
    got = {(r.store_id, r.day): (r.lines, r.distinct_items)
           for r in analytics.run_approx_distinct_items_per_store_day(spark, medium).collect()}
    exact = duck_views(medium).execute(_silver_tx_sql(
        "SELECT store_id, CAST(date_time AS DATE), count(*), count(DISTINCT item_id) "
        "FROM s_transactions WHERE date_time IS NOT NULL GROUP BY ALL")).fetchall()
    assert len(got) == len(exact)
    close = 0
    for store, day, lines, distinct in exact:
        g_lines, estimate = got[(store, day)]
        assert g_lines == lines and estimate <= lines
        close += abs(estimate - distinct) <= 0.05 * distinct
    assert close >= 0.95 * len(exact)


def test_basket_quantiles_within_rank_bounds(spark, medium):
    got = {r.store_id: r for r in analytics.run_approx_basket_size_quantiles(spark, medium).collect()}
    sizes = duck_views(medium).execute(_silver_tx_sql(
        "SELECT min(store_id), count(*) FROM s_transactions WHERE trans_id <> '' "
        "GROUP BY trans_id")).fetchall()
    per_store: dict[int, list[int]] = {}
    for store, lines in sizes:
        per_store.setdefault(store, []).append(lines)
    assert set(got) == set(per_store)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        assert got[store].baskets == n
        for q, v in ((0.5, got[store].p50), (0.9, got[store].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (store, q, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_frequent_items_cover_heavy_hitters(spark, medium):
    got = {(r.store_id, r.item_id): r.lines for r in analytics.run_approx_frequent_items(spark, medium).collect()}
    exact = duck_views(medium).execute(_silver_tx_sql(
        "SELECT store_id, item_id, n, sum(n) OVER (PARTITION BY store_id) FROM ("
        "SELECT store_id, item_id, count(*) AS n FROM s_transactions GROUP BY store_id, item_id)")).fetchall()
    for store, item, lines, total in exact:
        if lines >= 0.01 * total:
            assert (store, item) in got
        if (store, item) in got:
            assert lines >= 0.005 * total
            assert lines - 0.005 * total <= got[(store, item)] <= lines


def test_forecast_covers_selling_pairs(spark, medium):
    rows = analytics.run_item_demand_forecast(spark, medium).collect()
    assert rows
    days = {r.forecast_day for r in rows}
    assert len(days) == 7
    assert all(r.forecast_units >= 0 for r in rows)


def test_replenishment_covers_shortfall(spark, medium):
    orders = analytics.run_replenishment_orders(spark, medium).collect()
    short = {(r.store_id, r.item_id): r.shortfall for r in analytics.run_below_safety_stock(spark, medium).collect()}
    assert {(r.store_id, r.item_id) for r in orders} == set(short)
    assert all(r.order_quantity >= short[(r.store_id, r.item_id)] for r in orders)


def test_count_accuracy_adds_up_to_recounts(spark, medium):
    rows = analytics.run_count_accuracy_by_employee(spark, medium).collect()
    checked = analytics.run_count_variance(spark, medium).where("variance IS NOT NULL").count()
    assert sum(r.recounts for r in rows) == checked
    assert all(r.exact + r.off <= r.recounts for r in rows)


def test_forecast_beats_a_zero_forecast_on_a_held_out_week(spark, medium):
    from pyspark.sql import functions as F

    from shelfwise.plans.gold import enrich_transactions
    from shelfwise.plans.silver import silver_tables

    silver = silver_tables(spark, medium)
    cut = "2024-03-17"
    forecast = analytics.item_demand_forecast(silver, last_day=cut)
    sales = (enrich_transactions(silver)
             .where(F.col("date_time").isNotNull() & (F.col("quantity") < 0)
                    & (F.col("change_type") == "sale")
                    & (F.to_date("date_time") > F.lit(cut).cast("date"))
                    & (F.to_date("date_time") <= F.date_add(F.lit(cut).cast("date"), 7)))
             .groupBy("store_id", "item_id").agg((-F.sum("quantity")).alias("actual")))
    # Demand is intermittent per day, so the week's total per store and item
    # is compared. The forecast is a mean rate, so it is judged by squared
    # error: it must be closer than forecasting nothing.
    weekly = forecast.groupBy("store_id", "item_id").agg(F.sum("forecast_units").alias("predicted"))
    held_out = weekly.join(sales, ["store_id", "item_id"], "full") \
        .select(F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
                F.coalesce("actual", F.lit(0)).alias("actual"))
    errors = held_out.agg(F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("model"),
                          F.avg(F.col("actual") ** 2).alias("zero")).first()
    assert errors.model < errors.zero


def test_stock_turnover_matches_day_by_day_average(spark, medium):
    import pandas as pd

    got = {(r.store_id, r.item_id, r.month): r for r in analytics.run_stock_turnover(spark, medium).collect()}
    levels = analytics.run_daily_stock_levels(spark, medium).toPandas()
    last = levels["day"].max()
    expected = {}
    for (store, item), frame in levels.groupby(["store_id", "item_id"]):
        frame = frame.sort_values("day")
        days = pd.date_range(frame["day"].min(), last, freq="D")
        daily = frame.set_index(pd.to_datetime(frame["day"]))["level"].reindex(days).ffill()
        for month, values in daily.groupby(daily.index.to_period("M")):
            expected[(store, item, month.start_time.date())] = (len(values), float(values.mean()))
    assert set(got) == set(expected)
    for k, (days, average) in expected.items():
        assert got[k].days == days
        assert abs(got[k].average_stock - average) < 1e-6



def test_days_of_cover_is_stock_over_rate(spark, medium):
    from shelfwise.plans import gold

    rows = analytics.run_stock_days_of_cover(spark, medium).collect()
    counted = gold.run_current_inventory_corrected(spark, medium).where("current_inventory IS NOT NULL")
    assert len(rows) == counted.count()
    for r in rows:
        if r.current_inventory <= 0:
            assert r.days_of_cover == 0.0
        elif r.daily_rate > 0:
            assert abs(r.days_of_cover - r.current_inventory / r.daily_rate) < 1e-9
        else:
            assert r.days_of_cover is None


def _one_item_sold(spark, *sales):
    """Silver tables of one store and item, counted on 15 January 2024, with the given (time, quantity) sales."""
    return silver_from_frames(
        spark.createDataFrame([(1, "north")], "store_id int, name string"),
        spark.createDataFrame([(5, "tea", 9, 10)],
                              "item_id int, name string, supplier_id int, safety_stock_quantity int"),
        spark.createDataFrame([(1, "sale")], "change_type_id int, change_type string"),
        spark.createDataFrame([(f"{{t{k}}}", 5, 1, t, q, 1) for k, (t, q) in enumerate(sales)],
                              "trans_id string, item_id int, store_id int, date_time string, quantity int, "
                              "change_type_id int"),
        spark.createDataFrame([(5, 7, 1, "2024-01-15 10:00:00", 100)],
                              "item_id int, employee_id int, store_id int, date_time string, quantity int"))


def test_turnover_leaves_out_sales_before_the_count(spark):
    silver = _one_item_sold(spark, ("2024-01-03 09:00:00", -40), ("2024-01-15 09:00:00", -30),
                            ("2024-01-20 09:00:00", -20))
    row, = analytics.stock_turnover(silver).collect()
    assert (row.days, row.units_sold) == (6, 20)
    assert abs(row.turnover - 20 / ((5 * 100 + 80) / 6)) < 1e-9


def test_a_sale_dated_in_the_future_does_not_move_the_forecast(spark):
    days = [(f"2024-02-{d:02} {h:02}:00:00", -1) for d in range(1, 29) for h in range(24)]
    rows = analytics.item_demand_forecast(_one_item_sold(spark, *days, ("2031-05-01 09:00:00", -1))).collect()
    assert {r.forecast_day.isoformat()[:7] for r in rows} == {"2024-02", "2024-03"}
    assert abs(sum(r.forecast_units for r in rows) - 7 * 24) < 1e-6
