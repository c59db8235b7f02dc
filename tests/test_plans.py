"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from shelfwise import session
from shelfwise.plans import gold, operations
from shelfwise.plans.silver import silver_tables, silver_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_inventory_has_no_nested_loop_join(spark, medium):
    plan = _plan(gold.run_current_inventory(spark, medium))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_latest_store_transaction_needs_no_global_sort(spark, medium):
    plan = _plan(gold.run_latest_store_transaction(spark, medium))
    assert "rangepartitioning" not in plan
    assert "Window" not in plan


def test_history_cutoff_reaches_the_scan(spark, medium):
    plan = _plan(gold.run_transaction_history(spark, medium))
    assert "GreaterThan(date_time," in plan


def test_dimension_joins_are_broadcast(spark, medium):
    plan = _plan(gold.run_enrich_transactions(spark, medium))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def _before_the_shuffle(plan: str) -> str:
    return plan.partition("Exchange hashpartitioning")[2]


def test_movement_lines_reach_the_shuffle_unsorted(spark, medium):
    below = _before_the_shuffle(_plan(silver_transactions(spark, medium)))
    assert "FileScan" in below and "Sort" not in below and "Aggregate" not in below


def test_latest_store_transaction_sorts_only_lines_of_the_newest_times(spark, medium):
    plan = _plan(gold.run_latest_store_transaction(spark, medium))
    sorted_rows = plan[plan.index("Sort ["):]
    assert "max(date_time" in sorted_rows


def test_larger_tables_are_shuffled_in_more_partitions(spark, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(f"{tmp_path}/instore_transactions.parquet")
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 100)
    before = spark.conf.get(session.FIRST_PARTITIONS, None)
    try:
        silver_tables(spark, str(tmp_path))
        wanted = int(spark.conf.get(session.FIRST_PARTITIONS))
        assert wanted > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert f", {wanted})" in _plan(spark.range(10).selectExpr("id % 3 AS k").groupBy("k").count())
        session.partition_for_size(spark, 1)
        assert int(spark.conf.get(session.FIRST_PARTITIONS)) == wanted
    finally:
        if before is None:
            spark.conf.unset(session.FIRST_PARTITIONS)
        else:
            spark.conf.set(session.FIRST_PARTITIONS, before)


def test_stock_histories_stay_in_the_partitions_they_start_with(spark, medium):
    periods = operations.run_stockout_periods(spark, medium)
    assert periods.rdd.getNumPartitions() == session.first_partitions(spark)
