"""Tables stored by event day: single days are replaced, all others stay."""

import datetime as dt
from shelfwise.operators.dedup import first_per_key
from shelfwise.plans.silver import clean_transactions
from shelfwise.session import new_run_folder, use_utc
from shelfwise.sources.daily import DailyTable

FIRST, LAST = dt.date(2024, 2, 5), dt.date(2024, 2, 11)


def test_days_without_rows_and_rows_without_a_day(spark, tmp_path):
    use_utc(spark)
    rows = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP '2024-01-01 23:59:59'), (2, TIMESTAMP '2024-01-02 00:00:00'), "
                     "(3, CAST(NULL AS TIMESTAMP)) AS t(id, date_time)")
    daily = DailyTable(spark, str(tmp_path), rows.schema)
    assert daily.read().count() == 0
    daily.replace(rows)
    assert sorted(r.id for r in daily.read().collect()) == [1, 2, 3]
    second = dt.date(2024, 1, 2)
    files = daily.read(second, second).inputFiles()
    assert files and all("event_day=2024-01-02" in f for f in files)
    daily.replace(rows.limit(0), second, second)
    assert sorted(r.id for r in daily.read().collect()) == [1, 3]


def test_replacing_days_computes_the_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.sql("SELECT 1 AS n, TIMESTAMP '2024-02-05 10:00:00' AS date_time")
    # A shuffle keeps its rows for the sampling and the write of one query; another query computes them again.
    counted = rows.mapInArrow(passed, rows.schema).repartition("n")
    daily = DailyTable(spark, new_run_folder(spark, "daily"), rows.schema)
    daily.replace(counted)
    assert (seen.value, daily.read().count()) == (1, 1)
    daily.replace(rows.where("n > 1"))
    assert daily.read().count() == 0
