"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators.dedup import first_per_key, last_per_key
from shelfwise.operators.ranking import number_within_groups


def _rows(n_hot=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):  # one group holding most rows, with repeated order values
        rows.append(("hot", rnd.randint(0, 200), f"t{rnd.randint(0, 50)}", i))
    for g in ["a", "b", None, "c"]:
        for i in range(rnd.randint(1, 40)):
            rows.append((g, rnd.choice([None, rnd.randint(0, 5)]), f"t{i % 3}", 10_000 + len(rows)))
    return rows


def test_numbering_spreads_hot_group_and_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, s string, id int")
    got = number_within_groups(df, ["g"], [F.col("t").desc_nulls_last(), F.col("s").asc(),
                                           F.col("id").asc()], "n", partitions=16)
    out = {r.id: r.n for r in got.collect()}
    frame = pd.DataFrame(rows, columns=["g", "t", "s", "id"])
    frame["g"] = frame["g"].fillna("\\0null")
    frame["t_key"] = frame["t"].fillna(-1)
    frame = frame.sort_values(["g", "t_key", "s", "id"], ascending=[True, False, True, True])
    frame["n"] = frame.groupby("g").cumcount() + 1
    assert out == dict(zip(frame["id"], frame["n"]))
    hot_parts = (number_within_groups(df, ["g"], [F.col("id").asc()], "n", partitions=16)
                 .where("g = 'hot'").select(F.spark_partition_id()).distinct().count())
    assert hot_parts > 1


def test_numbering_ties_take_consecutive_numbers(spark):
    rows = [("k", 1)] * 50 + [("k", 0)] * 5 + [("j", 1)] * 3
    df = spark.createDataFrame(rows, "g string, t int")
    got = number_within_groups(df, ["g"], [F.col("t").asc()], "n", partitions=4).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.t, r.n))
    assert sorted(n for _, n in by_group["k"]) == list(range(1, 56))
    assert all(n <= 5 for t, n in by_group["k"] if t == 0)
    assert sorted(n for _, n in by_group["j"]) == [1, 2, 3]


def test_first_and_last_per_key_with_null_keys(spark):
    rows = [(None, 3, "x"), (None, 1, "y"), ("a", 2, "p"), ("a", 5, "q"), ("a", 2, "r")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], F.struct("o", "v"), ["v"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], F.struct("o", "v"), ["v"]).collect()}
    assert first == {None: "y", "a": "p"}
    assert last == {None: "x", "a": "q"}
