"""Column functions on edge cases built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import extract_transaction_id, parse_event_time


def test_transaction_ids(spark):
    rows = [("{a}",), ("a",), ("{}",), ("{a}{b}",), (" {X-1} ",), ("}{",), ("{multi\nline}",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(extract_transaction_id("raw")).collect()]
    assert got == ["a", "", "", "a}{b", "X-1", "", "multi\nline"]
    kept = [r[0] for r in df.select(extract_transaction_id("raw", keep_unbraced=True)).collect()]
    assert kept == ["a", "a", "", "a}{b", "X-1", "}{", "multi\nline"]


def test_event_times(spark):
    rows = [("2024-03-01 10:00:00",), ("2024-03-01T10:00:00.000Z",), ("2024-03-01T10:00:00+02:00",),
            ("2024-03-01",), ("03/01/2024",), ("x",), (None,), ("2024-03",), (" 2024-03-01",),
            ("2024-02-30",), ("2024-03-01T10:00:00",), ("2024-03-01 10:00:00Z",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    ten = dt.datetime(2024, 3, 1, 10)
    assert got == [ten, ten, dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1),
                   None, None, None, None, None, None, None, None]


def test_strict_event_times_stop_on_bad_text(spark):
    good = spark.createDataFrame([("2024-03-01",), (None,)], "t string")
    assert good.select(parse_event_time("t", strict=True)).count() == 2
    bad = spark.createDataFrame([("01/03/2024 10:00",)], "t string")
    with pytest.raises(Exception, match="unparseable event time"):
        bad.select(parse_event_time("t", strict=True)).collect()


def test_avro_bytes_match_known_encodings(spark):
    from shelfwise.functions import avro
    rows = [(1, "north"), (64, "café"), (-1, "")]
    df = spark.createDataFrame(rows, "a int, s string")
    got = [r[0] for r in df.select(F.hex(avro.encode_record([("a", "int"), ("s", "string")], 7))).collect()]
    assert got == ["0000000007020A6E6F727468", "000000000780010A636166C3A9", "00000000070100"]
