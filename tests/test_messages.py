"""Message framing, decoding and log checks against a plain-Python Avro reader."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.entities import ALL, ITEM_VERSIONS, ITEMS, SNAPSHOTS, TRANSACTIONS
from shelfwise.plans import messages
from shelfwise.session import new_run_folder, path_exists
from tests import avro_reference as ref
from tests.compare import _norm, assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views


def _log_rows(folder):
    return pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_snapshot_messages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = []
    for m in _log_rows(folder):
        if m["topic"] != SNAPSHOTS.topic or m["value"] is None:
            continue
        values, _ = ref.decode(SNAPSHOTS.fields, m["value"][5:])
        if values is not None:
            want.append((m["partition"], m["offset"], *values))
    got = rows_of_spark(messages.run_decode_messages(spark, folder))
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = {TRANSACTIONS.topic: TRANSACTIONS, SNAPSHOTS.topic: SNAPSHOTS}
    want = []
    for m in _log_rows(folder):
        entity = expected.get(m["topic"])
        if entity is None:
            continue
        v = m["value"] or b""
        if len(v) < 1 or v[0] != 0:
            reason = "bad_magic"
        elif len(v) < 5 or int.from_bytes(v[1:5], "big", signed=True) != entity.value_schema_id:
            reason = "unknown_schema"
        else:
            values, end = ref.decode(entity.fields, v[5:])
            reason = None if values is not None and end == len(v) - 5 else "bad_body"
        if reason:
            want.append((m["topic"], m["partition"], m["offset"], reason))
    got = rows_of_spark(messages.run_quarantine_bad_messages(spark, folder))
    assert_same_rows(got, want)
    assert want, "the log is expected to hold damaged messages"


def test_header_and_log_checks(spark, medium):
    con = duck_views(medium)
    for job, sql in ((messages.run_message_headers, messages.MESSAGE_HEADERS_SQL),
                     (messages.run_duplicate_messages, messages.DUPLICATE_MESSAGES_SQL),
                     (messages.run_offset_gap_check, messages.OFFSET_GAP_CHECK_SQL),
                     (messages.run_union_channels, messages.UNION_CHANNELS_SQL)):
        assert_same_rows(rows_of_spark(job(spark, medium)), rows_of_duck(con, sql))


def test_encoded_transactions_match_reference_writer(spark, medium):
    rows = pq.read_table(os.path.join(medium, "instore_transactions.parquet")).to_pylist()
    want = []
    for r in rows:
        values = [r[c] for c in TRANSACTIONS.columns]
        if any(v is None for v in values):
            continue
        key = [r[c] for c in TRANSACTIONS.key]
        want.append((ref.encode(TRANSACTIONS.key_fields, key, 101).hex(),
                     ref.encode(TRANSACTIONS.fields, values, 102).hex()))
    assert_same_rows(rows_of_spark(messages.run_encode_messages(spark, medium)), want)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.text(max_size=30)), min_size=1, max_size=20))
def test_encode_then_decode_round_trip(spark, rows):
    from pyspark.sql import functions as F

    from shelfwise.functions import avro
    fields = [("a", "int"), ("s", "string")]
    df = spark.createDataFrame(rows, "a int, s string")
    enc = df.select(avro.encode_record(fields, 7).alias("m"))
    dec = avro.decode_fields(enc.withColumn("b", avro.body(F.col("m"))), "b", fields, "d_")
    got = [(r.d_a, r.d_s) for r in dec.where("_avro_ok").collect()]
    assert sorted(got) == sorted(rows)


def test_feed_lateness_against_reference(spark, medium):
    import datetime as dt
    from collections import defaultdict

    from shelfwise.functions.times import EVENT_TIME_PATTERN
    import re

    stats = defaultdict(lambda: [0, 0, None])
    for m in _log_rows(medium):
        if m["topic"] != TRANSACTIONS.topic or m["value"] is None:
            continue
        values, _ = ref.decode(TRANSACTIONS.fields, m["value"][5:])
        if values is None:
            continue
        text = values[3]
        if not re.match(EVENT_TIME_PATTERN, text):
            continue
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        lag = (m["timestamp"] - t) // dt.timedelta(seconds=1)
        key = (values[2], t.astimezone(dt.timezone.utc).date())
        s = stats[key]
        s[0] += 1
        s[1] += lag > 3600
        s[2] = lag if s[2] is None else max(s[2], lag)
    want = [(k[0], k[1], v[0], v[1], v[2]) for k, v in stats.items()]
    assert_same_rows(rows_of_spark(messages.run_feed_lateness(spark, medium)), want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_messages_decode_back_to_the_input_rows(spark, scale):
    from pyspark.sql import functions as F

    from shelfwise.entities import ALL

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    published = messages.run_publish_files(spark, folder)
    for entity in ALL:
        sent = published.where(F.col("topic") == entity.topic)
        decoded = messages.decode_values(sent, entity).where("_avro_exact") \
            .select(*[F.col(f"_f_{c}").alias(c) for c in entity.columns])
        assert decoded.count() == sent.count()
        rows = messages.entity_rows(spark, folder, entity).where(messages.no_null_field(entity))
        assert_same_rows(rows_of_spark(decoded), rows_of_spark(rows))
        keys = messages.decode_values(sent.withColumn("value", F.col("key")),
                                      type(entity)(entity.name, entity.topic, entity.key_fields,
                                                   entity.key, entity.key_schema_id,
                                                   entity.value_schema_id, entity.raw_tables))
        assert keys.where("_avro_exact").count() == sent.count()


def test_header_driven_decoding_covers_every_well_formed_message(spark, medium):
    expected = 0
    for m in _log_rows(medium):
        v = m["value"] or b""
        if len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        entity = {TRANSACTIONS.value_schema_id: TRANSACTIONS,
                  SNAPSHOTS.value_schema_id: SNAPSHOTS}.get(sid)
        if entity is None:
            continue
        values, end = ref.decode(entity.fields, v[5:])
        expected += values is not None and end == len(v) - 5
    got = messages.run_decode_evolving_schema(spark, medium)
    assert got.where("reason IS NULL").count() == expected
    assert got.count() == len(_log_rows(medium))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_history_over_two_record_versions(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_item = {}
    log = pq.read_table(os.path.join(folder, "master_messages.parquet")).to_pylist()
    for m in sorted(log, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        v = m["value"] or b""
        fields = ITEM_VERSIONS.get(int.from_bytes(v[1:5], "big", signed=True))
        if m["topic"] != ITEMS.topic or len(v) < 5 or v[0] != 0 or fields is None:
            continue
        values, end = ref.decode(fields, v[5:])
        if values is None or end != len(v) - 5:
            continue
        item = dict(zip([n for n, _ in fields], values))
        held = (item["name"], item.get("category"), item["supplier_id"], item["safety_stock_quantity"])
        history = by_item.setdefault(item["item_id"], [])
        if history and history[-1]["last"] == held:
            continue
        history.append({"last": held, "at": m["timestamp"], "where": (m["partition"], m["offset"])})
    want = []
    for item_id, history in by_item.items():
        for row, after in zip(history, [*history[1:], None]):
            want.append((item_id, *row["last"], _norm(row["at"]), after and _norm(after["at"]), *row["where"]))
    assert_same_rows(rows_of_spark(messages.run_item_master_history(spark, folder)), want)


def test_each_topic_is_written_to_its_own_folder(spark, small):
    out = new_run_folder(spark, "publish")
    published = messages.publish_files(spark, small, out)
    assert {r.topic for r in published.select("topic").distinct().collect()} == {e.topic for e in ALL}
    assert all(path_exists(spark, f"{out}/messages/topic={e.topic}/_SUCCESS") for e in ALL)
