"""Plain-Python replay of the live feed rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from shelfwise.entities import TRANSACTIONS
from shelfwise.functions.times import EVENT_TIME_PATTERN
from tests import avro_reference as ref

HOUR = dt.timedelta(hours=1)


def clean_id(raw: str) -> str:
    i, j = raw.find("{"), raw.rfind("}")
    return raw[i + 1:j] if i != -1 and j > i else ""


def parse_time(text):
    if text is None or not re.match(EVENT_TIME_PATTERN, text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def feed_rows(folder: str) -> list[dict]:
    """Decodable transaction messages, cleaned, in broker order."""
    out = []
    log = pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()
    for m in log:
        if m["topic"] != TRANSACTIONS.topic or m["value"] is None:
            continue
        values, _ = ref.decode(TRANSACTIONS.fields, m["value"][5:])
        if values is None:
            continue
        row = dict(zip(TRANSACTIONS.columns, values))
        row["trans_id"] = clean_id(row["trans_id"])
        row["date_time"] = parse_time(row["date_time"])
        ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        row.update(partition=m["partition"], offset=m["offset"], timestamp=ts,
                   hour=ts.replace(minute=0, second=0, microsecond=0))
        out.append(row)
    out.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    return out


def with_watermarks(rows: list[dict]) -> list[dict]:
    newest: dict = {}
    for r in rows:
        if r["date_time"] is not None:
            h = r["hour"]
            newest[h] = max(newest.get(h, r["date_time"]), r["date_time"])
    marks, running = {}, None
    for h in sorted({r["hour"] for r in rows}):
        marks[h] = None if running is None else running - HOUR
        if h in newest:
            running = newest[h] if running is None else max(running, newest[h])
    for r in rows:
        r["watermark"] = marks[r["hour"]]
        r["late"] = (r["date_time"] is not None and r["watermark"] is not None
                     and r["date_time"] <= r["watermark"])
    return rows


def first_per_key(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["trans_id"], r["item_id"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def dedup_within_watermark(rows: list[dict]) -> list[dict]:
    emitted: dict = {}
    out = []
    for r in sorted(rows, key=lambda r: (r["hour"], r["timestamp"], r["partition"], r["offset"])):
        if r["late"]:
            continue
        k = (r["trans_id"], r["item_id"])
        wm = r["watermark"]
        earlier = emitted.setdefault(k, [])
        if any(t is None or wm is None or t >= wm - HOUR for t in earlier):
            continue
        earlier.append(r["date_time"])
        out.append(r)
    return out


def as_tuple(r: dict) -> tuple:
    return tuple(r[c] for c in TRANSACTIONS.columns)
