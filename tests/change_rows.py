"""Building small change-topic tables for tests (all rows are made up)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from rowtide.sources.topics import ENVELOPE_SCHEMA

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def wire(ms: int) -> str:
    """Wire text of an instant given in ms after 2024-01-01T00:00Z, with a +0000 label."""
    t = BASE + timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}+0000"


def ms_value(ms: int) -> int:
    return int((BASE - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1000) + ms


def change_row(offset: int, value, key=None, partition: int = 0, topic: str = "t",
               arrival_s: int | None = None):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    key = (str(offset) if key is None else key)
    key = key.encode() if isinstance(key, str) else key
    ts = datetime(2024, 6, 1) + timedelta(seconds=offset if arrival_s is None else arrival_s)
    return (key, value, topic, partition, offset, ts)


def user_change(offset: int, name, ms: int | None, **kw):
    v = {"ID": offset, "USERNAME": name}
    if ms is not None:
        v["MODIFIED"] = wire(ms)
    return change_row(offset, v, **kw)


def frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
