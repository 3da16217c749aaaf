"""Plain-Python versions of the record rules, used as test oracles.

They follow the rules record by record over small inputs built by the tests
(or read with pyarrow), with no Spark involved.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

WIRE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$")


def parse_value(raw):
    """(ok, obj): ok is False for tombstones and values that are not UTF-8 JSON."""
    if raw is None:
        return False, None
    try:
        return True, json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return False, None


def name_of(obj):
    if not isinstance(obj, dict) or "USERNAME" not in obj:
        return ""
    u = obj["USERNAME"]
    if u is None:
        return "null"
    if isinstance(u, bool):
        return "true" if u else "false"
    if isinstance(u, str):
        return u
    if isinstance(u, (int, float)):
        return json.dumps(u)
    return ""


def event_ms_of(obj):
    if not isinstance(obj, dict):
        return None
    m = obj.get("MODIFIED")
    if not isinstance(m, str) or not WIRE.match(m):
        return None
    try:
        dt = datetime.strptime(m, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    return _ms_exact(dt)


def _ms_exact(dt):
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000


def records(rows):
    """Distinct decodable records: dict position -> (row, name, event_ms)."""
    out = {}
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in out:
            continue
        ok, obj = parse_value(r["value"])
        if not ok:
            continue
        out[pos] = (r, name_of(obj), event_ms_of(obj))
    return out


def anchor_fold(items, radius):
    """items: (key, time, tiebreak...) tuples; returns the set of kept tuples."""
    kept, last = set(), {}
    for it in sorted(set(items)):
        k, t = it[0], it[1]
        if k in last and t - last[k] <= radius:
            continue
        kept.add(it)
        last[k] = t
    return kept


def dedup_batch(rows, radius=300_000):
    recs = records(rows)
    items = [(name, ms) + pos for pos, (_, name, ms) in recs.items() if ms is not None]
    kept = {it[2:] for it in anchor_fold(items, radius)}
    return {pos for pos, (_, _, ms) in recs.items() if ms is None or pos in kept}


def dedup_arrival(rows, radius=300_000):
    recs = records(rows)
    order = sorted((r["timestamp"],) + pos for pos, (r, _, ms) in recs.items() if ms is not None)
    anchors, kept = {}, set()
    for ts, *pos in order:
        pos = tuple(pos)
        _, name, ms = recs[pos]
        lst = anchors.setdefault(name, [])
        if any(abs(ms - a) <= radius for a in lst):
            continue
        lst.append(ms)
        kept.add(pos)
    return kept | {pos for pos, (_, _, ms) in recs.items() if ms is None}


def dedup_stream(rows, radius=300_000, horizon=600_000, late="pass"):
    """Arrival-order rule with a per-record watermark W = max earlier event time - horizon."""
    recs = records(rows)
    order = sorted((r["timestamp"],) + pos for pos, (r, _, ms) in recs.items())
    anchors, kept, high = {}, set(), None
    for ts, *pos in order:
        pos = tuple(pos)
        _, name, ms = recs[pos]
        if ms is None:
            kept.add(pos)
            continue
        w = None if high is None else high - horizon
        high = ms if high is None else max(high, ms)
        is_late = w is not None and ms < w
        if late == "drop" and is_late:
            continue
        live = [a for a in anchors.get(name, []) if w is None or a + radius >= w] \
            if late == "pass" else anchors.get(name, [])
        if late == "pass":
            anchors[name] = live
        if any(abs(ms - a) <= radius for a in live):
            continue
        kept.add(pos)
        if late == "drop" or not is_late:
            anchors.setdefault(name, []).append(ms)
    return kept


def history_polls(versions, start, polls, hour):
    """Replay hourly cursor polls over a commit log; returns [(poll, ID, MODIFIED)]."""
    distinct = list(dict.fromkeys(versions))
    cursor, out = None, []
    for k in range(1, polls + 1):
        until = start + k * hour
        best = {}
        for v in distinct:
            vid, op, name, modified, committed = v
            if committed > until:
                continue
            rank = (committed, op == "D", modified or datetime.min)
            if vid not in best or rank > best[vid][0]:
                best[vid] = (rank, v)
        emitted = []
        for vid, (_, v) in best.items():
            _, op, name, modified, _ = v
            if op == "D" or modified is None or modified >= until:
                continue
            if cursor is None or (modified, vid) > cursor:
                emitted.append((modified, vid))
        for m, vid in emitted:
            out.append((k, vid, m))
        if emitted:
            top = max(emitted)
            cursor = top if cursor is None else max(cursor, top)
    return out


def history_current_versions(versions, start, polls, hour):
    """Versions that were the table's row (not a delete) at one or more polls."""
    distinct = list(dict.fromkeys(versions))
    current = set()
    for k in range(1, polls + 1):
        until = start + k * hour
        best = {}
        for v in distinct:
            vid, op, name, modified, committed = v
            if committed > until:
                continue
            rank = (committed, op == "D", modified or datetime.min)
            if vid not in best or rank > best[vid][0]:
                best[vid] = (rank, v)
        current |= {v for _, v in best.values() if v[1] != "D"}
    return current


def dedup_segment_retention(rows, radius=300_000, retention=600_000, segment=600_000):
    """Per (topic, partition) in offset order with segment expiry driven by stream time."""
    recs = records(rows)
    by_part = {}
    for pos, (_, name, ms) in recs.items():
        if ms is not None:
            by_part.setdefault(pos[:2], []).append((pos[2], name, ms))
    kept = {pos for pos, (_, _, ms) in recs.items() if ms is None}
    for part, items in by_part.items():
        st, anchors = None, {}
        for off, name, ms in sorted(items):
            st = ms if st is None else max(st, ms)
            min_live = (st - retention) // segment
            live = [a for a in anchors.get(name, []) if a // segment >= min_live]
            anchors[name] = live
            if any(abs(ms - a) <= radius for a in live):
                continue
            kept.add(part + (off,))
            if ms // segment >= min_live:
                live.append(ms)
    return kept


def dedup_store_segments(rows, radius=300_000, segment=600_000):
    """Per (topic, partition) in offset order; only kept records move the store on."""
    recs = records(rows)
    kept, top, stored = set(), {}, {}
    for pos in sorted(recs):
        _, name, ms = recs[pos]
        if ms is not None:
            newest = top.get(pos[:2], ms // segment)
            live = [t for t in stored.get((pos[:2], name), []) if t // segment >= newest - 1]
            if any(abs(ms - t) <= radius for t in live):
                continue
            if ms // segment >= newest - 1:
                live.append(ms)
                top[pos[:2]] = max(newest, ms // segment)
            stored[pos[:2], name] = live
        kept.add(pos)
    return kept
