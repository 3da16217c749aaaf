"""Per-record views and reports over the odd tables, against plain-Python versions."""

import json
import os
import unicodedata
from datetime import datetime
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from rowtide.plans import folder_jobs as J

R = 300_000


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def rows(odd):
    return pq.read_table(os.path.join(odd, "change_records.parquet")).to_pylist()


@pytest.fixture(scope="module")
def recs(rows):
    return brute.records(rows)


def kind_of(obj):
    if not isinstance(obj, dict):
        return "null_value" if obj is None else "missing"
    if "USERNAME" not in obj:
        return "missing"
    u = obj["USERNAME"]
    return ("null" if u is None else "boolean" if isinstance(u, bool) else "string"
            if isinstance(u, str) else "number" if isinstance(u, (int, float)) else
            "object" if isinstance(u, dict) else "array")


def obj_of(r):
    return json.loads(bytes(r["value"]).decode("utf-8"))


def test_json_field_text(spark, odd, recs):
    got = {(r.topic, r.partition, r.offset): (r.name, r.kind)
           for r in J.json_field_text(spark, odd).collect()}
    exp = {pos: (name, kind_of(obj_of(r))) for pos, (r, name, _) in recs.items()}
    assert got == exp


def test_extract_event_time(spark, odd, recs):
    got = {(r.topic, r.partition, r.offset): (r.event_ms, r.parsed)
           for r in J.extract_event_time(spark, odd).collect()}
    exp = {pos: (ms if ms is not None else 0, ms is not None) for pos, (_, _, ms) in recs.items()}
    assert got == exp


def text_or_json(obj, field):
    if field not in obj or obj[field] is None:
        return None
    v = obj[field]
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_json_decode_records(spark, odd, recs):
    got = {(r.topic, r.partition, r.offset): r for r in J.json_decode_records(spark, odd).collect()}
    objects = {pos: (r, obj_of(r)) for pos, (r, _, _) in recs.items() if isinstance(obj_of(r), dict)}
    assert set(got) == set(objects)
    for pos, (r, o) in objects.items():
        g = got[pos]
        assert g.ID == int_or_none(o.get("ID"))
        assert g.value_partition == int_or_none(o.get("partition"))
        for col, field in [("USERNAME", "USERNAME"), ("PASSWORD", "PASSWORD"), ("MODIFIED", "MODIFIED"),
                           ("extra", "extra"), ("value_topic", "topic")]:
            exp = text_or_json(o, field)
            val = getattr(g, col)
            if isinstance(o.get(field), (dict, list)):
                assert json.loads(val) == json.loads(exp)
            else:
                assert val == exp, (pos, col)
        assert bytes(g.raw) == bytes(r["value"])
        assert g.key_text == (None if r["key"] is None else bytes(r["key"]).decode("utf-8"))


def upper_initial(name):
    up = name.upper()
    if up == "":
        return 0
    c = up[0]
    return 0 if "A" <= c <= "G" else 1 if "H" <= c <= "N" else 2 if "O" <= c <= "U" else 3


def java_hash(s):
    h = 0
    for unit in [int.from_bytes(s.encode("utf-16-be")[i:i + 2], "big")
                 for i in range(0, len(s.encode("utf-16-be")), 2)]:
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_routing_views(spark, odd, recs):
    init = {(r.topic, r.partition, r.offset): r.out_partition
            for r in J.route_by_initial(spark, odd).collect()}
    assert init == {pos: upper_initial(name) for pos, (_, name, _) in recs.items()}
    hashed = {(r.topic, r.partition, r.offset): (r.hash, r.out_partition)
              for r in J.route_by_hash(spark, odd).collect()}
    exp = {}
    for pos, (_, name, _) in recs.items():
        h = java_hash(name.upper())
        exp[pos] = (h, h % 4)
    assert hashed == exp


def bad_reason(v):
    if v is None:
        return None
    try:
        text = bytes(v).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        json.loads(text)
    except ValueError:
        return "not_json"
    return None


def distinct_rows(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def test_quarantine(spark, odd, rows):
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in J.quarantine_malformed_records(spark, odd).collect()}
    exp = {pos: bad_reason(r["value"]) for pos, r in distinct_rows(rows).items()
           if bad_reason(r["value"])}
    assert got == exp and exp


def test_drop_null_values_keeps_repeats(spark, odd, rows):
    assert J.drop_null_values(spark, odd).count() == sum(r["value"] is not None for r in rows)


def test_scrub_passwords(spark, odd, rows):
    got = {(r.topic, r.partition, r.offset): r.value for r in J.scrub_passwords_backfill(spark, odd).collect()}
    for pos, r in distinct_rows(rows).items():
        v = r["value"]
        ok, obj = brute.parse_value(v)
        if ok and isinstance(obj, dict) and "PASSWORD" in obj:
            new = json.loads(bytes(got[pos]).decode())
            obj.pop("PASSWORD")
            assert list(new.items()) == list(obj.items())
        else:
            assert (got[pos] is None and v is None) or bytes(got[pos]) == bytes(v)


def jtype(v):
    return ("null" if v is None else "boolean" if isinstance(v, bool) else "string"
            if isinstance(v, str) else "number" if isinstance(v, (int, float)) else
            "object" if isinstance(v, dict) else "array")


def test_value_schema_drift(spark, odd, recs):
    exp = Counter()
    for pos, (r, _, _) in recs.items():
        o = obj_of(r)
        if isinstance(o, dict):
            for k, v in o.items():
                exp[(k, jtype(v))] += 1
    got = {(r.field, r.json_type): r.records for r in J.value_schema_drift(spark, odd).collect()}
    assert got == dict(exp)


def test_event_time_parse_failures(spark, odd, recs):
    exp = Counter()
    for pos, (r, _, ms) in recs.items():
        o = obj_of(r)
        if not isinstance(o, dict) or ms is not None:
            continue
        m = o.get("MODIFIED", KeyError)
        exp["missing" if m is KeyError else "null" if m is None else
            "not_string" if not isinstance(m, str) else "unparsable"] += 1
    got = {r.kind: r.records for r in J.event_time_parse_failures(spark, odd).collect()}
    assert got == dict(exp)


def test_hot_keys_and_heavy_hitters(spark, odd, recs):
    counts = Counter(name for _, name, _ in recs.values())
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.name, r.records) for r in J.hot_key_report(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, n, c) for i, (n, c) in enumerate(ranked)]
    hh = {r.name: r.records_estimate for r in J.approx_heavy_hitters(spark, odd).collect()}
    assert {n for n, c in counts.items() if c >= 0.01 * total} <= set(hh)
    assert all(counts[n] >= 0.009 * total and abs(e - counts[n]) <= 0.01 * counts[n] for n, e in hh.items())


def test_username_variant_collisions(spark, odd, recs):
    counts = Counter(name for _, name, _ in recs.values())
    groups = defaultdict(set)
    for n in counts:
        groups[unicodedata.normalize("NFC", n).strip().casefold()].add(n)
    exp = {f: (tuple(sorted(v)), sum(counts[x] for x in v)) for f, v in groups.items() if len(v) > 1}
    got = {r.folded: (tuple(r.variants), r.records) for r in J.username_variant_collisions(spark, odd).collect()}
    assert got == exp


def test_approximate_reports_within_bounds(spark, odd, recs):
    by_hour = defaultdict(list)
    for pos, (r, name, _) in recs.items():
        by_hour[r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(name)
    got = {r.hour: (r.records, r.names_estimate) for r in J.approx_distinct_names_hourly(spark, odd).collect()}
    assert set(got) == set(by_hour)
    for h, names in by_hour.items():
        n, est = got[h]
        assert n == len(names) and abs(est - len(set(names))) <= 0.05 * len(set(names))
    lags = defaultdict(list)
    for pos, (r, _, ms) in recs.items():
        if ms is not None:
            ts = r["timestamp"]
            lags[(pos[0], pos[1])].append(int(ts.timestamp() * 1000) - ms)
    for r in J.approx_event_lag_quantiles(spark, odd).collect():
        vals = sorted(lags[(r.topic, r.partition)])
        n = len(vals)
        assert r.records == n
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            target = -(-q * n // 1)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(positions) <= target + 0.01 * n and max(positions) >= target - 0.01 * n


def test_late_arrivals(spark, odd, recs):
    by_part = defaultdict(list)
    for pos, (r, name, ms) in recs.items():
        if ms is not None and isinstance(obj_of(r), dict):
            by_part[(pos[0], pos[1])].append((pos[2], name, ms))
    exp = {}
    for (t, p), items in by_part.items():
        high = None
        for off, name, ms in sorted(items):
            if high is not None and high - ms > 600_000:
                exp[(t, p, off)] = (name, ms, high - ms)
            high = ms if high is None else max(high, ms)
    got = {(r.topic, r.partition, r.offset): (r.name, r.event_ms, r.lateness_ms)
           for r in J.late_arrivals_report(spark, odd).collect()}
    assert got == exp


def test_flat_table(spark, odd, recs):
    got = {(r.topic, r.partition, r.offset): r for r in J.topic_to_flat_table(spark, odd).collect()}
    assert set(got) == set(recs)
    for pos, (r, name, ms) in recs.items():
        g, o = got[pos], obj_of(r)
        assert g.name == name
        assert (g.event_ts is None) == (ms is None)
        assert g.id == (int_or_none(o.get("ID")) if isinstance(o, dict) else None)
        assert g.has_password == (isinstance(o, dict) and o.get("PASSWORD") is not None)


def test_suppression_reports(spark, odd, rows, recs):
    kept = brute.dedup_batch(rows)
    by_name = defaultdict(lambda: [0, 0])
    for pos, (_, name, _) in recs.items():
        by_name[name][0] += 1
        by_name[name][1] += pos in kept
    got = {r.name: (r.records, r.kept) for r in J.dedup_rate_by_user(spark, odd).collect()}
    assert got == {n: tuple(v) for n, v in by_name.items()}
    parts = Counter(upper_initial(recs[pos][1]) for pos in kept)
    counted = J.route_partition_counts(spark, odd).collect()
    got = {r.out_partition: r.kept for r in counted}
    assert got == {p: parts.get(p, 0) for p in range(4)}
    assert all(abs(r.share - r.kept / len(kept)) < 1e-12 for r in counted)
    audit = {r.decision: r.records for r in J.dedup_audit(spark, odd).collect()}
    assert audit["kept"] == sum(1 for p in kept if recs[p][2] is not None)
    assert sum(audit.values()) == len(distinct_rows(rows))


def test_state_export(spark, odd, rows, recs):
    kept = brute.dedup_batch(rows)
    timed = [ms for _, _, ms in recs.values() if ms is not None]
    w = max(timed) - 600_000
    exp = defaultdict(list)
    for pos in kept:
        _, name, ms = recs[pos]
        if ms is not None and ms + R >= w:
            exp[name].append(ms)
    got = {r.username: list(r.anchors) for r in J.dedup_state_export(spark, odd).collect()}
    assert got == {n: sorted(v) for n, v in exp.items()}


def test_stream_queries_against_replay(spark, odd, rows):
    got = [(r.topic, r.partition, r.offset) for r in J.dedup_stream(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == brute.dedup_stream(rows)
    routed = {(r.topic, r.partition, r.offset): r.out_partition for r in J.dedup_route_stream(spark, odd).collect()}
    recs = brute.records(rows)
    assert routed == {p: upper_initial(recs[p][1]) for p in brute.dedup_stream(rows)}


def test_radius_sweep_and_hourly(spark, odd, rows, recs):
    got = {r.radius_ms: (r.kept, r.dropped) for r in J.dedup_radius_sweep(spark, odd).collect()}
    for radius in (60_000, 300_000, 600_000, 1_800_000):
        kept = len(brute.dedup_batch(rows, radius))
        assert got[radius] == (kept, len(recs) - kept)
    kept = brute.dedup_batch(rows)
    hours = defaultdict(lambda: [0, 0])
    for p, (_, _, ms) in recs.items():
        if ms is not None:
            h = hours[ms // 3_600_000]
            h[0] += 1
            h[1] += p in kept
    epoch = datetime(1970, 1, 1)
    got = {int((r.hour - epoch).total_seconds() // 3600): (r.records, r.kept, r.dropped)
           for r in J.suppression_by_hour(spark, odd).collect()}
    assert got == {h: (n, k, n - k) for h, (n, k) in hours.items()}
