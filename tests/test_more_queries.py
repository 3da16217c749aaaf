"""More jobs over the odd tables, against plain-Python versions and round trips."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

import brute
from rowtide.plans import folder_jobs as J

R = 300_000


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def table(odd, name):
    return pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def rows(odd):
    return table(odd, "change_records")


def pos(r):
    return (r["topic"], r["partition"], r["offset"])


def distinct(rows):
    out = {}
    for r in rows:
        out.setdefault(pos(r), r)
    return out


def key_id(k):
    if k is None:
        return None
    try:
        s = bytes(k).decode("utf-8")
    except UnicodeDecodeError:
        return None
    return int(s) if s.lstrip("-").isdigit() else None


def latest_per_id(rows, skip_non_objects):
    best = {}
    for r in distinct(rows).values():
        i = key_id(r["key"])
        if i is None:
            continue
        if skip_non_objects and r["value"] is not None:
            ok, obj = brute.parse_value(r["value"])
            if not ok or not isinstance(obj, dict):
                continue
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if i not in best or order > best[i][0]:
            best[i] = (order, r)
    return {i: r for i, (_, r) in best.items()}


def text_field(obj, f):
    v = obj.get(f)
    return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def test_upsert_mirror(spark, odd, rows):
    exp = {}
    for i, r in latest_per_id(rows, True).items():
        if r["value"] is None:
            continue
        obj = json.loads(bytes(r["value"]).decode())
        exp[i] = (text_field(obj, "USERNAME"), text_field(obj, "MODIFIED"), pos(r))
    got = {r.ID: (r.USERNAME, r.MODIFIED, (r.topic, r.partition, r.offset))
           for r in J.upsert_users_mirror(spark, odd).collect()}
    assert got == exp


def test_mirror_merge_is_idempotent(spark, odd):
    from rowtide.plans.topic_reports import merge_into_mirror
    from rowtide.sources.tables import read_table

    changes = read_table(spark, odd, "change_records")
    once = merge_into_mirror(None, changes)
    twice = merge_into_mirror(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_reconcile(spark, odd, rows):
    users = {u["ID"]: u for u in table(odd, "users")}
    latest = latest_per_id(rows, False)
    exp = {}
    for i in set(users) | set(latest):
        r = latest.get(i)
        if i in users and r is None:
            exp[i] = "missing_in_topic"
        elif i in users and r["value"] is None:
            exp[i] = "deleted_in_topic"
        elif i not in users and r["value"] is not None:
            exp[i] = "missing_in_source"
        elif i in users:
            ok, obj = brute.parse_value(r["value"])
            name = users[i]["USERNAME"]
            match = ok and isinstance(obj, dict) and (
                (isinstance(obj.get("USERNAME"), str) and obj["USERNAME"] == name)
                or (obj.get("USERNAME") is None and name is None))
            exp[i] = "match" if match else "differs"
    got = {r.ID: r.status for r in J.reconcile_topic_with_source(spark, odd).collect()}
    assert got == exp


def test_resume_from_group_offsets(spark, odd, rows):
    groups = table(odd, "group_offsets")
    pos_by = {}
    for g in groups:
        if g["group_id"] != "dedup-router":
            continue
        k = (g["topic"], g["partition"])
        order = (g["committed_at"], g["committed_offset"])
        if k not in pos_by or order > pos_by[k][0]:
            pos_by[k] = (order, g["committed_offset"])
    pending = [r for r in rows if (r["topic"], r["partition"]) not in pos_by
               or r["offset"] >= pos_by[(r["topic"], r["partition"])][1]]
    anchors = {a["username"]: list(a["anchors"]) for a in table(odd, "dedup_anchors")}
    recs = brute.records(pending)
    free = [(name, ms) + p for p, (_, name, ms) in recs.items()
            if ms is not None and not any(abs(ms - a) <= R for a in anchors.get(name, []))]
    kept = {it[2:] for it in brute.anchor_fold(free, R)}
    exp = {p for p, (_, _, ms) in recs.items() if ms is None or p in kept}
    got = {(r.topic, r.partition, r.offset) for r in J.resume_from_group_offsets(spark, odd).collect()}
    assert got == exp


def test_dedup_variants(spark, odd, rows):
    recs = brute.records(rows)
    items = [((name, p[0], p[1]), ms, p[2]) for p, (_, name, ms) in recs.items() if ms is not None]
    kept = {(k[1], k[2], off) for k, _, off in brute.anchor_fold(items, R)}
    exp = kept | {p for p, (_, _, ms) in recs.items() if ms is None}
    got = {(r.topic, r.partition, r.offset) for r in J.dedup_per_input_partition(spark, odd).collect()}
    assert got == exp
    got = {(r.topic, r.partition, r.offset) for r in J.dedup_arrival_order(spark, odd).collect()}
    assert got == brute.dedup_arrival(rows)
    got = {(r.topic, r.partition, r.offset) for r in J.reprocess_topic_from_start(spark, odd).collect()}
    assert got == brute.dedup_batch(rows)


def test_bursts_on_odd(spark, odd, rows):
    recs = brute.records(rows)
    kept = brute.dedup_batch(rows)
    by_name = defaultdict(list)
    for p, (_, name, ms) in recs.items():
        if ms is not None:
            by_name[name].append((ms,) + p)
    exp = {}
    for name, items in by_name.items():
        items.sort()
        start = None
        for i, it in enumerate(items):
            if i == 0 or it[0] - items[i - 1][0] > R:
                start = it[0]
                exp[(name, start)] = [start, 0, 0]
            e = exp[(name, start)]
            e[1] = it[0]
            e[2] += 1
        for it in items:
            pass
    kept_count = defaultdict(int)
    for name, items in by_name.items():
        start = None
        for i, it in enumerate(items):
            if i == 0 or it[0] - items[i - 1][0] > R:
                start = it[0]
            kept_count[(name, start)] += it[1:] in kept
    got = {(r.name, r.start_ms): (r.end_ms, r.records, r.kept) for r in J.user_change_bursts(spark, odd).collect()}
    assert got == {k: (v[1], v[2], kept_count[k]) for k, v in exp.items()}


def test_history_reports(spark, odd):
    log = [(v["ID"], v["op"], v["USERNAME"], v["MODIFIED"], v["committed_at"])
           for v in table(odd, "user_versions")]
    polls = brute.history_polls(log, datetime(2025, 3, 3), 720, timedelta(hours=1))
    got = sorted((r.poll, r.ID, r.MODIFIED) for r in J.ingest_history_polls(spark, odd).collect())
    assert got == sorted(polls)
    last = defaultdict(int)
    for k, i, _ in polls:
        last[i] = max(last[i], k)
    deletes = defaultdict(lambda: None)
    for i, op, _, _, c in log:
        if op == "D":
            deletes[i] = c if deletes[i] is None else max(deletes[i], c)
    got = {r.ID: (r.deleted_at, r.last_poll) for r in J.deletes_never_captured(spark, odd).collect()}
    assert got == {i: (d, last.get(i)) for i, d in deletes.items()}


def test_json_encode_and_chain_on_users(spark, odd):
    users = {u["ID"]: u for u in table(odd, "users")}
    epoch = datetime(1970, 1, 1)
    for r in J.json_encode_records(spark, odd).collect():
        u, v = users[r.ID], json.loads(r.value)
        assert list(v) == list(u) and r.key == str(r.ID)
        for k, val in u.items():
            if isinstance(val, datetime):
                assert v[k] == (val - epoch) // timedelta(milliseconds=1)
            elif val is not None and not isinstance(val, dict):
                assert float(v[k]) == float(val) if not isinstance(val, str) else v[k] == val
            elif val is None:
                assert v[k] is None
    for r in J.transform_chain_active(spark, odd).collect():
        v = json.loads(r.value)
        assert list(v)[-3:] == ["extra", "partition", "topic"] and v["partition"] == r.partition == r.ID % 4
        m = users[r.ID]["MODIFIED"]
        assert v["MODIFIED"] == (None if m is None else m.strftime("%Y-%m-%dT%H:%M:%S.") + f"{m.microsecond // 1000:03d}-0400")
    for r in J.transform_chain_scrubbed(spark, odd).collect():
        assert "PASSWORD" not in json.loads(r.value)


def test_table_scan_to_topics(spark, odd):
    got = J.table_scan_to_topics(spark, odd)
    counts = {r.topic: r["count"] for r in got.groupBy("topic").count().collect()}
    assert counts == {f"connect-test{t}": len(table(odd, t)) for t in ("users", "customer", "supplier")}


def test_topic_round_trips(spark, odd, rows):
    from rowtide.plans.record_views import json_decode_records
    from rowtide.sources.tables import read_table

    back = J.avro_roundtrip(spark, odd)
    src = json_decode_records(read_table(spark, odd, "change_records"))
    assert back.schema == src.schema

    def bag(df):
        from collections import Counter

        return Counter(tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
                       for r in df.collect())

    assert bag(back) == bag(src)
    sink = J.topic_sink_partitioned(spark, odd)
    exp = sorted((bytes(r["key"] or b"-"), bytes(r["value"]), r["partition"])
                 for r in distinct(rows).values() if r["value"] is not None)
    got = sorted((bytes(r.key or b"-"), bytes(r.value), r.partition) for r in sink.collect())
    assert got == exp and {r.topic for r in sink.collect()} == {"testout"}
    env = J.topic_read_envelope(spark, odd)
    assert env.count() == len(rows)


def test_missed_late_commits(spark, odd):
    log = [(v["ID"], v["op"], v["USERNAME"], v["MODIFIED"], v["committed_at"])
           for v in table(odd, "user_versions")]
    start, hour = datetime(2025, 3, 3), timedelta(hours=1)
    emitted = {(i, m) for _, i, m in brute.history_polls(log, start, 720, hour)}
    current = brute.history_current_versions(log, start, 720, hour)
    exp = {(v[0], v[3], v[4]) for v in current
           if v[1] in ("I", "U") and v[3] is not None and (v[0], v[3]) not in emitted}
    got = {(r.ID, r.MODIFIED, r.committed_at): r.lag_ms for r in J.missed_late_commits(spark, odd).collect()}
    assert set(got) == exp
    for (i, m, c), lag in got.items():
        assert lag == (c - m) // timedelta(milliseconds=1)


def test_segment_retention(spark, odd, rows):
    got = {(r.topic, r.partition, r.offset) for r in J.dedup_segment_retention(spark, odd).collect()}
    assert got == brute.dedup_segment_retention(rows)


def test_tasks_that_drop_copies_grow_in_number_with_the_rows(spark, monkeypatch):
    from rowtide.operators import records

    rows = spark.range(300).selectExpr("'t' AS topic", "0 AS partition", "id % 100 AS offset")
    monkeypatch.setattr(records, "ROWS_PER_PART", 5)
    found = records.distinct_records(rows)
    assert found.count() == 100
    assert ", 60)" in found._jdf.queryExecution().toString()


def test_partitions_of_many_records_are_not_merged(spark, monkeypatch):
    from rowtide.operators import records

    usual = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(records, "ROWS_PER_PART", 5)
    spark.conf.set("spark.sql.shuffle.partitions", "80")
    try:
        rows = spark.range(300).selectExpr("string(id % 2) AS topic", "int(id % 4) AS partition", "id % 100 AS offset")
        found = records.distinct_records(rows).selectExpr("offset", "spark_partition_id() AS part").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sorted(r.offset for r in found) == list(range(100))
    assert len({r.part for r in found}) > 30
