"""Anchor suppression: worked cases, odd records, laws, and brute-force checks."""

import random

import pytest

import brute
from change_rows import change_row, frame, user_change
from rowtide.operators.ordered import sorted_chunks
from rowtide.operators.suppress import anchor_decisions, chunk_decisions
from rowtide.plans import suppression as S

R = 300_000

# ID (= arrival order), batch, name, ms after 2024-01-01, kept under batch (time order)
CASES = [
    (1, 1, "alice", 0, True), (2, 1, "alice", 240000, False), (3, 1, "alice", 480000, True),
    (4, 1, "heidi", 0, True), (5, 1, "heidi", 300000, False), (6, 1, "heidi", 300001, True),
    (7, 1, "olivia", 600000, True), (8, 1, "victor", 0, True), (9, 1, "victor", 700000, True),
    (10, 1, "Alice", 1000, True), (11, 1, "zoe", 599000, True),
    (12, 2, "alice", 720000, False), (13, 2, "olivia", 360000, False),
    (14, 2, "olivia", 299999, True), (15, 2, "victor", 350000, True),
    (16, 2, "victor", 10000, False), (17, 2, "zoe", 601000, False),
    (18, 2, "alice", 960000, True), (19, 3, "uma", 7200000, True), (20, 4, "uma", 7260000, False),
    (21, 5, "grace", 0, True), (22, 5, "grace", 1000, False), (23, 5, "niaj", 7400000, False),
    (24, 5, "niaj", 7300000, True),
]
# Stream results in arrival order: late rows passed through, or dropped.  The
# watermark moves with every record, so row 10 (1 s, after a row at 700 s) is
# already late and the drop policy discards it.
STREAM_PASS_DROPPED = {2, 5, 12, 13, 16, 17, 20, 24}
STREAM_LATE_DROP_DROPPED = STREAM_PASS_DROPPED | {10, 21, 22}


def case_rows():
    return [user_change(i, name, ms) for i, _, name, ms, _ in CASES]


def test_worked_cases_batch(spark):
    kept = S.dedup_batch(frame(spark, case_rows())).select("offset").collect()
    assert {r.offset for r in kept} == {i for i, *_, k in CASES if k}


def test_minutes_example(spark):
    rows = [user_change(i, "a", m * 60_000) for i, m in enumerate([0, 4, 8, 12, 16])]
    kept = S.dedup_batch(frame(spark, rows)).select("event_ms").collect()
    base = brute.event_ms_of({"MODIFIED": brute_wire(0)})
    assert sorted(r.event_ms - base for r in kept) == [0, 480000, 960000]


def brute_wire(ms):
    from change_rows import wire

    return wire(ms)


def odd_rows():
    # Made-up irregular records: tombstone, literal null, bad JSON, bad and missing
    # times, non-string names, a full repeat and a redelivery at a later offset.
    rows = [
        change_row(100, None),
        change_row(101, "null"),
        change_row(102, "{bad"),
        change_row(103, {"USERNAME": "uma", "MODIFIED": "junk"}),
        change_row(104, {"USERNAME": "uma"}),
        user_change(105, None, 5000),
        user_change(106, "null", 6000),
        user_change(107, 42, 7000),
        user_change(108, "x" * 300, 8000),
        user_change(109, "ünï", 9000),
        user_change(110, "alice", 10000),
        user_change(111, "alice", 10000),
        change_row(112, b"\xff\xfe"),
    ]
    return rows + [rows[-3]]


def test_odd_records_against_brute(spark):
    rows = case_rows() + odd_rows()
    df = frame(spark, rows)
    got = {(r.topic, r.partition, r.offset) for r in S.dedup_batch(df).collect()}
    dicts = [dict(zip(["key", "value", "topic", "partition", "offset", "timestamp"], r)) for r in rows]
    assert got == brute.dedup_batch(dicts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_matches_brute_across_chunk_counts(spark, seed):
    rnd = random.Random(seed)
    n = rnd.choice([40, 400, 1500])
    keys = ["a", "b", "c", "d"][: rnd.randint(1, 4)]
    spread = rnd.choice([20_000, 150_000, 600_000])
    rows = [(rnd.choice(keys), rnd.randint(-5, n) * spread // 10, i) for i in range(n)]
    rows += rows[: n // 7]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    expected = brute.anchor_fold(rows, R)
    for chunks in (1, 3, 17):
        got = {(r.k, r.t, r.i) for r in anchor_decisions(df, ["k"], "t", ["i"], R, chunks)
               .where("kept").collect()}
        assert got == expected, chunks


def test_hot_key_split_over_many_chunks(spark):
    # One key holds most rows, evenly spaced at a fraction of the radius, so the
    # chain never restarts and every chunk boundary depends on the one before.
    rows = [("hot", i * 70_000, i) for i in range(3000)] + [("cold", i * 1_000_000, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    got = {(r.k, r.t, r.i) for r in anchor_decisions(df, ["k"], "t", ["i"], R, 29)
           .where("kept").collect()}
    assert got == brute.anchor_fold(rows, R)


def test_one_sorted_copy_serves_every_radius(spark):
    # Random times plus odd rows: equal times, gaps equal to a radius, exact
    # copies, and an untimed row, which is kept and never anchors.
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(0, 3_000_000), i) for i in range(400)]
    rows += [("a", 60_000, 1000), ("a", 120_000, 1001), ("b", 0, 1002), ("b", 0, 1003)]
    rows += rows[:5]
    rows.append(("c", None, 2000))
    df = spark.createDataFrame(rows, "k string, t long, i long")
    chunks = sorted_chunks(df, ["k", "t", "i"], 5)
    timed = [r for r in rows if r[1] is not None]
    for radius in (60_000, 300_000, 1_800_000):
        got = {(r.k, r.t, r.i) for r in chunk_decisions(chunks, ["k"], "t", ["i"], radius)
               .where("kept").collect()}
        assert got == brute.anchor_fold(timed, radius) | {("c", None, 2000)}, radius


def test_laws_and_idempotence(spark):
    rows = [user_change(i, random.Random(i).choice(["p", "q"]), (i * 37_000) % 2_000_000)
            for i in range(300)]
    kept = S.dedup_batch(frame(spark, rows)).collect()
    by_name = {}
    for r in kept:
        by_name.setdefault(r.name, []).append(r.event_ms)
    for times in by_name.values():
        times.sort()
        assert all(b - a > R for a, b in zip(times, times[1:]))
    again = S.dedup_batch(frame(spark, [rows[r.offset] for r in kept])).count()
    assert again == len(kept)


def test_per_partition_scope_against_brute(spark):
    rows = [user_change(i, "a", i * 50_000, partition=i % 2) for i in range(40)]
    df = frame(spark, rows)
    local = {(r.partition, r.offset) for r in S.dedup_per_input_partition(df).collect()}
    recs = brute.records([dict(zip(["key", "value", "topic", "partition", "offset", "timestamp"], r))
                          for r in rows])
    items = [((name, pos[0], pos[1]), ms, pos[2]) for pos, (_, name, ms) in recs.items()]
    expected = {(k[2], off) for k, _, off in brute.anchor_fold(items, R)}
    assert local == expected
    # The same name in two partitions can keep two records close in time.
    assert len(local) > S.dedup_batch(df).count()


def test_resume_from_saved_anchors(spark):
    base = brute.event_ms_of({"MODIFIED": brute_wire(0)})
    rows = [user_change(i, "a", ms) for i, ms in enumerate([0, 200_000, 700_000, 1_100_000])]
    anchors = spark.createDataFrame([("a", [base + 650_000]), ("b", [base])],
                                    "username string, anchors array<bigint>")
    kept = S.dedup_resume_from_anchors(frame(spark, rows), anchors).collect()
    assert sorted(r.event_ms - base for r in kept) == [0, 1_100_000]
    empty = spark.createDataFrame([], "username string, anchors array<bigint>")
    assert S.dedup_resume_from_anchors(frame(spark, rows), empty).count() == \
        S.dedup_batch(frame(spark, rows)).count()


def test_arrival_order_against_brute(spark):
    rnd = random.Random(7)
    rows = [user_change(i, rnd.choice(["a", "b"]), rnd.randint(0, 40) * 60_000,
                        arrival_s=rnd.randint(0, 10_000)) for i in range(200)]
    dicts = [dict(zip(["key", "value", "topic", "partition", "offset", "timestamp"], r)) for r in rows]
    got = {(r.topic, r.partition, r.offset) for r in S.dedup_arrival_order(frame(spark, rows)).collect()}
    assert got == brute.dedup_arrival(dicts)


def test_audit_counts_sum_to_records(spark):
    rows = case_rows() + odd_rows()
    audit = {r.decision: r.records for r in S.dedup_audit(frame(spark, rows)).collect()}
    positions = {(r[2], r[3], r[4]) for r in rows}
    assert sum(audit.values()) == len(positions)
    assert audit["tombstone"] == 1 and audit["malformed"] == 2 and audit["null_value"] == 1


def test_radius_sweep_laws(spark):
    rows = [user_change(i, "a", i * 45_000) for i in range(100)]
    sweep = sorted((r.radius_ms, r.kept, r.dropped) for r in S.dedup_radius_sweep(frame(spark, rows)).collect())
    kepts = [k for _, k, _ in sweep]
    assert kepts == sorted(kepts, reverse=True)
    assert len({k + d for _, k, d in sweep}) == 1


def test_bursts(spark):
    ms = [0, 100_000, 500_000, 1_000_000, 1_200_000, 1_400_000]
    rows = [user_change(i, "a", m) for i, m in enumerate(ms)]
    base = brute.event_ms_of({"MODIFIED": brute_wire(0)})
    got = sorted((r.start_ms - base, r.end_ms - base, r.records, r.kept)
                 for r in S.user_change_bursts(frame(spark, rows)).collect())
    assert got == [(0, 100_000, 2, 1), (500_000, 500_000, 1, 1), (1_000_000, 1_400_000, 3, 2)]


def test_segment_retention_lets_very_late_records_through(spark):
    # One partition: an anchor at 0, then stream time jumps ahead, so the first
    # segment expires; a late duplicate is emitted and not stored, and so is its
    # own duplicate.
    rows = [user_change(1, "a", 0), user_change(2, "b", 2_000_000),
            user_change(3, "a", 100_000), user_change(4, "a", 150_000),
            user_change(5, "b", 2_100_000)]
    got = {r.offset for r in S.dedup_segment_retention(frame(spark, rows)).collect()}
    assert got == {1, 2, 3, 4}


@pytest.mark.parametrize("step", [1, 2, 7])
def test_dense_hot_key_keeps_chunk_summaries_small(spark, step):
    from rowtide.operators.suppress import _Chunk, _summarise

    import pandas as pd

    # A name with a record every `step` ms for longer than a chunk: every entry
    # candidate gives a different exit, yet the summary stays a few segments.
    n = 700_000 // step
    rows = [("hot", i * step, i) for i in range(n)]
    frame_ = pd.DataFrame(rows, columns=["k", "t", "i"])
    summary = _summarise(_Chunk(frame_, ["k"], "t", ["i"], R), 0)
    assert len(summary["seg_t0"]) <= 4
    df = spark.createDataFrame(rows[: 3000 // step * 10], "k string, t long, i long")
    got = {(r.k, r.t, r.i) for r in anchor_decisions(df, ["k"], "t", ["i"], R, 11)
           .where("kept").collect()}
    assert got == brute.anchor_fold(rows[: 3000 // step * 10], R)


def test_dense_chain_across_many_chunks(spark):
    # Records every 250 ms for 1000 s, in chunks shorter than the radius: every
    # chunk is entered from the previous one's exit.
    rows = [("hot", i * 250, i) for i in range(4000)] + [("x", i * 333, i) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    got = {(r.k, r.t, r.i) for r in anchor_decisions(df, ["k"], "t", ["i"], R, 23)
           .where("kept").collect()}
    assert got == brute.anchor_fold(rows, R)


def test_exported_state_resumes_suppression(spark, tmp_folder):
    base = brute.event_ms_of({"MODIFIED": brute_wire(0)})
    first = [user_change(i, "a", ms) for i, ms in enumerate([0, 400_000, 800_000])]
    S.write_anchor_state(frame(spark, first), f"{tmp_folder}/state")
    state = spark.read.parquet(f"{tmp_folder}/state")
    assert [(r.username, list(r.anchors)) for r in state.collect()] == [
        ("a", [base, base + 400_000, base + 800_000])]
    later = [user_change(10 + i, "a", ms) for i, ms in enumerate([900_000, 1_200_000])]
    kept = S.dedup_resume_from_anchors(frame(spark, later), state).collect()
    assert [r.event_ms - base for r in kept] == [1_200_000]


def test_chunk_count_grows_with_rows(spark, monkeypatch):
    import rowtide.operators.ordered as O

    monkeypatch.setattr(O, "ROWS_PER_CHUNK", 500)
    rows = [("k", i * 100_000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    chunks = O.sorted_chunks(df, ["k", "t", "i"])
    sizes = [r["count"] for r in chunks.groupBy("_chunk").count().collect()]
    assert len(sizes) >= 6 and max(sizes) <= 1000
    got = {(r.k, r.t, r.i) for r in anchor_decisions(df, ["k"], "t", ["i"], R).where("kept").collect()}
    assert got == brute.anchor_fold(rows, R)


def test_names_split_by_time_equal_the_replay(spark):
    rnd = random.Random(11)
    rows = [user_change(i, rnd.choice(["a", "b"]), rnd.choice([0, 3_000_000]) + rnd.randint(0, 30) * 60_000,
                        arrival_s=rnd.randint(0, 10_000), partition=i % 2) for i in range(300)]
    dicts = [dict(zip(["key", "value", "topic", "partition", "offset", "timestamp"], r)) for r in rows]
    got = {(r.topic, r.partition, r.offset) for r in S.dedup_arrival_order(frame(spark, rows)).collect()}
    assert got == brute.dedup_arrival(dicts)
    got = {(r.topic, r.partition, r.offset) for r in S.dedup_segment_retention(frame(spark, rows)).collect()}
    assert got == brute.dedup_segment_retention(dicts)
