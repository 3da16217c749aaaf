"""The segmented store against a record-by-record replay."""

import os
import random

import brute
from change_rows import frame, user_change
from rowtide.plans import folder_jobs as J
from rowtide.plans import suppression as S
from rowtide.sources.tables import read_table

FIELDS = ["key", "value", "topic", "partition", "offset", "timestamp"]
MINUTE = 60_000


def positions(df):
    got = [(r.topic, r.partition, r.offset) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_only_kept_records_expire_a_segment(spark):
    # The wire times of user_change start on a full hour.
    minutes = [("ann", 9), ("bob", 20), ("ann", 10), ("ann", 11), ("bob", 5), ("bob", 5)]
    rows = [user_change(i, name, m * MINUTE) for i, (name, m) in enumerate(minutes)]
    assert {p[2] for p in positions(S.dedup_store_segments(frame(spark, rows)))} == {0, 1, 2, 4, 5}


def test_a_dropped_record_does_not_move_the_store(spark):
    # "a" at 21 is dropped for its time at 19, so the segment from 0 to 10 stays live for "b".
    minutes = [("b", 8), ("a", 19), ("a", 21), ("b", 9), ("c", 21), ("b", 9)]
    rows = [user_change(i, name, m * MINUTE) for i, (name, m) in enumerate(minutes)]
    assert {p[2] for p in positions(S.dedup_store_segments(frame(spark, rows)))} == {0, 1, 4, 5}


def test_names_that_expire_each_other_equal_the_replay(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        time = i * 20_000 + rnd.randint(-15, 15) * MINUTE
        rows.append(user_change(i, rnd.choice("aaabcd"), time + 20 * MINUTE, partition=i % 2))
    rows += rows[:50]
    want = brute.dedup_store_segments([dict(zip(FIELDS, r)) for r in rows])
    assert positions(S.dedup_store_segments(frame(spark, rows))) == want


def test_odd_and_empty_topics(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = [r.asDict() for r in read_table(spark, folder, "change_records").collect()]
    assert positions(J.dedup_store_segments(spark, folder)) == brute.dedup_store_segments(rows)
    assert S.dedup_store_segments(frame(spark, [])).count() == 0
