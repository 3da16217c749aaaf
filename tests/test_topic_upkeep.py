"""Erasing deleted users, finding stale keys, repairing the topic (all rows are made up)."""

from datetime import datetime

from pyspark.sql import functions as F

from change_rows import change_row, frame, ms_value, user_change
from rowtide.plans import topic_upkeep as U
from rowtide.sources.topics import ENVELOPE_SCHEMA
from test_reshape import users


def test_records_of_deleted_users_go(spark):
    day = [datetime(2025, 1, d) for d in range(1, 5)]
    versions = spark.createDataFrame(
        [(1, "I", day[0]), (1, "D", day[1]), (2, "D", day[0]), (2, "I", day[1]),
         (3, "U", day[2]), (3, "D", day[2])], "ID bigint, op string, committed_at timestamp")
    rows = [change_row(0, '{"ID":1}', key="9"), change_row(1, None, key="1"), change_row(2, "{bad", key="x"),
            change_row(3, '{"ID":2}', key="2"), change_row(4, '{"ID":4}', key="3"),
            change_row(5, '{"ID":1.0}', key="5"), change_row(6, '{"ID":"1"}', key="7")]
    left = U.erase_deleted_users(frame(spark, rows + rows[2:4]), versions)
    assert sorted(r.offset for r in left.collect()) == [2, 3, 5, 6]
    assert U.erase_deleted_users(left, versions).count() == 4


def test_tasks_that_erase_do_not_grow_with_the_topic(spark, monkeypatch):
    from rowtide.operators import records

    monkeypatch.setattr(records, "ROWS_PER_PART", 5)
    versions = spark.createDataFrame([(1, "D", datetime(2025, 1, 1))], "ID bigint, op string, committed_at timestamp")
    topic = frame(spark, [change_row(k, '{"ID":%d}' % (k % 3), key=str(k % 3)) for k in range(300)])
    left = U.erase_deleted_users(topic, versions).select("offset", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.offset for r in left) == [k for k in range(300) if k % 3 != 1]
    assert len({r.part for r in left}) > 30


def test_keys_behind_their_newest_change(spark):
    rows = [user_change(0, "ann", 0, key="a"), user_change(1, "ann", 100_000, key="a"),
            user_change(2, "ann", 200_000, key="b"), user_change(3, "ann", 250_000, key="a"),
            user_change(4, "bob", 0, key="c"), user_change(5, "bob", 0, key="c"),
            user_change(6, "bob", None, key="c")]
    got = {bytes(r.key).decode(): (r.last_ms, r.kept_ms, r.missed)
           for r in U.stale_after_suppression(frame(spark, rows + rows[1:3])).collect()}
    assert got == {"a": (ms_value(250_000), ms_value(0), 2), "b": (ms_value(200_000), None, 1)}


def test_repaired_topic_matches_the_source(spark):
    source = users(spark)
    topic = frame(spark, [change_row(0, '{"USERNAME":"gone"}', key="987654"), change_row(1, None, key="1")])
    repairs = U.repair_topic_from_source(topic, source)
    assert repairs.where("reason = 'missing_in_source'").select("ID", "value").collect() == [(987654, None)]
    appended = repairs.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic",
        "partition", F.col("ID").alias("offset"), F.lit(datetime(2030, 1, 1)).alias("timestamp"))
    repaired = topic.unionByName(appended.select(*[f.name for f in ENVELOPE_SCHEMA]))
    assert U.repair_topic_from_source(repaired, source).count() == 0
