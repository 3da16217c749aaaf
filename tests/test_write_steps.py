"""Jobs that write: layouts, commit order, quarantine tables and idempotent retries."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from change_rows import change_row, frame, user_change
from rowtide.plans import record_views as V
from rowtide.plans import suppression as S
from rowtide.sources import jdbc
from rowtide.sources.topics import replace_partitions, topic_sink_partitioned, write_topic_folder


def sample(spark):
    # Made-up records, including a tombstone and a malformed value.
    rows = [user_change(i, "ann" if i % 2 else "bob", i * 400_000, partition=i % 3) for i in range(12)]
    rows += [change_row(50, None), change_row(51, "{bad")]
    return frame(spark, rows)


def test_topic_folder_layout_and_retry(spark, tmp_folder):
    out = f"{tmp_folder}/sink"
    df = sample(spark)
    first = topic_sink_partitioned(df, out).count()
    again = topic_sink_partitioned(df, out).count()
    assert first == again == 13
    for path in glob.glob(f"{out}/**/*.parquet", recursive=True):
        parts = dict(p.split("=", 1) for p in os.path.relpath(path, out).split(os.sep)[:-1])
        assert parts["topic"] == "testout"
        assert {r.value is not None for r in spark.read.parquet(path).collect()} == {True}
    by_part = spark.read.parquet(out).groupBy("partition").count().collect()
    assert sum(r["count"] for r in by_part) == 13


def test_replace_partitions_only_touches_written_ones(spark, tmp_folder):
    out = f"{tmp_folder}/t"
    df = sample(spark).where("value is not null").select("key", "value", "topic", "partition")
    write_topic_folder(df, out)
    replace_partitions(df.where("partition = 0"), out)
    assert spark.read.parquet(out).count() == df.count()


def test_flat_table_and_quarantine(spark, tmp_folder):
    V.write_flat_table(sample(spark), f"{tmp_folder}/flat", f"{tmp_folder}/bad")
    assert glob.glob(f"{tmp_folder}/flat/event_date=*")
    assert spark.read.parquet(f"{tmp_folder}/flat").count() == 12
    bad = spark.read.parquet(f"{tmp_folder}/bad").collect()
    assert [(r.offset, r.reason) for r in bad] == [(51, "not_json")]
    V.split_quarantine(sample(spark), f"{tmp_folder}/good", f"{tmp_folder}/bad2")
    assert spark.read.parquet(f"{tmp_folder}/good").count() == 13
    assert spark.read.parquet(f"{tmp_folder}/bad2").count() == 1


def test_scrubbed_topic_has_no_password(spark, tmp_folder):
    rows = [change_row(1, {"ID": 1, "PASSWORD": "made-up", "x": [1, {"y": 2}]}),
            change_row(2, {"ID": 2, "password": "kept-other-case"}), change_row(3, None)]
    assert V.write_scrubbed_topic(frame(spark, rows), f"{tmp_folder}/scrub") == 0


def test_resume_commits_after_output(spark, tmp_folder):
    offsets = f"{tmp_folder}/groups"
    spark.createDataFrame([("g", "t", 0, 3, None, None)],
                          "group_id string, topic string, partition int, committed_offset bigint, "
                          "committed_at timestamp, metadata string") \
        .withColumn("committed_at", F.current_timestamp()).write.parquet(offsets)
    anchors = spark.createDataFrame([], "username string, anchors array<bigint>")
    df = sample(spark)
    out = S.run_resume_from_group_offsets(df, offsets, anchors, "g", f"{tmp_folder}/out")
    assert out.where("partition = 0").agg(F.min("offset")).first()[0] == 3
    assert out.where("partition = 1").agg(F.min("offset")).first()[0] == 1
    latest = (spark.read.parquet(offsets).where("partition = 0")
              .orderBy(F.col("committed_at").desc()).first())
    assert latest.committed_offset == 52


def test_two_resumes_equal_one_run(spark, tmp_folder):
    # Made-up changes of one name every 100 s; the second half arrives after the first run.
    rows = [user_change(i, "ann", i * 100_000, partition=i % 2) for i in range(40)]
    anchors = spark.createDataFrame([], "username string, anchors array<bigint>")
    none = ("group_id string, topic string, partition int, committed_offset bigint, "
            "committed_at timestamp, metadata string")

    def resume(name, records):
        offsets = f"{tmp_folder}/{name}/offsets"
        spark.createDataFrame([], none).write.mode("append").parquet(offsets)
        out = S.run_resume_from_group_offsets(frame(spark, records), offsets, anchors, "g",
                                              f"{tmp_folder}/{name}")
        return {r.offset for r in out.collect()}

    once = resume("once", rows)
    first, second = resume("twice", rows[:18]), resume("twice", rows)
    assert once == set(range(0, 40, 4))
    assert first | second == once and not first & second
    assert resume("twice", rows) == set()
    assert {r.offset for r in spark.read.parquet(f"{tmp_folder}/twice/records").collect()} == once


def test_row_changed_during_a_poll_is_read_by_the_next(spark, tmp_folder, data_dir):
    from datetime import datetime

    from rowtide.plans import source_jobs

    users = spark.read.parquet(f"{data_dir}/sf0.001/users.parquet").where("MODIFIED IS NOT NULL").limit(3)
    table, offsets = f"{tmp_folder}/users", f"{tmp_folder}/offsets"

    def put(day):
        users.withColumn("MODIFIED", F.lit(datetime(2025, 1, day)).cast("timestamp_ntz")) \
            .write.mode("append").parquet(table)

    put(1)
    spark.createDataFrame([], "connector string, offset_key string, offset_value string, "
                              "saved_at timestamp").write.parquet(offsets)

    class Changing:
        """A source whose rows change right after they were read."""

        def where(self, condition):
            read = spark.read.parquet(table).where(condition)

            class Read:
                def checkpoint(self):
                    rows = read.checkpoint()
                    put(2)
                    return rows
            return Read()

    until = datetime(2025, 2, 1)
    poll = lambda source: source_jobs.run_ingest_poll(spark, source, offsets, f"{tmp_folder}/topic", until)
    assert poll(Changing()).time == datetime(2025, 1, 1)
    assert poll(spark.read.parquet(table)).time == datetime(2025, 1, 2)
    assert source_jobs.ingested_records(spark, f"{tmp_folder}/topic").count() == 6


def test_unreadable_cursor_is_an_error(spark):
    saves = spark.sql("SELECT 'c' AS connector, '{}' AS offset_key, '{broken' AS offset_value, "
                      "current_timestamp() AS saved_at")
    with pytest.raises(ValueError):
        jdbc.saved_cursor(saves, "c")
    assert jdbc.saved_cursor(saves, "other").time is None


def test_bulk_polls_append(spark, tmp_folder):
    users = spark.createDataFrame([(1, None), (2, None)], "ID bigint, MODIFIED timestamp_ntz")
    jdbc.append_bulk_polls(users, f"{tmp_folder}/bulk", polls=2)
    got = sorted((r.poll, r.ID) for r in spark.read.parquet(f"{tmp_folder}/bulk").collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_stream_metrics(spark, tmp_folder):
    from rowtide.streaming.dedup_stream import read_stream_metrics, start_suppression_stream

    sample(spark).write.parquet(f"{tmp_folder}/src")
    start_suppression_stream(spark, f"{tmp_folder}/src", f"{tmp_folder}/out",
                             f"{tmp_folder}/ck").awaitTermination()
    m = read_stream_metrics(spark, f"{tmp_folder}/ck").collect()
    assert len(m) == 1 and m[0].records == 13 and m[0].kept == 12 and m[0].state_names >= 1
