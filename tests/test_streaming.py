"""Streaming suppression: batches as files, both late policies, and restarts."""

from pyspark.sql import functions as F

from change_rows import frame, user_change
from rowtide.streaming.dedup_stream import decide, read_stream_output, start_suppression_stream
from rowtide.streaming.topic_copy import read_copied, start_topic_copy
from test_suppression import CASES, STREAM_LATE_DROP_DROPPED, STREAM_PASS_DROPPED


def write_batches(spark, folder, upto=None):
    for b in sorted({c[1] for c in CASES}):
        if upto is not None and b > upto:
            continue
        rows = [user_change(i, name, ms) for i, bb, name, ms, _ in CASES if bb == b]
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/src")


def run(spark, folder, late="pass"):
    q = start_suppression_stream(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ckpt",
                                 late=late, max_files_per_trigger=1)
    q.awaitTermination()
    return read_stream_output(spark, f"{folder}/out")


def test_stream_late_pass(spark, tmp_folder):
    write_batches(spark, tmp_folder)
    kept = {r.offset for r in run(spark, tmp_folder).collect()}
    assert kept == {c[0] for c in CASES} - STREAM_PASS_DROPPED


def test_stream_late_drop(spark, tmp_folder):
    write_batches(spark, tmp_folder)
    kept = {r.offset for r in run(spark, tmp_folder, late="drop").collect()}
    assert kept == {c[0] for c in CASES} - STREAM_LATE_DROP_DROPPED


def test_anchors_expire_within_a_batch():
    for late in ("pass", "drop"):
        anchors, minute = [], 60_000
        for n in range(1000):
            t = 6 * n * minute
            assert decide(anchors, t, t - 16 * minute, 5 * minute, late)
            assert not decide(anchors, t + minute, t - 10 * minute, 5 * minute, late)
            assert len(anchors) <= 4


def test_restart_resumes_state_and_position(spark, tmp_folder):
    write_batches(spark, tmp_folder, upto=1)
    first = {r.offset for r in run(spark, tmp_folder).collect()}
    write_batches_only(spark, tmp_folder, 2)
    everything = run(spark, tmp_folder)
    second = {r.offset for r in everything.collect()} - first
    assert second == {14, 15, 18}
    assert everything.count() == everything.select("offset").distinct().count()


def write_batches_only(spark, folder, batch):
    rows = [user_change(i, name, ms) for i, bb, name, ms, _ in CASES if bb == batch]
    frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/src")


def test_state_holds_only_live_anchors(spark, tmp_folder):
    write_batches(spark, tmp_folder)
    run(spark, tmp_folder)
    state = spark.read.parquet(f"{tmp_folder}/ckpt/suppression/anchors")
    last = state.agg(F.max("batch")).first()[0]
    high = spark.read.parquet(f"{tmp_folder}/ckpt/suppression/high").where(
        F.col("batch") == last).first()["high"]
    for r in state.where(F.col("batch") == last).collect():
        assert all(a + 300_000 >= high - 600_000 for a in r.anchors)


def test_topic_copy_is_exactly_once_across_restart(spark, tmp_folder):
    rows = [user_change(i, "n", i * 1000) for i in range(10)]
    rows += rows[:2]  # full copies stay copies
    frame(spark, rows[:6]).write.mode("append").parquet(f"{tmp_folder}/src")
    start_topic_copy(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/ck").awaitTermination()
    frame(spark, rows[6:]).write.mode("append").parquet(f"{tmp_folder}/src")
    start_topic_copy(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/ck").awaitTermination()
    got = sorted(tuple(r) for r in read_copied(spark, f"{tmp_folder}/out").collect())
    assert got == sorted(rows)


def test_keyed_state_store_stream_with_batch_watermark(spark, tmp_folder):
    from rowtide.streaming.keyed_suppression import read_keyed_output, start_keyed_suppression_stream

    # Spark's watermark moves between micro-batches: rows 21 and 22 of the worked
    # example fall behind it and are removed; row 10 is still ahead of it.
    write_batches(spark, tmp_folder)
    q = start_keyed_suppression_stream(spark, f"{tmp_folder}/src", f"{tmp_folder}/out",
                                       f"{tmp_folder}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    kept = {r.offset for r in read_keyed_output(spark, f"{tmp_folder}/out").collect()}
    assert kept == {c[0] for c in CASES} - (STREAM_PASS_DROPPED | {21, 22})


def test_a_hot_name_with_many_anchors_is_searched_not_scanned():
    from rowtide.streaming.keyed_suppression import kept_times

    class Counted(int):
        compared = 0

        def __lt__(self, other):
            Counted.compared += 1
            return int(self) < int(other)

    anchors = [Counted(400 * n) for n in range(10_000)]
    assert kept_times([400 * 9_999 + 300, 400 * 9_999 + 301, 400 * 9_999 + 300], anchors, 300) == [False, True, False]
    assert len(anchors) == 10_001 and Counted.compared < 100


def test_watermarks_of_a_batch_are_computed_once(spark):
    from pyspark.sql import functions as F

    from rowtide.streaming.dedup_stream import fold_by_name

    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    times = spark.range(100).select(F.expr("string(id % 5)").alias("name"), (F.col("id") * 100_000).alias("event_ms"),
                                    F.col("id").alias("offset"))
    rows = times.selectExpr("name", "timestamp_millis(event_ms) AS timestamp", "'t' AS topic", "0 AS partition", "offset",
                            "event_ms", "event_ms - 600000 AS w")
    found = fold_by_name(rows.mapInPandas(counted, rows.schema), None, 300_000, "pass", times)
    assert {r.name for r in found.where("offset is null").collect()} == set("01234")
    assert seen.value == 100
