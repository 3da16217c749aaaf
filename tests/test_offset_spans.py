"""Offsets seen by a stream, kept as spans."""

import random

from pyspark.sql import functions as F

from change_rows import frame, user_change
from rowtide.streaming import offset_spans
from rowtide.streaming.dedup_stream import read_stream_output, start_suppression_stream

POSITION = "topic string, partition int, offset bigint"


def test_random_batches_are_told_apart_like_a_set(spark, monkeypatch):
    monkeypatch.setattr(offset_spans, "BLOCK", 50)
    rng, seen = random.Random(1), set()
    spans = spark.createDataFrame([], offset_spans.SPANS)
    for _ in range(6):
        batch = {(rng.choice("ab"), rng.randrange(2), rng.randrange(160)) for _ in range(90)}
        rows = spark.createDataFrame(sorted(batch), POSITION)
        assert {tuple(r) for r in offset_spans.seen_before(rows, spans).collect()} == batch & seen
        seen |= batch
        spans = spark.createDataFrame(offset_spans.with_positions(spans, rows).collect(), offset_spans.SPANS)
        held = [(r.topic, r.partition, o) for r in spans.collect() for o in range(r.first, r.last + 1)]
        assert len(held) == len(seen) and set(held) == seen
        # As few spans as can be: one starts where the offset before is unseen or in another block.
        assert spans.count() == sum(o % 50 == 0 or (t, p, o - 1) not in seen for t, p, o in seen)


def test_a_stream_without_gaps_keeps_one_span(spark, tmp_folder):
    for k in range(5):
        rows = [user_change(i, f"n{i}", None) for i in range(10 * k, 10 * k + 10)]
        rows += [user_change(0, "n0", None)]  # a late copy in every file
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/src")
    start_suppression_stream(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/ckpt",
                             max_files_per_trigger=1).awaitTermination()
    assert sorted(r.offset for r in read_stream_output(spark, f"{tmp_folder}/out").collect()) == list(range(50))
    spans = spark.read.parquet(f"{tmp_folder}/ckpt/suppression/offsets")
    assert spans.groupBy("batch").count().agg(F.max("count")).first()[0] == 1
