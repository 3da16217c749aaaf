"""Streams read whole tables, whatever files they lie in and however old their records are."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from change_rows import frame, user_change
from rowtide.plans import folder_jobs as J
from rowtide.streaming.dedup_stream import read_stream_output, start_suppression_stream
from rowtide.streaming.keyed_suppression import read_keyed_output, start_keyed_suppression_stream

POSITION = ["topic", "partition", "offset"]


@pytest.mark.parametrize("job", [J.topic_read_envelope, J.dedup_stream, J.dedup_stream_late_drop,
                                 J.dedup_route_stream, J.dedup_stream_state_store])
def test_parts_give_the_same_rows_as_one_file(spark, data_dir, tmp_folder, job):
    whole = os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(f"{whole}/change_records.parquet")
    table.repartition(4).write.parquet(f"{tmp_folder}/change_records.parquet")
    expected = sorted(tuple(r) for r in job(spark, whole).select(*POSITION).collect())
    assert expected and expected == sorted(tuple(r) for r in job(spark, tmp_folder).select(*POSITION).collect())


def test_metrics_count_every_record_of_a_table_in_parts(spark, data_dir, tmp_folder):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "change_records.parquet"))
    table.repartition(3).write.parquet(f"{tmp_folder}/change_records.parquet")
    seen = J.dedup_stream_metrics(spark, tmp_folder).agg(F.sum("records")).first()[0]
    assert seen == table.where("value is not null").select(*POSITION).distinct().count()


@pytest.mark.parametrize("start, read", [(start_suppression_stream, read_stream_output),
                                         (start_keyed_suppression_stream, read_keyed_output)])
def test_records_of_any_age_arrive_once(spark, tmp_folder, start, read):
    # Untimed records are always kept, so what is missing can only have been lost on the way.
    for k, day in enumerate((20, 21, 10)):
        rows = frame(spark, [user_change(10 * k + i, f"n{i}", None) for i in range(10)])
        rows = rows.withColumn("timestamp", F.lit(datetime(2025, 3, day)).cast("timestamp"))
        rows.unionByName(rows.limit(2)).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/src")
        if k == 0:
            again = rows.limit(3)
    again.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/src")
    start(spark, f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/ckpt",
          max_files_per_trigger=1).awaitTermination()
    assert sorted(r.offset for r in read(spark, f"{tmp_folder}/out").collect()) == list(range(30))
