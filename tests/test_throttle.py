"""The throttle against a plain replay: files in any order, restarts, late and untimed rows."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.plans.folder_jobs import throttle_events_by_type
from rowtide.streaming.throttle import Throttle, run_throttle

SCHEMA = "id long, name string, ms long"
#: Made up: equal times, a null name, rows without a time, and a row that comes twice.
ROWS = [(1, "a", 0), (2, "a", 5), (3, "a", 11), (4, "a", 12), (5, "b", 3), (6, "b", 3), (7, None, 4), (8, None, 9), (9, "a", None),
        (10, "a", None), (11, "a", 22), (12, "", 4), (13, "b", 40), (14, "a", 33), (3, "a", 11), (9, "a", None)]


def replay(rows, radius):
    kept, last = {r for r in rows if r[2] is None}, {}
    for row in sorted({r for r in rows if r[2] is not None}, key=lambda r: (r[2], r[0])):
        if row[1] not in last or row[2] > last[row[1]] + radius:
            last[row[1]] = row[2]
            kept.add(row)
    return kept


def job(folder, delay=None):
    return Throttle(f"{folder}/out", f"{folder}/state", "name", F.col("ms"), ["id"], 10, delay)


def add_files(spark, folder, parts):
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")


def run(spark, folder, throttle, flush=True):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    run_throttle(stream, throttle, f"{folder}/source", flush)
    return [tuple(r) for r in throttle.kept_rows(spark).collect()]


def test_shuffled_files_and_a_restart_give_the_same_rows(spark, tmp_folder):
    shuffled = ROWS[1::2] + ROWS[::2]
    add_files(spark, tmp_folder, [shuffled[:6]])
    assert {r[2] for r in run(spark, tmp_folder, job(tmp_folder), flush=False)} <= {None}
    add_files(spark, tmp_folder, [shuffled[6:11], shuffled[11:]])
    found = run(spark, tmp_folder, job(tmp_folder))
    assert sorted(found, key=str) == sorted(replay(ROWS, 10), key=str)
    assert sorted(run(spark, tmp_folder, job(tmp_folder)), key=str) == sorted(found, key=str)


def test_rows_come_out_once_their_order_is_certain(spark, tmp_folder):
    timed = sorted((r for r in set(ROWS) if r[2] is not None), key=lambda r: r[2])
    add_files(spark, tmp_folder, [timed[:7]])
    run(spark, tmp_folder, job(tmp_folder, 5), flush=False)
    add_files(spark, tmp_folder, [timed[7:]])
    found = run(spark, tmp_folder, job(tmp_folder, 5), flush=False)
    assert set(found) == {r for r in replay(timed, 10) if r[2] < 35}
    add_files(spark, tmp_folder, [[(99, "z", 1), timed[0]]])
    assert set(run(spark, tmp_folder, job(tmp_folder, 5))) == replay(timed, 10)
    assert [r.id for r in job(tmp_folder).late_rows(spark).collect()] == [99]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_by_type(spark, data_dir, folder):
    rows = pq.read_table(os.path.join(data_dir, folder, "events.parquet"), columns=["event_id", "event_type", "ts"]).to_pylist()
    epoch = datetime(1970, 1, 1)
    ms = lambda t: None if t is None else int((t.replace(tzinfo=None) - epoch).total_seconds() * 1e6 + 0.5) // 1000
    found = [tuple(r) for r in throttle_events_by_type(spark, os.path.join(data_dir, folder)).collect()]
    want = replay([(r["event_id"], r["event_type"], ms(r["ts"])) for r in rows], 300_000)
    assert set(found) == want and (folder == "odd" or len(found) == len(want))
