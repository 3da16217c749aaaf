"""Duplicate suppression over the change topic read as a stream.

Rule, in arrival order ``(timestamp, topic, partition, offset)``: for a timed
record, the watermark ``W`` is the largest event time of timed records that
arrived before it, minus ``horizon_ms``.  An anchor ``a`` of the record's name
is live while ``a + radius >= W``.  The record is dropped when a live anchor
lies within ``radius`` (inclusive); otherwise it is kept, and stored as an
anchor unless it is late (``event_ms < W``).  Untimed records are always kept.
With ``late="drop"`` late records are discarded instead of tested.

``W`` moves with every record, not once per micro-batch as Spark's own
watermark does, so the job is a ``foreachBatch`` sink that keeps its state in
the shared checkpoint folder next to Spark's source checkpoint:

* the running maximum event time (one number) and the live anchors of every
  name (one row per name) are stored per batch id;
* inside a batch, ``W`` for every record is a global running maximum computed
  with the chunked ordered scan (``operators.ordered.with_max_before``);
* records are hash-partitioned by name and streamed through in arrival order
  together with the name's stored anchors; a name's work per batch is bounded
  by the trigger size;
* output, state and the batch's quarantined values are written to folders
  named by the batch id with overwrite, so a batch replayed after a failure
  replaces its own files: every kept record is written exactly once.

Expired anchors (``a + radius < W`` at the end of a batch) are removed from
state, so state holds only anchors that can still match.  Copies of a record are
told by the offsets seen so far, which are kept as spans (``offset_spans``).  A
batch reads what the last one left, so its cost doesn't grow with the topic.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rowtide.functions import json as J
from rowtide.functions.routing import route_by_initial
from rowtide.operators.ordered import run_starts, with_max_before
from rowtide.operators.records import (
    ENVELOPE,
    POSITION,
    distinct_records,
    event_ms,
    record_name,
    with_parsed_value,
)
from rowtide.session import ship_package
from rowtide.sources.topics import read_topic_stream
from rowtide.streaming.offset_spans import SPANS, as_spans, merged, seen_before, with_positions

ARRIVAL = ["timestamp", "topic", "partition", "offset"]
DEFAULT_RADIUS_MS = 300_000
DEFAULT_HORIZON_MS = 600_000

_FOLD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("anchors", T.ArrayType(T.LongType())),
])
# Stated, since no name may have anchors yet.
_ANCHORS = "name string, anchors array<bigint>"
# The watermark before any timed record has arrived.
_NO_MARK = -(2 ** 62)


def name_islands(times: DataFrame, radius: int) -> DataFrame:
    """Runs of touching time slots of each name: ``name``, ``slot`` and the run's first slot, ``island``.

    A slot is ``radius`` long, so times within the radius lie in one slot or in two that touch, and
    different islands never interact.  Records of one slot count once, so a hot name stays small.
    """
    order = Window.partitionBy("name").orderBy("slot")
    slots = times.select("name", time_slot(radius).alias("slot")).distinct()
    opens = F.coalesce(F.col("slot") - F.lag("slot").over(order) > 1, F.lit(True))
    return slots.withColumn("opens", F.when(opens, F.col("slot"))).select(
        "name", "slot", F.last("opens", ignorenulls=True).over(order).alias("island"))


def time_slot(radius: int) -> Column:
    return F.expr(f"floor(event_ms / {max(radius, 1)}D)").cast("bigint")


def decide(anchors: list[int], t: int, mark: int, radius: int, late: str) -> bool:
    """Whether a record at ``t`` is kept, given its name's sorted live anchors, which are brought up to date."""
    if late == "drop" and t < mark:
        return False
    expired = bisect_left(anchors, mark - radius)
    if expired:
        del anchors[:expired]
    near = bisect_left(anchors, t - radius)
    if near < len(anchors) and anchors[near] <= t + radius:
        return False
    if t >= mark:
        insort(anchors, t)
    return True


def fold_by_name(rows: DataFrame, state: DataFrame | None, radius: int, late: str,
                 times: DataFrame | None = None) -> DataFrame:
    """Decide the batch's timed records per name in arrival order, starting from the stored anchors.

    Gives the positions of dropped records, and rows with a ``name`` and its ``anchors``.  Each name's
    time islands (over the batch's records and its stored anchors together) are decided
    independently, and a hot name is spread over its islands.  The caller merges their anchors.

    ``rows``: name, event_ms, w, timestamp, topic, partition, offset.
    ``state``: name, anchors.
    ``times``: name and event_ms of the same records, if they are stored; ``rows`` is then computed once.
    """
    times = (rows if times is None else times).select("name", "event_ms")
    parts = rows.select("name", F.lit(1).alias("rk"), *ARRIVAL, "event_ms", "w")
    if state is not None:
        stored_times = (state.join(times.select("name").distinct(), "name", "left_semi")
                        .select("name", F.explode("anchors").alias("event_ms")))
        times = times.unionByName(stored_times)
        parts = parts.unionByName(
            stored_times.select(
                "name", F.lit(0).alias("rk"), F.lit(0).cast("timestamp").alias("timestamp"),
                F.lit("").alias("topic"), F.lit(0).alias("partition"),
                F.lit(0).cast("bigint").alias("offset"), "event_ms",
                F.lit(_NO_MARK).cast("bigint").alias("w")))
    ordered = (parts.withColumn("slot", time_slot(radius)).join(name_islands(times, radius), ["name", "slot"])
               .select("name", "island", "rk", *ARRIVAL, "event_ms", "w").repartition("name", "island")
               .sortWithinPartitions("name", "island", "rk", *ARRIVAL))

    def run(batches):
        group, anchors = None, []
        for pdf in batches:
            if not len(pdf):
                continue
            done, dropped = [], np.zeros(len(pdf), dtype=bool)
            starts = np.flatnonzero(run_starts(pdf, ["name", "island"])).tolist()
            names, islands = pdf["name"], pdf["island"]
            times, marks, stored = pdf["event_ms"].tolist(), pdf["w"].tolist(), (pdf["rk"] == 0).tolist()
            for start, end in zip(starts, [*starts[1:], len(pdf)]):
                here = (names.iat[start], islands.iat[start])
                if here != group:
                    if group is not None:
                        done.append((group[0], anchors))
                    group, anchors = here, []
                for i in range(start, end):
                    if stored[i]:
                        insort(anchors, times[i])
                    elif not decide(anchors, times[i], marks[i], radius, late):
                        dropped[i] = True
            yield pdf.loc[dropped, POSITION].assign(name=None, anchors=None)
            yield _anchor_rows(done)
        if group is not None:
            yield _anchor_rows([(group[0], anchors)])

    return ordered.mapInPandas(run, _FOLD_SCHEMA)


def _anchor_rows(done: list[tuple[str, list[int]]]) -> pd.DataFrame:
    rows = pd.DataFrame(done, columns=["name", "anchors"])
    return rows.assign(topic=None, partition=None, offset=None)[_FOLD_SCHEMA.names]


class SuppressionSink:
    """The ``foreachBatch`` function of the streaming suppression job."""

    def __init__(self, out: str, state_dir: str, radius: int = DEFAULT_RADIUS_MS,
                 horizon_ms: int = DEFAULT_HORIZON_MS, late: str = "pass",
                 route: bool = False, keep_columns: list[str] | None = None):
        if late not in ("pass", "drop"):
            raise ValueError("late must be 'pass' or 'drop'")
        self.out, self.state_dir = out.rstrip("/"), state_dir.rstrip("/")
        self.radius, self.horizon, self.late, self.route = radius, horizon_ms, late, route
        self.keep_columns = keep_columns

    # -- state --
    def _load(self, spark: SparkSession, batch_id: int):
        """What the last batch with records left: the largest event time, anchors and seen offsets."""
        for last in range(batch_id - 1, -1, -1):
            def left(name: str, schema: str) -> DataFrame:
                return spark.read.schema(schema).parquet(f"{self.state_dir}/{name}/batch={last}")

            try:
                high = left("high", "high bigint").first()["high"]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue  # nothing arrived in that batch
            return high, left("anchors", _ANCHORS), left("offsets", SPANS)
        return None, None, None

    def _save(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.state_dir}/{name}/batch={batch_id}")

    def _first_arrivals(self, batch: DataFrame, batch_id: int, seen: DataFrame | None) -> DataFrame:
        """The batch's records, once each, without those that an earlier batch had."""
        records, positions = distinct_records(batch.select(*ENVELOPE)), batch.select(*POSITION).distinct()
        if seen is None:
            self._save(merged(as_spans(positions)), "offsets", batch_id)
            return records
        self._save(with_positions(seen, positions), "offsets", batch_id)
        return records.join(seen_before(positions, seen), POSITION, "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark import StorageLevel

        if batch.isEmpty():
            # Nothing arrived (a batch run only to move Spark's watermark): the
            # state of the last batch stays current.
            return
        spark = batch.sparkSession
        ship_package(spark)
        high_prev, state, seen = self._load(spark, batch_id)
        base = self._first_arrivals(batch, batch_id, seen).where(F.col("value").isNotNull())
        # The decoded batch feeds several writes; keep it for the batch's life, with
        # the columns made from the parsed value instead of the value's tree.
        tagged = with_parsed_value(base, out="_v", keep_invalid=True).select(
            "key", "value", *ARRIVAL, F.col("_v").isNotNull().alias("valid"),
            record_name(parsed="_v").alias("name"), event_ms(F.col("_v")).alias("event_ms"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(spark, batch_id, tagged, high_prev, state)
        finally:
            tagged.unpersist()

    def _process(self, spark: SparkSession, batch_id: int, tagged: DataFrame, high_prev,
                 state) -> None:
        import time

        started = time.time()
        radius, horizon = self.radius, self.horizon
        bad = tagged.where(~F.col("valid")).select(
            *POSITION, F.col("value").alias("raw"), J.bad_json_reason(F.col("value")).alias("reason"))
        self._write(bad.withColumn("batch", F.lit(batch_id)), f"{self.out}/quarantine", ["batch"])
        recs = tagged.where("valid").drop("valid")
        timed = recs.where(F.col("event_ms").isNotNull())
        highest = F.greatest(F.lit(high_prev).cast("bigint"), F.col("mb"))
        rows = with_max_before(timed.select(*ARRIVAL, "event_ms", "name"), [], ARRIVAL, "event_ms",
                               out="mb", carry=["name"]).withColumn(
            "w", F.coalesce(highest - horizon, F.lit(_NO_MARK)).cast("bigint"))
        stage = f"{self.state_dir}/stage/batch={batch_id}"
        fold_by_name(rows, state, radius, self.late, timed).write.mode("overwrite").parquet(stage)
        folded = spark.read.schema(_FOLD_SCHEMA).parquet(stage)
        kept = recs.join(folded.where("offset is not null").select(*POSITION), POSITION, "left_anti")
        if self.route:
            kept = kept.withColumn("out_topic", F.lit("testout")).withColumn(
                "out_partition", route_by_initial(F.col("name")))
            parts = ["out_topic", "out_partition", "batch"]
        else:
            parts = ["batch"]
        written, live = Observation(), Observation()
        kept = kept.observe(written, F.count(F.lit(1)).alias("kept"))
        self._write(kept.withColumn("batch", F.lit(batch_id)), f"{self.out}/records", parts)
        batch_high = timed.agg(F.max("event_ms")).first()[0]
        highs = [h for h in (high_prev, batch_high) if h is not None]
        high_end = max(highs) if highs else None
        new_state = (folded.where("offset is null").groupBy("name")
                     .agg(F.sort_array(F.flatten(F.collect_list("anchors"))).alias("anchors")))
        if state is not None:
            new_state = new_state.unionByName(
                state.join(new_state.select("name"), "name", "left_anti"))
        if high_end is not None:
            w_end = high_end - horizon
            new_state = new_state.withColumn(
                "anchors", F.filter("anchors", lambda a: a + radius >= F.lit(w_end)))
        new_state = new_state.where(F.size("anchors") > 0).observe(
            live, F.count(F.lit(1)).alias("names"), F.sum(F.size("anchors")).alias("anchors"))
        self._save(new_state, "anchors", batch_id)
        # One row per batch: records in, records kept, live state, seconds taken.
        row = (batch_id, tagged.count(), written.get["kept"], live.get["names"], live.get["anchors"] or 0,
               round(time.time() - started, 3))
        schema = ("batch bigint, records bigint, kept bigint, state_names bigint, "
                  "state_anchors bigint, seconds double")
        self._write(spark.createDataFrame([row], schema), f"{self.state_dir}/metrics", ["batch"])
        # Last, as it tells that the batch's state is whole.
        self._save(spark.createDataFrame([(high_end,)], "high bigint"), "high", batch_id)

    @staticmethod
    def _write(df: DataFrame, path: str, parts: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))


def start_suppression_stream(spark: SparkSession, source: str | DataFrame, out: str,
                             checkpoint: str, radius: int = DEFAULT_RADIUS_MS,
                             horizon_ms: int = DEFAULT_HORIZON_MS, late: str = "pass",
                             route: bool = False, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the streaming suppression job over a topic.

    ``source`` is a topic folder or a stream in the topic envelope.  ``checkpoint``
    holds Spark's source positions and the job's state; reuse it to resume, take a
    new one to reprocess from the start.  Records of any age are processed, and
    copies of a record (same position) count once, however far apart they come.
    """
    J.accept_repeated_names(spark)
    stream = read_topic_stream(spark, source, max_files_per_trigger)
    sink = SuppressionSink(out, f"{checkpoint.rstrip('/')}/suppression", radius, horizon_ms,
                           late, route)
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/source"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_output(spark: SparkSession, out: str) -> DataFrame:
    """The kept records written by the job (all batches)."""
    return spark.read.parquet(f"{out.rstrip('/')}/records")



def read_stream_metrics(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-batch metrics of a suppression stream: throughput and state size."""
    m = spark.read.parquet(f"{checkpoint.rstrip('/')}/suppression/metrics")
    return m.withColumn("records_per_second", F.col("records") / F.col("seconds"))
