"""Suppression as a keyed stateful stream with Spark's own watermark.

``applyInPandasWithState`` keeps each name's live anchors in Spark's state
store (RocksDB on clusters that configure it), checkpointed with the query.
Spark's watermark advances between micro-batches, and records behind it are
removed before they reach the function, which is the ``late="drop"`` policy
with a per-batch watermark.  Names share groups of state.  An event-time timeout
removes a group's state once the watermark passes its last anchor plus the radius.

Use ``dedup_stream.start_suppression_stream`` when the watermark must move
with every record; use this operator when state must live in the state store
and a per-batch watermark is acceptable.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowtide.functions import json as J
from rowtide.operators.records import POSITION, event_ms, record_name, with_parsed_value
from rowtide.session import ship_package
from rowtide.sources.topics import read_topic_stream

ARRIVAL = ["timestamp", "topic", "partition", "offset"]

_OUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("event_ms", T.LongType()), T.StructField("value", T.BinaryType()),
])
# The anchors of a group's names, side by side.
_STATE = T.StructType([T.StructField("names", T.ArrayType(T.StringType())),
                       T.StructField("anchors", T.ArrayType(T.LongType()))])
# Names share this many groups, since a call for each name costs far more than its records.
# Stored state depends on the number, so a running stream must keep it.
NAME_GROUPS = 1024


def kept_times(times: list[int], anchors: list[int], radius: int) -> list[bool]:
    """Which times are kept in turn; ``anchors`` is sorted and takes them in.

    Anchors don't expire within a batch, so a hot name has many: the nearest is searched by bisection.
    """
    kept = []
    for t in times:
        near = bisect_left(anchors, t - radius)
        kept.append(near == len(anchors) or anchors[near] > t + radius)
        if kept[-1]:
            insort(anchors, t)
    return kept


def _fold_group(radius: int):
    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        watermark, live = state.getCurrentWatermarkMs(), defaultdict(list)
        for name, anchor in zip(*state.get) if state.exists else ():
            if anchor + radius >= watermark:
                live[name].append(anchor)
        pdf = pd.concat(frames, ignore_index=True).sort_values(ARRIVAL, kind="stable")
        kept = np.zeros(len(pdf), dtype=bool)
        times = pdf["event_ms"].to_numpy()
        for name, rows in pdf.groupby("name", sort=False).indices.items():
            kept[rows] = kept_times(times[rows].tolist(), live[name], radius)
        names = [name for name, anchors in live.items() for _ in anchors]
        anchors = [anchor for anchors in live.values() for anchor in anchors]
        state.update((names, anchors))
        state.setTimeoutTimestamp(max(max(anchors) + radius + 1, watermark + 1))
        yield pdf[kept][[f.name for f in _OUT.fields]]

    return fold


def keyed_suppression(records: DataFrame, radius: int = 300_000,
                      horizon: str = "10 minutes") -> DataFrame:
    """Timed records suppressed per name with state in the state store.

    ``records`` is a stream with position, ``timestamp``, ``name``, ``event_ms``
    (non-null) and ``value``.
    """
    timed = records.withColumn("event_ts", F.timestamp_millis("event_ms")).withColumn(
        "name_group", F.pmod(F.xxhash64("name"), F.lit(NAME_GROUPS)))
    return (timed.withWatermark("event_ts", horizon).groupBy("name_group")
            .applyInPandasWithState(_fold_group(radius), _OUT, _STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_keyed_suppression_stream(spark: SparkSession, source: str | DataFrame, out: str,
                                   checkpoint: str, radius: int = 300_000, horizon: str = "10 minutes",
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True):
    """Read a topic as a stream, suppress per name, write kept records.

    Copies of a record count once, however late they come: the state store keeps the position
    of every record, so use the RocksDB state store for topics that do not fit into memory.

    Untimed records pass straight to the output; values that are not valid JSON
    are left out of it (see ``operators.records.quarantine``).
    """
    ship_package(spark)
    records = read_topic_stream(spark, source, max_files_per_trigger).dropDuplicates(POSITION)
    decoded = with_parsed_value(records.where(F.col("value").isNotNull()))
    recs = decoded.select(*ARRIVAL, "value", record_name().alias("name"),
                          event_ms(F.col("v")).alias("event_ms"))
    timed = keyed_suppression(recs.where(F.col("event_ms").isNotNull()), radius, horizon)
    untimed = recs.where(F.col("event_ms").isNull()).select(*[f.name for f in _OUT.fields])
    writer = (timed.unionByName(untimed).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_keyed_output(spark: SparkSession, out: str) -> DataFrame:
    """The kept records written by the keyed stream."""
    return spark.read.schema(_OUT).parquet(out).select(*POSITION, "name", "event_ms", "value")
