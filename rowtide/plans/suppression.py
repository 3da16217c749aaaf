"""Duplicate suppression over the change topic and the reports built on it.

Records are decoded once (``operators.records``): a valid JSON value, a name
that is never null, and an event time that may be missing.  Untimed records are
always kept and never anchor.  Timed records are decided by the anchor rule
(``operators.suppress``) per exact name, in order of event time and position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.routing import route_by_initial
from rowtide.functions.times import utc_hour
from rowtide.operators.records import (
    ENVELOPE,
    NAME_FIELD,
    POSITION,
    TIME_FIELD,
    decode_records,
    distinct_records,
    event_ms,
    record_name,
    with_parsed_value,
)
from rowtide.operators.ordered import sorted_chunks
from rowtide.operators.segment_store import segment_store_decisions
from rowtide.operators.suppress import (DEFAULT_RADIUS_MS, anchor_decisions, block_near,
                                       chunk_decisions)
from rowtide.session import checkpoint_root
from rowtide.sources.topics import (
    from_group_positions,
    latest_group_positions,
    next_group_positions,
)

OUTPUT_TOPIC = "testout"
KEPT_COLUMNS = ["topic", "partition", "offset", "name", "event_ms", "value"]


def suppression_decisions(records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                          keys: Sequence[str] = ("name",),
                          tiebreak: Sequence[str] = POSITION,
                          saved_anchors: DataFrame | None = None,
                          num_chunks: int | None = None) -> DataFrame:
    """Keep or drop for every record: ``keys``, event_ms, tie-break, ``kept``.

    Untimed records (null event_ms) are kept and never anchor.  One row comes
    out per distinct record, so copies in ``records`` do no harm.
    ``saved_anchors`` (key columns plus ``anchor``) are anchors left by an
    earlier run: they count as kept before any record, so timed records within
    the radius of one are dropped before the fold and never anchor.
    """
    keys, tiebreak = list(keys), list(tiebreak)
    rows = records.select(*keys, "event_ms", *tiebreak)
    blocked = None
    if saved_anchors is not None:
        timed = rows.where(F.col("event_ms").isNotNull())
        free = block_near(timed, saved_anchors, keys, "event_ms", "anchor", radius)
        blocked = (timed.join(free.select(*tiebreak), list(tiebreak), "left_anti")
                   .dropDuplicates(list(tiebreak)).withColumn("kept", F.lit(False)))
        rows = free.unionByName(rows.where(F.col("event_ms").isNull()))
    decided = anchor_decisions(rows, keys, "event_ms", tiebreak, radius, num_chunks)
    if blocked is not None:
        decided = decided.unionByName(blocked)
    return decided


def with_decisions(records: DataFrame, decisions: DataFrame,
                   position: Sequence[str] = POSITION) -> DataFrame:
    """Attach ``kept`` to every record: decided rows by position, untimed rows kept."""
    dec = decisions.select(*position, F.col("kept").alias("_kept"))
    return (records.join(dec, list(position), "left")
            .withColumn("kept", F.coalesce(F.col("_kept"), F.col("event_ms").isNull()))
            .drop("_kept"))


def suppression_flags(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                      keys: Sequence[str] = ("name",), tiebreak: Sequence[str] = POSITION,
                      saved_anchors: DataFrame | None = None, name_field: str = NAME_FIELD,
                      time_field: str = TIME_FIELD) -> DataFrame:
    """Position, ``name``, ``event_ms`` and ``kept`` of every decodable record.

    One row per distinct record, without the key and value bytes: reports that
    only count or group decisions use this and skip the shuffle that joins the
    envelope back.
    """
    narrow = decode_records(change_records, name_field, time_field, keep=list(POSITION),
                            distinct=False)
    decisions = suppression_decisions(narrow, radius, keys, tiebreak, saved_anchors)
    return decisions.select(*POSITION, "name", "event_ms", "kept")


def suppressed(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
               keys: Sequence[str] = ("name",), tiebreak: Sequence[str] = POSITION,
               saved_anchors: DataFrame | None = None, name_field: str = NAME_FIELD,
               time_field: str = TIME_FIELD) -> DataFrame:
    """Every decodable record with ``name``, ``event_ms`` and its ``kept`` decision.

    Values are parsed once: the ordered scan carries name, time and position of
    every decodable record and decides each of them; the envelope columns join
    back by position from the de-duplicated raw rows, which are never parsed.
    """
    flags = suppression_flags(change_records, radius, keys, tiebreak, saved_anchors,
                              name_field, time_field)
    raw = distinct_records(change_records.select(*ENVELOPE))
    return raw.join(flags, POSITION)


def dedup_batch(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                name_field: str = NAME_FIELD, time_field: str = TIME_FIELD) -> DataFrame:
    """Kept records of the whole table under per-name suppression.

    The dedup key and event time are read from the value fields ``name_field``
    and ``time_field``; the radius is inclusive.
    """
    return (suppressed(change_records, radius, name_field=name_field, time_field=time_field)
            .where("kept").select(*KEPT_COLUMNS))


def dedup_per_input_partition(change_records: DataFrame,
                              radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Suppression scoped to (name, topic, partition), ordered by event time and offset."""
    return (suppressed(change_records, radius, keys=("name", "topic", "partition"),
                       tiebreak=("offset",)).where("kept").select(*KEPT_COLUMNS))


def saved_anchor_rows(anchors_table: DataFrame) -> DataFrame:
    """The saved state table (username, anchors array) as one row per anchor."""
    return anchors_table.select(F.col("username").alias("name"),
                                F.explode("anchors").alias("anchor"))


def dedup_resume_from_anchors(change_records: DataFrame, anchors_table: DataFrame,
                              radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Suppression that starts from the anchors an earlier run saved."""
    return (suppressed(change_records, radius, saved_anchors=saved_anchor_rows(anchors_table))
            .where("kept").select(*KEPT_COLUMNS))


def decision_labels(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """One decision per distinct record: tombstone, malformed, null_value, bad_time,
    kept or duplicate.

    Records without an event time get their label while they are parsed.  It rides
    through the ordered scan, which decides the timed ones and drops copies, so
    nothing is joined back.
    """
    v, ms = F.col("v"), event_ms(F.col("v"))
    untimed = (F.when(F.col("value").isNull(), "tombstone").when(v.isNull(), "malformed")
               .when(F.is_variant_null(v), "null_value").when(ms.isNull(), "bad_time"))
    rows = with_parsed_value(change_records, keep_invalid=True).select(
        *POSITION, F.coalesce(record_name(), F.lit("")).alias("name"), ms.alias("event_ms"),
        untimed.alias("label"))
    decided = suppression_decisions(rows, radius, tiebreak=[*POSITION, "label"])
    label = F.coalesce("label", F.when(F.col("kept"), "kept").otherwise("duplicate"))
    return decided.select(*POSITION, label.alias("decision"))


def dedup_audit(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Count of records per decision."""
    return (decision_labels(change_records, radius).groupBy("decision")
            .agg(F.count(F.lit(1)).alias("records")))


def dedup_radius_sweep(change_records: DataFrame,
                       radii: Sequence[int] = (60_000, 300_000, 600_000, 1_800_000)) -> DataFrame:
    """Kept and dropped counts for several radii, to choose one.

    The narrow decoded records are range-partitioned, sorted and checkpointed
    once; every radius folds the same chunks, so values are parsed and rows
    shuffled once for the whole sweep.
    """
    cols = ["name", "event_ms", *POSITION]
    records = decode_records(change_records, keep=list(POSITION), distinct=False)
    chunks = sorted_chunks(records.select(*cols), cols)
    parts = []
    for r in radii:
        counts = (chunk_decisions(chunks, ["name"], "event_ms", POSITION, radius=r)
                  .agg(F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("dropped"))
                  .select(F.lit(r).cast("bigint").alias("radius_ms"), "kept", "dropped"))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_rate_by_user(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Per name: records, kept, dropped and the share dropped."""
    return (suppression_flags(change_records, radius).groupBy("name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("kept").cast("long")).alias("kept"))
            .withColumn("dropped", F.col("records") - F.col("kept"))
            .withColumn("drop_rate", F.col("dropped") / F.col("records")))


def suppression_by_hour(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Per UTC hour of event time: timed records, kept and dropped."""
    return (suppression_flags(change_records, radius).where(F.col("event_ms").isNotNull())
            .groupBy(utc_hour(F.col("event_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("kept").cast("long")).alias("kept"))
            .withColumn("dropped", F.col("records") - F.col("kept")))


def routed(kept: DataFrame) -> DataFrame:
    """Kept records with their output topic and partition by initial."""
    return kept.withColumn("out_topic", F.lit(OUTPUT_TOPIC)).withColumn(
        "out_partition", route_by_initial(F.col("name")))


def route_partition_counts(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                           num_partitions: int = 4) -> DataFrame:
    """Kept records per output partition (all partitions listed) and their share."""
    spark = change_records.sparkSession
    counts = (suppression_flags(change_records, radius).where("kept")
              .groupBy(route_by_initial(F.col("name")).alias("out_partition"))
              .agg(F.count(F.lit(1)).alias("kept")))
    parts = spark.range(num_partitions).select(F.col("id").cast("int").alias("out_partition"))
    total = counts.agg(F.sum("kept")).scalar()
    return (parts.join(counts, "out_partition", "left")
            .withColumn("kept", F.coalesce("kept", F.lit(0)).cast("bigint"))
            .withColumn("share", F.when(total > 0, F.col("kept") / total).otherwise(F.lit(0.0))))


def reprocess_topic_from_start(change_records: DataFrame,
                               radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """The stream job re-run as a batch from the first offsets with fresh state."""
    return (routed(suppressed(change_records, radius).where("kept"))
            .select(*POSITION, "key", "value", "out_topic", "out_partition"))


def write_reprocessed_topic(change_records: DataFrame, out: str,
                            radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Reprocess the topic from its start into ``out``, replacing that folder as a whole."""
    reprocess_topic_from_start(change_records, radius).write.mode("overwrite").parquet(out)
    return change_records.sparkSession.read.parquet(out)


def dedup_state_export(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                       horizon_ms: int = 600_000) -> DataFrame:
    """Live anchors per name after a batch run, in the saved-state layout.

    An anchor is live when ``anchor + radius`` reaches the watermark: the
    largest event time minus ``horizon_ms``.
    """
    cols = ["name", "event_ms", *POSITION]
    records = decode_records(change_records, keep=list(POSITION), distinct=False)
    chunks = sorted_chunks(records.select(*cols), cols)
    # The largest event time comes from the checkpointed chunks with a plain
    # aggregate, so the decision pass runs once.
    watermark = chunks.agg(F.max("event_ms") - horizon_ms).scalar()
    live = (chunk_decisions(chunks, ["name"], "event_ms", POSITION, radius)
            .where(F.col("kept") & (F.col("event_ms") + radius >= watermark)))
    return live.groupBy(F.col("name").alias("username")).agg(
        F.sort_array(F.collect_list("event_ms")).alias("anchors"))


def user_change_bursts(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Bursts of each name's timed records, cut at gaps above the radius.

    Built from the suppression decisions alone (name, time, position, kept), so
    values are parsed once and never re-read; ``kept`` rides through the burst
    scan.
    """
    from rowtide.operators.bursts import burst_starts

    narrow = decode_records(change_records, keep=list(POSITION), distinct=False)
    decided = (suppression_decisions(narrow, radius).where(F.col("event_ms").isNotNull())
               .select("name", "event_ms", *POSITION, "kept"))
    tagged = burst_starts(decided, ["name"], "event_ms", [*POSITION, "kept"], radius)
    return (tagged.groupBy("name", "start_ms")
            .agg(F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("records"),
                 F.count_if("kept").alias("kept")))


def dedup_rows(rows: DataFrame, key: str, time: str, tiebreak: Sequence[str],
               radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Kept rows of any flat table under the anchor rule on ``key`` and ``time``.

    Full repeats count once.  When the table has no columns besides the key,
    time and tie-break, the ordered scan's output is the result; otherwise the
    kept rows join back to the de-duplicated table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = keys + [time, *tiebreak]
    if set(rows.columns) <= set(cols):
        dec = anchor_decisions(rows.select(*cols), keys, time, tiebreak, radius)
        return dec.where("kept").select(*rows.columns)
    distinct = rows.dropDuplicates()
    dec = anchor_decisions(distinct.select(*cols), keys, time, tiebreak, radius)
    return distinct.join(dec.where("kept").select(*cols), cols, "left_semi")


def dedup_route_rows(rows: DataFrame, key: str, time: str, tiebreak: Sequence[str],
                     radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Kept rows of a flat change table, each with its output partition by initial."""
    kept = dedup_rows(rows, key, time, tiebreak, radius)
    return kept.select(*rows.columns, route_by_initial(F.col(key)).alias("out_partition"))


def arrival_order_decisions(records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                            arrival: Sequence[str] = ("timestamp", "topic", "partition", "offset"),
                            ) -> DataFrame:
    """Keep or drop for timed records replayed in arrival order.

    A record is dropped when any earlier-arrived kept record of its name lies
    within the radius, before or after it in event time; nothing expires.
    Records can only meet within the radius, so a name's time islands (bursts
    separated by gaps above the radius, found with the chunked scan) are
    decided independently: rows are grouped by (name, island) and streamed
    through in arrival order.  Kept anchors of a name are more than a radius
    apart, so a dictionary of radius-wide time buckets holds at most one anchor
    per bucket and each test looks at three buckets.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    from rowtide.operators.bursts import island_groups
    from rowtide.session import ship_package

    ship_package(records.sparkSession)
    arrival = list(arrival)
    timed = (records.where(F.col("event_ms").isNotNull())
             .select("name", "event_ms", *arrival).dropDuplicates(list(POSITION)))
    extra = [c for c in arrival if c not in POSITION]
    grouped = island_groups(timed, ["name"], "event_ms", [*POSITION, *extra], radius)
    ordered = (grouped.repartition("name", "_island")
               .sortWithinPartitions("name", "_island", *arrival))
    schema = T.StructType([timed.schema["topic"], timed.schema["partition"],
                           timed.schema["offset"], T.StructField("kept", T.BooleanType())])

    def decide(batches):
        current, buckets = None, {}
        for pdf in batches:
            groups = list(zip(pdf["name"].tolist(), pdf["_island"].tolist()))
            times = pdf["event_ms"].to_numpy(dtype=np.int64).tolist()
            kept = np.zeros(len(groups), dtype=bool)
            for i, (group, t) in enumerate(zip(groups, times)):
                if group != current:
                    current, buckets = group, {}
                b = t // radius
                near = any(abs(t - a) <= radius for a in
                           (buckets.get(b - 1), buckets.get(b), buckets.get(b + 1)) if a is not None)
                if not near:
                    kept[i] = True
                    buckets[b] = t
            yield pd.DataFrame({"topic": pdf["topic"], "partition": pdf["partition"],
                                "offset": pdf["offset"], "kept": kept})

    return ordered.mapInPandas(decide, schema)


def dedup_arrival_order(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Kept records when the out-of-order log is replayed in arrival order."""
    records = decode_records(change_records)
    narrow = decode_records(change_records, keep=[*POSITION, "timestamp"], distinct=False)
    decisions = arrival_order_decisions(narrow, radius)
    return with_decisions(records, decisions).where("kept").select(*KEPT_COLUMNS)


def resume_from_group_offsets(change_records: DataFrame, group_offsets: DataFrame,
                              anchors_table: DataFrame, group_id: str,
                              radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Suppress and route the records after a group's committed positions, starting
    from the saved anchors."""
    pending = from_group_positions(change_records, group_offsets, group_id)
    kept = suppression_flags(pending, radius,
                             saved_anchors=saved_anchor_rows(anchors_table)).where("kept")
    return kept.select(*POSITION, "name", route_by_initial(F.col("name")).alias("out_partition"))


def run_resume_from_group_offsets(change_records: DataFrame, group_offsets_path: str,
                                  anchors_table: DataFrame, group_id: str, out: str,
                                  radius: int = DEFAULT_RADIUS_MS,
                                  horizon_ms: int = 600_000) -> DataFrame:
    """Suppress and route what arrived since a group's last commit, then commit.

    Each run writes its kept records and the anchors that are still live to folders
    of its own, ``out/records/run=...`` and ``out/anchors/run=...``.  A run is named
    by the positions it starts from, so a retry replaces what a failed run left.
    The commit comes last and names the run in its metadata; the next run takes
    its anchors from there.  The first run takes them from ``anchors_table``.

    Records that arrive during the run wait for the next one.  Returns the kept
    records of this run.
    """
    spark = change_records.sparkSession
    checkpoint_root(spark)
    offsets = spark.read.parquet(group_offsets_path)
    start = F.to_json(F.sort_array(F.collect_list(F.struct("topic", "partition", "committed_offset"))))
    run = "run=" + latest_group_positions(offsets, group_id).agg(F.sha2(start, 256)).first()[0][:16]
    last = (offsets.where((F.col("group_id") == group_id) & F.col("metadata").startswith("run="))
            .agg(F.max_by("metadata", "committed_at")).first()[0])
    anchors = saved_anchor_rows(spark.read.parquet(f"{out}/anchors/{last}") if last else anchors_table)

    pending = from_group_positions(change_records, offsets, group_id)
    # One row per topic partition, fixed now: the topic may grow while the run goes on.
    commits = next_group_positions(pending, group_id, note=run).checkpoint()
    ends = commits.select("topic", "partition", F.col("committed_offset").alias("_end"))
    pending = (pending.join(F.broadcast(ends), ["topic", "partition"])
               .where(F.col("offset") < F.col("_end")).drop("_end"))
    flags = suppression_flags(pending, radius, saved_anchors=anchors).where("kept")
    (flags.select(*POSITION, "name", route_by_initial(F.col("name")).alias("out_partition"), "event_ms")
     .write.mode("overwrite").parquet(f"{out}/records/{run}"))

    kept = spark.read.parquet(f"{out}/records/{run}")
    live = (kept.where(F.col("event_ms").isNotNull())
            .select("name", F.col("event_ms").alias("anchor")).unionByName(anchors))
    watermark = live.agg(F.max("anchor") - horizon_ms).scalar()
    (live.where(F.col("anchor") + radius >= watermark).groupBy(F.col("name").alias("username"))
     .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
     .write.mode("overwrite").parquet(f"{out}/anchors/{run}"))
    commits.write.mode("append").parquet(group_offsets_path)
    return kept


SEGMENT_MS = 600_000
RETENTION_MS = 600_000


def segment_retention_decisions(records: DataFrame, radius: int = DEFAULT_RADIUS_MS,
                                retention_ms: int = RETENTION_MS,
                                segment_ms: int = SEGMENT_MS) -> DataFrame:
    """Keep or drop for timed records with state scoped to each input partition and
    expired by segments of stream time, as a segmented window store does.

    Stream time of a partition is the largest event time seen so far in offset
    order (the record's own included).  Anchors live in segments of
    ``segment_ms``; a segment is live while its number is at least that of
    ``stream_time - retention_ms``.  A record is dropped when a live anchor of
    its name in its partition lies within the radius; a kept record is stored
    only when its own segment is live.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import types as T

    from rowtide.operators.bursts import island_groups
    from rowtide.operators.ordered import with_max_before
    from rowtide.session import ship_package

    ship_package(records.sparkSession)
    timed = records.where(F.col("event_ms").isNotNull()).select("name", "event_ms", *POSITION)
    high = with_max_before(timed.select(*POSITION, "event_ms"), ["topic", "partition"],
                           ["offset"], "event_ms", out="_mb")
    stream_time = F.greatest(F.col("event_ms"), F.coalesce("_mb", "event_ms"))
    # Records of a name in a partition can only meet within the radius, so its
    # time islands are decided independently and a hot name is spread over them.
    rows = island_groups(timed.join(high.select(*POSITION, stream_time.alias("st")), POSITION),
                         ["name", "topic", "partition"], "event_ms", ["offset", "st"], radius)
    ordered = (rows.repartition("topic", "partition", "name", "_island")
               .sortWithinPartitions("topic", "partition", "name", "_island", "offset"))
    schema = T.StructType([rows.schema["topic"], rows.schema["partition"], rows.schema["offset"],
                           T.StructField("kept", T.BooleanType())])

    def decide(batches):
        current, anchors = None, []
        for pdf in batches:
            kept = np.zeros(len(pdf), dtype=bool)
            keys = list(zip(pdf["topic"], pdf["partition"], pdf["name"], pdf["_island"]))
            times = pdf["event_ms"].to_numpy(dtype=np.int64).tolist()
            sts = pdf["st"].to_numpy(dtype=np.int64).tolist()
            for i, (key, t, st) in enumerate(zip(keys, times, sts)):
                if key != current:
                    current, anchors = key, []
                min_live = (st - retention_ms) // segment_ms
                anchors = [a for a in anchors if a // segment_ms >= min_live]
                if any(abs(t - a) <= radius for a in anchors):
                    continue
                kept[i] = True
                if t // segment_ms >= min_live:
                    anchors.append(t)
            yield pd.DataFrame({"topic": pdf["topic"], "partition": pdf["partition"],
                                "offset": pdf["offset"], "kept": kept})

    return ordered.mapInPandas(decide, schema)


def dedup_segment_retention(change_records: DataFrame,
                              radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Kept records under per-partition state with segment-based expiry."""
    records = decode_records(change_records)
    narrow = decode_records(change_records, keep=list(POSITION))
    decisions = segment_retention_decisions(narrow, radius)
    return with_decisions(records, decisions).where("kept").select(*KEPT_COLUMNS)


def dedup_store_segments(change_records: DataFrame,
                         radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Records that a store of two live ten-minute segments per topic partition keeps.

    Only kept records move the store's segments on.  Untimed records are always kept.
    """
    checkpoint_root(change_records.sparkSession)
    columns = [*POSITION, "name", "event_ms"]
    records = decode_records(change_records, keep=list(POSITION), distinct=False).checkpoint()
    untimed = records.where(F.col("event_ms").isNull()).dropDuplicates(POSITION)
    return (segment_store_decisions(records, radius).where("kept").select(*columns)
            .unionByName(untimed.select(*columns)))


def write_anchor_state(change_records: DataFrame, path: str, radius: int = DEFAULT_RADIUS_MS,
                       horizon_ms: int = 600_000) -> None:
    """Write the live anchors after a batch run in the saved-state layout
    (username, anchors, saved_at), for a stream or a later run to continue from."""
    (dedup_state_export(change_records, radius, horizon_ms)
     .withColumn("saved_at", F.current_timestamp())
     .write.mode("overwrite").parquet(path))
