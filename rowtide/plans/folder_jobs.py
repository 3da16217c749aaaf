"""Each job as a function of (spark, folder): read the tables it needs from a
folder of Parquet tables and return its result DataFrame.

These are the entry points a scheduler calls; the logic lives in the modules
they import.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.records import POSITION
from rowtide.plans import history as H
from rowtide.plans import record_views as V
from rowtide.plans import source_jobs as S
from rowtide.plans import suppression as D
from rowtide.plans import topic_reports as P
from rowtide.plans import topic_upkeep as U
from rowtide.session import scratch_folder
from rowtide.sources import topics as TP
from rowtide.sources.tables import read_table, table_files

REPLAY_FROM = datetime(2025, 3, 17)
ROUTER_GROUP = "dedup-router"


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


# ----- suppression -----

def dedup_batch(spark, folder):
    """Kept change records after per-name suppression within five minutes of event time."""
    return D.dedup_batch(_changes(spark, folder))


def dedup_per_input_partition(spark, folder):
    """Kept records with suppression scoped to (name, topic, partition)."""
    return D.dedup_per_input_partition(_changes(spark, folder))


def dedup_resume_from_anchors(spark, folder):
    """Kept records when each name starts from the anchors an earlier run saved."""
    return D.dedup_resume_from_anchors(_changes(spark, folder),
                                       read_table(spark, folder, "dedup_anchors"))


def dedup_audit(spark, folder):
    """Records per decision: kept, duplicate, bad_time, null_value, tombstone, malformed."""
    return D.dedup_audit(_changes(spark, folder))


def dedup_radius_sweep(spark, folder):
    """Kept and dropped counts for several radii, to choose the suppression radius."""
    return D.dedup_radius_sweep(_changes(spark, folder))


def dedup_rate_by_user(spark, folder):
    """Per name: records, kept, dropped and the share dropped by suppression."""
    return D.dedup_rate_by_user(_changes(spark, folder))


def suppression_by_hour(spark, folder):
    """Per UTC hour of event time: timed records kept and dropped."""
    return D.suppression_by_hour(_changes(spark, folder))


def route_partition_counts(spark, folder):
    """Kept records per output partition, to watch routing balance."""
    return D.route_partition_counts(_changes(spark, folder))


def reprocess_topic_from_start(spark, folder):
    """The stream job re-run as a batch from the first offsets with fresh state, routed."""
    return D.write_reprocessed_topic(_changes(spark, folder), scratch_folder(spark, "reprocessed"))


def dedup_state_export(spark, folder):
    """Live anchors per name after a batch run, for a stream to continue from."""
    return D.dedup_state_export(_changes(spark, folder))


def user_change_bursts(spark, folder):
    """Bursts of each name's records (gaps above five minutes) with records and kept counts."""
    return D.user_change_bursts(_changes(spark, folder))


def dedup_arrival_order(spark, folder):
    """Kept records when the topic log is replayed in arrival order with no expiry."""
    return D.dedup_arrival_order(_changes(spark, folder))


def resume_from_group_offsets(spark, folder):
    """Suppress and route the records after a consumer group's positions, from saved anchors."""
    home = scratch_folder(spark, "resume")
    read_table(spark, folder, "group_offsets").write.parquet(f"{home}/group_offsets")
    return D.run_resume_from_group_offsets(
        _changes(spark, folder), f"{home}/group_offsets", read_table(spark, folder, "dedup_anchors"),
        ROUTER_GROUP, home).drop("event_ms")


# ----- record views -----

def json_field_text(spark, folder):
    """Each record's dedup and routing name from USERNAME, never null, with its JSON kind."""
    return V.json_field_text(_changes(spark, folder))


def extract_event_time(spark, folder):
    """Each record's event time in epoch milliseconds (0 when unparsable) and whether it parsed."""
    return V.extract_event_time(_changes(spark, folder))


def json_decode_records(spark, folder):
    """Typed columns of the known fields of each JSON-object value, raw bytes kept."""
    return V.json_decode_records(_changes(spark, folder))


def topic_to_flat_table(spark, folder):
    """The topic as a flat typed table: id, name, event time and date, credential flag."""
    return V.topic_to_flat_table(_changes(spark, folder))


def route_by_initial(spark, folder):
    """Each record's output partition by the initial of its upper-cased name."""
    return V.route_by_initial_view(_changes(spark, folder))


def route_by_hash(spark, folder):
    """Each record's output partition by the 32-bit string hash of its upper-cased name."""
    return V.route_by_hash_view(_changes(spark, folder))


def drop_null_values(spark, folder):
    """Records whose value is not null, unchanged, repeats kept."""
    return V.drop_null_values(_changes(spark, folder))


def quarantine_malformed_records(spark, folder):
    """Records whose value is not valid UTF-8 JSON, with the reason."""
    return V.quarantine_malformed_records(_changes(spark, folder))


def scrub_passwords_backfill(spark, folder):
    """Every record with the PASSWORD field removed from its value."""
    out = scratch_folder(spark, "scrubbed")
    left = V.write_scrubbed_topic(_changes(spark, folder), out)
    if left:
        raise ValueError(f"{left} values still hold a PASSWORD field")
    return TP.read_topic_folder(spark, out).select(*POSITION, "key", "value", "timestamp")


def event_time_parse_failures(spark, folder):
    """Counts of object values whose MODIFIED gives no event time, by kind of failure."""
    return V.event_time_parse_failures(_changes(spark, folder))


# ----- topic reports -----

def topic_partition_stats(spark, folder):
    """Per topic partition: records, tombstones, null and distinct keys, offset and time range."""
    return P.topic_partition_stats(_changes(spark, folder))


def consumer_lag(spark, folder):
    """Each consumer group's committed position and lag behind the end of each partition."""
    return TP.consumer_lag(read_table(spark, folder, "group_offsets"), _changes(spark, folder))


def compact_topic_latest(spark, folder):
    """The compacted topic: last record per key and partition, deleted keys removed."""
    return P.compact_topic_latest(_changes(spark, folder))


def key_partition_spread(spark, folder):
    """Keys that appear in more than one partition of a topic."""
    return P.key_partition_spread(_changes(spark, folder))


def exact_repeat_rows(spark, folder):
    """Positions that occur more than once in full in the dump."""
    return P.exact_repeat_rows(_changes(spark, folder))


def redelivered_records(spark, folder):
    """Same key and value delivered at several offsets of a partition."""
    return P.redelivered_records(_changes(spark, folder))


def offset_gap_report(spark, folder):
    """Runs of offsets missing inside each topic partition."""
    return P.offset_gap_report(_changes(spark, folder))


def late_arrivals_report(spark, folder):
    """Records more than ten minutes of event time behind earlier records of their partition."""
    return P.late_arrivals_report(_changes(spark, folder))


def value_schema_drift(spark, folder):
    """Top-level fields of values by JSON type, with counts and first and last producer time."""
    return P.value_schema_drift(_changes(spark, folder))


def password_exposure_scan(spark, folder):
    """Per topic partition, records and keys that still carry a non-empty PASSWORD."""
    return P.password_exposure_scan(_changes(spark, folder))


def hot_key_report(spark, folder):
    """The twenty names with the most records and their share."""
    return P.hot_key_report(_changes(spark, folder))


def username_variant_collisions(spark, folder):
    """Names that differ only by case, outer white space or Unicode form."""
    return P.username_variant_collisions(_changes(spark, folder))


def approx_distinct_names_hourly(spark, folder):
    """Per producer hour: exact records and estimated distinct names."""
    return P.approx_distinct_names_hourly(_changes(spark, folder))


def approx_event_lag_quantiles(spark, folder):
    """Per topic partition: approximate median, 90th and 99th percentile event-to-producer lag."""
    return P.approx_event_lag_quantiles(_changes(spark, folder))


def approx_heavy_hitters(spark, folder):
    """Names holding at least one percent of records, with their counts."""
    return P.approx_heavy_hitters(_changes(spark, folder))


def replay_from_timestamp(spark, folder):
    """Every record of each partition from the first offset produced at or after 2025-03-17."""
    return TP.replay_from_timestamp(_changes(spark, folder), REPLAY_FROM)


def upsert_users_mirror(spark, folder):
    """The user mirror the topic implies: latest record per ID, deletes removed."""
    return P.upsert_users_mirror(_changes(spark, folder))


def reconcile_topic_with_source(spark, folder):
    """Per ID, whether the topic's latest record matches the source row."""
    return P.reconcile_topic_with_source(_changes(spark, folder), _users(spark, folder))


def erase_deleted_users(spark, folder):
    """The topic rewritten without any record of users deleted from the source."""
    out = scratch_folder(spark, "erased")
    TP.write_topic_folder(U.erase_deleted_users(
        _changes(spark, folder), read_table(spark, folder, "user_versions")), out)
    return spark.read.schema(TP.ENVELOPE_SCHEMA).parquet(out).select(
        *POSITION, "key", "value", "timestamp")


def stale_after_suppression(spark, folder):
    """Record keys whose newest change was suppressed as a duplicate."""
    return U.stale_after_suppression(_changes(spark, folder))


def repair_topic_from_source(spark, folder):
    """Records that bring the topic in line with the source table, written as a topic folder."""
    out = scratch_folder(spark, "repairs")
    repairs = U.repair_topic_from_source(_changes(spark, folder), _users(spark, folder))
    TP.write_topic_folder(repairs, out)
    return spark.read.schema(repairs.schema).parquet(out).select("ID", "reason", "key", "value")


# ----- source table -----

def query_scan_users(spark, folder):
    """The source table read through its query, types unchanged."""
    return S.query_scan_users(_users(spark, folder))


def json_encode_records(spark, folder):
    """Each source row as a keyed record: ID as key, the row as a JSON object."""
    return S.json_encode_records(_users(spark, folder))


def format_timestamps(spark, folder):
    """MODIFIED and NEWDATE as wire text with the -0400 label."""
    return S.format_timestamps(_users(spark, folder))


def numeric_best_fit(spark, folder):
    """Decimal columns narrowed to their best-fit integer or double types."""
    return S.numeric_best_fit(_users(spark, folder))


def value_to_key(spark, folder):
    """Each source record's key as a struct of the value's ID."""
    return S.value_to_key(_users(spark, folder))


def extract_key_field(spark, folder):
    """Each source record's struct key replaced by its ID field."""
    return S.extract_key_field(_users(spark, folder))


def assign_partition(spark, folder):
    """Each source record's input partition, a function of its ID."""
    return S.assign_partition(_users(spark, folder))


def insert_static_field(spark, folder):
    """Each value with the constant field extra appended, and its field names."""
    return S.insert_static_field(_users(spark, folder))


def insert_partition_field(spark, folder):
    """Each value with its assigned partition appended."""
    return S.insert_partition_field(_users(spark, folder))


def insert_topic_field(spark, folder):
    """Each value with its topic name appended."""
    return S.insert_topic_field(_users(spark, folder))


def extract_value_field(spark, folder):
    """Each value replaced by its nested XYZ field."""
    return S.extract_value_field(_users(spark, folder))


def drop_password_field(spark, folder):
    """Each value without its PASSWORD field."""
    return S.drop_password_field(_users(spark, folder))


def rename_id_field(spark, folder):
    """Each value with ID renamed Identifier in place."""
    return S.rename_id_field(_users(spark, folder))


def transform_chain_active(spark, folder):
    """The configured record chain applied to every source row, as JSON key and value."""
    return S.transform_chain_active(_users(spark, folder))


def transform_chain_scrubbed(spark, folder):
    """The record chain with the credential drop and ID rename, as JSON."""
    return S.transform_chain_scrubbed(_users(spark, folder))


def bulk_snapshot(spark, folder):
    """Every source row at each of two bulk polls."""
    return S.bulk_snapshot(_users(spark, folder))


def source_cursor_current(spark, folder):
    """Each table reader's current cursor from its saved offsets."""
    return S.source_cursor_current(read_table(spark, folder, "source_offsets"))


def incremental_extract(spark, folder):
    """Source rows changed after the saved cursor and before the cut-off."""
    return S.incremental_extract(_users(spark, folder), read_table(spark, folder, "source_offsets"))


def ingest_users_to_topic(spark, folder):
    """The rows after the saved cursor shaped into keyed JSON records for the topic."""
    home = scratch_folder(spark, "ingest")
    read_table(spark, folder, "source_offsets").write.parquet(f"{home}/source_offsets")
    S.run_ingest_poll(spark, _users(spark, folder), f"{home}/source_offsets", f"{home}/topic",
                      S.EXTRACT_UNTIL)
    return S.ingested_records(spark, f"{home}/topic")


def table_scan_to_topics(spark, folder):
    """Rows of users, customer and supplier as JSON values on per-table topics."""
    return S.table_scan_to_topics({name: read_table(spark, folder, name)
                                   for name in ("users", "customer", "supplier")})


# ----- commit history -----

def ingest_history_polls(spark, folder):
    """What each hourly cursor poll emits, replayed from the commit history."""
    return H.ingest_history_polls(read_table(spark, folder, "user_versions"))


def missed_late_commits(spark, folder):
    """Versions that were current at some poll but never emitted by the cursor."""
    return H.missed_late_commits(read_table(spark, folder, "user_versions"))


def deletes_never_captured(spark, folder):
    """Deleted IDs with their delete time and the last poll that emitted them."""
    return H.deletes_never_captured(read_table(spark, folder, "user_versions"))


def user_scd2_history(spark, folder):
    """Validity intervals of source rows built from the commit history."""
    return H.user_scd2_history(read_table(spark, folder, "user_versions"))


# ----- streams -----

def _stream(spark, folder, name, **kwargs):
    from rowtide.streaming.dedup_stream import read_stream_output, start_suppression_stream

    out, ckpt = scratch_folder(spark, f"{name}-out"), scratch_folder(spark, f"{name}-ckpt")
    q = start_suppression_stream(spark, table_files(folder, "change_records"), out, ckpt, **kwargs)
    q.awaitTermination()
    return read_stream_output(spark, out)


def dedup_stream(spark, folder):
    """Kept records of the streaming suppression over the topic read as a stream."""
    return _stream(spark, folder, "dedup-stream").select(
        "topic", "partition", "offset", "name", "event_ms", "value")


def dedup_stream_metrics(spark, folder):
    """Run the stream job over the topic and report per-batch throughput and state size."""
    from rowtide.streaming.dedup_stream import read_stream_metrics, start_suppression_stream

    out, ckpt = scratch_folder(spark, "metrics-out"), scratch_folder(spark, "metrics-ckpt")
    start_suppression_stream(spark, table_files(folder, "change_records"), out,
                             ckpt).awaitTermination()
    return read_stream_metrics(spark, ckpt)


def dedup_stream_late_drop(spark, folder):
    """The streaming suppression with late records discarded."""
    return _stream(spark, folder, "dedup-stream-drop", late="drop").select(
        "topic", "partition", "offset", "name", "event_ms", "value")


def dedup_route_stream(spark, folder):
    """The stream job: suppression and routing to output partitions."""
    return _stream(spark, folder, "dedup-route", route=True).select(
        "topic", "partition", "offset", "key", "value", "out_topic", "out_partition")


def topic_read_envelope(spark, folder):
    """Every row of the topic read as a stream and delivered unchanged."""
    from rowtide.streaming.topic_copy import read_copied, start_topic_copy

    out, ckpt = scratch_folder(spark, "topic-copy-out"), scratch_folder(spark, "topic-copy-ckpt")
    start_topic_copy(spark, table_files(folder, "change_records"), out, ckpt).awaitTermination()
    return read_copied(spark, out)


def topic_sink_partitioned(spark, folder):
    """Non-null records written by topic and partition and read back."""
    return TP.topic_sink_partitioned(_changes(spark, folder), scratch_folder(spark, "topic-sink"))


def avro_roundtrip(spark, folder):
    """The decoded records written as Avro and read back."""
    from rowtide.sources.avro import roundtrip

    return roundtrip(V.json_decode_records(_changes(spark, folder)),
                     scratch_folder(spark, "avro"))


def dedup_segment_retention(spark, folder):
    """Kept records under per-partition state with segment-based expiry."""
    return D.dedup_segment_retention(_changes(spark, folder))


def dedup_store_segments(spark, folder):
    """Records kept by a store per topic partition that only kept records move on."""
    return D.dedup_store_segments(_changes(spark, folder))


def dedup_stream_state_store(spark, folder):
    """The stream job with state in Spark's state store and a per-batch watermark."""
    from rowtide.streaming.keyed_suppression import read_keyed_output, start_keyed_suppression_stream

    out, ckpt = scratch_folder(spark, "keyed-out"), scratch_folder(spark, "keyed-ckpt")
    start_keyed_suppression_stream(spark, table_files(folder, "change_records"), out,
                                   ckpt).awaitTermination()
    return read_keyed_output(spark, out)


def throttle_events_by_type(spark, folder):
    """Events as a stream, at most one of each type in five minutes."""
    from rowtide.functions.times import clock_ms
    from rowtide.streaming.throttle import Throttle, run_throttle

    schema = read_table(spark, folder, "events").schema
    throttle = Throttle(scratch_folder(spark, "throttle-out"), scratch_folder(spark, "throttle-state"),
                        "event_type", clock_ms(F.col("ts")), ["event_id"])
    run_throttle(spark.readStream.schema(schema).parquet(table_files(folder, "events")), throttle,
                 scratch_folder(spark, "throttle-source"))
    return throttle.kept_rows(spark).select("event_id", "event_type", clock_ms(F.col("ts")).alias("event_ms"))
