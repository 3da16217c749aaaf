"""Reports over the change topic dump: partitions, keys, repeats, gaps, lateness,
schema drift, credentials, hot names and approximate summaries.

Aggregations use partial (map-side) aggregation, so a hot key or partition is
combined inside each task before the shuffle.  Ordered questions (offset gaps,
lateness behind earlier records) use the chunked scans of ``ordered`` instead
of windows partitioned by topic partition, which would put a whole partition
into one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import json as J
from rowtide.functions.times import utc_hour
from rowtide.operators.ordered import with_max_before, with_previous
from rowtide.operators.records import (
    POSITION,
    computed_once,
    distinct_records,
    event_ms,
    key_id,
    record_name,
    with_parsed_value,
)
from rowtide.plans.record_views import record_view

LATE_HORIZON_MS = 600_000


def topic_partition_stats(change_records: DataFrame) -> DataFrame:
    """Records, tombstones, null keys, distinct keys, offset and time range per partition."""
    records = distinct_records(change_records.select(
        *POSITION, "key", "timestamp", F.col("value").isNull().alias("tombstone")))
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def compact_topic_latest(change_records: DataFrame) -> DataFrame:
    """The compacted topic: the last record of every key per partition, deletes removed.

    Copies of a record share offset and value, so the latest by offset needs no
    de-duplication first; partial aggregation keeps one row per key and task
    before the shuffle, however hot the key.
    """
    latest = (change_records.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("offset", "value"), F.col("offset")).alias("last")))
    return (latest.where(F.col("last.value").isNotNull())
            .select("topic", "partition", "key", F.col("last.offset").alias("offset"),
                    F.col("last.value").alias("value")))


def key_partition_spread(change_records: DataFrame) -> DataFrame:
    """Keys seen in more than one partition of a topic."""
    return (distinct_records(change_records.select(*POSITION, "key")).where(F.col("key").isNotNull())
            .groupBy("topic", "key")
            .agg(F.sort_array(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.size("partitions") >= 2)
            .select("topic", F.col("key").cast("string").alias("key_text"), "partitions",
                    "records"))


def exact_repeat_rows(change_records: DataFrame) -> DataFrame:
    """Positions that occur in two or more rows of the dump."""
    return (change_records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def redelivered_records(change_records: DataFrame) -> DataFrame:
    """Same key and value delivered at two or more offsets of a partition."""
    return (distinct_records(change_records).where(F.col("value").isNotNull())
            .groupBy("topic", "partition", "key", "value")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("topic", "partition", "first_offset", "last_offset", "copies"))


def offset_gap_report(change_records: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing inside each topic partition."""
    offsets = change_records.select("topic", "partition", "offset")
    prev = with_previous(offsets, ["topic", "partition"], ["offset"], "offset", out="prev")
    return (prev.where(F.col("offset") - F.col("prev") > 1)
            .select("topic", "partition", (F.col("prev") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("prev") - 1).alias("size")))


def late_arrivals_report(change_records: DataFrame,
                         horizon_ms: int = LATE_HORIZON_MS) -> DataFrame:
    """Timed records more than ``horizon_ms`` behind earlier records of their partition."""
    timed = (record_view(change_records, record_name().alias("name"),
                         event_ms(F.col("v")).alias("event_ms"), objects=True)
             .where(F.col("event_ms").isNotNull()))
    high = with_max_before(timed, ["topic", "partition"], ["offset"], "event_ms", out="high",
                           carry=["name"])
    return high.where(F.col("high") - F.col("event_ms") > horizon_ms).select(
        *POSITION, "name", "event_ms", (F.col("high") - F.col("event_ms")).alias("lateness_ms"))


def value_schema_drift(change_records: DataFrame) -> DataFrame:
    """Top-level fields of object values by JSON type, with counts and first and last time."""
    members = F.map_entries(F.try_variant_get(F.col("v"), "$", "map<string,variant>"))
    kinds = F.transform(members, lambda m: F.struct(
        m["key"].alias("field"), J.variant_kind(m["value"]).alias("json_type")))
    fields = record_view(change_records, F.col("timestamp"), kinds.alias("kinds"),
                         objects=True).select("timestamp", F.inline("kinds"))
    return (fields.groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def password_exposure_scan(change_records: DataFrame, field: str = "PASSWORD") -> DataFrame:
    """Records per topic partition that still carry a non-empty credential field."""
    v = F.col("v")
    f = J.json_field(v, field)
    text = F.when(J.variant_kind(f) == "string", F.try_variant_get(f, "$", "string"))
    exposed = F.coalesce(J.is_json_object(v) & (F.length(text) > 0), F.lit(False))
    records = distinct_records(with_parsed_value(change_records, keep_invalid=True)
                               .select(*POSITION, "key", exposed.alias("_exposed")), change_records)
    return (records.groupBy("topic", "partition")
            .agg(F.count_if("_exposed").alias("exposed"),
                 F.count_distinct(F.when(F.col("_exposed"), F.col("key"))).alias("exposed_keys")))


def named_records(change_records: DataFrame) -> DataFrame:
    """Decodable records with their name and producer time."""
    return record_view(change_records, F.col("timestamp"), record_name().alias("name"))


def name_counts(change_records: DataFrame) -> DataFrame:
    """Records per name."""
    return named_records(change_records).groupBy("name").agg(F.count(F.lit(1)).alias("records"))


def hot_key_report(change_records: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` names with the most records, with their share of all records."""
    counts = name_counts(change_records)
    total = counts.agg(F.sum("records")).scalar()
    ranked = counts.orderBy(F.col("records").desc(), F.col("name").asc()).limit(top)
    from pyspark.sql import Window

    # The window only numbers the ``top`` rows the limit keeps.
    order = Window.orderBy(F.col("records").desc(), F.col("name").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "name", "records",
                         (F.col("records") / total).alias("share"))


@F.pandas_udf(T.StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    import unicodedata

    return names.map(lambda s: None if s is None
                     else unicodedata.normalize("NFC", s).strip().casefold())


def username_variant_collisions(change_records: DataFrame) -> DataFrame:
    """Folded names (NFC, trimmed, case-folded) reached by two or more distinct names.

    Folding runs on distinct names only, which are far fewer than records.
    """
    counts = name_counts(change_records)
    folded = counts.withColumn("folded", _fold_name(F.col("name")))
    return (folded.groupBy("folded")
            .agg(F.sort_array(F.collect_list("name")).alias("variants"),
                 F.sum("records").alias("records"))
            .where(F.size("variants") >= 2))


def approx_distinct_names_hourly(change_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of producer time: exact record count and a HyperLogLog++
    estimate of distinct names (relative standard deviation ``rsd``)."""
    return (named_records(change_records)
            .groupBy(utc_hour(F.unix_millis("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate")))


def approx_event_lag_quantiles(change_records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of producer time minus event time per partition
    (rank error about ``1 / accuracy`` of the partition's records)."""
    lag = F.unix_millis("timestamp") - event_ms(F.col("v"))
    timed = (record_view(change_records, lag.alias("lag_ms"))
             .where(F.col("lag_ms").isNotNull()))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("topic", "partition", "records", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))


def approx_heavy_hitters(change_records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of records, with their counts.

    Counting is one aggregation with map-side combining; memory per task is
    bounded because Spark's hash aggregation falls back to sorting and spilling.
    The counts are exact, which satisfies any estimate tolerance.
    """
    counts = name_counts(change_records)
    total = counts.agg(F.sum("records")).scalar()
    return (counts.where(F.col("records") >= total * min_share)
            .select("name", F.col("records").cast("double").alias("records_estimate")))


def latest_by_id(change_records: DataFrame) -> DataFrame:
    """The latest record per ID read from the key, by (timestamp, topic, partition, offset).

    Copies of a record are equal in full, so they cannot change the latest one.
    """
    rows = change_records.withColumn("ID", key_id(F.col("key"))) \
        .where(F.col("ID").isNotNull())
    order = F.struct("timestamp", "topic", "partition", "offset")
    return rows.groupBy("ID").agg(
        F.max_by(F.struct("timestamp", "topic", "partition", "offset", "value"), order)
        .alias("last")).select("ID", "last.*")


def reconcile_topic_with_source(change_records: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each ID's latest topic record with the source row."""
    latest = latest_by_id(change_records)
    v = J.strict_json(F.col("value"))
    u = J.json_field(v, "USERNAME")
    kind = J.variant_kind(u)
    latest = latest.select(
        "ID", F.col("value").isNull().alias("tomb"),
        J.is_json_object(v).alias("obj"), kind.alias("ukind"),
        F.try_variant_get(u, "$", "string").alias("utext"))
    src = users.select("ID", F.col("USERNAME").alias("src_name"), F.lit(True).alias("in_src"))
    j = latest.join(src, "ID", "full")
    in_src = F.coalesce(F.col("in_src"), F.lit(False))
    has_rec = F.col("tomb").isNotNull()
    match = (F.coalesce(F.col("obj"), F.lit(False)) & (
        ((F.col("ukind") == "string") & (F.col("utext") == F.col("src_name")))
        | ((F.col("ukind").isNull() | (F.col("ukind") == "null")) & F.col("src_name").isNull())))
    status = (F.when(in_src & ~has_rec, "missing_in_topic")
              .when(in_src & F.col("tomb"), "deleted_in_topic")
              .when(~in_src & ~F.col("tomb"), "missing_in_source")
              .when(in_src & F.coalesce(match, F.lit(False)), "match")
              .when(in_src, "differs"))
    return j.select("ID", status.alias("status")).where(F.col("status").isNotNull())


def upsert_batch_rows(change_records: DataFrame) -> DataFrame:
    """Latest record per ID (key), skipping values that are neither null nor a JSON object."""
    rows = change_records.withColumn("ID", key_id(F.col("key"))) \
        .where(F.col("ID").isNotNull())
    v = F.col("_v")
    rows = computed_once(rows, F.col("value").isNull()
                         | F.coalesce(J.is_json_object(v), F.lit(False)),
                         _v=J.strict_json(F.col("value"))).drop("_v")
    order = F.struct("timestamp", "topic", "partition", "offset")
    return rows.groupBy("ID").agg(
        F.max_by(F.struct("timestamp", "topic", "partition", "offset", "value"), order)
        .alias("last")).select("ID", "last.*")


def upsert_users_mirror(change_records: DataFrame) -> DataFrame:
    """The mirror of user rows the topic implies: latest record per ID, deletes removed."""
    latest = upsert_batch_rows(change_records).where(F.col("value").isNotNull())
    v = J.strict_json(F.col("value"))
    text = F.col("value").cast("string")
    return latest.select("ID", J.field_text_or_null(v, "USERNAME", text).alias("USERNAME"),
                         J.field_text_or_null(v, "MODIFIED", text).alias("MODIFIED"),
                         "topic", "partition", "offset")


def merge_into_mirror(mirror: DataFrame | None, change_records: DataFrame) -> DataFrame:
    """Merge a batch of change records into an existing mirror keyed by ID.

    New IDs are inserted, changed IDs updated, tombstones delete; a record only
    wins over the mirror row when it is later by (timestamp, topic, partition,
    offset), so replaying a batch leaves the mirror unchanged.
    """
    batch = upsert_batch_rows(change_records)
    v = J.strict_json(F.col("value"))
    incoming = batch.select(
        "ID", F.col("value").isNull().alias("_delete"),
        J.field_text_or_null(v, "USERNAME", F.col("value").cast("string")).alias("USERNAME"),
        J.field_text_or_null(v, "MODIFIED", F.col("value").cast("string")).alias("MODIFIED"),
        "topic", "partition", "offset", "timestamp")
    cols = ["ID", "USERNAME", "MODIFIED", "topic", "partition", "offset", "timestamp"]
    if mirror is None:
        return incoming.where(~F.col("_delete")).select(*cols)
    cur = mirror.select(*cols).withColumn("_delete", F.lit(False))
    both = cur.unionByName(incoming)
    order = F.struct("timestamp", "topic", "partition", "offset")
    winner = both.groupBy("ID").agg(F.max_by(F.struct(*cols[1:], "_delete"), order).alias("w"))
    return winner.where(~F.col("w._delete")).select(
        "ID", *[F.col(f"w.{c}").alias(c) for c in cols[1:]])


# Expected-result SQL (DuckDB dialect) stating what some reports return, over the
# tables registered as views under their own names.

TOPIC_PARTITION_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(DISTINCT key) AS distinct_keys,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM r GROUP BY topic, "partition"
"""

EXACT_REPEAT_ROWS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM change_records GROUP BY ALL HAVING count(*) >= 2
"""

COMPACT_TOPIC_LATEST_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
           WHERE key IS NOT NULL),
last AS (SELECT topic, "partition", key, arg_max(value, "offset") AS value,
                max("offset") AS "offset"
         FROM r GROUP BY ALL)
SELECT l.topic, l."partition", l.key, l."offset", r.value
FROM last l JOIN r USING (topic, "partition", "offset")
WHERE r.value IS NOT NULL
"""

KEY_PARTITION_SPREAD_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
           WHERE key IS NOT NULL)
SELECT topic, decode(key) AS key_text, list_sort(list_distinct(list("partition"))) AS partitions,
       count(*) AS records
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""

REDELIVERED_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
           WHERE value IS NOT NULL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS copies
FROM r GROUP BY topic, "partition", key, value HAVING count(*) >= 2
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS size
FROM p WHERE "offset" - prev > 1
"""

PASSWORD_EXPOSURE_SCAN_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") *,
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                       THEN decode(value)::JSON END AS j
           FROM change_records),
e AS (SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.PASSWORD') = 'VARCHAR'
                         AND length(j ->> '$.PASSWORD') > 0, false) AS exposed FROM r)
SELECT topic, "partition", count(*) FILTER (WHERE exposed) AS exposed,
       count(DISTINCT CASE WHEN exposed THEN key END) AS exposed_keys
FROM e GROUP BY topic, "partition"
"""
