"""Jobs that keep the change topic and its readers in line with the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.operators import reshape as R
from rowtide.operators.records import (
    ENVELOPE,
    POSITION,
    decode_records,
    distinct_records,
    key_id,
    with_parsed_value,
    without_positions,
)
from rowtide.operators.suppress import DEFAULT_RADIUS_MS
from rowtide.plans.source_jobs import CONNECT_TOPIC, chain_json
from rowtide.plans.suppression import suppression_decisions
from rowtide.plans.topic_reports import reconcile_topic_with_source


def deleted_ids(user_versions: DataFrame) -> DataFrame:
    """IDs whose latest committed change is a delete; at equal times a delete outranks
    an update, and an update an insert."""
    rank = F.when(F.col("op") == "D", 2).when(F.col("op") == "U", 1).otherwise(0)
    return (user_versions.groupBy("ID").agg(F.max_by("op", F.struct("committed_at", rank)).alias("op"))
            .where(F.col("op") == "D").select("ID"))


def erase_deleted_users(change_records: DataFrame, user_versions: DataFrame) -> DataFrame:
    """The topic without any record whose key or value names a deleted ID.

    Records are matched by their IDs alone; only those that stay are written whole.
    """
    value_id = J.field_integer(F.col("v"), "ID", J.value_text(F.col("value")))
    ids = F.array_compact(F.array(key_id(F.col("key")), value_id))
    gone = (with_parsed_value(change_records, keep_invalid=True)
            .select(*POSITION, F.explode(ids).alias("ID"))
            .join(deleted_ids(user_versions), "ID", "left_semi").select(*POSITION).distinct())
    return (without_positions(distinct_records(change_records.select(*ENVELOPE)), gone)
            .select(*POSITION, "key", "value", "timestamp"))


def stale_after_suppression(change_records: DataFrame, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Record keys whose newest change was suppressed, with how many changes their readers miss.

    The key rides through the ordered scan, so decisions need no join with the records.
    """
    records = decode_records(change_records, keep=[*POSITION, "key"], distinct=False)
    decided = (suppression_decisions(records, radius, tiebreak=[*POSITION, "key"])
               .where(F.col("key").isNotNull() & F.col("event_ms").isNotNull()))
    # A key's changes at one time count as one row from here on.
    times = decided.groupBy("key", "event_ms").agg(F.count(F.lit(1)).alias("records"),
                                                   F.max("kept").alias("kept"))
    stale = (times.groupBy("key")
             .agg(F.max("event_ms").alias("last_ms"),
                  F.max(F.when(F.col("kept"), F.col("event_ms"))).alias("kept_ms"))
             .where(F.col("kept_ms").isNull() | (F.col("kept_ms") < F.col("last_ms"))))
    missed = F.col("kept_ms").isNull() | (F.col("event_ms") > F.col("kept_ms"))
    return (times.join(stale, "key").where(missed).groupBy("key", "last_ms", "kept_ms")
            .agg(F.sum("records").alias("missed")))


def repair_topic_from_source(change_records: DataFrame, users: DataFrame) -> DataFrame:
    """The records that bring the topic back in line with the source table.

    IDs that are missing, deleted or different on the topic get their current row,
    IDs that the source no longer has a tombstone.
    """
    wrong = (reconcile_topic_with_source(change_records, users)
             .where(F.col("status") != "match").withColumnRenamed("status", "reason"))
    rows = chain_json(users, R.active_chain()).select(F.col("key").cast("bigint").alias("ID"), "value")
    return wrong.join(rows, "ID", "left").select(
        "ID", "reason", F.col("ID").cast("string").alias("key"), "value",
        F.lit(CONNECT_TOPIC).alias("topic"), F.pmod("ID", F.lit(4)).cast("int").alias("partition"))
