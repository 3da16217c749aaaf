"""Per-record views of the change topic: names, event times, typed fields, routing.

Each view reads the topic dump, counts full repeats once, and derives columns
from the value parsed once into a VARIANT.  All expressions are Spark SQL
built-ins; only the password scrub calls a small Python helper, and only for
values that hold the field.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import json as J
from rowtide.functions.json_text import without_member
from rowtide.functions.routing import java_string_hash, route_by_initial
from rowtide.functions.times import parse_wire_time
from rowtide.operators.records import (
    NAME_FIELD,
    POSITION,
    TIME_FIELD,
    computed_once,
    distinct_records,
    event_ms,
    event_time_kind,
    quarantine,
    record_name,
    with_parsed_value,
)
from rowtide.session import ship_package


def record_view(change_records: DataFrame, *columns: Column, objects: bool = False) -> DataFrame:
    """Position and ``columns`` of every record whose value is valid UTF-8 JSON, once each.

    The columns may use the envelope and ``v``, the parsed value.  They are made
    where the rows are read, so the value bytes are not shuffled.  ``objects``
    leaves out values that are not JSON objects.
    """
    parsed = with_parsed_value(change_records.where(F.col("value").isNotNull()))
    if objects:
        parsed = parsed.where(J.is_json_object(F.col("v")))
    return distinct_records(parsed.select(*POSITION, *columns), change_records)


def json_field_text(change_records: DataFrame, field: str = NAME_FIELD) -> DataFrame:
    """The dedup and routing name of every record, with the kind of JSON it came from."""
    return record_view(change_records, record_name(field).alias("name"),
                       J.field_kind(F.col("v"), field).alias("kind"))


def extract_event_time(change_records: DataFrame) -> DataFrame:
    """Event time in epoch milliseconds (0 when it does not parse) and whether it parsed."""
    ms = event_ms(F.col("v"))
    return record_view(change_records, F.coalesce(ms, F.lit(0)).cast("bigint").alias("event_ms"),
                       ms.isNotNull().alias("parsed"))


# Known fields of a change value, as (output column, field name).
DECODED_TEXT_FIELDS = [("USERNAME", "USERNAME"), ("PASSWORD", "PASSWORD"),
                       ("MODIFIED", "MODIFIED"), ("NEWDATE", "NEWDATE"), ("extra", "extra")]


def json_decode_records(change_records: DataFrame) -> DataFrame:
    """Typed columns of the known fields of every JSON-object value, raw bytes kept.

    The result holds the value bytes, so copies are dropped before the columns are added.
    """
    v, text = F.col("v"), J.value_text(F.col("value"))
    records = distinct_records(change_records.select(*POSITION, "key", "value")
                               .where(F.col("value").isNotNull()), change_records)
    return (with_parsed_value(records).where(J.is_json_object(v)).select(
        *POSITION,
        F.col("key").cast("string").alias("key_text"),
        J.field_integer(v, "ID", text).alias("ID"),
        *[J.field_text_or_null(v, f, text).alias(c) for c, f in DECODED_TEXT_FIELDS],
        J.field_integer(v, "partition", text, "int").alias("value_partition"),
        J.field_text_or_null(v, "topic", text).alias("value_topic"),
        F.col("value").alias("raw")))


def topic_to_flat_table(change_records: DataFrame) -> DataFrame:
    """A flat typed table of record position, ID, name, event time and date."""
    v = F.col("v")
    ms = event_ms(v)
    pw = J.variant_kind(J.json_field(v, "PASSWORD"))
    return record_view(
        change_records,
        J.field_integer(v, "ID", J.value_text(F.col("value"))).alias("id"),
        record_name().alias("name"),
        F.timestamp_millis(ms).alias("event_ts"),
        F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")).alias("event_date"),
        (J.is_json_object(v) & pw.isNotNull() & (pw != "null")).alias("has_password"))


def write_flat_table(change_records: DataFrame, out: str, quarantine_out: str) -> None:
    """Land the flat table partitioned by event date; set bad values aside."""
    topic_to_flat_table(change_records).write.mode("overwrite").partitionBy("event_date") \
        .parquet(out)
    quarantine(change_records).write.mode("overwrite").parquet(quarantine_out)


def route_by_initial_view(change_records: DataFrame) -> DataFrame:
    """Output partition of every record by the initial of its name."""
    return record_view(change_records, record_name().alias("name")).withColumn(
        "out_partition", route_by_initial(F.col("name")))


def route_by_hash_view(change_records: DataFrame, num_partitions: int = 4) -> DataFrame:
    """Output partition of every record by the 32-bit hash of its upper-cased name."""
    named = record_view(change_records, record_name().alias("name"))
    hashed = named.withColumn("hash", java_string_hash(F.upper(F.col("name"))))
    return hashed.withColumn("out_partition",
                             F.pmod(F.col("hash"), F.lit(num_partitions)).cast("int"))


def drop_null_values(change_records: DataFrame, predicate=None) -> DataFrame:
    """Records whose value is not null, unchanged (repeats stay repeated).

    ``predicate``, a boolean Column over the envelope, replaces the default
    test when a job filters records on other grounds.
    """
    cond = F.col("value").isNotNull() if predicate is None else predicate
    return change_records.where(cond)


def quarantine_malformed_records(change_records: DataFrame) -> DataFrame:
    """Records whose value is not valid UTF-8 JSON, with raw bytes and reason."""
    return quarantine(change_records)


def split_quarantine(change_records: DataFrame, good_out: str, bad_out: str) -> None:
    """Write bad values to a quarantine table and let every other record continue."""
    reason = J.bad_json_reason(F.col("value"))
    tagged = computed_once(distinct_records(change_records), _reason=reason)
    tagged.where(F.col("_reason").isNotNull()).select(
        *POSITION, F.col("value").alias("raw"), F.col("_reason").alias("reason")) \
        .write.mode("overwrite").parquet(bad_out)
    tagged.where(F.col("_reason").isNull()).drop("_reason") \
        .write.mode("overwrite").parquet(good_out)


def _drop_top_level_field(field: str):
    """Pandas UDF that cuts one top-level field out of JSON objects and leaves all other text."""

    @F.pandas_udf(T.BinaryType())
    def drop(values: pd.Series) -> pd.Series:
        return values.map(lambda b: None if b is None
                          else without_member(bytes(b).decode("utf-8"), field).encode("utf-8"))

    return drop


def scrub_field(change_records: DataFrame, field: str = "PASSWORD") -> DataFrame:
    """Every record with ``field`` removed from JSON-object values; others byte-equal."""
    ship_package(change_records.sparkSession)
    v = J.strict_json(F.col("value"))
    has = F.coalesce(J.is_json_object(v) & J.json_field(v, field).isNotNull(), F.lit(False))
    base = computed_once(distinct_records(change_records), _has=has)
    scrubbed = _drop_top_level_field(field)(F.when(F.col("_has"), F.col("value")))
    return base.select(*POSITION, "key",
                       F.when(F.col("_has"), scrubbed).otherwise(F.col("value")).alias("value"),
                       "timestamp")


def scrub_passwords_backfill(change_records: DataFrame) -> DataFrame:
    """Every record with the PASSWORD field removed from JSON-object values."""
    return scrub_field(change_records, "PASSWORD")


def write_scrubbed_topic(change_records: DataFrame, out: str, field: str = "PASSWORD") -> int:
    """Write the scrubbed copy as a topic folder; return the number of values that
    still hold the field after reading it back (0 when the scrub worked)."""
    from rowtide.sources.topics import read_topic_folder, write_topic_folder

    write_topic_folder(scrub_field(change_records, field), out)
    back = read_topic_folder(change_records.sparkSession, out)
    v = J.strict_json(F.col("value"))
    return back.where(J.is_json_object(v) & J.json_field(v, field).isNotNull()).count()


def event_time_field_kind(change_records: DataFrame) -> DataFrame:
    """Objects whose time field gives no event time, with the kind of failure."""
    kind = event_time_kind(F.col("v"), TIME_FIELD)
    return (record_view(change_records, kind.alias("kind"), objects=True)
            .where(F.col("kind").isNotNull()))


def event_time_parse_failures(change_records: DataFrame) -> DataFrame:
    """Counts of object values whose time field gives no event time, by kind."""
    return event_time_field_kind(change_records).groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"))


__all__ = [
    "drop_null_values", "event_time_parse_failures", "extract_event_time",
    "json_decode_records", "json_field_text", "parse_wire_time", "quarantine_malformed_records",
    "route_by_hash_view", "route_by_initial_view", "scrub_passwords_backfill",
    "topic_to_flat_table",
]
