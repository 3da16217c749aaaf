"""Decoding the change topic into records with a name and an event time.

A change record arrives in the topic envelope ``key, value, topic, partition,
offset, timestamp``.  The value is UTF-8 JSON.  Records are identified by
``(topic, partition, offset)``; an overlapping dump may repeat a row in full,
and such copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.functions import times as T

POSITION = ["topic", "partition", "offset"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]
# Field names read from a change value.
NAME_FIELD = "USERNAME"
TIME_FIELD = "MODIFIED"


# A task drops copies among so many records at most, on average; it holds them in memory.
ROWS_PER_PART = 200_000


def distinct_records(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``: full repeats of a row count once.

    Rows equal in position are copies, so a distinct over whole rows gives the
    same result.  Hash-partitioning by position first makes it one shuffle with
    a hash aggregate (no sort of the binary values), and leaves the rows
    partitioned by position for joins on it.

    The number of partitions grows with the rows of ``source``, the stored table
    that ``df`` comes from (by default ``df``), so that a task's memory doesn't.
    Spark merges partitions down to one for each core unless their number is
    given, so it is given as soon as such merged ones would hold too many rows.
    """
    spark = df.sparkSession
    parts = -(-(df if source is None else source).count() // ROWS_PER_PART)
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*POSITION).distinct()
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, usual), *POSITION).distinct()


def without_positions(records: DataFrame, gone: DataFrame) -> DataFrame:
    """Distinct records but for those at the positions ``gone``, which hold each position once.

    Spark moves an anti join below ``distinct_records``, where it deals the rows anew and merges the
    partitions again.  It leaves an outer join where it is.
    """
    return (records.join(gone.select(*POSITION, F.lit(True).alias("_gone")), POSITION, "left")
            .where(F.col("_gone").isNull()).drop("_gone"))


FENCE = "_fence"


def computed_once(df: DataFrame, keep: Column | None = None, **cols: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, then keep rows by ``keep``.

    Catalyst pushes a filter on a derived column below the projection that
    defines it, substituting the definition: a JSON parse would then run in the
    predicate and again in the projection.  The columns are therefore computed
    next to a non-deterministic partition-id column that the filter refers to;
    a projection with a non-deterministic column is never crossed by filters,
    so later filters stop above it and read the computed values.
    """
    fenced = df.select("*", *[c.alias(n) for n, c in cols.items()],
                       F.spark_partition_id().alias(FENCE))
    cond = F.col(FENCE) >= 0
    if keep is not None:
        cond = keep & cond
    return fenced.where(cond).drop(FENCE)


def with_parsed_value(df: DataFrame, value: str = "value", out: str = "v",
                      keep_invalid: bool = False) -> DataFrame:
    """Add the strictly parsed VARIANT of the value, parsed once per row.

    Rows whose value is absent or not valid UTF-8 JSON are dropped unless
    ``keep_invalid`` (then ``out`` is null for them).
    """
    keep = None if keep_invalid else F.col(out).isNotNull()
    return computed_once(df, keep, **{out: J.strict_json(F.col(value))})


def event_time_kind(v: Column, field: str = TIME_FIELD) -> Column:
    """Why a value gives no event time: missing, null, not_string, unparsable; null when it parses."""
    f = J.json_field(v, field)
    kind = J.variant_kind(f)
    text = F.try_variant_get(f, "$", "string")
    return (
        F.when(kind.isNull(), F.lit("missing"))
        .when(kind == "null", F.lit("null"))
        .when(kind != "string", F.lit("not_string"))
        .when(T.wire_time_ms(text).isNull(), F.lit("unparsable"))
    )


def event_ms(v: Column, field: str = TIME_FIELD) -> Column:
    """Epoch milliseconds of the value's time field, null when it gives none.

    Only text has the wire form, so what other JSON types look like as text doesn't parse.
    """
    return T.wire_time_ms(F.try_variant_get(J.json_field(v, field), "$", "string"))


def record_name(field: str = NAME_FIELD, parsed: str = "v") -> Column:
    """The dedup name of a record whose value was parsed into the column ``parsed``."""
    return J.field_text(F.col(parsed), field, J.value_text(F.col("value")))


def decode_records(df: DataFrame, name_field: str = NAME_FIELD, time_field: str = TIME_FIELD,
                   keep: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Records with a valid JSON value, each with its dedup ``name`` and ``event_ms``.

    Tombstones and values that are not valid UTF-8 JSON are left out (see
    ``quarantine`` for the latter).  Full repeats count once, unless ``distinct``
    is false: then they stay, for callers that drop them later.  ``name`` is never
    null; ``event_ms`` is null for untimed records.

    Where ``keep`` leaves out the value, it is parsed where it is read, and only
    the narrow rows are shuffled.
    """
    cols = keep if keep is not None else ENVELOPE
    rows = df.where(F.col("value").isNotNull())
    wide = "value" in cols
    if distinct and wide:
        rows = distinct_records(rows, df)
    out = with_parsed_value(rows).select(
        *cols, record_name(name_field).alias("name"),
        event_ms(F.col("v"), time_field).alias("event_ms"))
    return distinct_records(out, df) if distinct and not wide else out


def quarantine(df: DataFrame) -> DataFrame:
    """Records whose non-null value is not valid UTF-8 JSON, with the reason."""
    base = distinct_records(df).where(F.col("value").isNotNull()).select(
        *POSITION, F.col("value").alias("raw"))
    return computed_once(base, F.col("reason").isNotNull(),
                         reason=J.bad_json_reason(F.col("raw")))


def key_id(key: Column) -> Column:
    """A record key read as UTF-8 decimal integer text; null when unreadable."""
    text = key.cast("string")
    return F.when(F.is_valid_utf8(text) & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
