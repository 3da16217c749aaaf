"""Table readers: whole-table and query scans, the change cursor and bulk polls.

Against a database, ``query_scan`` and ``table_scan`` read through Spark's JDBC
source in parallel slices of a numeric column, and the cursor predicate of
``incremental_extract`` is pushed down into the database query.  The same
functions accept an already loaded table DataFrame, so a job can be run and
tested against a table snapshot.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_query_scan(spark: SparkSession, url: str, query: str, partition_column: str,
                    lower: int, upper: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` in ``num_partitions`` parallel slices.

    Spark splits ``[lower, upper)`` of ``partition_column`` into ranges; the first
    and last slices are open-ended, so every row is read exactly once.
    """
    return spark.read.jdbc(url, f"({query}) q", column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})


def jdbc_table_scan(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table through JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def query_scan(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query over named table DataFrames (no session-wide views)."""
    return spark.sql(query, **tables)


@dataclass(frozen=True)
class Cursor:
    """Position of a timestamp+incrementing reader: last (time, id) emitted."""

    time: datetime | None
    id: int | None

    def as_row(self) -> tuple:
        return (self.time, self.id)


def cursor_condition(time_col: str, id_col: str, cursor: Cursor, until: datetime | None):
    """Rows after the cursor and before the cut-off, as one pushable predicate."""
    cond = F.col(time_col).isNotNull()
    if until is not None:
        cond = cond & (F.col(time_col) < F.lit(until).cast("timestamp_ntz"))
    if cursor.time is not None:
        t = F.lit(cursor.time).cast("timestamp_ntz")
        cond = cond & ((F.col(time_col) > t) | ((F.col(time_col) == t) & (F.col(id_col) > cursor.id)))
    return cond


def incremental_extract(table: DataFrame, cursor: Cursor, until: datetime | None,
                        time_col: str = "MODIFIED", id_col: str = "ID") -> DataFrame:
    """Rows changed after ``cursor`` and before ``until`` (timestamp+incrementing mode)."""
    return table.where(cursor_condition(time_col, id_col, cursor, until))


def next_cursor(emitted: DataFrame, cursor: Cursor, time_col: str = "MODIFIED",
                id_col: str = "ID") -> Cursor:
    """The largest (time, id) among rows actually written; unchanged when none."""
    row = emitted.agg(F.max(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i")))
                      .alias("m")).first()
    if row is None or row["m"] is None:
        return cursor
    return Cursor(row["m"]["t"], row["m"]["i"])


def bulk_snapshot(table: DataFrame, polls: int = 2) -> DataFrame:
    """Every row of the table at each of ``polls`` polls, numbered from 1."""
    # Each row is repeated in place, one copy per poll: a narrow step with no join.
    return table.select(F.explode(F.sequence(F.lit(1), F.lit(polls))).alias("poll"), "*")


def append_bulk_polls(table: DataFrame, out: str, polls: int = 2) -> None:
    """Append each poll's full copy of the table to ``out``."""
    for k in range(1, polls + 1):
        table.withColumn("poll", F.lit(k)).write.mode("append").parquet(out)


# ----- saved cursors of table readers -----


def current_source_cursors(source_offsets: DataFrame) -> DataFrame:
    """Each reader's current cursor from its latest save, as typed columns.

    ``timestamp`` holds epoch milliseconds of the clock digits read as UTC and
    ``timestamp_nanos`` the nanoseconds within that second; the cursor time is
    their sum, truncated to microseconds.
    """
    parsed = source_offsets.withColumn("_v", F.try_parse_json("offset_value"))
    ts = F.try_variant_get("_v", "$.timestamp", "bigint")
    inc = F.try_variant_get("_v", "$.incrementing", "bigint")
    latest = parsed.groupBy("connector").agg(F.max_by(
        F.struct("_v", "saved_at"), F.struct("saved_at", inc, ts)).alias("r"))
    v = F.col("r._v")
    ts, nanos, inc = (F.try_variant_get(v, "$.timestamp", "bigint"),
                      F.try_variant_get(v, "$.timestamp_nanos", "bigint"),
                      F.try_variant_get(v, "$.incrementing", "bigint"))
    last_poll = F.try_variant_get(v, "$.last_poll", "variant")
    seconds = F.floor(ts / 1000)
    micros = F.when(nanos.isNotNull(), seconds * 1_000_000 + F.floor(nanos / 1000)) \
        .otherwise(ts * 1000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    cursor_ts = F.timestamp_add("MICROSECOND", micros, epoch)
    timed = ts.isNotNull() & inc.isNotNull()
    mode = (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(timed, F.lit("timestamp+incrementing"))
            .when(last_poll.isNotNull(), F.lit("bulk")))
    return latest.select("connector", mode.alias("mode"),
                         F.when(timed, cursor_ts).alias("cursor_ts"),
                         F.when(timed, inc).alias("cursor_id"),
                         F.col("r.saved_at").alias("saved_at"))


def saved_cursor(source_offsets: DataFrame, connector: str) -> Cursor:
    """The current cursor of one reader (one small row to the driver).

    A reader without a save, or with the empty save ``{}``, starts from the
    beginning.  An unreadable save is an error: starting over would emit the whole
    table again.
    """
    saves = source_offsets.where(F.col("connector") == connector)
    row = current_source_cursors(saves).first()
    if row is not None and row["mode"] is None and saves.agg(
            F.max_by("offset_value", "saved_at")).first()[0] != "{}":
        raise ValueError(f"the latest saved cursor of {connector} is not readable")
    if row is None or row["cursor_ts"] is None:
        return Cursor(None, None)
    return Cursor(row["cursor_ts"], row["cursor_id"])


def cursor_record(connector: str, cursor: Cursor, query_key: str = "query") -> dict:
    """A cursor save in the readers' offset layout."""
    t = cursor.time
    epoch = datetime(1970, 1, 1)
    if t is None:
        value = {}
    else:
        delta = t - epoch
        ms = (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000
        nanos = t.microsecond * 1000
        value = {"timestamp_nanos": nanos, "incrementing": cursor.id, "timestamp": ms}
    return {"connector": connector, "offset_key": json.dumps({"query": query_key}),
            "offset_value": json.dumps(value)}


def save_cursor(spark: SparkSession, path: str, connector: str, cursor: Cursor) -> None:
    """Append one cursor save (with ``saved_at`` now) to the offsets table at ``path``."""
    rec = cursor_record(connector, cursor)
    schema = T.StructType([T.StructField("connector", T.StringType()),
                           T.StructField("offset_key", T.StringType()),
                           T.StructField("offset_value", T.StringType())])
    (spark.createDataFrame([(rec["connector"], rec["offset_key"], rec["offset_value"])], schema)
     .withColumn("saved_at", F.current_timestamp())
     .write.mode("append").parquet(path))
