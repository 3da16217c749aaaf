"""Jobs over the source table: scans, the record chain, JSON encoding and ingest.

The source table is read whole or through the change cursor, each row becomes
a source record (``operators.reshape``), the configured chain shapes it, and
the record is written to a topic folder as JSON key and value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.times import clock_ms, format_clock_time
from rowtide.operators import reshape as R
from rowtide.session import checkpoint_root
from rowtide.sources import jdbc
from rowtide.sources.topics import write_topic_folder

SOURCE_QUERY = "select * from {users}"
CONNECT_TOPIC = "connect-test"
CURSOR_CONNECTOR = "users-cdc"


def query_scan_users(users: DataFrame) -> DataFrame:
    """The source table read through its query, every row once, types unchanged."""
    return jdbc.query_scan(users.sparkSession, SOURCE_QUERY, users=users)


def times_as_epoch_ms(df: DataFrame) -> DataFrame:
    """Replace TIMESTAMP_NTZ columns by epoch milliseconds of their clock digits."""
    cols = [clock_ms(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def row_json(df: DataFrame) -> F.Column:
    """A schemaless JSON object of all columns in order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def json_encode_records(users: DataFrame) -> DataFrame:
    """Key = ID as JSON text, value = the whole row as a JSON object."""
    rows = times_as_epoch_ms(users)
    return rows.select("ID", F.to_json(F.col("ID").cast("variant")).alias("key"),
                       row_json(rows).alias("value"))


def format_timestamps(users: DataFrame) -> DataFrame:
    """ID with MODIFIED and NEWDATE as wire text."""
    return users.select("ID", format_clock_time(F.col("MODIFIED")).alias("modified_text"),
                        format_clock_time(F.col("NEWDATE")).alias("newdate_text"))


BEST_FIT_COLUMNS = ["TIER", "AGE", "LOGINS", "CREDIT", "EXT_REF", "BIG_REF", "RATIO"]


def numeric_best_fit(users: DataFrame) -> DataFrame:
    """ID and the decimal columns narrowed to their best-fit types."""
    return R.numeric_best_fit(users.select("ID", *BEST_FIT_COLUMNS))


def source_records(users: DataFrame) -> DataFrame:
    """The source table wrapped as source records on the connector topic."""
    return R.as_source_records(users, CONNECT_TOPIC)


def value_to_key(users: DataFrame) -> DataFrame:
    """ID and the key struct built from the value's ID."""
    rec = source_records(users).transform(R.value_to_key("ID"))
    return rec.select(F.col("value.ID").alias("ID"), "key")


def extract_key_field(users: DataFrame) -> DataFrame:
    """ID and the bare key after the key struct is replaced by its ID field."""
    rec = transform_chain_steps(users, [R.value_to_key("ID"), R.extract_key_field("ID")])
    return rec.select(F.col("value.ID").alias("ID"), "key")


def transform_chain_steps(users: DataFrame, steps) -> DataFrame:
    """The source table as source records with ``steps`` applied in order."""
    return R.transform_chain(source_records(users), steps)


def assign_partition(users: DataFrame) -> DataFrame:
    """ID and the input partition the chain assigns from the key."""
    rec = transform_chain_steps(users, R.active_chain()[:3])
    return rec.select(F.col("value.ID").alias("ID"), "partition")


def insert_static_field(users: DataFrame) -> DataFrame:
    """ID, the appended constant field and the value's field names in order."""
    rec = source_records(users).transform(R.insert_static_field("extra", "test-file"))
    names = [f.name for f in rec.schema["value"].dataType.fields]
    return rec.select(F.col("value.ID").alias("ID"), F.col("value.extra").alias("extra"),
                      F.array(*[F.lit(n) for n in names]).alias("fields"))


def insert_partition_field(users: DataFrame) -> DataFrame:
    """ID, assigned partition and the partition copied into the value."""
    rec = transform_chain_steps(users, R.active_chain()[:3] + [R.insert_partition_field()])
    return rec.select(F.col("value.ID").alias("ID"), "partition",
                      F.col("value.partition").alias("value_partition"))


def insert_topic_field(users: DataFrame) -> DataFrame:
    """ID, topic and the topic copied into the value."""
    rec = source_records(users).transform(R.insert_topic_field())
    return rec.select(F.col("value.ID").alias("ID"), "topic",
                      F.col("value.topic").alias("value_topic"))


def extract_value_field(users: DataFrame) -> DataFrame:
    """ID and the nested XYZ value (k, label), with whether it is null."""
    rec = source_records(users)
    ids = rec.select(F.col("value.ID").alias("ID"), F.col("value").alias("_v"))
    out = ids.withColumn("value", F.col("_v.XYZ"))
    return out.select("ID", F.col("value.k").alias("k"), F.col("value.label").alias("label"),
                      F.col("value").isNull().alias("is_null"))


def drop_password_field(users: DataFrame) -> DataFrame:
    """The source records' values without the PASSWORD field, as columns."""
    rec = source_records(users).transform(R.drop_fields("PASSWORD"))
    return rec.select("value.*")


def rename_id_field(users: DataFrame) -> DataFrame:
    """The source records' values with ID renamed Identifier, as columns."""
    rec = source_records(users).transform(R.rename_fields({"ID": "Identifier"}))
    return rec.select("value.*")


def chain_json(users: DataFrame, steps) -> DataFrame:
    """Source rows shaped by ``steps`` as records with JSON key and value."""
    fitted = R.numeric_best_fit(users)
    rec = transform_chain_steps(fitted, steps)
    return R.encode_json(rec).select(F.col("key").alias("key"), "value", "partition", "topic")


def transform_chain_active(users: DataFrame) -> DataFrame:
    """The configured eight-step chain, then JSON key and value."""
    out = chain_json(users, R.active_chain())
    return out.select(F.col("key").cast("bigint").alias("ID"), "key", "value", "partition")


def transform_chain_scrubbed(users: DataFrame) -> DataFrame:
    """The chain with the credential drop and the ID rename enabled."""
    out = chain_json(users, R.scrubbed_chain())
    return out.select(F.col("key").cast("bigint").alias("ID"), "key", "value", "partition")


def bulk_snapshot(users: DataFrame, polls: int = 2) -> DataFrame:
    """Poll number, ID and MODIFIED of every row at each bulk poll."""
    return jdbc.bulk_snapshot(users, polls).select("poll", "ID", "MODIFIED")


def source_cursor_current(source_offsets: DataFrame) -> DataFrame:
    """Each table reader's current cursor as typed columns."""
    return jdbc.current_source_cursors(source_offsets)


EXTRACT_UNTIL = datetime(2025, 3, 31)


def incremental_extract(users: DataFrame, source_offsets: DataFrame,
                        until: datetime = EXTRACT_UNTIL,
                        connector: str = CURSOR_CONNECTOR) -> DataFrame:
    """Rows changed after the reader's saved cursor and before ``until``."""
    cursor = jdbc.saved_cursor(source_offsets, connector)
    return jdbc.incremental_extract(users, cursor, until).select("ID", "USERNAME", "MODIFIED")


def run_ingest_poll(spark: SparkSession, users: DataFrame, offsets_path: str, topic_path: str,
                    until: datetime, connector: str = CURSOR_CONNECTOR) -> jdbc.Cursor:
    """One poll: read after the saved cursor, write records, then save the new cursor.

    The rows read are stored first.  Records and cursor both come from them, so a
    row that changes during the poll is left to the next one.  The poll's output
    folder is named by its starting cursor, so a retried poll replaces its own
    output; an empty poll keeps the cursor.
    """
    import hashlib

    checkpoint_root(spark)
    cursor = jdbc.saved_cursor(spark.read.parquet(offsets_path), connector)
    changed = jdbc.incremental_extract(users, cursor, until).checkpoint()
    records = chain_json(changed, R.active_chain()).select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        "topic", "partition")
    poll_id = hashlib.sha1(repr(cursor.as_row()).encode()).hexdigest()[:16]
    write_topic_folder(records, f"{topic_path.rstrip('/')}/poll={poll_id}")
    new_cursor = jdbc.next_cursor(changed, cursor)
    if new_cursor != cursor:
        jdbc.save_cursor(spark, offsets_path, connector, new_cursor)
    return new_cursor


def ingested_records(spark: SparkSession, topic_path: str) -> DataFrame:
    """The records that polls wrote to ``topic_path``, with their ID and texts."""
    schema = "key binary, value binary, poll string, topic string, partition int"
    key = F.col("key").cast("string")
    return spark.read.schema(schema).parquet(topic_path).select(
        key.cast("bigint").alias("ID"), key.alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition")


def table_scan_to_topics(tables: dict[str, DataFrame], prefix: str = CONNECT_TOPIC) -> DataFrame:
    """Every row of each listed table as a JSON value on topic prefix + table name."""
    out = None
    for name, table in tables.items():
        rows = times_as_epoch_ms(table)
        part = rows.select(F.lit(prefix + name).alias("topic"), row_json(rows).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


# Expected-result SQL (DuckDB dialect) for jobs over the source table.

QUERY_SCAN_USERS_SQL = "SELECT * FROM users"

FORMAT_TIMESTAMPS_SQL = """
SELECT ID, strftime(MODIFIED, '%Y-%m-%dT%H:%M:%S.%g') || '-0400' AS modified_text,
       strftime(NEWDATE, '%Y-%m-%dT%H:%M:%S.%g') || '-0400' AS newdate_text
FROM users
"""

NUMERIC_BEST_FIT_SQL = """
SELECT ID, TIER::TINYINT AS TIER, AGE::SMALLINT AS AGE, LOGINS::INTEGER AS LOGINS,
       CREDIT::DOUBLE AS CREDIT, EXT_REF::BIGINT AS EXT_REF, BIG_REF, RATIO
FROM users
"""

ASSIGN_PARTITION_SQL = "SELECT ID, (ID % 4 + 4) % 4 AS \"partition\" FROM users"

BULK_SNAPSHOT_SQL = """
SELECT p.poll, u.ID, u.MODIFIED FROM users u CROSS JOIN (VALUES (1), (2)) p(poll)
"""

INCREMENTAL_EXTRACT_SQL = """
WITH cur AS (
  SELECT arg_max(offset_value, (saved_at,
                 json_extract(offset_value, '$.incrementing')::BIGINT,
                 json_extract(offset_value, '$.timestamp')::BIGINT)) AS v
  FROM source_offsets WHERE connector = 'users-cdc'),
c AS (SELECT make_timestamp(0) + to_microseconds(
               (json_extract(v, '$.timestamp')::BIGINT // 1000) * 1000000
               + json_extract(v, '$.timestamp_nanos')::BIGINT // 1000) AS t,
             json_extract(v, '$.incrementing')::BIGINT AS i FROM cur)
SELECT u.ID, u.USERNAME, u.MODIFIED FROM users u, c
WHERE u.MODIFIED IS NOT NULL AND u.MODIFIED < TIMESTAMP '2025-03-31 00:00:00'
  AND (u.MODIFIED > c.t OR (u.MODIFIED = c.t AND u.ID > c.i))
"""
