"""Topic folders: the change topic as Parquet files in the topic envelope.

A topic folder holds ``key, value, topic, partition, offset, timestamp`` rows
laid out as ``topic=<t>/partition=<p>/``.  The same columns are what Spark's
Kafka source yields and its sink reads (``format("kafka")`` needs the
connector package on the cluster), so jobs written against topic folders move
to Kafka by swapping the reader and writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
SINK_COLUMNS = ["key", "value", "topic", "partition"]


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as a stream in the same envelope as topic folders.

    Needs Spark's Kafka connector package on the cluster.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
            .select(*[c.name for c in ENVELOPE_SCHEMA.fields]))


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Write keyed records to Kafka; ``topic`` and ``partition`` columns choose the
    destination of each record."""
    (records.select(*SINK_COLUMNS).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def read_topic_stream(spark: SparkSession, source: str | DataFrame,
                      max_files_per_trigger: int | None = None,
                      schema: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Read a topic dump as a stream with a declared schema (no inference).

    ``source`` is a folder or a pattern of paths.  A DataFrame, such as that of
    ``read_kafka_stream``, is taken as it is.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder written by ``write_topic_folder`` (batch)."""
    types = {f.name: f for f in spark.read.parquet(path).schema} | {
        f.name: f for f in ENVELOPE_SCHEMA if f.name in ("topic", "partition")}
    return spark.read.schema(T.StructType(list(types.values()))).parquet(path)


def write_topic_folder(records: DataFrame, path: str, topic: str | None = None) -> None:
    """Write keyed records laid out by destination topic and partition.

    The whole folder is replaced, so a retried write leaves every record once.
    ``topic`` overrides the destination topic of all rows.
    """
    out = records if topic is None else records.withColumn("topic", F.lit(topic))
    out.write.mode("overwrite").partitionBy("topic", "partition").parquet(path)


def replace_partitions(records: DataFrame, path: str) -> None:
    """Write records replacing only the topic partitions they touch (idempotent retry)."""
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "partition").parquet(path))


def topic_sink_partitioned(change_records: DataFrame, path: str,
                           out_topic: str = "testout") -> DataFrame:
    """Write non-null records to ``out_topic`` keeping their partition; read back."""
    rows = (change_records.where(F.col("value").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"])
            .select("key", "value", F.lit(out_topic).alias("topic"), "partition"))
    write_topic_folder(rows, path)
    return read_topic_folder(change_records.sparkSession, path).select(*SINK_COLUMNS)


def replay_from_timestamp(change_records: DataFrame, since) -> DataFrame:
    """Every record of each partition from the first offset stamped at or after ``since``."""
    rows = change_records.dropDuplicates(["topic", "partition", "offset"])
    starts = (rows.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    # One row per topic partition: a bounded, broadcastable side.
    return (rows.join(F.broadcast(starts), ["topic", "partition"])
            .where(F.col("offset") >= F.col("_start"))
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def latest_group_positions(group_offsets: DataFrame, group_id: str | None = None) -> DataFrame:
    """Current committed position per (group, topic, partition): the latest commit
    by time, ties broken by the larger offset."""
    g = group_offsets if group_id is None else group_offsets.where(F.col("group_id") == group_id)
    return g.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
        .alias("committed_offset"))


def consumer_lag(group_offsets: DataFrame, change_records: DataFrame) -> DataFrame:
    """Position and lag of every consumer group behind the end of each partition."""
    ends = change_records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))
    return (latest_group_positions(group_offsets).join(ends, ["topic", "partition"], "left")
            .withColumn("lag", F.col("end_offset") - F.col("committed_offset"))
            .select("group_id", "topic", "partition", "committed_offset", "end_offset", "lag"))


def from_group_positions(change_records: DataFrame, group_offsets: DataFrame,
                         group_id: str) -> DataFrame:
    """Records at or after a group's committed position; partitions without a
    commit start at their first offset."""
    pos = latest_group_positions(group_offsets, group_id).select(
        "topic", "partition", F.col("committed_offset").alias("_pos"))
    return (change_records.join(F.broadcast(pos), ["topic", "partition"], "left")
            .where(F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))).drop("_pos"))


def next_group_positions(processed: DataFrame, group_id: str, note: str | None = None) -> DataFrame:
    """Commit rows for the positions after the processed records, with ``note`` as metadata."""
    return processed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(note).cast("string").alias("metadata"))


# Expected-result SQL (DuckDB dialect) for the topic readers above.

CONSUMER_LAG_SQL = """
WITH pos AS (SELECT group_id, topic, "partition",
                    arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
             FROM group_offsets GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_records GROUP BY ALL)
SELECT group_id, topic, "partition", committed_offset, end_offset,
       end_offset - committed_offset AS lag
FROM pos LEFT JOIN ends USING (topic, "partition")
"""

REPLAY_FROM_TIMESTAMP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
s AS (SELECT topic, "partition", min("offset") AS start FROM r
      WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM r JOIN s USING (topic, "partition") WHERE r."offset" >= s.start
"""

DROP_NULL_VALUES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM change_records
WHERE value IS NOT NULL
"""
