"""Reading the topic as a stream and delivering it unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.topics import ENVELOPE_SCHEMA, read_topic_stream


def start_topic_copy(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                     available_now: bool = True):
    """Stream every row of a topic, unchanged, into a Parquet folder.

    The read schema is declared (no inference).  The file sink and the
    checkpoint together give exactly-once delivery: a restarted query resumes
    after the last committed batch.
    """
    writer = (read_topic_stream(spark, source).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_copied(spark: SparkSession, out: str) -> DataFrame:
    """The rows the topic copy stream has written."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)
