"""Which offsets of a topic a stream has seen, as spans of offsets instead of single ones.

Spans are cut at blocks of ``BLOCK`` offsets: ``topic``, ``partition``, ``block``, ``first`` and
``last`` (both seen).  A topic without gaps takes one row a block, however many records it has, and
every step works within a block, so no task needs a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000
SPANS = "topic string, partition int, block bigint, first bigint, last bigint"
IN_BLOCK = ["topic", "partition", "block"]


def as_spans(positions: DataFrame) -> DataFrame:
    """One span for each position (``topic``, ``partition``, ``offset``)."""
    return positions.select("topic", "partition", F.expr(f"floor(offset / {BLOCK})").alias("block"),
                            F.col("offset").alias("first"), F.col("offset").alias("last"))


def seen_before(positions: DataFrame, spans: DataFrame) -> DataFrame:
    """The positions that lie in one of the spans.  Repeated positions stay repeated."""
    asked = as_spans(positions)
    known = spans.join(asked.select(IN_BLOCK).distinct(), IN_BLOCK, "left_semi")
    # Known spans of a block don't overlap, so the last one that starts at or before an offset decides.
    order = Window.partitionBy(IN_BLOCK).orderBy("first", F.desc("known"))
    both = known.withColumn("known", F.lit(True)).unionByName(asked.withColumn("known", F.lit(False)))
    reach = F.last(F.when(F.col("known"), F.col("last")), ignorenulls=True).over(order)
    return (both.withColumn("reach", reach).where(~F.col("known") & (F.col("first") <= F.col("reach")))
            .select("topic", "partition", F.col("first").alias("offset")))


def merged(spans: DataFrame) -> DataFrame:
    """Spans that overlap or touch within a block, made one."""
    order = Window.partitionBy(IN_BLOCK).orderBy("first", "last")
    earlier = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= earlier + 1, 0).otherwise(1)
    return (spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order))
            .groupBy(*IN_BLOCK, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("span"))


def with_positions(spans: DataFrame, positions: DataFrame) -> DataFrame:
    """The spans after more positions were seen; only blocks with new positions are merged anew."""
    new = as_spans(positions)
    touched = new.select(IN_BLOCK).distinct()
    return merged(spans.join(touched, IN_BLOCK, "left_semi").unionByName(new)).unionByName(
        spans.join(touched, IN_BLOCK, "left_anti"))
