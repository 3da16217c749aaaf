"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group, without a gap, however large the group.

    A window over a whole group would put the group into one task.  Here a group's rows are
    spread over blocks by a hash of their ``order`` columns; each block is numbered on its own
    and shifted by the sizes of the blocks before it.  ``rows`` is read twice, so it must give
    the same rows each time (a checkpoint or a stored table).  ``order`` should tell rows apart;
    rows that it does not tell apart get different numbers in any order.
    """
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    keys = [*groups, "_block"]
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = (rows.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_at", F.row_number().over(within) - 1)
            .join(shifts, keys)
            .withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_block", "_at", "_shift"))
