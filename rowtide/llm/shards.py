"""Shards of near equal size from groups of rows that must stay together.

Best-fit decreasing: groups go from the largest to the smallest, each into the bin with the
least free space that still holds it.  A balanced tree over the free spaces finds that bin.
Two levels keep it parallel.  Every task packs its own groups into small crates of one fixed
capacity, and the crates, whose number depends on the shards and tasks and not on the rows,
are packed into the shards in the same way.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.numbering import numbered
from rowtide.llm.saved import saved, with_workers
from rowtide.sources.tables import read_table

CRATES_PER_SHARD = 256


class FreeSpaces:
    """Bins by free space in a treap, a search tree balanced by random priorities."""

    def __init__(self):
        self.root = None
        self.random = random.Random(0)

    def add(self, free: int, bin_: int) -> None:
        low, high = self._split(self.root, (free, bin_))
        self.root = self._merge(self._merge(low, [(free, bin_), self.random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free, bin) with the least free space of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        parent, node = None, high
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            high = node[3]
        else:
            parent[2] = node[3]
        self.root = self._merge(low, high)
        return node[0]

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


class BestFit:
    """Bins of one capacity; ``place`` expects sizes from large to small."""

    def __init__(self, capacity: int):
        self.capacity, self.free, self.bins = capacity, FreeSpaces(), 0

    def place(self, size: int) -> int:
        found = self.free.take_tightest(size)
        if found is None:  # a group above the capacity gets a bin of its own
            found = (max(self.capacity, size), self.bins)
            self.bins += 1
        free, bin_ = found
        if free > size:
            self.free.add(free - size, bin_)
        return bin_


def level_bins(sizes: list[int], bins: int) -> list[int]:
    """Best-fit decreasing into ``bins`` bins, at the least capacity for which they suffice.

    ``sizes`` must fall.  Returns the bin of each size.
    """
    def placed(capacity):
        fit = BestFit(capacity)
        return [fit.place(s) for s in sizes], fit.bins

    low = max([-(-sum(sizes) // bins), *sizes[:1]])
    high = max(2 * low, 1)
    best = placed(high)[0]
    while low < high:
        middle = (low + high) // 2
        where, used = placed(middle)
        if used <= bins:
            best, high = where, middle
        else:
            low = middle + 1
    return best


def balanced_shards(rows: DataFrame, group: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, so that the sums of ``size`` are near equal.

    Rows equal in the ``group`` columns stay in one shard, even where that makes it larger than
    the others.  ``rows`` is read twice and must give the same rows each time.  Null group
    values count as a value.  No row is dropped; an empty table gives an empty table.
    """
    spark = rows.sparkSession
    names = [f"_g{i}" for i in range(len(group))]
    groups = rows.groupBy(*[F.col(g).alias(n) for g, n in zip(group, names)]).agg(
        F.sum(size).alias("_size"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    capacity = max(1, -(-total // (shards * CRATES_PER_SHARD)))

    def crates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = BestFit(capacity)
        for part in batches:
            part["_crate"] = [fit.place(int(s)) for s in part["_size"]]
            yield part

    packed = saved(with_workers(groups)
                   .withColumn("_part", F.spark_partition_id())
                   .sortWithinPartitions(F.desc("_size"), *names)
                   .mapInPandas(crates, groups.withColumn("_part", F.lit(0))
                                .withColumn("_crate", F.lit(0)).schema))
    # At most two half-full crates for each full one, and one more for each task.
    sizes = [tuple(r) for r in packed.groupBy("_part", "_crate").agg(F.sum("_size")).collect()]
    sizes.sort(key=lambda r: (-r[2], r[0], r[1]))
    where = level_bins([r[2] for r in sizes], shards)
    table = spark.createDataFrame([(r[0], r[1], s) for r, s in zip(sizes, where)],
                                  "_part int, _crate int, shard int")
    packed = packed.join(F.broadcast(table), ["_part", "_crate"])
    same = [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(group, names)]
    return rows.join(packed, same).drop("_part", "_crate", "_size", *names)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of eight shards of near equal size in bytes.

    A document counts its UTF-8 bytes plus one; a null text counts as empty.  Equal texts share
    a shard.  ``slot`` numbers a shard's documents from 0 without a gap.
    """
    text = F.coalesce("text", F.lit(""))
    documents = saved(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest")))
    sharded = saved(balanced_shards(documents, ["digest", "size"], "size", 8).drop("digest"))
    return numbered(sharded, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
