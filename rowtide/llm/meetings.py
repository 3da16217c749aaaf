"""Queries that meet blocks of indexed rows, in one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.saved import with_workers

#: Given a block's rows, returns what answers a batch of queries.
Index = Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]


def answers(indexed: DataFrame, queries: DataFrame, index: Index, schema: str) -> DataFrame:
    """What ``index`` answers to the queries sent to each block.

    Both tables have the same columns, among them ``block`` (long); a row that several blocks need
    is there several times.  A task holds the indexed rows of one block at a time, while the
    block's queries stream by, so only the size of a block bounds its memory.
    """
    both = with_workers(indexed).withColumn("_asks", F.lit(False)).unionByName(
        queries.withColumn("_asks", F.lit(True)))
    parts = int(indexed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, rows, answer = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("block").to_numpy()
            asks = batch.column("_asks").to_numpy(zero_copy_only=False)
            new = (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(block)]
            for a, b in zip(edges, edges[1:]):
                if block[a] != here:
                    here, rows, answer = block[a], [], None
                if not asks[a]:
                    rows.append(batch.slice(a, b - a))
                elif rows:
                    answer = answer or index(pa.Table.from_batches(rows))
                    yield answer(batch.slice(a, b - a))

    return (both.repartition(parts, "block").sortWithinPartitions("block", "_asks")
            .mapInArrow(run, schema))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor empty, with finite components only, all of one length.

    If lengths differ, the most frequent one counts (of equally frequent ones, the smallest).
    """
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(finite)
    length = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(column) == (length.n if length else 0))
