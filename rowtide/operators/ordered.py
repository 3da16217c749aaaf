"""Ordered scans over range-partitioned chunks.

Some rules are sequential: each decision depends on the decisions before it in
a key's order.  A window partitioned by the key would put a hot key (one name
may hold a third of all rows) into one task.  Instead the rows are
range-partitioned on the full sort order, so a hot key is spread over many
chunks, and each chunk is sorted.  A first pass summarises every chunk in a
few numbers, the driver chains the small summaries in chunk order, and a
second pass re-runs each chunk from its known entry state.

The chunked rows are written through ``DataFrame.checkpoint`` into the shared
checkpoint folder: both passes then see identical chunks, and a lost executor
re-reads them instead of recomputing the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root, ship_package

CHUNK_COL = "_chunk"
# Upper bound on rows per chunk: a chunk is held in one Python worker's memory.
ROWS_PER_CHUNK = 2_000_000


def sorted_chunks(df: DataFrame, order: Sequence[str], num_chunks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order``, sort each chunk, and checkpoint it.

    ``num_chunks`` defaults to ``spark.sql.shuffle.partitions``, the knob that
    sizes every shuffle of the job, raised when needed so that a chunk holds
    at most ``ROWS_PER_CHUNK`` rows.  The result carries a ``_chunk`` column
    with the chunk number.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    cols = [F.col(c) for c in order]
    # The input is kept while it is counted, the range boundaries are sampled
    # and the rows are shuffled, and the sorted chunks while they are written to
    # the checkpoint, so upstream work runs once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    chunked = None
    try:
        n = num_chunks
        if n is None:
            rows = source.count()
            n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    -(-rows // ROWS_PER_CHUNK), 1)
        chunked = source.repartitionByRange(n, *cols).sortWithinPartitions(*cols) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        fixed = chunked.checkpoint(eager=True)
    finally:
        if chunked is not None:
            chunked.unpersist()
        source.unpersist()
    return fixed.withColumn(CHUNK_COL, F.spark_partition_id())


def whole_chunk(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """Join the Arrow batches of one chunk (a bounded range partition)."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def run_starts(frame: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Boolean array: row starts a new run of equal values in ``cols``."""
    n = len(frame)
    new = np.zeros(n, dtype=bool)
    if n == 0:
        return new
    new[0] = True
    for c in cols:
        values = frame[c].to_numpy()
        same = values[1:] == values[:-1]
        missing = pd.isna(values)
        if missing.any():
            same = same | (missing[1:] & missing[:-1])
        new[1:] |= ~same.astype(bool)
    return new


def key_text(frame: pd.DataFrame, keys: Sequence[str], i: int) -> str:
    """A printable, comparable form of the key of row ``i``."""
    import json

    return json.dumps([_plain(frame[k].iat[i]) for k in keys])


def _plain(value):
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return None
    if isinstance(value, np.generic):
        return value.item()
    return value


def _carry_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, kind: str, num_chunks: int | None,
                carry: Sequence[str] = ()) -> DataFrame:
    """Shared body of ``with_previous`` and ``with_max_before``."""
    from pyspark.sql import types as T

    keys, order = list(keys), list(order)
    cols = keys + order + ([value] if value not in keys + order else [])
    cols += [c for c in carry if c not in cols]
    # Copies are adjacent after the chunk sort and are dropped inside each chunk.
    chunks = sorted_chunks(df.select(*cols), keys + order, num_chunks)
    vtype = chunks.schema[value].dataType
    summary_schema = T.StructType([
        T.StructField("chunk", T.IntegerType()), T.StructField("first_key", T.StringType()),
        T.StructField("last_key", T.StringType()), T.StructField("single", T.BooleanType()),
        T.StructField("carry", vtype)])

    def combine(values: pd.Series):
        valid = values.dropna()
        if kind == "prev":
            return None if len(values) == 0 else _plain(values.iat[-1])
        return None if len(valid) == 0 else _plain(valid.max())

    def distinct_chunk(batches):
        frame = whole_chunk(batches)
        return None if frame is None else frame[run_starts(frame, keys + order)].reset_index(drop=True)

    def summarise(batches):
        frame = distinct_chunk(batches)
        if frame is None:
            return
        starts = np.flatnonzero(run_starts(frame, keys))
        last = frame.iloc[starts[-1]:]
        yield pd.DataFrame([{
            "chunk": int(frame[CHUNK_COL].iat[0]), "first_key": key_text(frame, keys, 0),
            "last_key": key_text(frame, keys, len(frame) - 1), "single": len(starts) == 1,
            "carry": combine(last[value])}])

    if kind == "max" and not keys:
        # All rows have one key and copies don't matter, so no chunk needs to be seen row by row.
        found = chunks.groupBy(F.col(CHUNK_COL).alias("chunk")).agg(F.max(value).alias("carry")).select(
            "chunk", F.lit("[]").alias("first_key"), F.lit("[]").alias("last_key"), F.lit(True).alias("single"), "carry")
    else:
        found = chunks.mapInPandas(summarise, summary_schema)
    summaries = sorted((r.asDict() for r in found.collect()),
                       key=lambda r: r["chunk"])
    entries: dict[int, object] = {}
    carry_key, carry = None, None
    for s in summaries:
        continues = carry_key is not None and carry_key == s["first_key"]
        if continues and carry is not None:
            entries[s["chunk"]] = carry
        if s["single"] and continues and kind == "max":
            vals = [v for v in (carry, s["carry"]) if v is not None]
            carry = max(vals) if vals else None
        else:
            carry = s["carry"]
        carry_key = s["last_key"]

    out_schema = T.StructType([f for f in chunks.schema.fields if f.name != CHUNK_COL]
                              + [T.StructField(out, vtype)])

    def apply(batches):
        frame = distinct_chunk(batches)
        if frame is None:
            return
        chunk_id = int(frame[CHUNK_COL].iat[0])
        new = run_starts(frame, keys)
        incoming = entries.get(chunk_id)
        prev = _carry_values(frame[value], new, incoming, kind)
        res = frame.drop(columns=[CHUNK_COL])
        res[out] = prev
        yield res

    return chunks.mapInPandas(apply, out_schema)


def _carry_values(values: pd.Series, new: np.ndarray, incoming, kind: str) -> pd.Series:
    """Per row, the previous value (``prev``) or the largest earlier non-null value
    (``max``) within its run of equal keys; the first run starts from ``incoming``."""
    n = len(values)
    seg = np.cumsum(new) - 1
    if kind == "prev":
        shifted = values.shift(1).astype(object)
        shifted[new] = None
        out = shifted.where(pd.notna(shifted), None)
        if incoming is not None and n:
            out.iat[0] = incoming
        return out
    floor = np.iinfo(np.int64).min
    filled = values.astype("float64").fillna(-np.inf) if values.hasnans else values
    as_int = np.where(np.isneginf(filled), floor, filled).astype(np.int64) \
        if filled.dtype.kind == "f" else filled.to_numpy(dtype=np.int64)
    running = pd.Series(as_int).groupby(seg).cummax().to_numpy()
    before = np.empty(n, dtype=np.int64)
    if n:
        before[0] = floor
        before[1:] = running[:-1]
    before[new] = floor
    if incoming is not None:
        first = seg == 0
        before[first] = np.maximum(before[first], int(incoming))
    return pd.Series(pd.arrays.IntegerArray(before, before == floor))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str = "prev", num_chunks: int | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's ``value`` within each key, in ``order`` (like ``lag``).

    Rows equal in ``keys`` and ``order`` count once; ``carry`` columns ride along.
    Unlike a window partitioned by the key, a hot key is spread over many chunks.
    """
    return _carry_scan(df, keys, order, value, out, "prev", num_chunks, carry)


def with_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    out: str = "max_before", num_chunks: int | None = None,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Add the largest non-null ``value`` of earlier rows of the same key;
    ``carry`` columns ride along."""
    return _carry_scan(df, keys, order, value, out, "max", num_chunks, carry)
