"""Near-duplicate suppression by anchors.

Take a key's records in order of event time (and a unique tie-break).  The
first record is kept and becomes an anchor; a later record is dropped when it
lies within ``radius`` (inclusive) of the last kept record, otherwise it is
kept and becomes the new anchor.  Dropped records never extend suppression, so
times 0, 4, 8, 12, 16 minutes with a five-minute radius keep 0, 8 and 16.

No window frame expresses the rule (each decision depends on earlier
decisions), and a key may hold a large share of all rows, so the fold runs as
an ordered scan over range-partitioned chunks (see ``ordered``):

* pass 1 summarises each chunk.  A chunk that holds one key only gets a
  transfer function: for each possible entry anchor, the last anchor at the
  chunk's end.  Only records within ``radius`` of the chunk's first record can
  be the first kept one, so the function has at most as many steps as there
  are distinct times in that span, and runs of equal results are merged;
* the driver chains the summaries in chunk order (one small row per chunk) to
  find each chunk's entry anchor;
* pass 2 folds every chunk from its entry anchor and emits a decision per row.

Inside a chunk the work is vectorised with numpy: the next record beyond the
radius of every record comes from one ``searchsorted``, and the end of every
chain from pointer doubling.  Only the walk along kept records is a loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.ordered import CHUNK_COL, key_text, run_starts, sorted_chunks, whole_chunk

DEFAULT_RADIUS_MS = 300_000

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType()),
    T.StructField("first_key", T.StringType()),
    T.StructField("last_key", T.StringType()),
    T.StructField("single", T.BooleanType()),
    T.StructField("last_exit", T.LongType()),
    # Transfer function as segments of entry candidates (see _segments).
    T.StructField("seg_t0", T.ArrayType(T.LongType())),
    T.StructField("seg_t1", T.ArrayType(T.LongType())),
    T.StructField("seg_dt", T.ArrayType(T.LongType())),
    T.StructField("seg_x0", T.ArrayType(T.LongType())),
    T.StructField("seg_dx", T.ArrayType(T.LongType())),
])


class _Chunk:
    """One sorted chunk prepared for folding."""

    def __init__(self, frame: pd.DataFrame, keys: Sequence[str], time: str,
                 tiebreak: Sequence[str], radius: int):
        # Exact repeats of a row are adjacent after the sort and count once.
        distinct = frame[run_starts(frame, list(keys) + [time] + list(tiebreak))]
        # Rows without a time are always kept and never anchor: set them apart.
        timed = distinct[time].notna().to_numpy()
        self.untimed = distinct[~timed].reset_index(drop=True)
        self.frame = distinct[timed].reset_index(drop=True)
        self.t = self.frame[time].to_numpy(dtype=np.int64)
        n = len(self.t)
        self.n = n
        starts = run_starts(self.frame, keys)
        self.seg_start_idx = np.flatnonzero(starts)
        seg_id = np.cumsum(starts) - 1
        seg_end_idx = np.append(self.seg_start_idx[1:], n)
        self.seg_end = seg_end_idx[seg_id]
        self.nxt = _next_beyond(seg_id, self.t, radius)
        self.radius = radius
        self.keys = keys

    def key(self, i: int) -> str:
        return key_text(self.frame, self.keys, i)

    def walk(self, entry: int, end: int, kept: np.ndarray | None) -> int:
        """Follow kept records from ``entry`` to ``end``; return the last kept index."""
        nxt = self._nxt_list()
        i, last = entry, -1
        while i < end:
            last = i
            if kept is not None:
                kept[i] = True
            i = nxt[i]
        return last

    def _nxt_list(self) -> list[int]:
        if not hasattr(self, "_nl"):
            self._nl = self.nxt.tolist()
        return self._nl

    def entry_after(self, anchor: int, start: int, end: int) -> int:
        """First index in [start, end) whose time lies beyond ``anchor + radius``."""
        return start + int(np.searchsorted(self.t[start:end], anchor + self.radius, side="right"))


def _next_beyond(seg_id: np.ndarray, t: np.ndarray, radius: int) -> np.ndarray:
    """Index of the first row of the same segment with time > t + radius (or the
    segment's end), for every row, in one vectorised search."""
    target = t + radius
    levels = np.unique(np.concatenate([t, target]))
    width = np.int64(len(levels) + 1)
    pos_t = seg_id.astype(np.int64) * width + np.searchsorted(levels, t)
    pos_target = seg_id.astype(np.int64) * width + np.searchsorted(levels, target)
    return np.searchsorted(pos_t, pos_target, side="right")


def _chain_ends(nxt: np.ndarray, n: int) -> np.ndarray:
    """For a single-segment chunk: index of the last kept row when starting at each row."""
    f = np.where(nxt < n, nxt, np.arange(n))
    while True:
        g = f[f]
        if np.array_equal(g, f):
            return f
        f = g


def _segments(ct: np.ndarray, cx: np.ndarray) -> dict:
    """Compress entry candidates (times ``ct``, exits ``cx``) into segments.

    A segment covers consecutive candidates that either share one exit
    (``dx = 0``) or advance their time and exit by the same step (``dt = dx``),
    as a name with a record in every millisecond does.  The function then has
    a few segments even where every candidate gives a different exit.
    """
    t0, t1, dt, x0, dx = [], [], [], [], []
    n, i = len(ct), 0
    while i < n:
        j = i
        if i + 1 < n and cx[i + 1] == cx[i]:
            while j + 1 < n and cx[j + 1] == cx[i]:
                j += 1
            step_t, step_x = 0, 0
        elif i + 1 < n and ct[i + 1] - ct[i] == cx[i + 1] - cx[i]:
            step = ct[i + 1] - ct[i]
            while j + 1 < n and ct[j + 1] - ct[j] == step and cx[j + 1] - cx[j] == step:
                j += 1
            step_t, step_x = step, step
        else:
            step_t, step_x = 0, 0
        t0.append(int(ct[i])), t1.append(int(ct[j])), dt.append(int(step_t))
        x0.append(int(cx[i])), dx.append(int(step_x))
        i = j + 1
    return {"seg_t0": t0, "seg_t1": t1, "seg_dt": dt, "seg_x0": x0, "seg_dx": dx}


def _summarise(chunk: _Chunk, chunk_id: int) -> dict:
    n = chunk.n
    first_key, last_key = chunk.key(0), chunk.key(n - 1)
    single = len(chunk.seg_start_idx) == 1
    last_start = int(chunk.seg_start_idx[-1])
    last_exit = int(chunk.t[chunk.walk(last_start, n, None)])
    segs = _segments(np.array([], dtype=np.int64), np.array([], dtype=np.int64))
    if single:
        t = chunk.t
        ends = _chain_ends(chunk.nxt, n)
        exits = t[ends]
        # Only records within the radius of the first one can be entered first.
        c = int(np.searchsorted(t, t[0] + chunk.radius, side="right"))
        idx = np.arange(min(c, n - 1) + 1)
        group_start = np.ones(len(idx), dtype=bool)
        group_start[1:] = t[idx[1:]] != t[idx[1:] - 1]
        idx = idx[group_start]
        segs = _segments(t[idx], exits[idx])
    return {"chunk": chunk_id, "first_key": first_key, "last_key": last_key, "single": single,
            "last_exit": last_exit, **segs}


def _apply_transfer(summary, anchor: int, radius: int) -> int:
    """Last anchor at the chunk's end when entering with ``anchor``."""
    v = anchor + radius
    t1 = summary["seg_t1"]
    s = int(np.searchsorted(np.asarray(t1, dtype=np.int64), v, side="right"))
    if s >= len(t1):
        return anchor
    t0, dt = summary["seg_t0"][s], summary["seg_dt"][s]
    x0, dx = summary["seg_x0"][s], summary["seg_dx"][s]
    if dx == 0 or v < t0:
        return int(x0)
    return int(x0 + ((v - t0) // dt + 1) * dx)


def chain_entries(summaries: list, radius: int) -> dict[int, int]:
    """Walk chunk summaries in order; return the entry anchor of every chunk whose
    first key continues from an earlier chunk."""
    entries: dict[int, int] = {}
    carry_key, carry_anchor = None, None
    for s in sorted(summaries, key=lambda r: r["chunk"]):
        entry = carry_anchor if (carry_key is not None and carry_key == s["first_key"]) else None
        if entry is not None:
            entries[s["chunk"]] = entry
        if s["single"]:
            carry_key = s["first_key"]
            carry_anchor = s["last_exit"] if entry is None else _apply_transfer(s, entry, radius)
        else:
            carry_key, carry_anchor = s["last_key"], s["last_exit"]
    return entries


def decide_chunk(chunk: _Chunk, entry_anchor: int | None, cols: Sequence[str],
                 time: str) -> pd.DataFrame:
    """Fold one chunk from its entry anchor (for its first key) and return its rows
    with ``kept``; untimed rows are kept."""
    kept = np.zeros(chunk.n, dtype=bool)
    starts = chunk.seg_start_idx.tolist()
    ends = starts[1:] + [chunk.n]
    for s, e in zip(starts, ends):
        entry = s
        if s == 0 and entry_anchor is not None:
            entry = chunk.entry_after(entry_anchor, s, e)
        chunk.walk(entry, e, kept)
    out = chunk.frame[list(cols)].copy()
    out["kept"] = kept
    if len(chunk.untimed):
        rest = chunk.untimed[list(cols)].copy()
        rest["kept"] = True
        out = pd.concat([out, rest], ignore_index=True)
    out[time] = out[time].astype("Int64")
    return out


def anchor_decisions(df: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str],
                     radius: int = DEFAULT_RADIUS_MS, num_chunks: int | None = None) -> DataFrame:
    """Decide keep or drop for every distinct row of ``df`` under the anchor rule.

    ``df`` holds the key columns, an integer ``time`` and a tie-break that
    makes the order unique.  Rows with a null time are kept and never anchor.
    Returns those columns plus ``kept``.
    """
    keys, tiebreak = list(keys), list(tiebreak)
    cols = keys + [time] + tiebreak
    return chunk_decisions(sorted_chunks(df.select(*cols), cols, num_chunks), keys, time,
                           tiebreak, radius)


def chunk_decisions(chunks: DataFrame, keys: Sequence[str], time: str,
                    tiebreak: Sequence[str], radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """The anchor rule over chunks that ``sorted_chunks`` made on keys, time and
    tie-break.  The chunks do not depend on the radius, so one sorted and
    checkpointed copy serves any number of radii."""
    keys, tiebreak = list(keys), list(tiebreak)
    cols = keys + [time] + tiebreak
    out_schema = T.StructType([f for f in chunks.schema.fields if f.name in cols]
                              + [T.StructField("kept", T.BooleanType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = whole_chunk(batches)
        if frame is None:
            return
        chunk_id = int(frame[CHUNK_COL].iat[0])
        chunk = _Chunk(frame, keys, time, tiebreak, radius)
        if chunk.n:
            yield pd.DataFrame([_summarise(chunk, chunk_id)])

    summaries = [r.asDict() for r in chunks.mapInPandas(summarise, _SUMMARY_SCHEMA).collect()]
    entries = chain_entries(summaries, radius)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = whole_chunk(batches)
        if frame is None:
            return
        chunk_id = int(frame[CHUNK_COL].iat[0])
        chunk = _Chunk(frame, keys, time, tiebreak, radius)
        yield decide_chunk(chunk, entries.get(chunk_id), cols, time)

    return chunks.mapInPandas(decide, out_schema)


def block_near(df: DataFrame, blockers: DataFrame, keys: Sequence[str], time: str,
               anchor: str, radius: int = DEFAULT_RADIUS_MS) -> DataFrame:
    """Rows of ``df`` with no blocker of the same key within ``radius`` of ``time``.

    ``blockers`` holds the key columns and one anchor time per row.  The join
    is on the key and a time bucket of width ``radius``, so a hot key is spread
    over its buckets instead of meeting all its blockers in one task.
    """
    keys = list(keys)
    spread = (blockers.select(*keys, F.col(anchor).alias("_a"))
              .withColumn("_b", F.explode(F.sequence(F.floor((F.col("_a") - radius) / radius).cast("bigint"),
                                                      F.floor((F.col("_a") + radius) / radius).cast("bigint")))))
    left = df.withColumn("_b", F.floor(F.col(time) / radius).cast("bigint"))
    cond = [left[k].eqNullSafe(spread[k]) for k in keys] + [left["_b"] == spread["_b"],
                                                           F.abs(left[time] - spread["_a"]) <= radius]
    return left.join(spread, cond, "left_anti").drop("_b")
