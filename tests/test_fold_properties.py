"""Properties of the chunked fold, checked without Spark over generated inputs.

Sorted rows are cut into chunks at arbitrary places; each chunk is summarised,
the summaries are chained, and every chunk is decided from its entry anchor,
exactly as the distributed passes do.
"""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from rowtide.operators.suppress import (
    _Chunk,
    _summarise,
    chain_entries,
    decide_chunk,
)

R = 300_000

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3_000_000),
              st.integers(0, 10_000)),
    min_size=1, max_size=120)


def chunked_fold(rows, cuts):
    ordered = sorted(set(rows))
    bounds = sorted({0, len(ordered), *[c % (len(ordered) + 1) for c in cuts]})
    frames = [pd.DataFrame(ordered[a:b], columns=["k", "t", "i"])
              for a, b in zip(bounds, bounds[1:]) if b > a]
    chunks = [_Chunk(f, ["k"], "t", ["i"], R) for f in frames]
    summaries = [_summarise(c, i) for i, c in enumerate(chunks) if c.n]
    entries = chain_entries(summaries, R)
    kept = set()
    for i, c in enumerate(chunks):
        out = decide_chunk(c, entries.get(i), ["k", "t", "i"], "t")
        kept |= {(r.k, int(r.t), int(r.i)) for r in out.itertuples() if r.kept}
    return kept


@settings(max_examples=300, deadline=None)
@given(rows_strategy, st.lists(st.integers(0, 200), max_size=12))
def test_any_chunking_gives_the_sequential_result(rows, cuts):
    assert chunked_fold(rows, cuts) == brute.anchor_fold(rows, R)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 50), st.integers(1, 400), st.lists(st.integers(0, 500), max_size=15))
def test_periodic_runs_any_chunking(step_ms, count, cuts):
    # Evenly spaced records: no chain ever restarts, so every chunk depends on the last.
    rows = [("h", i * step_ms * 1000, i) for i in range(count)]
    assert chunked_fold(rows, cuts) == brute.anchor_fold(rows, R)


@settings(max_examples=200, deadline=None)
@given(rows_strategy)
def test_kept_are_spread_and_dropped_are_covered(rows):
    kept = brute.anchor_fold(rows, R)
    by_key = {}
    for k, t, _ in kept:
        by_key.setdefault(k, []).append(t)
    for times in by_key.values():
        times.sort()
        assert all(b - a > R for a, b in zip(times, times[1:]))
    for k, t, i in set(rows) - kept:
        assert any(abs(t - a) <= R for a in by_key.get(k, []))
