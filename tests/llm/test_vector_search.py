"""Vector searches against brute force, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm.hard_negatives import hard_negatives
from rowtide.llm.near_vectors import Tables, nearest

SCHEMA = "vec_id long, embedding array<double>, label int, block string, score int"


def table(spark, rows):
    # The last two columns have names that the operators use themselves.
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


def made_up(n: int, size: int = 16, whole: bool = False) -> list[tuple]:
    """Vectors of very different lengths, some in equal copies, and rows that take no part."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(n, size)) * np.exp(rng.normal(size=(n, 1)))
    vectors[n // 2:n // 2 + n // 4] = vectors[3]
    vectors = np.floor(20 * vectors) if whole else vectors
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] * size, [None] * size, [1.0, 2.0]]
    return rows + [(n + 20 * k, v, 0) for k, v in enumerate(odd)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = made_up(3000)
    return table(spark, rows), np.array([r[1] for r in rows[:3000]])


def test_nearest_finds_the_best_rows(vectors):
    rows, plain = vectors
    found = nearest(rows, rows.where("vec_id % 20 = 0"), 10, bucket_rows=100, block_rows=256).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    right = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        scores = (plain * plain[query]).sum(axis=1)
        assert part["rank"].tolist() == list(range(1, 11)) and query not in set(part.vec_id)
        np.testing.assert_allclose(part.score, scores[part.vec_id], rtol=1e-12)
        assert part.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == part.vec_id.tolist()
        scores[query] = -np.inf
        right += (part.score >= np.sort(scores)[-10] - 1e-9).sum()
    assert right >= 0.9 * len(found)


def test_queries_visit_only_buckets_with_vectors():
    vectors = np.random.default_rng(1).normal(size=(500, 32))
    vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
    hashes = Tables(32, 2, 9)
    taken = [np.unique(hashes.paths(vectors)[:, :, k]) for k in range(10)]
    for query in vectors[:5]:
        found = hashes.visits(query, 0, 0.4, 0.97, taken)
        assert 0 < len(found) == len(set(found.tolist())) and set(found.tolist()) <= set(taken[-1].tolist())


def test_nearest_ties_repeated_rows_and_few_candidates(spark):
    rows = table(spark, [(i, [1.0, 0.0], 0) for i in (5, 3, 3, 9, 0)] + [(7, [0.0, 0.0], 0)])
    found = nearest(rows, rows.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 9, 1.0)]
    assert nearest(rows.where("false"), rows).count() == 0
    assert nearest(rows, rows.where("false")).count() == 0


@pytest.mark.parametrize("near_copies", [False, True])
def test_hard_negatives_equal_brute_force(spark, near_copies):
    rows = made_up(1200, whole=True)
    if near_copies:  # narrow ranges, so that few rows are compared
        rows = [(i, [300.0 * (k == i % 16) + (i // 16 % 5) * (k == 0) for k in range(16)], label)
                for i, _, label in rows[:1200]]
    found = hard_negatives(table(spark, rows), F.col("vec_id") % 50 == 0, block_rows=200).collect()
    ids, plain = np.arange(1200), np.array([r[1] for r in rows[:1200]]).astype(int)
    labels, want = np.array([r[2] for r in rows[:1200]]), set()
    zero = [] if near_copies else [(1240, np.zeros(16, int), 0)]  # a vector of zeros takes part here
    ids = np.append(ids, [z[0] for z in zero]).astype(int)
    plain, labels = np.vstack([plain, *(z[1] for z in zero)]), np.append(labels, [z[2] for z in zero]).astype(int)
    for anchor in np.flatnonzero(ids % 50 == 0):
        scores = plain @ plain[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        for p in order[labels[order] == labels[anchor]][:5]:
            negatives = [n for n in order[labels[order] != labels[anchor]]
                         if 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]][:5]
            want |= {(ids[anchor], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(negatives)}
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_hard_negatives_of_nothing(spark):
    rows = table(spark, [(0, [1.0], None), (50, None, 1)])
    assert hard_negatives(rows, F.col("vec_id") % 50 == 0).count() == 0
    assert hard_negatives(rows.where("false"), F.col("vec_id") % 50 == 0).count() == 0
