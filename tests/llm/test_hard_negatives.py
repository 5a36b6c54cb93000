"""Hard negatives against a direct ranking of all rows, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import hard_negatives
from daytally.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, anchors, positives=5, negatives=3):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[i] = min(row, usable.get(i, row))
    found = []
    for a in anchors & usable.keys():
        label, vector = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            score = -score
            hard = [(-s, i) for s, i, other in ranked if other != label and 50 * score <= -100 * s <= 95 * score]
            found += [(a, p, rank, i, score, s) for rank, (s, i) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def made_up_vectors(n, width=6):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=width).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(n)]
    rows[20:40] = [(i, rows[0][1], i % 3) for i in range(20, 40)]  # equal vectors
    rows[60:63] = [(60, [0.0] * width, 1), (61, [1.0], 2), (62, [], 1)]
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * width, 1), (n, None, 1), (n + 1, [1.0] * width, None), (n + 2, [None, 1.0], 1), (n + 3, [nan], 1), (n + 4, [inf], 1)]
    return rows + odd + [rows[5], (7, [9.0] * width, 3), (n + 5, [3e6] * width, 2), (n + 6, [3e6, -2e6], 2)]


@pytest.mark.parametrize("block", [8192, 64])
def test_negatives_equal_a_direct_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block // 2)
    rows = made_up_vectors(400)
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS _id", "2 AS score").repartition(4)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, {i for i in range(410) if i % 5 == 0})


def test_reading_stops_early_where_few_rows_score_high():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 3, size=(5000, 2))
    vectors[:8] += 200
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, dtype=int), vectors)
    met = []
    lists._needed = lambda scores, w: met.append(int((scores > np.iinfo(np.int64).min).sum())) or hard_negatives.SortedLists._needed(scores, w)
    ids, _ = lists.search(-1, 0, np.array([1, 1]), [hard_negatives.Wanted(3, 0, 10**6, True)])[0]
    scores = vectors.sum(axis=1)
    assert ids.tolist() == sorted(range(5000), key=lambda i: (-scores[i], i))[:3]
    assert met[-1] < 500


def test_anchors_are_scored_by_matrix_products():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-60, 60, size=(3000, 16))
    lists = hard_negatives.SortedLists(np.arange(3000), np.arange(3000) % 3, vectors)
    wanted = [hard_negatives.Wanted(4, -(10**6), 10**6, True), hard_negatives.Wanted(2, 0, 9_000, False)]
    together = lists.search_together(np.arange(50), np.arange(50) % 3, vectors[:50], [wanted] * 50)
    assert set(lists.typed) == {np.float32}
    for i, found in enumerate(together):
        scores = vectors @ vectors[i]
        for w, (ids, got) in zip(wanted, found):
            rows = [r for r in range(3000) if r != i and (r % 3 == i % 3) == w.same_label and w.low <= scores[r] <= w.high]
            rows = sorted(rows, key=lambda r: (-scores[r], r))[: w.count]
            assert (ids.tolist(), got.tolist()) == (rows, scores[rows].tolist())


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
