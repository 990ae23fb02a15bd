"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, rank string, part int"


def _rows(n=160, clusters=6, spread=0.03):
    rng = random.Random(6)
    centers = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(clusters)]
    return [(k, [float(np.float32(x + rng.gauss(0, spread))) for x in centers[k % clusters]], rng.randrange(3))
            for k in range(n)]


def _all_pairs(rows, anchors):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, a, own in (r for r in rows if r[0] in anchors):
        score = {i: sum(x * y for x, y in zip(a, v)) for i, v, _ in rows}
        order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for positive in [r[0] for r in order if r[2] == own and r[0] != anchor][:5]:
            close = [r[0] for r in order if r[2] != own
                     and 80 * score[positive] <= 100 * score[r[0]] <= 100 * score[positive]][:5]
            out += [(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"anchor_rows": 7, "other_rows": 30}])
def test_same_as_all_pairs(spark, sizes):
    rows = _rows() + [(200, [0.0] * 8, 0), (204, [0.0] * 8, 1)]
    table = spark.createDataFrame([(*r, 0, "r", 1) for r in rows], SCHEMA).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0, **sizes).collect()
    assert sorted(map(tuple, found)) == _all_pairs(rows, range(0, 205, 4))


def test_bounds_hold_and_spare_work():
    rows = _rows(400, spread=0.001)
    points = np.array([[math.floor(256 * x) for x in v] for _, v, _ in rows], float)
    asked = []

    def wanted(anchor, low, high):
        exact = points @ points[anchor]
        assert (low <= exact).all() and (exact <= high).all()
        rows = np.flatnonzero(high >= exact.max() * 0.9)
        asked.append(len(rows))
        return rows

    seen = [anchor for anchor, _, _ in negatives.scores_in_reach(points[:100], points, wanted)]
    assert sorted(seen) == list(range(100)) and sum(asked) < 100 * 400 / 2


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.5], 1), (0, [0.5, 0.5], 1), (1, [0.5, 0.25], 1), (2, [0.5, 0.25], 2), (2, [0.5, 0.25], 2),
            (3, None, 1), (4, [0.5, None], 1), (5, [0.5, nan], 1), (6, [inf, 0.5], 2), (7, [0.5, 0.5], None),
            (None, [0.5, 0.5], 2), (8, [], 2), (9, [0.5], 2)]
    table = spark.createDataFrame([(*r, 0, None, 1) for r in rows], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 24576, 24576)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert negatives.hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
