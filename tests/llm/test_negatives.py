"""Hard negatives, against scoring every row for every anchor."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import mine, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def brute_force(rows):
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    found = []
    for anchor, (label, point) in rows.items():
        if anchor % 5:
            continue
        scores = {i: sum(a * b for a, b in zip(point, vector, strict=True)) for i, (_, vector) in rows.items() if i != anchor}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in best if rows[i][0] == label][:5]:
            s = scores[positive]
            fits = [i for i in best if rows[i][0] != label and 50 * s <= 100 * scores[i] <= 95 * s][:3]
            found += [(anchor, positive, rank, i, s, scores[i]) for rank, i in enumerate(fits, 1)]
    return sorted(found)


def mined(table):
    return sorted(tuple(r) for r in mine(table, F.col("vec_id") % 5 == 0).collect())


def test_negatives_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 70)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 6))
    # Coarse components give many equal scores; every third row is in one group.
    rows = [(i, i % 3, (np.round(4 * (centres[i % 4] + draw.normal(size=6) / 2)) / 4).tolist()) for i in range(1, 301)]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    assert mined(table) == brute_force(rows)
    # Scores beyond the whole numbers that doubles hold.
    large = [(i, label, [x * 2.0**17 + i for x in vector]) for i, label, vector in rows]
    assert mined(spark.createDataFrame([(*row, "clash") for row in large], SCHEMA)) == brute_force(large)


def test_odd_rows(spark):
    rows = [(5, 1, [1.0, 0.0]), (6, 1, [1.0, 0.0]), (7, 2, [0.75, 0.5]), (8, 2, [0.75, 0.0])]
    expected = brute_force(rows)
    assert [row[3] for row in expected] == [7, 8]
    odd = [
        (9, None, [0.8, 0.0]), (None, 2, [0.8, 0.0]), (11, 2, None), (12, 2, [0.8, None]), (13, 2, [0.8, math.nan]),
        (14, 2, [math.inf, 0.0]), (16, 2, [1e300, 0.0]), (17, 3, []), (7, 2, [0.75, 0.5]), (7, 3, [0.8, 0.0]),
    ]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], SCHEMA)
    assert mined(table) == expected
    assert mined(table.limit(0)) == [] and mined(table.where("label = 1")) == []


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(2).normal(size=(40, 3))
    tree = list(spanning_tree(points))
    assert sorted(node for node, _, _ in tree) == list(range(40))
    # Joining the nearest groups first (Kruskal's way) gives the same length.
    groups, length = list(range(40)), 0.0
    for distance, a, b in sorted((np.linalg.norm(points[a] - points[b]), a, b) for a in range(40) for b in range(a)):
        if groups[a] != groups[b]:
            length += distance
            groups = [groups[a] if group == groups[b] else group for group in groups]
    assert math.isclose(sum(distance for _, _, distance in tree), length)
