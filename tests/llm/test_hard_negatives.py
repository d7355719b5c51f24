"""Hard negatives against a plain ranking of all rows, on invented vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pitchside.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, anchor_id int"


def plain(rows, every, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in {r[0]: r for r in sorted(rows, reverse=True)}.values():
        if anchor % every:
            continue
        ranked = sorted((-max(-hn.MOST, min(hn.MOST, sum(a * b for a, b in zip(vector, v)))), i, other) for i, other, v in rows if len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, k, r[1], -p, -r[0]) for k, r in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hn.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def test_negatives_equal_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hn, "TILE", 3)
    rng = random.Random(5)
    rows = [(k, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], rng.randrange(3)) for k in range(200)]
    expected = plain(rows, 10)
    assert len(expected) > 300 and mined(spark, rows, 10) == expected


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 1.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2), (3, [0.5, 0.5], 2),
        (4, [1.0, None], 1), (5, [1.0, nan], 2), (6, [inf, 1.0], 2), (7, None, 2), (8, [0.5, 0.5], None), (9, [], 1),
        (10, [0.0, 0.0], 3), (11, [1.0, 1.0], 3), (12, [1.0, 1.0, 1.0], 1), (20, [], 2), (30, [9e6, 0.5], 4), (31, [8e6, 1.0], 4), (32, [4e6, 0.3], 5), (40, [1e12, 1.0], 6), (41, [1e12, 2.0], 6), (42, [3e3, 2.0], 7),
    ]
    assert mined(spark, rows, 10) == plain(rows, 10)
    assert mined(spark, [], 10) == []


def test_windows_above_the_positive_are_refused(spark):
    with pytest.raises(ValueError):
        hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), high=120)
