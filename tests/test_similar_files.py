"""The similarity join of sets against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pitchside.operators.similar_files import similar_sets


@pytest.mark.parametrize(("numerator", "denominator"), [(9, 10), (1, 2), (4, 5)])
def test_pairs_equal_those_of_all_pairs(spark, numerator, denominator):
    rng, sets = random.Random(numerator), {}
    for group in range(40):
        base = rng.sample(range(10_000), rng.choice([1, 2, 9, 10, 18, 19, 20, 57, 200]))
        for copy in range(4):
            kept = [x for x in base if rng.random() > rng.choice([0, 0.02, 0.05, 0.2])]
            sets[f"{group}-{copy}"] = {*kept, *rng.sample(range(10_000), rng.choice([0, 0, 1, len(base) // 15]))} or {1}
    table = spark.createDataFrame([(k, str(x)) for k, v in sets.items() for x in [*v, min(v)]], "key string, member string")
    expected = {}
    for (a, x), (b, y) in combinations(sorted(sets.items()), 2):
        shared, union = len(x & y), len(x | y)
        if shared * denominator >= union * numerator:
            expected[a, b] = (shared, union)
    got = {(r["key_a"], r["key_b"]): (r["n_shared"], r["n_union"]) for r in similar_sets(table, numerator, denominator).collect()}
    assert got == expected and len(expected) > 50


def test_no_sets(spark):
    assert similar_sets(spark.createDataFrame([], "key string, member string")).count() == 0
