"""Attention over passages: gradients, held-out accuracy and odd rows, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchside.llm import passage_quality as pq

DOCS = "doc_id bigint, text string, score string, label int"


def invented(n, seed):
    """Documents of invented words; in bad ones, a single passage is full of marks."""
    rng, rows = random.Random(seed), []
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    for k in range(n):
        text, bad = rng.choices(words, k=rng.randint(30, 500)), k % 3 == 0
        if bad:
            at = rng.randrange(len(text))
            text[at:at] = [w + "$%&" for w in rng.choices(words, k=60)]
        rows.append((" ".join(text), int(not bad)))
    return rows


def test_gradients_equal_differences_of_the_loss():
    rng, model = np.random.default_rng(0), pq.Attention()
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    x, passages = rng.standard_normal((9, pq.WIDTH)), np.array([1, 5, 3])
    labels, weights = np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])

    def loss():
        h, _, _, a = model.layers(x)
        starts = np.cumsum(passages) - passages
        z = np.add.reduceat(a[:, None] * h, starts) / np.add.reduceat(a, starts)[:, None]
        p = pq.sigmoid(z @ model.p["c"] + model.p["d"])
        return -(weights * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean()

    found = model.gradients(x, passages, labels, weights)
    for name, value in model.p.items():
        at = tuple(rng.integers(s) for s in value.shape)
        kept, step = value[at], 1e-5
        value[at] = kept + step
        above = loss()
        value[at] = kept - step
        below = loss()
        value[at] = kept
        assert found[name][at] == pytest.approx((above - below) / (2 * step), rel=1e-3, abs=1e-7), name


def test_one_bad_passage_spoils_a_held_out_document(spark):
    rows = invented(400, 1)
    docs = spark.createDataFrame([(k, t, "x", 5) for k, (t, _) in enumerate(rows)], DOCS)
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(rows[:300])], "doc_id bigint, quality int")
    got = {r["doc_id"]: r["score"] for r in pq.score_passages(docs, pq.fit(docs, labels)).collect()}
    right = [(got[k] >= 0.5) == bool(y) for k, (_, y) in enumerate(rows) if k >= 300]
    assert sum(right) >= 0.95 * len(right)


def test_a_text_is_scored_whole_and_alike_in_any_company():
    texts = [t for t, _ in invented(60, 2)]
    model = pq.train([np.concatenate([pq.encode([p])[0] for p in pq.stretches(t)]) for t in texts], [y for _, y in invented(60, 2)], [1.0] * 60, epochs=5)
    long = " ".join(texts * 30)
    assert len(pq.stretches(long)) > 1
    together = model.score([*texts, long, None, ""])
    assert together == pytest.approx([model.score([t])[0] for t in [*texts, long, "", ""]], abs=1e-5)
    assert model.score([long])[0] != pytest.approx(model.score([long[: pq.STRETCH]])[0], abs=1e-9)


def test_odd_documents_and_labels(spark):
    odd = [(None, "no id", "x", 1), (1, None, "x", 1), (2, "", "x", 1), (3, "same", "x", 1), (3, "same", "x", 1), (4, "é" * 300_000, "x", 1)]
    docs, none = spark.createDataFrame(odd, DOCS), spark.createDataFrame([], DOCS)
    marks = spark.createDataFrame([(3, 0), (1, 1), (None, 1), (4, None), (4, 1)], "doc_id bigint, quality int")
    model = pq.fit(docs, marks)
    scores = pq.score_passages(docs, model).collect()
    assert len(scores) == len(odd) and all(0 <= r["score"] <= 1 for r in scores)
    same = [r["score"] for r in scores if r["doc_id"] == 3]
    assert same[0] == pytest.approx(same[1], abs=1e-5)
    assert pq.fit(docs, marks.where("quality = 1")).fixed == 1.0 and pq.fit(none, marks).fixed == 0.5
    assert pq.score_passages(none, model).count() == 0
