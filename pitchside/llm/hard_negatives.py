"""Hard negatives: for an anchor and each of its positives, rows of other labels
that score high, yet clearly lower than the positive.

Anchors are broadcast in blocks of a fixed size and compared with all rows where
those lie. A task sends on only what can matter for the result: first each
anchor's best positives, then, once the final ones are known, the best negatives
in each positive's window. These pairs go through a secondary sort: dealt out by
anchor and sorted by (anchor, descending score, id), so that one pass over the
stream opens a window at each positive and fills it with the negatives that
follow. No task holds an anchor's pairs.

Odd input: rows with a null label, id or vector, or with a null or non-finite
component, take no part; neither do pairs of different dimensions. An anchor's id
that stands in several rows is one anchor, with the row of the smallest label and
vector. Other repeated rows are returned as often as they stand there. Scores
beyond 64 bits become the nearest number that fits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.batches import stored

BLOCK_ANCHORS = 20_000
TILE = 256  # anchors compared with a batch of rows at a time
PAIR = "anchor_id bigint, score bigint, negative boolean, id bigint"
MOST = 2**63 - 1
NONE = -MOST - 1
EXACT = float(2**53)


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    kinds = zip((id_col, label_col, vector_col), ("id", "label", "vector"), ("long", "long", "array<double>"))
    picked = rows.select(*[F.col(f"`{c}`").cast(kind).alias(name) for c, name, kind in kinds])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return picked.dropna().where(finite)


def by_dimension(batch: pa.RecordBatch, scale: int):
    """Per dimension: ids in order, labels and whole-number vectors."""
    ids, labels = (np.asarray(batch.column(k)) for k in (0, 1))
    vectors = batch.column(2)
    sizes, flat = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten())
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        yield int(size), ids[rows], labels[rows], np.floor(scale * flat[starts[rows][:, None] + np.arange(size)])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        whole = np.vectorize(int, otypes=[object])
        return np.clip(whole(a) @ whole(b).T, -MOST, MOST).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _batches(scale: int, compare):
    """A mapInArrow function that compares each batch with each tile of a broadcast block."""

    def run(batches):
        for batch in batches:
            found = []
            for size, ids, labels, vectors in by_dimension(batch, scale):
                found += compare(size, ids, labels, vectors)
            if found:
                parts = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts], names=["anchor_id", "score", "negative", "id"])

    return run


def best_positives(rows: DataFrame, block, scale: int, most: int) -> DataFrame:
    """Each batch's ``most`` best rows of an anchor's own label."""

    def compare(size, ids, labels, vectors):
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            a_ids, a_vectors = block.value[0].get((size, int(label)), ((), ()))
            for k in range(0, len(a_ids), TILE):
                names = a_ids[k : k + TILE]
                scores = products(a_vectors[k : k + TILE], vectors[own])
                scores[names[:, None] == ids[own]] = NONE
                order = np.argsort(-scores.clip(-MOST), axis=1, kind="stable")[:, :most]
                best = np.take_along_axis(scores, order, 1)
                a, b = np.nonzero(best != NONE)
                yield names[a], best[a, b], np.zeros(len(a), bool), ids[own][order[a, b]]

    return rows.mapInArrow(_batches(scale, compare), PAIR)


def best_negatives(rows: DataFrame, block, scale: int, most: int, low: int, high: int) -> DataFrame:
    """Each batch's ``most`` best rows of other labels in the window of each of an anchor's positives."""

    def compare(size, ids, labels, vectors):
        anchors, windows = block.value
        for (dimension, label), (a_ids, a_vectors) in anchors.items():
            other = np.flatnonzero(labels != label)
            if dimension != size or not len(other):
                continue
            for k in range(0, len(a_ids), TILE):
                scores = products(a_vectors[k : k + TILE], vectors[other])
                order = np.argsort(-scores, axis=1, kind="stable")
                falling = -np.take_along_axis(scores, order, 1)
                for anchor, line, places in zip(a_ids[k : k + TILE].tolist(), falling, order):
                    take = set()
                    for p in windows.get(anchor, ()):
                        # low * p <= 100 * score <= high * p, in whole numbers
                        first = np.searchsorted(line, -(high * p // 100))
                        last = np.searchsorted(line, low * p // -100, "right")
                        take.update(range(first, min(last, first + most)))
                    if take:
                        at = np.fromiter(take, np.int64, len(take))
                        yield np.full(len(at), anchor), -line[at], np.ones(len(at), bool), ids[other][places[at]]

    return rows.mapInArrow(_batches(scale, compare), PAIR)


def fill_windows(most: int, low: int, high: int):
    """One pass over sorted pairs: a positive opens a window, negatives fill all that they fit."""

    def run(batches):
        anchor, windows = None, []
        for batch in batches:
            out = []
            for name, score, negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if name != anchor:
                    anchor, windows = name, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, above, filled = window
                    if filled < most and low * above <= 100 * score <= high * above:
                        window[2] += 1
                        out.append((anchor, positive, filled + 1, other, above, score))
            columns = list(zip(*out)) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[f"c{k}" for k in range(6)])

    return run


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components x became
    floor(scale * x). Higher scores come first, equal ones by smaller id. An anchor
    has its ``positives`` best other rows of its label, and each of these the
    ``negatives`` best rows of other labels whose score lies between ``low`` and
    ``high`` percent of the positive's.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("a window lies between 0 and 100 percent of its positive's score")
    spark = rows.sparkSession
    pool = usable(rows, id_col, label_col, vector_col)
    chosen = usable(rows.where(is_anchor), id_col, label_col, vector_col).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
    chosen = stored(chosen.select("id", "r.label", "r.vector"), "anchors")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))

    def anchors(block: int) -> dict:
        """Ids and vectors by dimension and label."""
        groups = {}
        for batch in chosen.where(part == block).toArrow().combine_chunks().to_batches():
            for size, ids, labels, vectors in by_dimension(batch, scale):
                for label in np.unique(labels):
                    own = labels == label
                    groups[size, int(label)] = ids[own], vectors[own]
        return groups

    found = []
    for block in range(blocks):
        sent = spark.sparkContext.broadcast((anchors(block), {}))
        ranked = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
        best = best_positives(pool, sent, scale, positives).withColumn("place", F.row_number().over(ranked))
        best = stored(best.where(F.col("place") <= positives).drop("place"), "positives")
        windows: dict[int, list[int]] = {}
        for anchor, score in best.select("anchor_id", "score").where("score >= 0").collect():
            windows.setdefault(anchor, []).append(score)
        sent = spark.sparkContext.broadcast((sent.value[0], windows))
        found += [best, stored(best_negatives(pool, sent, scale, negatives, low, high), "negatives")]
    if not found:
        found = [spark.createDataFrame([], PAIR)]
    pairs = reduce(DataFrame.unionByName, found).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return pairs.mapInArrow(
        fill_windows(negatives, low, high),
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint",
    )
