"""Pairs of files that hold nearly the same records.

An exact similarity join of sets by the pigeonhole principle. Two sets whose share
of common members is high enough differ in at most d members, and d follows from
their sizes. If members are dealt by hash into d + 1 parts, some part is equal in
both. So each set is reduced to one signature per part, which is a plain
aggregation whatever the set's size, and only sets with an equal part are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A set and a partner of at most 1 / share times its size lie in the same size class or in neighbours.
SLACK = 0.01
MARKS = ["m0", "m1"]


def similar_sets(members: DataFrame, numerator: int = 9, denominator: int = 10) -> DataFrame:
    """Pairs (key_a < key_b) of sets with n_shared / n_union >= numerator / denominator.

    ``members`` has one row per set and member: (key, member). Repeats count once.
    Members are told apart by two 64-bit hashes. Sets that are equal are compared
    as one and paired at the end.
    """
    hashed = members.select("key", *[F.xxhash64(F.lit(k), "member").alias(m) for k, m in enumerate(MARKS)]).distinct()
    sets = hashed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), *[F.bit_xor(m).alias(m) for m in MARKS])
    kinds = sets.groupBy("size", *MARKS).agg(F.min("key").alias("kind"))
    named = sets.join(kinds, ["size", *MARKS]).select("key", "kind", "size")
    own = hashed.join(kinds.select(F.col("kind").alias("key"), "size"), "key")

    width = -math.log(numerator / denominator - SLACK)
    size_class = F.floor(F.log("size") / F.lit(width))
    # Sizes of class g stay below exp((g + 1) * width); twice that bounds the sum of two.
    most = F.ceil(2 * F.exp((F.col("class") + 1) * F.lit(width)))
    parts = F.floor(most * (denominator - numerator) / (denominator + numerator)) + 1
    classes = F.explode(F.array(size_class, size_class + 1))
    placed = own.select("key", *MARKS, classes.alias("class")).withColumn("part", F.pmod("m0", parts))
    # Every part counts, also one without members.
    empty = kinds.select(F.col("kind").alias("key"), classes.alias("class")).select(
        "key", *[F.lit(0).cast("long").alias(m) for m in MARKS], "class", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    signatures = placed.unionByName(empty).groupBy("key", "class", "part").agg(*[F.bit_xor(m).alias(m) for m in MARKS])
    pairs = signatures.withColumnRenamed("key", "a").join(signatures.withColumnRenamed("key", "b"), ["class", "part", *MARKS]).where("a < b")
    pairs = pairs.select("a", "b").distinct()

    common = pairs.join(own.select(F.col("key").alias("a"), *MARKS), "a").join(own.select(F.col("key").alias("b"), *MARKS), ["b", *MARKS])
    sizes = own.select("key", "size").distinct()
    shared = common.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}")), side)
    close = shared.withColumn("n_union", F.expr("size_a + size_b - n_shared")).where(F.col("n_shared") * denominator >= F.col("n_union") * numerator)
    close = close.select("a", "b", "n_shared", "n_union").unionByName(
        kinds.select(F.col("kind").alias("a"), F.col("kind").alias("b"), F.col("size").alias("n_shared"), F.col("size").alias("n_union"))
    )
    sides = [named.select(F.col("kind").alias(k), F.col("key").alias(f"key_{k}")) for k in "ab"]
    return close.join(sides[0], "a").join(sides[1], "b").where("a != b or key_a < key_b").select(
        F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"), "n_shared", "n_union",
        (F.col("n_shared") / F.col("n_union")).alias("share"),
    )
