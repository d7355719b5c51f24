"""Per-club views of delivered rows: when clubs appear, how their figures
move between snapshots, and which names and ids belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.text import normal_name
from pitchside.operators.components import connected_components
from pitchside.operators.target import registered
from pitchside.schema import TARGET_VALUE_COLUMNS


def club_first_last_seen(dated_rows: DataFrame) -> DataFrame:
    """Per registered id: first and last folder date, files and rows."""
    return registered(dated_rows).groupBy("id").agg(
        F.min("folder_date").alias("first_date"),
        F.max("folder_date").alias("last_date"),
        F.countDistinct("object_key").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def matches_regressions(dated_rows: DataFrame) -> DataFrame:
    """Consecutive snapshots of a registered club in which matches played
    falls; snapshots ordered by folder date, write time, key and record."""
    snaps = registered(dated_rows).where(F.col("matches_played").isNotNull())
    w = Window.partitionBy("id").orderBy("folder_date", "last_modified", "object_key", "record_no")
    with_prev = snaps.select(
        "id",
        F.lag("folder_date").over(w).alias("prev_date"),
        F.lag("object_key").over(w).alias("prev_key"),
        F.lag("matches_played").over(w).alias("prev_matches"),
        F.col("folder_date").alias("date"),
        "object_key",
        "matches_played",
    )
    return with_prev.where(F.col("matches_played") < F.col("prev_matches"))


def sample_rows_per_file(accepted: DataFrame, n: int = 5, seed: int = 0, salt_buckets: int = 64) -> DataFrame:
    """Up to ``n`` rows per object drawn uniformly without replacement.

    Each row gets a pseudo-random key from a hash of the seed and its
    position, so the draw repeats for a seed whatever the partitioning. The
    ``n`` smallest keys per object are found in two rounds: first per
    (object, salt bucket), which splits a huge object across tasks, then
    per object over at most ``n * salt_buckets`` candidates.
    """
    keyed = accepted.withColumn("_r", F.xxhash64(F.lit(seed), "object_key", "record_no")).withColumn(
        "_b", F.pmod(F.col("_r"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy("object_key", "_b").orderBy("_r", "record_no")
    round1 = keyed.withColumn("_k", F.row_number().over(w1)).where(F.col("_k") <= n)
    w2 = Window.partitionBy("object_key").orderBy("_r", "record_no")
    round2 = round1.withColumn("_k", F.row_number().over(w2)).where(F.col("_k") <= n)
    return round2.select("object_key", *TARGET_VALUE_COLUMNS)


def name_forms(target: DataFrame) -> DataFrame:
    """Distinct (id, normal name) pairs of registered clubs with a non-empty
    name. Distinct (id, club) pairs are taken first, in the JVM, so the
    Python normalisation sees each spelling once."""
    pairs = registered(target).where(F.col("club").isNotNull()).select("id", "club").distinct()
    return (
        pairs.select("id", normal_name("club").alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )


def club_name_conflicts(target: DataFrame) -> DataFrame:
    """Registered ids carrying two or more normalised names."""
    return (
        name_forms(target)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def connected_ids(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """(id, label) of ids linked through shared names; the label is the least
    id of the component. ``pairs`` holds (id, name). Each name links its ids to
    the least of them, so a name shared by many ids costs one link each."""
    least = pairs.groupBy("name").agg(F.min("id").alias("a"))
    found = connected_components(spark, pairs.join(least, "name").select("a", F.col("id").alias("b")))
    found = found.select(F.col("node").alias("id"), "component")
    return pairs.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label"))


def club_identity_resolution(spark: SparkSession, target: DataFrame) -> DataFrame:
    """Per registered id: its entity (the least id of its component) and the
    component's size. Ids without a name link are their own entity."""
    nodes = registered(target).select("id").distinct()
    labels = connected_ids(spark, name_forms(target))
    resolved = nodes.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("entity_id"))
    sizes = resolved.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return resolved.join(sizes, "entity_id").select("id", "entity_id", "n_ids")
