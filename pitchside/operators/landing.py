"""The store's listing and the flat raw zone.

The daily extract copies every object under the source prefix into one
flat folder by base name. Keys that share a base name land on one path, so
the greatest key in binary order wins. Files already landed whose source is
gone stay in the raw zone. GLACIER objects are archived and cannot be read;
they are reported, never copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.paths import file_basename, is_folder_marker, under_prefix
from pitchside.operators.joins import broadcast_if_small
from pitchside.schema import DEFAULT_PREFIX, UNREADABLE_STORAGE_CLASS


def list_source_files(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Objects whose key starts with the prefix, at any depth, folder markers
    skipped: a manifest of ``path``, ``file_name`` and ``length``."""
    return skip_directory_markers(
        listing.where(under_prefix("object_key", prefix)), "object_key"
    ).select(
        F.col("object_key").alias("path"),
        file_basename("object_key").alias("file_name"),
        F.col("size_bytes").alias("length"),
    )


def skip_directory_markers(keys: DataFrame, column: str = "path") -> DataFrame:
    """Drop keys whose base name is empty (folder markers ending in ``/``)."""
    return keys.where(~is_folder_marker(column))


def extract_candidates(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Objects the extract may copy: under the prefix, a non-empty base name
    and a readable storage class. Adds ``file_name``."""
    return (
        listing.where(under_prefix("object_key", prefix))
        .withColumn("file_name", file_basename("object_key"))
        .where((F.col("file_name") != "") & (F.col("storage_class") != UNREADABLE_STORAGE_CLASS))
    )


def unreadable_objects(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Archived objects under the prefix that the extract cannot copy."""
    return listing.where(
        under_prefix("object_key", prefix)
        & ~is_folder_marker("object_key")
        & (F.col("storage_class") == UNREADABLE_STORAGE_CLASS)
    )


def raw_zone_winners(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per base name: the candidate with the greatest key, with its
    listing columns. A grouped max over a struct led by the key; partial
    aggregation keeps a crowded base name cheap."""
    cands = extract_candidates(listing, prefix)
    cols = [c for c in cands.columns if c != "file_name"]
    return (
        cands.groupBy("file_name")
        .agg(F.max(F.struct(*cols)).alias("w"))
        .select("file_name", *[F.col(f"w.{c}").alias(c) for c in cols])
    )


def last_file_per_name(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per base name: the key that lands (greatest key), the most recently
    written key (ties to the greater key) and how many keys collide."""
    return (
        extract_candidates(listing, prefix)
        .groupBy("file_name")
        .agg(
            F.max("object_key").alias("winner_key"),
            F.max(F.struct("last_modified", "object_key")).getField("object_key").alias("latest_key"),
            F.count(F.lit(1)).alias("n_keys"),
        )
    )


def extract_to_raw_zone(listing: DataFrame, landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The raw zone after an extract: every winner, copied again, plus each
    landed file whose base name has no winner, kept as it was."""
    winners = raw_zone_winners(listing, prefix).select(
        "file_name",
        F.col("object_key").alias("source_key"),
        "etag",
        F.lit(True).alias("copied"),
    )
    kept = landed.join(winners.select("file_name"), "file_name", "left_anti").select(
        "file_name", "source_key", "etag", F.lit(False).alias("copied")
    )
    return winners.unionByName(kept)


def land_raw(existing: DataFrame, incoming: DataFrame, manifest: DataFrame, key: str = "file_name") -> DataFrame:
    """Update a raw zone held as rows: a re-delivered file replaces every
    earlier row of that file, and files absent from the manifest stay."""
    return existing.join(manifest.select(key).distinct(), key, "left_anti").unionByName(incoming)


def new_objects_to_land(listing: DataFrame, landed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each winner classified against the raw zone: ``new``, ``same`` (same
    key and equal non-null etag) or ``changed``."""
    winners = raw_zone_winners(listing, prefix).select(
        "file_name", F.col("object_key").alias("source_key"), "etag"
    )
    prev = landed.select(
        "file_name",
        F.col("source_key").alias("landed_key"),
        F.col("etag").alias("landed_etag"),
        F.lit(True).alias("is_landed"),
    )
    state = (
        F.when(F.col("is_landed").isNull(), "new")
        .when(
            (F.col("landed_key") == F.col("source_key"))
            & F.col("landed_etag").isNotNull()
            & (F.col("landed_etag") == F.col("etag")),
            "same",
        )
        .otherwise("changed")
    )
    return winners.join(prev, "file_name", "left").select("file_name", "source_key", "etag", state.alias("state"))


def landed_files_missing_from_source(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw-zone files whose source key is no longer listed."""
    keys = listing.select(F.col("object_key").alias("source_key"))
    return landed.join(keys, "source_key", "left_anti").select("file_name", "source_key", "etag", "landed_at")


def content_marks(lines: DataFrame, key: str) -> DataFrame:
    """Per file, its number of records and two sums of their hashes: equal for
    equal multisets of records, whatever their order."""
    sums = [F.sum(F.xxhash64(F.lit(k), "text").cast("decimal(38,0)")).alias(f"mark{k}") for k in (0, 1)]
    return lines.groupBy(F.col(key).alias("file_name")).agg(F.count(F.lit(1)).alias("n"), *sums)


def raw_zone_drift(
    listing: DataFrame, records: DataFrame, landed: DataFrame, landed_lines: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Per landed file and distinct text, how many copies its source has gained
    (``added``) or lost (``removed``) since the file landed.

    First each file's records are summed up on either side. Only files that differ
    there send their records through a shuffle, and each record counts as plus or
    minus one, which is summed before the shuffle already."""
    files = raw_zone_winners(listing, prefix).select("file_name", "object_key").join(landed.select("file_name").distinct(), "file_name")
    names = broadcast_if_small(files)
    current = records.join(names, "object_key").select("file_name", "text")
    stored = landed_lines.join(names.select("file_name"), "file_name", "left_semi").select("file_name", "text")
    marks = [content_marks(side, "file_name").select("file_name", F.struct("n", "mark0", "mark1").alias(name)) for side, name in ((current, "now"), (stored, "then"))]
    changed = marks[0].join(marks[1], "file_name", "full").where(~F.col("now").eqNullSafe(F.col("then"))).select("file_name")
    changed = broadcast_if_small(changed)
    sides = [side.join(changed, "file_name", "left_semi").withColumn("copies", F.lit(sign)) for side, sign in ((current, 1), (stored, -1))]
    moved = sides[0].unionByName(sides[1]).groupBy("file_name", "text").agg(F.sum("copies").alias("copies")).where("copies != 0")
    return moved.select(
        "file_name", "text", F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("n_copies")
    )
