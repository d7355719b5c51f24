"""The warehouse's load history joined to its table and to the store.

``load_history`` has one row per load attempt; ``load_id`` is unique there.
Target rows are counted per load first, a partial aggregation, so a load
that appended a third of all rows still costs only its scan; the counts are
then joined to the history, one row per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.schema import FAILED_LOAD_STATUS, SUCCESSFUL_LOAD_STATUSES


def successful_loads(history: DataFrame) -> DataFrame:
    return history.where(F.col("status").isin(*SUCCESSFUL_LOAD_STATUSES))


def latest_per_object(history: DataFrame, *carry: str) -> DataFrame:
    """Per object key, the attempt with the greatest loaded_at, then load_id."""
    best = F.max(F.struct("loaded_at", "load_id", *carry)).alias("b")
    return history.groupBy("object_key").agg(best).select(
        "object_key", *[F.col(f"b.{c}").alias(c) for c in ("loaded_at", "load_id", *carry)]
    )


def rows_per_load(target: DataFrame) -> DataFrame:
    return target.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))


def target_lineage(target: DataFrame, history: DataFrame) -> DataFrame:
    """Every target row with the object, etag and status of the load that
    appended it (null when the load is unknown). The history side is
    broadcast when proven small, so a hot load or club never funnels into
    one task; otherwise adaptive execution splits skewed partitions."""
    lookup = broadcast_if_small(history.select("load_id", "object_key", "etag", "status"))
    return target.select("id", "load_id", "loaded_at").join(lookup, "load_id", "left").select(
        "id", "load_id", "loaded_at", "object_key", "etag", "status"
    )


def duplicate_loads_audit(target: DataFrame, history: DataFrame) -> DataFrame:
    """Object versions loaded successfully more than once, with the target rows
    all their loads added and the rows beyond the earliest load's."""
    loads = successful_loads(history).select("object_key", "etag", "load_id", "loaded_at")
    counted = loads.join(rows_per_load(target), "load_id", "left").withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0))
    )
    grouped = counted.groupBy("object_key", "etag").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("n_rows").alias("rows_total"),
        F.min(F.struct("loaded_at", "load_id", "n_rows")).getField("n_rows").alias("first_rows"),
    )
    return grouped.where(F.col("n_loads") >= 2).select(
        "object_key",
        "etag",
        "n_loads",
        "first_loaded_at",
        "last_loaded_at",
        F.col("rows_total").cast("bigint").alias("rows_total"),
        (F.col("rows_total") - F.col("first_rows")).cast("bigint").alias("rows_extra"),
    )


def retry_failed_loads(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Objects whose latest load attempt failed and which are still listed."""
    latest = latest_per_object(history, "status", "error_message", "etag")
    failed = latest.where(F.col("status") == FAILED_LOAD_STATUS)
    current = listing.select("object_key", F.col("etag").alias("current_etag"))
    joined = failed.join(current, "object_key", "inner")
    changed = F.col("etag").isNull() | (F.col("current_etag") != F.col("etag"))
    return joined.select(
        "object_key",
        F.col("loaded_at").alias("failed_at"),
        "error_message",
        "current_etag",
        changed.alias("changed_since"),
    )


def keep_latest_load_per_file(target: DataFrame, history: DataFrame) -> DataFrame:
    """Target rows without the rows of superseded successful loads: each
    object keeps only its latest successful load; rows of unknown or failed
    loads stay."""
    succ = successful_loads(history)
    latest = latest_per_object(succ).select(F.col("load_id").alias("keep_id"))
    superseded = succ.select("load_id").join(latest, F.col("load_id") == F.col("keep_id"), "left_anti")
    return target.join(broadcast_if_small(superseded), "load_id", "left_anti").select(*target.columns)


def reconcile_source_target(
    listing: DataFrame, history: DataFrame, target: DataFrame, accepted_per_object: DataFrame
) -> DataFrame:
    """Per object with a successful load: rows held from its latest load
    against accepted rows its current content yields (null when the object
    is no longer listed), and whether the etag changed."""
    latest = latest_per_object(successful_loads(history), "etag")
    held = latest.join(rows_per_load(target), "load_id", "left")
    listed = listing.select("object_key", F.col("etag").alias("listed_etag"), F.lit(True).alias("listed"))
    joined = held.join(listed, "object_key", "left").join(accepted_per_object, "object_key", "left")
    source_rows = F.when(F.col("listed"), F.coalesce(F.col("n_accepted"), F.lit(0)))
    changed = (
        F.col("listed_etag").isNull() | F.col("etag").isNull() | (F.col("listed_etag") != F.col("etag"))
    )
    return joined.select(
        "object_key",
        "load_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        source_rows.cast("bigint").alias("source_rows"),
        changed.alias("etag_changed"),
    )
