"""Read-only jobs: listings, audits, record checks and warehouse reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.csv_text import is_data_text, split_fields, strip_cr
from pitchside.functions.paths import folder_date, is_folder_marker, under_prefix
from pitchside.functions.values import computed_once
from pitchside.operators import clubs, coerce, deliveries, landing, loads, models, quality, records, similar_files, target
from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.parallelism import spread_records
from pitchside.schema import CANONICAL_NAMES, DEFAULT_PREFIX, UNREADABLE_STORAGE_CLASS
from pitchside.sources import tables


# -- the store's listing and the raw zone ---------------------------------------------------------


def list_source_files(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return landing.list_source_files(tables.listing(spark, folder), prefix)


def last_file_per_name(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return landing.last_file_per_name(tables.listing(spark, folder), prefix)


def new_objects_to_land(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return landing.new_objects_to_land(tables.listing(spark, folder), tables.landed_files(spark, folder), prefix)


def landed_files_missing_from_source(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landed_files_missing_from_source(tables.listing(spark, folder), tables.landed_files(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_deliveries(tables.listing(spark, folder))


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_gaps(tables.listing(spark, folder))


def raw_zone_drift(spark: SparkSession, folder: str) -> DataFrame:
    return landing.raw_zone_drift(
        tables.listing(spark, folder), tables.records(spark, folder), tables.landed_files(spark, folder), tables.landed_file_lines(spark, folder)
    )


def near_duplicate_files(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Pairs of files, read in place, that share nine tenths of their records or
    more: corrected resends, which a load of every key would count twice."""
    files = broadcast_if_small(records.in_place_read_set(tables.listing(spark, folder), prefix).select("object_key"))
    data = tables.records(spark, folder).where((F.col("record_no") > 1) & is_data_text("text")).join(files, "object_key", "left_semi")
    return similar_files.similar_sets(data.select(F.col("object_key").alias("key"), strip_cr("text").alias("member")))


def duplicate_content_objects(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.duplicate_content_objects(tables.listing(spark, folder))


def daily_delivery_volume(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.daily_delivery_volume(tables.listing(spark, folder), tables.records(spark, folder))


def largest_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.largest_files(tables.listing(spark, folder), tables.records(spark, folder))


def listing_size_check(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.listing_size_check(tables.listing(spark, folder), tables.records(spark, folder))


# -- records of delivered files -------------------------------------------------------------------


def raw_zone_deliveries(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> records.Deliveries:
    """The files the daily transform reads: raw-zone winners, not hidden, non-empty."""
    return records.Deliveries(tables.records(spark, folder), records.raw_zone_read_set(tables.listing(spark, folder), prefix))


def in_place_deliveries(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> records.Deliveries:
    """Objects read where they are: under the prefix, readable, non-empty, not hidden."""
    return records.Deliveries(tables.records(spark, folder), records.in_place_read_set(tables.listing(spark, folder), prefix))


def delivered_file_checks(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> records.Deliveries:
    """Every non-empty, non-hidden file under the prefix, for header checks."""
    return records.Deliveries(tables.records(spark, folder), records.delivered_files(tables.listing(spark, folder), prefix))


def read_prefix_rows(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every readable object under the prefix, whatever its extension, as
    records of text fields tagged with their object; not flattened."""
    listing = tables.listing(spark, folder)
    objs = listing.where(
        under_prefix("object_key", prefix)
        & ~is_folder_marker("object_key")
        & (F.col("storage_class") != UNREADABLE_STORAGE_CLASS)
    ).select("object_key")
    small = records.is_small(objs)
    recs = spread_records(tables.records(spark, folder).where((F.col("record_no") > 1) & is_data_text("text")))
    recs = recs.join(F.broadcast(objs) if small else objs, "object_key", "left_semi")
    return recs.select("object_key", "record_no", split_fields(strip_cr("text")).alias("fields"))


def transformed_rows(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The daily transform's rows with ``object_key``, ``record_no`` and ``raw_text``."""
    return raw_zone_deliveries(spark, folder, prefix).mapped()


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first mapped rows by object key, then record number."""
    rows = transformed_rows(spark, folder).drop("raw_text")
    return rows.orderBy("object_key", "record_no").limit(n)


def coerce_to_target(spark: SparkSession, folder: str) -> DataFrame:
    return coerce.coerce_to_target(transformed_rows(spark, folder))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarise_rejects(coerce.quarantine_rows(transformed_rows(spark, folder)))


def summarise_rejects(rejects: DataFrame) -> DataFrame:
    """Per failing column: rows, files, and the most frequent offending value
    (ties to the smallest).

    Rejects are first counted per (column, value, file), a partial
    aggregation; both summaries are derived from that one subtree, whose
    shuffle Spark reuses, so the records are parsed once."""
    pre = rejects.groupBy("error", "bad_value", "object_key").agg(F.count(F.lit(1)).alias("cnt"))
    per_error = pre.groupBy("error").agg(
        F.sum("cnt").alias("n_rows"), F.countDistinct("object_key").alias("n_files")
    )
    per_value = pre.groupBy("error", "bad_value").agg(F.sum("cnt").alias("cnt"))
    top = per_value.groupBy("error").agg(F.max("cnt").alias("top_value_rows"))
    best = per_value.join(top, "error").where(F.col("cnt") == F.col("top_value_rows"))
    chosen = best.groupBy("error").agg(F.min("bad_value").alias("top_value"), F.max("top_value_rows").alias("top_value_rows"))
    return per_error.join(chosen, "error", "left").select(
        "error", F.col("n_rows").cast("bigint").alias("n_rows"), "n_files", "top_value",
        F.col("top_value_rows").cast("bigint").alias("top_value_rows"),
    )


def load_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_report_per_file(raw_zone_deliveries(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(transformed_rows(spark, folder).select(*CANONICAL_NAMES))


def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_file_headers(delivered_file_checks(spark, folder))


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ragged_records(delivered_file_checks(spark, folder))


def embedded_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.embedded_header_rows(delivered_file_checks(spark, folder))


def multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multiline_records(tables.records(spark, folder))


def encoding_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.encoding_anomalies(tables.records(spark, folder))


# -- the warehouse table --------------------------------------------------------------------------


def latest_stats_per_club(spark: SparkSession, folder: str) -> DataFrame:
    return target.latest_stats_per_club(tables.target(spark, folder))


def dedupe_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    return target.dedupe_target_rows(tables.target(spark, folder))


def nationality_codes(spark: SparkSession, folder: str) -> DataFrame:
    return target.nationality_codes(tables.target(spark, folder))


def nationality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return target.nationality_summary(tables.target(spark, folder))


def top_clubs_by_points(spark: SparkSession, folder: str) -> DataFrame:
    return target.top_clubs_by_points(tables.target(spark, folder))


def possession_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return target.possession_quantiles_approx(tables.target(spark, folder))


def distinct_clubs_approx(spark: SparkSession, folder: str) -> DataFrame:
    return target.distinct_clubs_approx(tables.target(spark, folder))


def possession_passing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return target.possession_passing_correlation(tables.target(spark, folder))


def stat_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return target.stat_outliers(tables.target(spark, folder))


def club_row_skew(spark: SparkSession, folder: str) -> DataFrame:
    return target.club_row_skew(tables.target(spark, folder))


def stat_consistency_violations(spark: SparkSession, folder: str) -> DataFrame:
    return target.stat_consistency_violations(tables.target(spark, folder))


def club_stats_history(spark: SparkSession, folder: str) -> DataFrame:
    return target.club_stats_history(tables.target(spark, folder))


# -- load history ---------------------------------------------------------------------------------



def target_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return loads.target_lineage(tables.target(spark, folder), tables.load_history(spark, folder))


def duplicate_loads_audit(spark: SparkSession, folder: str) -> DataFrame:
    return loads.duplicate_loads_audit(tables.target(spark, folder), tables.load_history(spark, folder))


def retry_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    return loads.retry_failed_loads(tables.listing(spark, folder), tables.load_history(spark, folder))


def keep_latest_load_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return loads.keep_latest_load_per_file(tables.target(spark, folder), tables.load_history(spark, folder))


def accepted_in_place(spark: SparkSession, folder: str, keep=("object_key", "record_no")) -> DataFrame:
    """Accepted typed rows of the objects read in place, with ``keep`` columns."""
    return accepted_rows(in_place_deliveries(spark, folder), keep)


def accepted_rows(files: records.Deliveries, keep: tuple[str, ...]) -> DataFrame:
    """The files' typed rows without an error, with ``keep`` columns."""
    return coerce.coerce_to_target(files.mapped(keep=keep), keep=keep).where("error is null").drop("error")


def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    per_object = accepted_in_place(spark, folder).groupBy("object_key").agg(F.count(F.lit(1)).alias("n_accepted"))
    return loads.reconcile_source_target(
        tables.listing(spark, folder), tables.load_history(spark, folder), tables.target(spark, folder), per_object
    )


# -- clubs across deliveries ----------------------------------------------------------------------


def dated_accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of in-place objects with dated keys, with ``folder_date``
    and the object's ``last_modified``."""
    objects = records.in_place_read_set(tables.listing(spark, folder))
    # As a plain expression of the key, the date would be derived and checked for every record.
    dated = objects.select("*", computed_once(folder_date("object_key")).alias("folder_date")).where("folder_date is not null")
    return accepted_rows(records.Deliveries(tables.records(spark, folder), dated), ("object_key", "record_no", "last_modified", "folder_date"))


def club_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.club_first_last_seen(dated_accepted_rows(spark, folder))


def matches_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.matches_regressions(dated_accepted_rows(spark, folder))


def sample_rows_per_file(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    return clubs.sample_rows_per_file(accepted_in_place(spark, folder), seed=seed)


def club_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.club_name_conflicts(tables.target(spark, folder))


def club_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return clubs.club_identity_resolution(spark, tables.target(spark, folder))


def win_share_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.win_share_regression(tables.target(spark, folder))


def style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.style_clusters(tables.target(spark, folder))
