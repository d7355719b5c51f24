"""Jobs that write, over a folder of the project's tables.

Outputs go to fresh folders under the shared work area named by
``spark.checkpoint.dir``; each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.paths import folder_date, under_prefix
from pitchside.operators import coerce
from pitchside.plans import daily, raw_zone, reports
from pitchside.schema import CANONICAL_NAMES, DEFAULT_PREFIX, TARGET_SCHEMA
from pitchside.session import new_table_name, new_work_dir
from pitchside.sinks.tables import create_table_at, replace_table
from pitchside.sinks import csv as csv_sink
from pitchside.sources import tables


def extract_to_raw_zone(spark: SparkSession, folder: str, snapshot_dir: str | None = None) -> DataFrame:
    """The daily extract: the raw zone after copying every winner, written as a
    new snapshot."""
    snapshot_dir = snapshot_dir or new_work_dir(spark, "raw-zone")
    report = daily.extract_to_raw_zone(spark, tables.listing(spark, folder), tables.landed_files(spark, folder), snapshot_dir)
    return report.frames["zone"].select("file_name", "source_key", "etag", "copied")


def transform_club_files(spark: SparkSession, folder: str, processed_dir: str | None = None) -> DataFrame:
    """The daily transform: the processed CSV it writes, read back."""
    processed_dir = processed_dir or new_work_dir(spark, "processed")
    report = daily.transform_club_files(spark, tables.listing(spark, folder), tables.records(spark, folder), processed_dir)
    if report.counts.get("rows_written", 0) == 0 and report.counts["files_mapped"] == 0:
        return spark.createDataFrame([], daily.PROCESSED_SCHEMA)
    return daily.read_processed(spark, processed_dir)


def quarantine_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the rows the load skips, with file, record, failing column,
    offending value and record text, to the quarantine table ``table``.

    A first run creates the table at a fresh location; a rerun replaces its
    contents atomically (new location, then the table is re-pointed), so
    the same input leaves the same rows, none twice, and nothing is deleted.
    """
    rejects = coerce.quarantine_rows(reports.transformed_rows(spark, folder))
    table = table or new_table_name("quarantine")
    if spark.catalog.tableExists(table):
        replace_table(spark, table, rejects)
    else:
        location = new_work_dir(spark, "quarantine") + "/v-initial"
        rejects.write.parquet(location)
        create_table_at(spark, table, location)
    return spark.table(table)


def compact_raw_records(
    spark: SparkSession, folder: str, out_dir: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Rewrite the records under the prefix as Parquet partitioned by folder
    date (null in its own partition), byte for byte.

    A rebalance by folder date lets adaptive execution split a hot date
    into several tasks and merge small dates, so each date gets a few
    large files; the source is only read."""
    out_dir = out_dir or new_work_dir(spark, "compacted")
    rows = tables.records(spark, folder).where(under_prefix("object_key", prefix))
    dated = rows.withColumn("folder_date", folder_date("object_key", prefix))
    dated.hint("rebalance", "folder_date").write.partitionBy("folder_date").parquet(out_dir)
    return spark.read.schema("object_key string, record_no bigint, text string, folder_date date").parquet(out_dir)


def export_target_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the warehouse table as headed CSV in the interchange dialect, in
    place of the earlier export under ``out_dir``, and read it back with the
    table's types."""
    out_dir = out_dir or new_work_dir(spark, "export")
    csv_sink.replace_csv(tables.target(spark, folder), out_dir)
    return csv_sink.read_export(spark, out_dir, TARGET_SCHEMA)


def land_raw_content(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Copy every listed file's records into the raw zone's content and keep those
    of files gone from the source. A first run takes over the records that the
    raw zone held before (``landed_file_lines``)."""
    zone = zone or new_work_dir(spark, "raw-zone-content")
    earlier = tables.landed_file_lines(spark, folder)
    raw_zone.land_content(spark, tables.listing(spark, folder), tables.records(spark, folder), zone, earlier=earlier)
    return raw_zone.content(spark, zone)
