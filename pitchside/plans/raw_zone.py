"""The raw zone's content: what the daily run lands, and what is built from it.

A zone is a folder that keeps every landed file's records:

* ``records/segment=<run>`` holds the records that one run copied. A segment is
  written once and never changed.
* A published list of files names, per base name, the source object's version and
  the segment with its records.

A run copies only object versions that the zone does not hold yet, writes the new
list and publishes it in one step. If it stops before that, the earlier list and
all that it names stay as they were. Files gone from the source keep their entry.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.paths import is_hidden_name
from pitchside.operators import coerce, records
from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.landing import raw_zone_winners
from pitchside.plans import loading
from pitchside.schema import DEFAULT_PREFIX, TARGET_VALUE_COLUMNS
from pitchside.sinks import versions
from pitchside.sinks.tables import append_to_table, replace_table

FILES_SCHEMA = "file_name string, source_key string, etag string, last_modified timestamp, size_bytes bigint, segment string, copied boolean"
CONTENT_SCHEMA = "file_name string, record_no bigint, text string, segment string"
VERSION_OF_OBJECT = ["file_name", "source_key", "etag", "last_modified"]


def files(spark: SparkSession, zone: str) -> DataFrame:
    """The zone's files. ``copied`` says whether the last run found a source."""
    path = versions.current(spark, zone)
    return spark.read.schema(FILES_SCHEMA).parquet(path) if path else spark.createDataFrame([], FILES_SCHEMA)


def content(spark: SparkSession, zone: str, of: DataFrame | None = None) -> DataFrame:
    """The records of the zone's files (or of those in ``of``), as they were delivered."""
    held = versions.read_if_there(spark, f"{zone.rstrip('/')}/records", CONTENT_SCHEMA)
    listed = (files(spark, zone) if of is None else of).select("file_name", "segment", "copied")
    return held.join(broadcast_if_small(listed), ["file_name", "segment"]).select("file_name", "record_no", "text", "copied")


def land_content(
    spark: SparkSession, listing: DataFrame, source: DataFrame, zone: str, prefix: str = DEFAULT_PREFIX, earlier: DataFrame | None = None
) -> DataFrame:
    """Bring the zone up to date with the listing, and return its files.

    The winner of each base name replaces the stored records of that name, even
    by none; an object version that the zone already holds is not copied again.
    ``earlier`` (file_name, record_no, text) is what a first run finds in a raw
    zone kept by other means. With an empty listing the content stays as it was.
    """
    zone = zone.rstrip("/")
    held = files(spark, zone)
    winners = raw_zone_winners(listing, prefix).select("file_name", F.col("object_key").alias("source_key"), "etag", "last_modified", "size_bytes")
    names = broadcast_if_small(winners.select("file_name"))
    segment = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    due = winners.join(held.select(VERSION_OF_OBJECT), VERSION_OF_OBJECT, "left_anti")
    copies = source.join(
        broadcast_if_small(due.select("file_name", F.col("source_key").alias("object_key"))), "object_key"
    ).select("file_name", "record_no", "text")
    first_run = earlier is not None and versions.current(spark, zone) is None
    kept = held.join(names, "file_name", "left_anti").withColumn("copied", F.lit(False))
    if first_run:
        others = earlier.join(names, "file_name", "left_anti").select("file_name", "record_no", "text")
        copies = copies.unionByName(others)
        kept = others.select("file_name").distinct().select(
            "file_name", *[F.lit(None).cast(t).alias(c) for c, t in (("source_key", "string"), ("etag", "string"), ("last_modified", "timestamp"), ("size_bytes", "bigint"))],
            F.lit(segment).alias("segment"), F.lit(False).alias("copied"),
        )
    copies.write.parquet(f"{zone}/records/segment={segment}")
    landed = winners.join(held.select(*VERSION_OF_OBJECT, "segment"), VERSION_OF_OBJECT, "left")
    landed = landed.withColumn("segment", F.coalesce("segment", F.lit(segment))).withColumn("copied", F.lit(True))
    versions.publish(spark, zone, landed.unionByName(kept).write.parquet)
    return files(spark, zone)


def deliveries(spark: SparkSession, zone: str) -> records.Deliveries:
    """The zone's files as the transform reads them, each under its base name:
    neither hidden nor empty."""
    listed = files(spark, zone).where(~is_hidden_name("file_name") & (F.coalesce("size_bytes", F.lit(1)) > 0))
    stored = content(spark, zone, listed).withColumnRenamed("file_name", "object_key").drop("copied")
    return records.Deliveries(stored, listed.withColumnRenamed("file_name", "object_key"))


def rebuild_target(spark: SparkSession, zone: str, wh: loading.Warehouse) -> DataFrame:
    """Replace the club statistics table by the rows of every file in the zone,
    each once, and return it with the files' names.

    Each file is a load of its own, recorded in the history with its bad rows or
    the names that its header lacks. The table changes in one step; a run that
    stops before it is undone by the next one.
    """
    loading.recover(spark, wh)
    run_id, loaded_at = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    own = deliveries(spark, zone)
    planned = loading.plan_run(spark, own.objects, wh, run_id, "replacing")
    staging = f"{wh.journal_dir.rstrip('/')}-staging/{run_id}"
    staged = loading.stage_rows(spark, own.records, planned, staging)
    history = loading.history_rows(spark, planned, staged, spark.read.parquet(staging + "-layouts"), loaded_at)
    source = own.objects.select("object_key", "source_key")
    history = history.join(broadcast_if_small(source), "object_key").withColumn("object_key", F.coalesce("source_key", "object_key"))
    append_to_table(history.select(spark.table(wh.history).columns), wh.history)
    accepted, _ = coerce.skip_bad_rows(staged)
    replace_table(spark, wh.target, accepted.select(*TARGET_VALUE_COLUMNS, "load_id", F.lit(loaded_at).cast("timestamp").alias("loaded_at")), run_id)
    loading.close_run(spark, wh, run_id, "done")
    names = broadcast_if_small(planned.select("load_id", F.col("object_key").alias("file_name")))
    return spark.table(wh.target).join(names, "load_id").select("file_name", *TARGET_VALUE_COLUMNS)
