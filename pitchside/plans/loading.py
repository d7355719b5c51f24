"""Loading that remembers what it loaded: load-once runs, backfills, repairs
and the per-club current table.

The warehouse is two catalog tables: the club statistics table and its load
history (one row per load attempt). An object version (key and etag) is
loaded once: a run loads only versions without a successful history row.

A run stages its typed rows in the shared work area before touching the
warehouse, and keeps a small journal of the load ids it is about to write:

1. ``pending`` journal rows name the run's load ids;
2. the staged accepted rows are appended to the club statistics table;
3. one history row per object is appended;
4. a ``done`` journal row closes the run.

If a run stops between steps, the next run first settles it: when the
history already holds all its load ids the run had finished; otherwise what
it appended to either table is removed by an atomic table replacement and its
objects are due again. So a restart loads every version exactly once.

A backfill removes earlier rows too, so its journal rows say ``replacing``: it
writes the history first and then replaces the table in one step. If it stops
before that step, its history rows are removed, as if it had never begun.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.paths import folder_date
from pitchside.functions.values import computed_once
from pitchside.operators import coerce, records
from pitchside.operators.loads import keep_latest_load_per_file, successful_loads
from pitchside.operators.target import registered
from pitchside.schema import (
    CANONICAL_NAMES,
    DEFAULT_PREFIX,
    FAILED_LOAD_STATUS,
    TARGET_VALUE_COLUMNS,
)
from pitchside.sinks.tables import append_to_table, replace_table, table_location

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Warehouse:
    """The club statistics table, its load history and the run journal."""

    target: str
    history: str
    journal_dir: str


def _load_id(run_id: str):
    # A 62-bit id from the run and the object key: unique per object and run.
    return F.pmod(F.xxhash64(F.lit(run_id), F.col("object_key")), F.lit(1 << 62))


def _journal(spark: SparkSession, wh: Warehouse) -> DataFrame:
    try:
        return spark.read.schema(JOURNAL_SCHEMA).parquet(wh.journal_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], JOURNAL_SCHEMA)
        raise


def close_run(spark: SparkSession, wh: Warehouse, run_id: str, state: str) -> None:
    row = [(run_id, None, None, None, state)]
    spark.createDataFrame(row, JOURNAL_SCHEMA).write.mode("append").parquet(wh.journal_dir)


def forget_loads(spark: SparkSession, table: str, ids: DataFrame) -> None:
    """Remove the rows of loads ``ids`` from ``table``, atomically."""
    held = spark.table(table)
    if held.join(ids, "load_id", "left_semi").limit(1).count():
        log.warning("removing rows of an interrupted run from %s", table)
        replace_table(spark, table, held.join(ids, "load_id", "left_anti").select(*held.columns))


def recover(spark: SparkSession, wh: Warehouse) -> None:
    """Settle runs that stopped before their journal was closed."""
    journal = _journal(spark, wh)
    planned = F.col("load_id").isNotNull()
    closed = journal.where(~planned).select("run_id").distinct()
    open_runs = journal.where(planned).select("run_id", "state").distinct().join(closed, "run_id", "left_anti")
    for run_id, state in open_runs.collect():
        ids = journal.where((F.col("run_id") == run_id) & planned).select("load_id").distinct()
        if state == "replacing":
            # The table's folder bears the name of the run that last replaced it.
            finished = table_location(spark, wh.target).endswith(run_id)
        else:
            finished = not ids.join(spark.table(wh.history), "load_id", "left_anti").limit(1).count()
        if not finished:
            forget_loads(spark, wh.target, ids)
            forget_loads(spark, wh.history, ids)
        close_run(spark, wh, run_id, "done" if finished else "aborted")


def plan_run(spark: SparkSession, objects: DataFrame, wh: Warehouse, run_id: str, state: str) -> DataFrame:
    """Name the load ids of ``objects`` in the journal, and return them."""
    objects.select(
        F.lit(run_id).alias("run_id"), _load_id(run_id).alias("load_id"), "object_key", "etag", F.lit(state).alias("state")
    ).write.mode("append").parquet(wh.journal_dir)
    return _journal(spark, wh).where(F.col("run_id") == run_id).select("object_key", "etag", "load_id")


def due_objects(listing: DataFrame, history: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Objects read in place whose version has no successful load; a null
    etag in the history proves nothing."""
    objects = records.in_place_read_set(listing, prefix)
    done = successful_loads(history).where(F.col("etag").isNotNull()).select("object_key", "etag").distinct()
    return objects.join(done, ["object_key", "etag"], "left_anti")


def stage_rows(spark: SparkSession, content: DataFrame, planned: DataFrame, staging_dir: str) -> DataFrame:
    """Parse, map and type the planned objects' records once, write them to
    ``staging_dir`` with their load id and error, and return them."""
    deliveries = records.Deliveries(content, planned)
    mapped = deliveries.mapped(keep=("object_key", "record_no", "load_id"))
    checked = mapped.select("*", computed_once(coerce.first_error()).alias("_error"))
    bad_value = F.coalesce(*[F.when(F.col("_error") == t, F.col(c)) for c, t in zip(CANONICAL_NAMES, TARGET_VALUE_COLUMNS)])
    typed = coerce.coerce_to_target(
        checked.withColumn("bad_value", bad_value), keep=("object_key", "record_no", "load_id", "bad_value")
    )
    typed.select("object_key", "record_no", "load_id", *TARGET_VALUE_COLUMNS, "error", "bad_value").write.parquet(staging_dir)
    layouts = deliveries.layouts.select("object_key", "mapped", "missing")
    layouts.write.parquet(staging_dir + "-layouts")
    return spark.read.parquet(staging_dir)


def history_rows(spark: SparkSession, planned: DataFrame, staged: DataFrame, layouts: DataFrame, loaded_at) -> DataFrame:
    """One history row per planned object: LOADED, PARTIALLY_LOADED (bad rows
    skipped, first error given) or LOAD_FAILED (header lacks a source name)."""
    per_object = staged.groupBy("object_key").agg(
        F.sum(F.col("error").isNotNull().cast("long")).alias("n_bad"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("record_no", "error", "bad_value"))).alias("first"),
    )
    joined = planned.join(layouts, "object_key", "left").join(per_object, "object_key", "left")
    mapped = F.coalesce(F.col("mapped"), F.lit(False))
    status = (
        F.when(~mapped, FAILED_LOAD_STATUS)
        .when(F.coalesce(F.col("n_bad"), F.lit(0)) > 0, "PARTIALLY_LOADED")
        .otherwise("LOADED")
    )
    message = (
        F.when(~mapped, F.concat(F.lit("header lacks "), F.array_join(F.coalesce("missing", F.array().cast("array<string>")), ", ")))
        .when(
            F.col("first").isNotNull(),
            F.format_string("record %d: %s value '%s' fails its type", F.col("first.record_no"), F.col("first.error"), F.col("first.bad_value")),
        )
    )
    return joined.select(
        "load_id", "object_key", "etag", F.lit(loaded_at).cast("timestamp").alias("loaded_at"), status.alias("status"), message.alias("error_message")
    )


def load_objects(
    spark: SparkSession, content: DataFrame, objects: DataFrame, wh: Warehouse, run_id: str | None = None
) -> tuple[str, DataFrame]:
    """Load ``objects`` (listing rows) under new load ids through the journal.
    Returns the run id and the staged rows."""
    run_id = run_id or uuid.uuid4().hex
    loaded_at = dt.datetime.now(dt.timezone.utc)
    planned = plan_run(spark, objects, wh, run_id, "pending")
    staging_dir = f"{wh.journal_dir.rstrip('/')}-staging/{run_id}"
    staged = stage_rows(spark, content, planned, staging_dir)
    layouts = spark.read.parquet(staging_dir + "-layouts")
    accepted = staged.where(F.col("error").isNull()).select(
        *TARGET_VALUE_COLUMNS, "load_id", F.lit(loaded_at).cast("timestamp").alias("loaded_at")
    )
    append_to_table(accepted, wh.target)
    append_to_table(history_rows(spark, planned, staged, layouts, loaded_at), wh.history)
    close_run(spark, wh, run_id, "done")
    return run_id, staged


def load_new_files(
    spark: SparkSession, listing: DataFrame, content: DataFrame, wh: Warehouse, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Load every object version not loaded yet, record each attempt in the
    history, and return the appended rows with their object key. With
    nothing due, nothing is appended."""
    recover(spark, wh)
    due = due_objects(listing, spark.table(wh.history), prefix)
    _, staged = load_objects(spark, content, due, wh)
    return staged.where(F.col("error").isNull()).select("object_key", *TARGET_VALUE_COLUMNS)


def backfill_folder_dates(
    spark: SparkSession,
    listing: DataFrame,
    content: DataFrame,
    wh: Warehouse,
    first: dt.date,
    last: dt.date,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Reload the deliveries filed under folder dates ``first`` to ``last``:
    rows of earlier loads of keys in range are replaced, in one atomic table
    replacement, by the accepted rows of the in-range objects read now.
    Returns the whole table, flagging rows this backfill added."""
    recover(spark, wh)

    def in_range(key: str):
        d = folder_date(key, prefix)
        return d.isNotNull() & (d >= F.lit(first)) & (d <= F.lit(last))

    run_id = uuid.uuid4().hex
    loaded_at = dt.datetime.now(dt.timezone.utc)
    objects = records.in_place_read_set(listing, prefix).where(in_range("object_key"))
    planned = plan_run(spark, objects, wh, run_id, "replacing")
    staging_dir = f"{wh.journal_dir.rstrip('/')}-staging/{run_id}"
    staged = stage_rows(spark, content, planned, staging_dir)
    layouts = spark.read.parquet(staging_dir + "-layouts")
    replaced_ids = spark.table(wh.history).where(in_range("object_key")).select("load_id")
    # History first: once the table is replaced, nothing of the run is left to do.
    append_to_table(history_rows(spark, planned, staged, layouts, loaded_at), wh.history)
    target = spark.table(wh.target)
    kept = target.join(replaced_ids, "load_id", "left_anti").select(*target.columns)
    added = staged.where(F.col("error").isNull()).select(
        *TARGET_VALUE_COLUMNS, "load_id", F.lit(loaded_at).cast("timestamp").alias("loaded_at")
    )
    replace_table(spark, wh.target, kept.unionByName(added), run_id)
    close_run(spark, wh, run_id, "done")
    new_ids = staged.select("load_id").distinct().withColumn("from_backfill", F.lit(True))
    result = spark.table(wh.target).join(new_ids, "load_id", "left")
    return result.select(*TARGET_VALUE_COLUMNS, F.coalesce("from_backfill", F.lit(False)).alias("from_backfill"))


def repair_repeated_appends(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace the table, atomically, by its rows minus those of superseded
    successful loads of each object. A rerun changes nothing."""
    recover(spark, wh)
    kept = keep_latest_load_per_file(spark.table(wh.target), spark.table(wh.history))
    replace_table(spark, wh.target, kept)
    return spark.table(wh.target)


def latest_incoming_per_club(incoming: DataFrame) -> DataFrame:
    """Per registered id, the incoming row from the newest object (greatest
    last_modified, then key, then record)."""
    best = F.max(F.struct("last_modified", "object_key", "record_no", *TARGET_VALUE_COLUMNS[1:])).alias("b")
    return registered(incoming).groupBy("id").agg(best).select("id", *[F.col(f"b.{c}").alias(c) for c in TARGET_VALUE_COLUMNS[1:]])


def upsert_current(spark: SparkSession, current_table: str, incoming: DataFrame) -> DataFrame:
    """Merge incoming rows into the per-club current table (nine values and
    ``source``): a club's newest incoming row replaces its current row, new
    clubs are inserted, other rows stay. Committed by one atomic table
    replacement; rerunning with the same input changes nothing."""
    newest = latest_incoming_per_club(incoming)
    current = spark.table(current_table)
    stay = current.join(newest.select("id"), "id", "left_anti").select(*TARGET_VALUE_COLUMNS, F.lit("current").alias("source"))
    merged = stay.unionByName(newest.select(*TARGET_VALUE_COLUMNS, F.lit("incoming").alias("source")))
    replace_table(spark, current_table, merged)
    return spark.table(current_table)
