"""The streaming jobs: loading arrivals once, and running counts, quality
monitoring, deduplication and per-club current rows kept as stream state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.paths import feed_of, folder_date
from pitchside.operators import coerce, records
from pitchside.operators.joins import restrict_to_keys
from pitchside.schema import (
    DEFAULT_PREFIX,
    LISTING_SCHEMA,
    TARGET_VALUE_COLUMNS,
    TARGET_VALUE_SCHEMA,
)
from pitchside.session import RECOMMENDED_CONF
from pitchside.streaming.changes import ChangeLog

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("folder_date", T.DateType()),
        T.StructField("n_objects", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and writes its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def side(self) -> str:
        return f"{self.root}/rejects"

    @property
    def typed(self) -> str:
        return f"{self.root}/typed"


def arrivals(spark: SparkSession, arrivals_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows as a stream, files taken oldest first."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arrivals_dir)


def readable_arrivals(stream: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Arrivals that a load reads: in place, not hidden, readable, non-empty."""
    return records.in_place_read_set(stream, prefix)


SMALL_STATE_PARTITIONS = 32


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _state_partitions(spark: SparkSession, content: DataFrame | None = None) -> int:
    """Partitions of a stream's aggregation state, fixed when the stream
    first starts: for state that grows with the ``content`` (distinct rows,
    clubs), one for each of its splits, so that a partition stays small, and at
    least the cluster's parallelism; at most a few dozen for small key sets
    (days, hours)."""
    cores = spark.sparkContext.defaultParallelism
    return min(cores, SMALL_STATE_PARTITIONS) if content is None else max(cores, content.rdd.getNumPartitions())


def _drain(query_writer, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Run the stream until the available input is consumed, then stop.

    A stream keeps a copy of the session's settings from its start, so the
    state partition count is set just for that moment and then restored. So is
    the state's store: on local disk, not in executor memory."""
    previous = {}
    if spark is not None and state_partitions:
        settings = {"spark.sql.shuffle.partitions": str(state_partitions), STATE_PROVIDER: RECOMMENDED_CONF[STATE_PROVIDER]}
        previous = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
    try:
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    # One folder per micro-batch, overwritten on replay: exactly once.
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _typed_batch(content: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's objects parsed, mapped and typed, with ``error``. Only the
    batch's own records are read when its key set is small."""
    deliveries = records.Deliveries(restrict_to_keys(content, batch), batch)
    keep = ("object_key", "record_no", "last_modified")
    return coerce.coerce_to_target(deliveries.mapped(keep=keep), keep=keep)


def stream_file_load(
    spark: SparkSession,
    arrivals_dir: str,
    content: DataFrame,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Load every arriving object once: accepted rows to the stream's own
    table, bad rows to a side table. Returns the accepted rows so far."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = _typed_batch(content, batch).persist()
        _write_batch(typed.where(F.col("error").isNull()).drop("error"), paths.sink, batch_id)
        _write_batch(typed.where(F.col("error").isNotNull()), paths.side, batch_id)
        typed.unpersist()
        batch.unpersist()

    stream = readable_arrivals(arrivals(spark, arrivals_dir, max_files_per_trigger), prefix)
    _drain(stream.writeStream.foreachBatch(load_batch), paths.checkpoint)
    return _read_batches(spark, paths.sink, _loaded_schema()).select("object_key", *TARGET_VALUE_COLUMNS)


def _loaded_schema():
    return T.StructType(
        [T.StructField("object_key", T.StringType()), T.StructField("record_no", T.LongType()), T.StructField("last_modified", T.TimestampType())]
        + list(TARGET_VALUE_SCHEMA.fields)
    )


def stream_delivery_counts(
    spark: SparkSession, arrivals_dir: str, paths: StreamPaths, table: str, max_files_per_trigger: int | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Running objects and bytes per feed and folder date, as checkpointed
    aggregation state, whose changes make up ``table``. No arrival is dropped."""
    stream = arrivals(spark, arrivals_dir, max_files_per_trigger)
    dated = stream.select(
        feed_of("object_key", prefix).alias("feed"), folder_date("object_key", prefix).alias("folder_date"), "size_bytes"
    ).where(F.col("folder_date").isNotNull())
    counts = dated.groupBy("feed", "folder_date").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("n_bytes")
    )
    log = ChangeLog(paths.sink, table, ("feed", "folder_date"), COUNTS_SCHEMA).start(spark)
    writer = counts.writeStream.outputMode("update").foreachBatch(log.write)
    _drain(writer, paths.checkpoint, spark, _state_partitions(spark))
    return spark.table(table)


def stream_late_files_watermark(
    spark: SparkSession, arrivals_dir: str, paths: StreamPaths, table: str, lateness: str = "7 days",
    max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Daily counts per feed and folder date, without deliveries written more
    than ``lateness`` after their folder date. Each delivery is judged by its own
    dates: what else a micro-batch holds, or a misdated folder, changes nothing.
    State is one row per feed and day; its changes make up ``table``."""
    dated = arrivals(spark, arrivals_dir, max_files_per_trigger).select(
        feed_of("object_key", prefix).alias("feed"),
        folder_date("object_key", prefix).alias("folder_date"),
        "size_bytes", "last_modified",
    )
    counts = (
        dated.where(F.col("last_modified") <= F.col("folder_date").cast("timestamp") + F.expr(f"interval {lateness}"))
        .groupBy("feed", "folder_date")
        .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("n_bytes"))
    )
    log = ChangeLog(paths.sink, table, ("feed", "folder_date"), COUNTS_SCHEMA).start(spark)
    writer = counts.writeStream.outputMode("update").foreachBatch(log.write)
    _drain(writer, paths.checkpoint, spark, _state_partitions(spark))
    return spark.table(table)


TYPED_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("mapped", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
    + list(TARGET_VALUE_SCHEMA.fields)
)


def _typed_rows_batch(content: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per arriving object (``is_object``, with whether its header
    maps) and one per data record of a mapped object (typed, with
    ``error``)."""
    deliveries = records.Deliveries(restrict_to_keys(content, batch), batch)
    layouts = deliveries.layouts.select("object_key", "mapped")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in TARGET_VALUE_SCHEMA.fields]
    objects = batch.select("object_key", "last_modified").join(layouts, "object_key", "left").select(
        "object_key",
        F.lit(None).cast("bigint").alias("record_no"),
        "last_modified",
        F.lit(True).alias("is_object"),
        F.coalesce(F.col("mapped"), F.lit(False)).alias("mapped"),
        F.lit(None).cast("string").alias("error"),
        *nulls,
    )
    keep = ("object_key", "record_no", "last_modified")
    typed = coerce.coerce_to_target(deliveries.mapped(keep=keep), keep=keep).select(
        "object_key", "record_no", "last_modified", F.lit(False).alias("is_object"), F.lit(True).alias("mapped"),
        "error", *TARGET_VALUE_COLUMNS,
    )
    return objects.unionByName(typed)


def typed_arrivals(
    spark: SparkSession, arrivals_dir: str, content: DataFrame, paths: StreamPaths,
    max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """First hop of the stateful streams: type each micro-batch's objects,
    reading only their own records, and write the rows per batch
    (overwritten on replay). Returns the typed rows as a file stream, the
    input of the stateful second hop."""

    def type_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(_typed_rows_batch(content, batch), paths.typed, batch_id)
        batch.unpersist()

    stream = readable_arrivals(arrivals(spark, arrivals_dir, max_files_per_trigger), prefix)
    _drain(stream.writeStream.foreachBatch(type_batch), paths.checkpoint + "-typed")
    return spark.readStream.schema(TYPED_SCHEMA).parquet(paths.typed + "/batch=*")


def _accepted(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("is_object") & F.col("error").isNull())


def stream_hourly_rejects(
    spark: SparkSession, arrivals_dir: str, content: DataFrame,
    paths: StreamPaths, table: str, max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Objects, unmapped objects, accepted and rejected rows per hour of
    arrival, as a checkpointed windowed aggregation whose changes make up
    ``table``. Arrivals follow event time, so the watermark drops
    nothing while letting Spark close old hours."""
    typed = typed_arrivals(spark, arrivals_dir, content, paths, max_files_per_trigger, prefix)
    header = F.col("is_object")
    data_ok = ~F.col("is_object")
    agg = (
        typed.withWatermark("last_modified", "1 hour")
        .groupBy(F.window("last_modified", "1 hour").alias("w"))
        .agg(
            F.sum(header.cast("long")).alias("n_objects"),
            F.sum((header & ~F.col("mapped")).cast("long")).alias("unmapped_objects"),
            F.sum((data_ok & F.col("error").isNull()).cast("long")).alias("rows_accepted"),
            F.sum((data_ok & F.col("error").isNotNull()).cast("long")).alias("rows_rejected"),
        )
        .select(F.col("w.start").alias("window_start"), "n_objects", "unmapped_objects", "rows_accepted", "rows_rejected")
    )
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType())]
        + [T.StructField(c, T.LongType()) for c in ("n_objects", "unmapped_objects", "rows_accepted", "rows_rejected")]
    )
    log = ChangeLog(paths.sink, table, ("window_start",), schema).start(spark)
    writer = agg.writeStream.outputMode("update").foreachBatch(log.write)
    _drain(writer, paths.checkpoint, spark, _state_partitions(spark))
    return spark.table(table)


def stream_dedupe_rows(
    spark: SparkSession, arrivals_dir: str, content: DataFrame,
    paths: StreamPaths, table: str, max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Each distinct typed row once, with the key and record of its first
    arrival. The first arrival per nine values is aggregation state in the
    checkpoint, kept without a time limit; a micro-batch writes only what it changes."""
    accepted = _accepted(typed_arrivals(spark, arrivals_dir, content, paths, max_files_per_trigger, prefix))
    first = accepted.groupBy(*TARGET_VALUE_COLUMNS).agg(
        F.min(F.struct("last_modified", "object_key", "record_no")).alias("f")
    ).select(F.col("f.object_key").alias("object_key"), F.col("f.record_no").alias("record_no"), *TARGET_VALUE_COLUMNS)
    schema = T.StructType(
        [T.StructField("object_key", T.StringType()), T.StructField("record_no", T.LongType())] + list(TARGET_VALUE_SCHEMA.fields)
    )
    log = ChangeLog(paths.sink, table, TARGET_VALUE_COLUMNS, schema).start(spark)
    writer = first.writeStream.outputMode("update").foreachBatch(log.write)
    _drain(writer, paths.checkpoint, spark, _state_partitions(spark, content))
    return spark.table(table)


def stream_latest_per_club(
    spark: SparkSession, arrivals_dir: str, content: DataFrame,
    paths: StreamPaths, table: str, max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """A per-club current row kept up to date from the stream: the last
    accepted row per registered id (by write time, key and record) is
    aggregation state; each micro-batch writes only the ids that it changes."""
    typed = typed_arrivals(spark, arrivals_dir, content, paths, max_files_per_trigger, prefix)
    accepted = _accepted(typed).where(F.col("id").isNotNull() & (F.col("id") != 0))
    values = list(TARGET_VALUE_COLUMNS[1:])
    last = accepted.groupBy("id").agg(
        F.max(F.struct("last_modified", "object_key", "record_no", *values)).alias("b")
    ).select("id", *[F.col(f"b.{c}").alias(c) for c in values], F.col("b.object_key").alias("object_key"))
    schema = T.StructType(list(TARGET_VALUE_SCHEMA.fields) + [T.StructField("object_key", T.StringType())])
    log = ChangeLog(paths.sink, table, ("id",), schema).start(spark)
    writer = last.writeStream.outputMode("update").foreachBatch(log.write)
    _drain(writer, paths.checkpoint, spark, _state_partitions(spark, content))
    return spark.table(table)


CLUB_CHANGES_SCHEMA = T.StructType(
    [TARGET_VALUE_SCHEMA["id"], T.StructField("change_no", T.LongType()), T.StructField("object_key", T.StringType()), T.StructField("record_no", T.LongType())]
    + list(TARGET_VALUE_SCHEMA.fields[1:])
)


def club_changes(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rows (accepted ones, with ``last_modified``) that differ from the row just
    before them of the same club, numbered on from its ``earlier`` change."""
    values, place = list(TARGET_VALUE_COLUMNS), ["last_modified", "object_key", "record_no"]
    seen = earlier.join(rows.select("id").distinct(), "id", "left_semi")
    both = rows.select(*values, *place, F.lit(True).alias("new"), F.lit(0).cast("long").alias("change_no")).unionByName(
        seen.select(*values, "object_key", "record_no", "change_no", F.lit(None).cast("timestamp").alias("last_modified"), F.lit(False).alias("new"))
    )
    in_order = Window.partitionBy("id").orderBy("new", *place)
    before = F.lag(F.struct(*values)).over(in_order)
    compared = both.withColumn("changed", F.col("new") & ~F.struct(*values).eqNullSafe(before))
    number = F.sum(F.col("change_no") + F.col("changed").cast("long")).over(in_order)
    return compared.withColumn("change_no", number).where("changed").select(CLUB_CHANGES_SCHEMA.names)


def stream_club_changes(
    spark: SparkSession, arrivals_dir: str, content: DataFrame, paths: StreamPaths, table: str,
    max_files_per_trigger: int | None = None, prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Every change of a registered club's statistics, in order of the objects' write
    times, which is how they must arrive. ``table`` shows the current row of each
    club. A micro-batch reads the current rows of its own clubs as of the batch
    before, so a replay finds the same changes."""
    log = ChangeLog(paths.sink, table, ("id",), CLUB_CHANGES_SCHEMA, order="change_no").start(spark)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = _typed_batch(content, batch).where("error is null and id is not null and id != 0").persist()
        log.write(club_changes(rows, log.current(spark, before=batch_id)), batch_id)
        rows.unpersist()
        batch.unpersist()

    stream = readable_arrivals(arrivals(spark, arrivals_dir, max_files_per_trigger), prefix)
    _drain(stream.writeStream.foreachBatch(write_changes), paths.checkpoint)
    return log.history(spark)
