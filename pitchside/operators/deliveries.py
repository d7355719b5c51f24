"""Audits of the store: what arrived, when, how big, and whether it is intact.

Per-object figures are computed by aggregating records per object first
(partial aggregation, so a huge object costs no more than its scan) and
only then joined to the listing, which is one row per object.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.csv_text import is_data_text
from pitchside.functions.paths import feed_of, file_basename, folder_date, is_hidden_name, under_prefix, utc_date
from pitchside.schema import DEFAULT_PREFIX


def dated_objects(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listed objects whose key has the dated form with a real date, with
    ``feed`` and ``folder_date``."""
    return (
        listing.withColumn("feed", feed_of("object_key", prefix))
        .withColumn("folder_date", folder_date("object_key", prefix))
        .where(F.col("folder_date").isNotNull())
    )


def late_deliveries(listing: DataFrame, min_days: int = 2, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Dated objects written ``min_days`` or more days after their folder date."""
    days = F.datediff(utc_date("last_modified"), F.col("folder_date")).cast("int")
    return (
        dated_objects(listing, prefix)
        .withColumn("days_late", days)
        .where(F.col("days_late") >= min_days)
        .select("object_key", "feed", "folder_date", "last_modified", "days_late")
    )


def delivery_gaps(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per feed, the longest runs of days without a data file, between its first
    and its last folder date. Days are made distinct before the window, which
    then holds at most one row per day of a feed."""
    files = dated_objects(listing, prefix).where((F.col("size_bytes") > 0) & ~is_hidden_name(file_basename("object_key")))
    days = files.select("feed", "folder_date").distinct()
    after = F.lead("folder_date").over(Window.partitionBy("feed").orderBy("folder_date"))
    missing = F.datediff("after", "folder_date") - 1
    return days.withColumn("after", after).where(missing > 0).select(
        "feed", F.date_add("folder_date", 1).alias("first_day"), F.date_sub("after", 1).alias("last_day"), missing.alias("n_days")
    )


def duplicate_content_objects(listing: DataFrame) -> DataFrame:
    """Non-empty objects sharing an etag (identical content), anywhere in the
    store: the etag, how many objects, their keys in binary order, bytes."""
    return (
        listing.where(F.col("size_bytes") > 0)
        .groupBy("etag")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.array_sort(F.collect_list("object_key")).alias("keys"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .where(F.col("n_objects") >= 2)
    )


def data_record_counts(records: DataFrame) -> DataFrame:
    """Per object: data records (record_no above 1, non-empty once a trailing
    CR is removed)."""
    return (
        records.where((F.col("record_no") > 1) & is_data_text("text"))
        .groupBy("object_key")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def daily_delivery_volume(listing: DataFrame, records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per feed and folder date: objects, bytes and data records."""
    per_object = data_record_counts(records)
    dated = dated_objects(listing, prefix).select("object_key", "feed", "folder_date", "size_bytes")
    joined = dated.join(per_object, "object_key", "left")
    return joined.groupBy("feed", "folder_date").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size_bytes").alias("n_bytes"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
    )


def largest_files(listing: DataFrame, records: DataFrame, n: int = 20, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The ``n`` listed objects under the prefix with the most records, header
    and blank records included; ties to the smaller key."""
    counts = records.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_records"))
    objs = listing.where(under_prefix("object_key", prefix)).select("object_key", "size_bytes")
    joined = objs.join(counts, "object_key", "left").withColumn(
        "n_records", F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    )
    order = [F.col("n_records").desc(), F.col("object_key").asc()]
    top = joined.orderBy(*order).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "object_key",
        "n_records",
        "size_bytes",
    )


def _digest_sorted(batches):
    """Length and MD5 of each object, from records that come in object and record order."""
    key, size, digest, done = None, 0, None, []

    def flush():
        columns = zip(*done) if done else [[], [], []]
        kinds = (pa.string(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["object_key", "content_bytes", "md5"])

    for batch in batches:
        for object_key, text in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
            if object_key != key:
                if digest is not None:
                    done.append((key, size, digest.hexdigest()))
                key, size, digest = object_key, 0, hashlib.md5(usedforsecurity=False)
            line = text.encode() + b"\n"
            digest.update(line)
            size += len(line)
        if len(done) >= 10_000:
            yield flush()
            done = []
    if digest is not None:
        done.append((key, size, digest.hexdigest()))
    yield flush()


def content_digests(records: DataFrame) -> DataFrame:
    """Per object: the byte length and MD5 of its content, each text in
    record order followed by a newline, as UTF-8.

    A digest reads its object in order, so an object is one task's work. Spark
    sorts the records, spilling where it must, and the digest takes them one by
    one: memory does not grow with the object.
    """
    lines = records.select("object_key", "text", "record_no").repartition("object_key").sortWithinPartitions("object_key", "record_no")
    return lines.select("object_key", "text").mapInArrow(_digest_sorted, "object_key string, content_bytes bigint, md5 string")


def listing_size_check(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Objects whose listed size or etag does not match their stored content."""
    digests = content_digests(records)
    joined = listing.join(digests, "object_key", "left")
    empty_md5 = F.md5(F.lit(""))
    content_bytes = F.coalesce(F.col("content_bytes"), F.lit(0)).cast("bigint")
    md5 = F.coalesce(F.col("md5"), empty_md5)
    out = joined.select(
        "object_key",
        "size_bytes",
        content_bytes.alias("content_bytes"),
        (F.col("size_bytes") == content_bytes).alias("size_ok"),
        (F.col("etag") == F.concat(F.lit('"'), md5, F.lit('"'))).alias("etag_ok"),
    )
    return out.where(~F.col("size_ok") | ~F.col("etag_ok"))
