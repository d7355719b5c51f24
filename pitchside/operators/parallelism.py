"""Keeping CPU-heavy record work spread over the cluster.

Parsing and typing records costs far more per row than reading them. A
large store is read in thousands of splits and needs nothing; a small or
compacted content table may be a single split, which would put all the
parsing in one task. Such a scan is hash-partitioned on the record key
(unique, so the partitions are even) before the expensive steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_records(records: DataFrame, keys: tuple[str, ...] = ("object_key", "record_no")) -> DataFrame:
    """``records`` with at least the cluster's default parallelism.

    The split count is known at planning time, so checking it runs no job;
    call this on a scan (and filters), before any join or aggregation.
    """
    spark = records.sparkSession
    target = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= target:
        return records
    return records.repartition(target, *keys)
