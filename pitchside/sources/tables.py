"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``bucket_objects`` or ``object_lines``.

    Parquet keeps predicate pushdown and column pruning, so callers select
    and filter freely; only the columns a job touches are read.
    """
    return spark.read.parquet(table_path(folder, name))


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bucket_objects")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "object_lines")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def landed_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_file_lines")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_history")


def target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "club_stats_target")
