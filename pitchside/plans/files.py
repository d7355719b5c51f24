"""The pipeline over CSV files in place: for stores whose objects are
readable as files by Spark (a mounted bucket or a distributed file system).

Files are read with Spark's CSV source (header names, every value a
string), mapped by name to the canonical columns, trimmed, converted to the
warehouse types, split into accepted and rejected rows, and appended by
position to an existing table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.coerce import coerce_to_target, skip_bad_rows
from pitchside.operators.frames import select_rename, trim_values
from pitchside.schema import CANONICAL_NAMES, COLUMN_MAPPING
from pitchside.sinks import csv as csv_sink
from pitchside.sinks.tables import append_to_table
from pitchside.sources.csv_files import union_files


@dataclass(frozen=True)
class FileSpec:
    """Input files, an optional processed export and the target table."""

    inputs: list[str]
    target_table: str
    processed_dir: str | None = None
    check_headers: bool = True
    load_id: int = 0


@dataclass
class LoadReport:
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    rejected: DataFrame


def map_files(spark: SparkSession, inputs: list[str], check_headers: bool = True) -> DataFrame:
    """The nine canonical text columns of the input files, trimmed."""
    return trim_values(select_rename(union_files(spark, inputs, check_headers), COLUMN_MAPPING))


def run_pipeline(spark: SparkSession, spec: FileSpec) -> LoadReport:
    """Read, map, trim, convert, skip bad rows and append; export the mapped
    rows as CSV when ``processed_dir`` is given."""
    mapped = map_files(spark, spec.inputs, spec.check_headers)
    if spec.processed_dir:
        csv_sink.write_csv(mapped, spec.processed_dir)
    typed = coerce_to_target(mapped, keep=())
    obs = Observation("files")
    typed = typed.observe(obs, F.count(F.lit(1)).alias("read"), F.sum(F.col("error").isNull().cast("long")).alias("ok"))
    accepted, rejected = skip_bad_rows(typed)
    append_to_table(
        accepted.drop("error").withColumn("load_id", F.lit(spec.load_id)).withColumn("loaded_at", F.current_timestamp()),
        spec.target_table,
    )
    read, ok = int(obs.get["read"]), int(obs.get["ok"] or 0)
    return LoadReport(rows_read=read, rows_loaded=ok, rows_rejected=read - ok, rejected=rejected)


__all__ = ["CANONICAL_NAMES", "FileSpec", "LoadReport", "map_files", "run_pipeline"]
