"""Reading CSV files in place with Spark's file sources.

The raw dialect is Spark's default CSV reader with a header: names come from
the header and every value is a string (no inference, so ``007`` stays
text). Columns are bound by name after reading, or by position with a
declared schema for loads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sinks.csv import READ_OPTIONS


def scan_csv_header(spark: SparkSession, path, **options) -> DataFrame:
    """All files at ``path`` as CSV with header names; every column a string."""
    return spark.read.options(header="true", **options).csv(path)


def scan_csv_glob(spark: SparkSession, path: str, pattern: str = "*.csv", **options) -> DataFrame:
    """Only the top-level files whose names match ``pattern``."""
    return spark.read.options(header="true", pathGlobFilter=pattern, **options).csv(path)


def scan_csv_positional(spark: SparkSession, path: str, columns, **options) -> DataFrame:
    """Skip each file's header and bind fields by position to ``columns``
    (all strings), whatever the header says. Rows with the wrong number of
    fields keep their text in ``_corrupt_record``. Column pruning is off so
    that malformed rows are found whatever columns a query reads. An empty
    field is null and ``""`` is the empty string."""
    fields = [T.StructField(c, T.StringType()) for c in columns]
    schema = T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])
    opts = {**READ_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def union_files(spark: SparkSession, paths: list[str], check_headers: bool = True, **options) -> DataFrame:
    """``UNION ALL`` of CSV files by position in one multi-path scan. With
    ``check_headers`` a file whose header disagrees with the schema fails
    the read instead of silently misaligning its columns."""
    return spark.read.options(header="true", enforceSchema=str(not check_headers).lower(), **options).csv(paths)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv", **options) -> DataFrame:
    """Read ``path`` with a declared schema; a path without input files is a
    successful no-op that yields no rows. The folder above it must exist, so
    that a mistyped root is an error."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            spark.read.format("binaryFile").load(path.rstrip("/").rpartition("/")[0])  # fails if there is none
            return spark.createDataFrame([], schema)
        raise


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Files under ``root/prefix`` at any depth as a manifest of ``path``,
    ``uri``, ``file_name`` and ``length``; file content is never read."""
    base = root.rstrip("/") + "/" + prefix
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base + ("*" if not prefix.endswith("/") else ""))
    )
    return df.select(
        F.col("_metadata.file_path").alias("uri"),
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "length",
    )


def read_prefix(spark: SparkSession, root: str, prefix: str = "", **options) -> DataFrame:
    """Every file under ``root/prefix``, whatever its extension, read in place
    as CSV with header names; each row tagged with its file's ``uri``."""
    base = root.rstrip("/") + "/" + prefix
    df = spark.read.options(header="true", recursiveFileLookup="true", **options).csv(
        base + ("*" if not prefix.endswith("/") else "")
    )
    return df.withColumn("uri", F.col("_metadata.file_path"))
