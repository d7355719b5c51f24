"""Headed CSV in the interchange dialect.

Written: commas between fields; fields holding a comma, quote or line break
are quoted with inner quotes doubled; null is an empty unquoted field and
the empty string a quoted empty field; values keep their outer white space;
timestamps are UTC with six fractional digits. Read back with the same
dialect and a schema, the rows come back unchanged, NaN and long or
multi-line text included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchside.sinks.versions import current, publish

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "250000",  # fields may hold line breaks, so a file is read back by one task
}

# An unquoted empty field always reads as null. Text that equals the
# reader's null marker would read as null too, so the marker is a string
# no feed or table value holds.
_NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "PERMISSIVE",
    "columnPruning": "false",
}


def _same_or_nested(a: str, b: str) -> bool:
    a = os.path.normpath(a.replace("file:", "")).rstrip("/") + "/"
    b = os.path.normpath(b.replace("file:", "")).rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write headed CSV part files, in parallel, to the new folder ``path``.

    Nothing is ever deleted: an existing folder is an error, so each run
    writes a fresh folder and readers move to it. Writing where an input
    lives is refused outright, since it would destroy the input."""
    for src in df.inputFiles():
        if _same_or_nested(src, path):
            raise ValueError(f"refusing to write {path}: it holds input {src}")
    df.write.options(**{**WRITE_OPTIONS, **options}).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read interchange-dialect CSV with a declared schema, binding columns by
    position; each file's header line is skipped."""
    return spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(path)


def replace_csv(df: DataFrame, root: str) -> str:
    """Make ``df`` the only content that readers of the export ``root`` see.

    The files go to a new folder below ``root``, which is then published; earlier
    exports stay on disk, unread. Returns the new folder."""
    return publish(df.sparkSession, root, lambda path: write_csv(df, path))


def read_export(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The export's current content; no rows before the first export."""
    path = current(spark, root)
    return read_csv(spark, path, schema) if path else spark.createDataFrame([], schema)
