"""Replacing a file output in one step, without deleting anything.

An output is a root folder. Each write fills a new folder below it and is then
published: a one-row file that names the folder joins the output's list of
versions. Readers follow the newest entry. They see the earlier version until the
new one is complete, and a write that stops is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "number bigint, folder string, published_at timestamp"


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of the output: number, folder below ``root``, time."""
    return read_if_there(spark, f"{root.rstrip('/')}/published", VERSION_SCHEMA)


def _newest(spark: SparkSession, root: str):
    return versions(spark, root).orderBy(F.desc("number"), F.desc("published_at"), "folder").first()


def current(spark: SparkSession, root: str) -> str | None:
    """The folder of the output's newest version; None before the first."""
    newest = _newest(spark, root)
    return f"{root.rstrip('/')}/{newest['folder']}" if newest else None


def publish(spark: SparkSession, root: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, then make it the output's version.

    The folder's name is new for each call, so a retry never meets what an
    earlier attempt left. Two publishers at once both succeed; the later wins.
    """
    root, folder = root.rstrip("/"), f"versions/{uuid.uuid4().hex}"
    write(f"{root}/{folder}")
    newest = _newest(spark, root)
    entry = [(newest["number"] + 1 if newest else 1, folder, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(entry, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{folder}"
