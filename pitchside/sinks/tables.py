"""Warehouse tables held in Spark's catalog.

Appends bind by position to the table's declared columns and never create
the table. Replacing a table writes the new contents to a fresh location
and then points the table at it in one catalog change, so readers see the
old or the new contents, never a half-written mix; the old files stay
untouched until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def create_table_at(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Register existing files at ``location`` as table ``name``."""
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} LOCATION '{location}'")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def bind_by_position(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """``df``'s columns renamed and cast, in order, to the table's columns.

    Fails when the table does not exist or the column counts differ; the
    table is never created."""
    schema = spark.table(table).schema
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not bind to the {len(schema.fields)} of {table}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def append_to_table(df: DataFrame, table: str) -> None:
    """Append to an existing table by position; never create, truncate or merge."""
    spark = df.sparkSession
    bind_by_position(df, spark, table).write.insertInto(table)


def replace_table(spark: SparkSession, name: str, df: DataFrame, version: str | None = None) -> str:
    """Replace the contents of table ``name`` atomically with ``df``.

    The new contents go to a sibling of the current location, named for
    this write (or ``version``); then the table is pointed at it. Returns the
    new location.
    """
    current = table_location(spark, name).rstrip("/")
    parent = current.rsplit("/", 1)[0]
    target = f"{parent}/v-{version or uuid.uuid4().hex}"
    bind_by_position(df, spark, name).write.parquet(target)
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{target}'")
    spark.sql(f"REFRESH TABLE {quote(name)}")
    return target
