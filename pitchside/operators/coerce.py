"""Converting mapped text to the warehouse types, and setting bad rows aside.

A row is bad when any non-null value fails its type; the first failing
column, in target order, names the error. Bad rows are skipped whole and
the load goes on. Nothing here drops a row silently: the accepted and
rejected sides always add up to the input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.values import computed_once, convert, fails
from pitchside.schema import CANONICAL_NAMES, TARGET_VALUE_SCHEMA


def coerce_to_target(mapped: DataFrame, keep: tuple[str, ...] = ("object_key", "record_no"), schema=TARGET_VALUE_SCHEMA, text_columns=CANONICAL_NAMES) -> DataFrame:
    """``keep`` columns, the typed values (null where a value fails) and
    ``error``, the first failing target column or null."""
    values = F.struct(*[convert(F.col(src), f.dataType).alias(f.name) for src, f in zip(text_columns, schema.fields)])
    typed = mapped.select(*keep, *text_columns, computed_once(values).alias("_typed"))
    converted = [F.col("_typed")[f.name] for f in schema.fields]
    return typed.select(
        *keep, *[c.alias(f.name) for c, f in zip(converted, schema.fields)], first_error(schema, text_columns, converted).alias("error")
    )


def first_error(schema=TARGET_VALUE_SCHEMA, text_columns=CANONICAL_NAMES, converted=None):
    """The name of the first target column whose text fails its type.
    ``converted`` has the typed values, where they are at hand."""
    converted = converted or [None] * len(schema.fields)
    return F.coalesce(
        *[F.when(fails(F.col(src), f.dataType, value), F.lit(f.name)) for src, f, value in zip(text_columns, schema.fields, converted)]
    )


@dataclass(frozen=True)
class DeclaredColumn:
    """What a table accepts in a column."""

    name: str
    data_type: T.DataType
    max_length: int | None = None
    required: bool = False


REQUIRED_COLUMNS = "required_columns"


def declared_columns(spark: SparkSession, table: str) -> list[DeclaredColumn]:
    """The table's own declaration; a missing table is an error.

    Lengths are those of ``VARCHAR(n)`` and ``CHAR(n)`` columns. A column is
    required when the table declares it NOT NULL. File-backed tables do not keep
    that, so their property ``required_columns`` may name such columns, separated
    by commas."""
    schema = spark.table(table).schema
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted}").collect()}
    required = {name.strip().lower() for name in properties.get(REQUIRED_COLUMNS, "").split(",")}
    columns = []
    for field in schema.fields:
        length = re.search(r"\((\d+)\)", field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", ""))
        columns.append(DeclaredColumn(field.name, field.dataType, int(length[1]) if length else None, not field.nullable or field.name.lower() in required))
    return columns


def coerce_to_declared(mapped: DataFrame, columns: list[DeclaredColumn], keep: tuple[str, ...] = ("object_key", "record_no"), text_columns=CANONICAL_NAMES) -> DataFrame:
    """Like ``coerce_to_target``, by what a table declares. ``error`` names the first
    column whose value the table would reject, and ``reason`` says why: it fails
    its ``type``, is text over the declared ``length`` (in code points), or is
    ``null`` after conversion in a required column."""
    faults, values = [], []
    for text, column in zip(text_columns, columns):
        value = convert(F.col(text), column.data_type)
        reason = F.when(fails(F.col(text), column.data_type), "type")
        if column.max_length is not None:
            reason = reason.when(F.length(text) > column.max_length, "length")
        if column.required:
            reason = reason.when(value.isNull(), "null")
        faults.append(F.when(reason.isNotNull(), F.struct(F.lit(column.name).alias("error"), reason.alias("reason"))))
        values.append(value.alias(column.name))
    return mapped.select(*keep, *values, F.coalesce(*faults).alias("fault")).select("*", "fault.error", "fault.reason").drop("fault")


def skip_bad_rows(coerced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rows without and with an error."""
    return coerced.where(F.col("error").isNull()), coerced.where(F.col("error").isNotNull())


def quarantine_rows(mapped: DataFrame, keep: tuple[str, ...] = ("object_key", "record_no")) -> DataFrame:
    """Rejected rows with the failing column, its offending text as given to
    the conversion, and the record's text."""
    rejected = mapped.select("*", computed_once(first_error()).alias("error")).where(F.col("error").isNotNull())
    bad_value = F.coalesce(
        *[
            F.when(F.col("error") == F.lit(f.name), F.col(src))
            for src, f in zip(CANONICAL_NAMES, TARGET_VALUE_SCHEMA.fields)
        ]
    )
    return rejected.select(*keep, "error", bad_value.alias("bad_value"), "raw_text")
