"""General DataFrame steps of the transform: mapping columns, trimming
values and previewing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.values import trim_outer
from pitchside.operators.records import select_rename

__all__ = ["preview", "select_rename", "trim_values"]


def trim_values(df: DataFrame) -> DataFrame:
    """Strip characters U+0000 to U+0020 from both ends of every string
    value, as the CSV writer does by default; other columns pass through."""
    return df.select(
        *[
            trim_outer(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows every time."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
