"""Joining a large table to a per-object or per-key lookup table.

A lookup side is broadcast only after its row count is checked against a
bound, so a broadcast never grows unchecked with the data. Beyond the bound
the join is left to a shuffle, where adaptive execution splits skewed
partitions (a single object may hold a third of all records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 bytes per lookup row keeps a broadcast under ~50 MB.
DEFAULT_MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check runs a count, so call it on small, cheap lookup tables
    (listings, per-object summaries), never on record-level data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def restrict_to_keys(content: DataFrame, keys: DataFrame, column: str = "object_key", max_keys: int = 10_000) -> DataFrame:
    """``content`` rows whose ``column`` is among ``keys``.

    When the key set is proven small (a micro-batch's objects), it is also
    given to the scan as an ``IN`` filter, which Parquet uses to skip row
    groups whose key range holds none of them; content clustered by key then
    costs only the batch's own records. Larger key sets rely on the join.
    """
    distinct = keys.select(column).distinct()
    sample = distinct.limit(max_keys + 1).collect()
    if len(sample) <= max_keys:
        values = [r[0] for r in sample]
        return content.where(F.col(column).isin(values))
    return content.join(distinct, column, "left_semi")
