"""From object content to mapped rows.

Content arrives as one row per CSV record (``object_key``, ``record_no``,
``text``); record 1 is the header. Each file carries its own header, so a
column is found by name per file: a small per-object *layout* table holds
the position of every source name in that file's header, and data records
pick their fields by those positions. The layout table has one row per
object and is broadcast when its size is proven small; the record table is
then read once, without a shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.csv_text import (
    BOM,
    header_names,
    is_data_text,
    split_fields,
    strip_bom,
    strip_cr,
)
from pitchside.functions.paths import file_basename, is_hidden_name, under_prefix
from pitchside.functions.values import computed_once, trim_outer
from pitchside.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from pitchside.operators.landing import raw_zone_winners
from pitchside.operators.parallelism import spread_records
from pitchside.schema import (
    CANONICAL_NAMES,
    COLUMN_MAPPING,
    DEFAULT_PREFIX,
    SOURCE_NAMES,
    UNREADABLE_STORAGE_CLASS,
)

POSITION_COLUMNS = tuple(f"pos_{c}" for c in CANONICAL_NAMES)


def in_place_read_set(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Objects read where they are, without flattening by base name: under
    the prefix, not hidden, readable and non-empty."""
    return listing.where(
        under_prefix("object_key", prefix)
        & ~is_hidden_name(file_basename("object_key"))
        & (F.col("storage_class") != UNREADABLE_STORAGE_CLASS)
        & (F.col("size_bytes") > 0)
    )


def raw_zone_read_set(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files the daily transform reads: raw-zone winners that are neither
    hidden nor empty, with their listing columns."""
    winners = raw_zone_winners(listing, prefix)
    return winners.where(~is_hidden_name("file_name") & (F.col("size_bytes") > 0)).drop("file_name")


def delivered_files(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files whose header is checked: under the prefix, non-empty and not
    hidden, whatever their storage class."""
    return listing.where(
        under_prefix("object_key", prefix)
        & ~is_hidden_name(file_basename("object_key"))
        & (F.col("size_bytes") > 0)
    )


def is_small(objects: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """Whether a per-object table is proven small enough to broadcast."""
    return objects.limit(max_rows + 1).count() <= max_rows


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def header_records(records: DataFrame, objects: DataFrame, small: bool) -> DataFrame:
    """Record 1 of every object in ``objects``: ``object_key``, ``header_text``
    (CR and BOM removed), ``has_bom`` and ``header`` (the names)."""
    keys = _maybe_broadcast(objects.select("object_key"), small)
    hdr = records.where(F.col("record_no") == 1).join(keys, "object_key", "left_semi")
    no_cr = strip_cr("text")
    return hdr.select(
        "object_key",
        strip_bom(no_cr).alias("header_text"),
        no_cr.startswith(BOM).alias("has_bom"),
        computed_once(header_names("text")).alias("header"),
    )


def _lower_ascii(name):
    """Enough for the source names, and much faster than ``lower``, which knows all languages."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def header_layouts(hdr: DataFrame) -> DataFrame:
    """Header records (from ``header_records``) with, for each canonical
    column, the 1-based position of its source name in the header (0 when
    absent; names match case-insensitively, first match wins)."""
    hdr = hdr.select("*", computed_once(F.transform("header", _lower_ascii)).alias("_lower"))
    positions = [
        F.coalesce(F.array_position("_lower", F.lit(src.lower())), F.lit(0)).cast("int").alias(pos)
        for src, pos in zip(SOURCE_NAMES, POSITION_COLUMNS)
    ]
    return hdr.select("*", *positions).drop("_lower")


def _finish_layouts(df: DataFrame) -> DataFrame:
    pos_cols = [F.coalesce(F.col(p), F.lit(0)).alias(p) for p in POSITION_COLUMNS]
    missing = F.filter(
        F.array(*[F.when(F.col(p) == 0, F.lit(src)) for src, p in zip(SOURCE_NAMES, POSITION_COLUMNS)]),
        lambda x: x.isNotNull(),
    )
    out = df.select(*[c for c in df.columns if c not in POSITION_COLUMNS], *pos_cols)
    return out.withColumn("missing", missing).withColumn("mapped", F.size("missing") == 0)


def file_layouts(records: DataFrame, objects: DataFrame, small: bool) -> DataFrame:
    """One row per object of ``objects`` with its header, the position of
    each source name, ``mapped`` (all nine names present; an object without
    a header is unmapped) and ``missing`` (absent source names in canonical
    order and spelling)."""
    layouts = header_layouts(header_records(records, objects, small))
    return _finish_layouts(objects.join(layouts, "object_key", "left"))


def data_records(records: DataFrame, layouts: DataFrame, small: bool) -> DataFrame:
    """Data records of the layouts' objects: record_no above 1 and non-empty
    once the trailing CR is removed, each with its file's layout."""
    recs = spread_records(records.where((F.col("record_no") > 1) & is_data_text("text")))
    return recs.join(_maybe_broadcast(layouts, small), "object_key", "inner")


def map_columns(data: DataFrame, keep: tuple[str, ...] = ("object_key", "record_no")) -> DataFrame:
    """Mapped rows of mapped files: each canonical column takes the field under
    its source name in the file's own header (null when the record is
    shorter), trimmed of U+0000 to U+0020 at both ends. The record's text,
    without its trailing CR, is kept as ``raw_text``."""
    text = strip_cr("text")
    mapped = data.where("mapped").select(*keep, text.alias("raw_text"), *POSITION_COLUMNS)
    parsed = mapped.select("*", computed_once(split_fields("raw_text")).alias("_fields"))
    fields = F.transform(F.array(*POSITION_COLUMNS), lambda p: F.when(p > 0, F.try_element_at("_fields", p)))
    values = F.transform(fields, trim_outer)
    picked = parsed.select(*keep, "raw_text", computed_once(values).alias("_values"))
    return picked.select(*keep, "raw_text", *[F.col("_values")[k].alias(c) for k, c in enumerate(CANONICAL_NAMES)])


def select_rename(df: DataFrame, mapping=None) -> DataFrame:
    """Keep the mapped columns in mapping order under their new names and
    drop the rest. Names resolve case-insensitively and a missing source
    column is an error; names are quoted so dots and spaces resolve."""
    pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping or COLUMN_MAPPING)
    return df.select(*[F.col(f"`{src.replace('`', '``')}`").alias(dst) for src, dst in pairs])


class Deliveries:
    """The record pipeline over one read set.

    ``objects`` is a per-object listing table; its size decides once whether
    the per-object tables are broadcast to the record scan.
    """

    def __init__(self, records: DataFrame, objects: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS):
        self.records = records
        self.objects = objects
        self.small = is_small(objects, max_rows)
        self._layouts: DataFrame | None = None

    @property
    def layouts(self) -> DataFrame:
        if self._layouts is None:
            self._layouts = file_layouts(self.records, self.objects, self.small)
        return self._layouts

    def store_layouts(self, path: str) -> DataFrame:
        """Write the layouts to the new folder ``path`` and use them from there,
        so that several jobs over these files scan the headers once."""
        layouts = self.layouts
        layouts.write.parquet(path)
        self._layouts = layouts.sparkSession.read.schema(layouts.schema).parquet(path)
        return self._layouts

    def data(self) -> DataFrame:
        return data_records(self.records, self.layouts, self.small)

    def mapped(self, keep: tuple[str, ...] = ("object_key", "record_no")) -> DataFrame:
        return map_columns(self.data(), keep)
