"""Column layouts shared by every job: the feed's header, the canonical
columns and the warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# The feed's column names, in canonical order, each paired with the column it
# becomes. "Possesion" is spelled that way by the feeds and must stay so.
COLUMN_MAPPING: tuple[tuple[str, str], ...] = (
    ("ID", "ID"),
    ("Club", "CLUB"),
    ("Nationality", "NATIONALITY"),
    ("Matches played", "MATCHES_PLAYED"),
    ("Won", "WON"),
    ("Drawn", "DRAWN"),
    ("Lost", "LOST"),
    ("Possesion (%)", "POSSESSION"),
    ("Passing accuracy (%)", "PASSING_ACCURACY"),
)

SOURCE_NAMES: tuple[str, ...] = tuple(src for src, _ in COLUMN_MAPPING)
CANONICAL_NAMES: tuple[str, ...] = tuple(dst for _, dst in COLUMN_MAPPING)

# An optional trailing column some feeds add; it is never loaded.
OPTIONAL_TRAILING_NAME = "Coach"

# The warehouse table's value columns, in the order rows bind by position.
TARGET_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("club", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("matches_played", T.IntegerType()),
        T.StructField("won", T.IntegerType()),
        T.StructField("drawn", T.IntegerType()),
        T.StructField("lost", T.IntegerType()),
        T.StructField("possession", T.DoubleType()),
        T.StructField("passing_accuracy", T.DoubleType()),
    ]
)
TARGET_VALUE_COLUMNS: tuple[str, ...] = tuple(f.name for f in TARGET_VALUE_SCHEMA.fields)
COUNT_COLUMNS = ("matches_played", "won", "drawn", "lost")

# The full warehouse table: the values plus the load that appended them.
TARGET_SCHEMA = T.StructType(
    list(TARGET_VALUE_SCHEMA.fields)
    + [
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The object store's listing, one row per object.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
    ]
)

# Object content, one row per CSV record.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

DEFAULT_PREFIX = "incoming/"
UNREADABLE_STORAGE_CLASS = "GLACIER"
SUCCESSFUL_LOAD_STATUSES = ("LOADED", "PARTIALLY_LOADED")
FAILED_LOAD_STATUS = "LOAD_FAILED"
