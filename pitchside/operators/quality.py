"""Checks of delivered files and records before and after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.csv_text import (
    BOM,
    NO_BREAK_SPACE,
    field_count,
    has_quoted_line_break,
    split_fields,
    strip_bom,
    strip_cr,
)
from pitchside.functions.paths import under_prefix
from pitchside.functions.text import not_nfc
from pitchside.functions.values import fails, trim_outer
from pitchside.operators.coerce import first_error
from pitchside.operators.parallelism import spread_records
from pitchside.operators.records import POSITION_COLUMNS, Deliveries
from pitchside.schema import (
    CANONICAL_NAMES,
    DEFAULT_PREFIX,
    OPTIONAL_TRAILING_NAME,
    SOURCE_NAMES,
    TARGET_VALUE_SCHEMA,
)


def check_file_headers(deliveries: Deliveries) -> DataFrame:
    """Each file's header against the canonical layout: byte-order mark,
    missing and extra names, reordering, and whether it is exactly
    canonical (``Coach`` allowed only as the last name)."""
    lay = deliveries.layouts
    known = [s.lower() for s in SOURCE_NAMES] + [OPTIONAL_TRAILING_NAME.lower()]
    extra = F.filter(
        F.coalesce(F.col("header"), F.array().cast("array<string>")),
        lambda x: ~F.lower(x).isin(*known),
    )
    present = F.filter(F.array(*[F.col(p) for p in POSITION_COLUMNS]), lambda p: p > 0)
    reordered = present != F.array_sort(present)
    canonical = F.array(*[F.lit(s) for s in SOURCE_NAMES])
    with_coach = F.array(*[F.lit(s) for s in (*SOURCE_NAMES, OPTIONAL_TRAILING_NAME)])
    exact = (
        ~F.coalesce(F.col("has_bom"), F.lit(False))
        & ((F.col("header") == canonical) | (F.col("header") == with_coach))
    )
    return lay.select(
        "object_key",
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "missing",
        extra.alias("extra"),
        F.coalesce(reordered, F.lit(False)).alias("reordered"),
        F.coalesce(exact, F.lit(False)).alias("exact"),
    )


def ragged_records(deliveries: Deliveries) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    data = deliveries.data().where(F.col("header_text").isNotNull())
    expected = field_count(F.col("header_text"))
    actual = field_count(strip_cr("text"))
    return (
        data.select("object_key", "record_no", expected.cast("int").alias("expected"), actual.cast("int").alias("actual"))
        .where(F.col("expected") != F.col("actual"))
    )


def embedded_header_rows(deliveries: Deliveries) -> DataFrame:
    """Data records repeating their file's header line, ignoring case."""
    data = deliveries.records.where(F.col("record_no") > 1).join(
        F.broadcast(deliveries.layouts.select("object_key", "header_text"))
        if deliveries.small
        else deliveries.layouts.select("object_key", "header_text"),
        "object_key",
    )
    same = F.lower(strip_bom(strip_cr("text"))) == F.lower(F.col("header_text"))
    return data.where(same).select("object_key", "record_no")


def multiline_records(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records holding a line break inside a quoted field, with their line count."""
    text = strip_cr("text")
    rows = spread_records(records.where(under_prefix("object_key", prefix))).select("object_key", "record_no", text.alias("t"))
    flagged = rows.where(F.col("t").rlike("[\\r\\n]") & has_quoted_line_break(F.col("t")))
    # One line more than there are line feeds: the pieces between them.
    n_lines = F.size(F.split(F.col("t"), "\n", -1)).cast("int")
    return flagged.select("object_key", "record_no", n_lines.alias("n_lines"))


def encoding_anomalies(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records with a byte-order mark, non-NFC text, no-break spaces or control
    characters other than line feed.

    Only non-ASCII text can be non-NFC, so the Python normalisation check
    runs on those records alone; ASCII records are settled in the JVM.
    """
    rows = spread_records(records.where(under_prefix("object_key", prefix))).select(
        "object_key", "record_no", strip_cr("text").alias("t")
    )
    flags = [
        F.col("t").contains(BOM).alias("has_bom"),
        F.col("t").contains(NO_BREAK_SPACE).alias("has_nbsp"),
        F.col("t").rlike("[\\x00-\\x09\\x0B-\\x1F]").alias("has_control"),
    ]
    ascii_only = F.col("t").rlike("^[\\x00-\\x7F]*$")
    plain = rows.where(ascii_only).select("object_key", "record_no", *flags, F.lit(False).alias("not_nfc"))
    wide = rows.where(~ascii_only).select("object_key", "record_no", *flags, not_nfc(F.col("t")).alias("not_nfc"))
    both = plain.unionByName(wide)
    anomalous = both.where(F.col("has_bom") | F.col("not_nfc") | F.col("has_nbsp") | F.col("has_control"))
    return anomalous.select("object_key", "record_no", "has_bom", "not_nfc", "has_nbsp", "has_control")


def column_profile(mapped: DataFrame) -> DataFrame:
    """Per mapped column: rows, nulls, distinct non-null values (exact),
    values failing the column's type, and the longest value in code points.

    The nine columns are unpivoted into (column, value) pairs so one
    aggregation profiles them all; distinct counting shuffles on the pair,
    which spreads evenly whatever the column.
    """
    types = {c: f.dataType for c, f in zip(CANONICAL_NAMES, TARGET_VALUE_SCHEMA.fields)}
    pairs = mapped.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        fails(F.col(c), types[c]).alias("bad"),
                    )
                    for c in CANONICAL_NAMES
                ]
            )
        ).alias("p")
    ).select("p.*")
    stats = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("value").isNull().cast("long")).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"),
        F.sum(F.col("bad").cast("long")).alias("n_bad"),
        F.coalesce(F.max(F.char_length("value")), F.lit(0)).cast("int").alias("max_chars"),
    )
    return stats


def load_report_per_file(deliveries: Deliveries) -> DataFrame:
    """Per file: status, data records read, loaded and rejected, and the
    source names its header lacks."""
    data = deliveries.data()
    text = strip_cr("text")
    fields = split_fields(text)
    mapped_cols = [
        F.when(F.col(p) > 0, F.try_element_at(fields, F.col(p))).alias(c)
        for c, p in zip(CANONICAL_NAMES, POSITION_COLUMNS)
    ]
    typed = data.select(
        "object_key", "mapped", *[trim_outer(m).alias(c) for m, c in zip(mapped_cols, CANONICAL_NAMES)]
    ).withColumn("error", F.when(F.col("mapped"), first_error()))
    per_file = typed.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum((F.col("mapped") & F.col("error").isNull()).cast("long")).alias("rows_loaded"),
        F.sum((F.col("mapped") & F.col("error").isNotNull()).cast("long")).alias("rows_rejected"),
    )
    lay = deliveries.layouts.select("object_key", "mapped", "missing")
    joined = lay.join(per_file, "object_key", "left")
    return joined.select(
        "object_key",
        F.when(F.col("mapped"), "mapped").otherwise("unmapped").alias("status"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        "missing",
    )
