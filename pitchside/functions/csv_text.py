"""CSV records held as text, one record per row.

Dialect of the feeds: fields are separated by commas; a field may be
enclosed in double quotes, inside which commas and line breaks are data and
``""`` stands for one ``"``. An empty field, or ``""``, is null. A record
from a CRLF file keeps a trailing CR, which is not data, and a header may
start with a byte-order mark (U+FEFF), which is not part of the first name.

Everything here is a built-in Spark expression, so parsing stays in the JVM
and runs wherever the records are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"  # byte-order mark
NO_BREAK_SPACE = "\u00a0"

# One field per match, each match starting at the comma that precedes it
# (the record is given a leading comma), so no match is empty and Java's
# matcher never skips a delimiter. A quoted field must close right before a
# comma or the end; anything else is taken up to the next comma. The
# pattern is a literal, compiled once per task; possessive quantifiers keep
# long quoted text from deep regex recursion.
FIELD_PATTERN = ',("(?:[^"]++|"")*+"(?=,|\\z)|[^,]*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(text: str | Column) -> Column:
    """The record without a trailing carriage return."""
    text = _col(text)
    return F.when(text.endswith("\r"), F.regexp_replace(text, "\r\\z", "")).otherwise(text)


def strip_bom(text: str | Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.regexp_replace(_col(text), "\\A" + BOM, "")


def raw_fields(text: str | Column) -> Column:
    """The record's fields as written, quotes included, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(FIELD_PATTERN), 1)


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when((x == "") | (x == '""'), F.lit(None).cast("string")).when(quoted, inner).otherwise(x)


def split_fields(text: str | Column) -> Column:
    """The record's field values: unquoted, ``""`` decoded, empty fields null,
    nothing trimmed. Call on text whose trailing CR is already removed. Most
    records hold no quote; these are cut at the commas, without a pattern."""
    plain = F.transform(F.split(_col(text), ","), lambda x: F.nullif(x, F.lit("")))
    return F.when(_col(text).contains('"'), F.transform(raw_fields(text), _unquote)).otherwise(plain)


def field_count(text: str | Column) -> Column:
    return F.size(raw_fields(text))


def has_quoted_line_break(text: str | Column) -> Column:
    """Whether a line feed or carriage return sits inside a quoted field.

    Outside quotes a line break would have ended the record, so any line
    break in a record's text lies inside a quoted field when the record is
    well formed; checking the quoted fields keeps that exact.
    """
    return F.exists(
        raw_fields(text),
        lambda x: x.startswith('"') & (x.contains("\n") | x.contains("\r")),
    )


def header_names(text: str | Column) -> Column:
    """A header record's names: trailing CR and leading BOM removed, split
    by the dialect."""
    return split_fields(strip_bom(strip_cr(text)))


def is_data_text(text: str | Column) -> Column:
    """A data record is non-empty once its trailing CR is removed."""
    return (_col(text) != "") & (_col(text) != "\r")
