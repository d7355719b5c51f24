"""Object keys: base names, folders and the dated layout of deliveries.

Keys compare exactly as strings (binary order), with no URL decoding.
A dated key has the form ``<prefix><feed>/YYYY/MM/DD/<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.schema import DEFAULT_PREFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_basename(path: str | Column, under: str | None = None) -> Column:
    """The text after the last ``/``; empty for a folder marker.

    With ``under``, the base name placed inside that folder, as a flat
    raw zone stores it.
    """
    name = F.substring_index(_col(path), "/", -1)
    if under is None:
        return name
    return F.concat_ws("/", F.lit(under.rstrip("/")), name)


def under_prefix(key: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Whether the key starts with the prefix, compared exactly."""
    return _col(key).startswith(prefix)


def is_folder_marker(key: str | Column) -> Column:
    return _col(key).endswith("/")


def is_hidden_name(name: str | Column) -> Column:
    """Names starting with ``_`` or ``.`` are flags and hidden files, never data."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


def _dated_pattern(prefix: str) -> str:
    escaped = prefix.replace("\\", "\\\\").replace(".", "\\.")
    return "^" + escaped + r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)$"


def feed_of(key: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """The feed folder of a dated key, else null."""
    pat = _dated_pattern(prefix)
    k = _col(key)
    return F.when(k.rlike(pat), F.regexp_extract(k, pat, 1))


def folder_date(key: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """The folder date of a dated key; null when the key is not dated or the
    date does not exist (e.g. 2025/02/30)."""
    pat = _dated_pattern(prefix)
    k = _col(key)
    text = F.concat_ws(
        "-", F.regexp_extract(k, pat, 2), F.regexp_extract(k, pat, 3), F.regexp_extract(k, pat, 4)
    )
    return F.when(k.rlike(pat), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
