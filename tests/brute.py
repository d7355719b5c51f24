"""Plain-Python versions of the record rules, written independently of the
Spark code, to test the Spark jobs against on small tables."""

from __future__ import annotations

import math
import re
import unicodedata

import pandas as pd

SOURCE = ["ID", "Club", "Nationality", "Matches played", "Won", "Drawn", "Lost", "Possesion (%)", "Passing accuracy (%)"]
CANON = ["ID", "CLUB", "NATIONALITY", "MATCHES_PLAYED", "WON", "DRAWN", "LOST", "POSSESSION", "PASSING_ACCURACY"]
TARGET = ["id", "club", "nationality", "matches_played", "won", "drawn", "lost", "possession", "passing_accuracy"]
KINDS = ["long", "str", "str", "int", "int", "int", "int", "double", "double"]


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def strip_cr(t: str) -> str:
    return t[:-1] if t.endswith("\r") else t


def split_raw(text: str) -> list[str]:
    """Fields as written: a state machine over the characters."""
    out, cur, in_q = [], [], False
    for ch in text:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "," and not in_q:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote(f: str):
    if f == "" or f == '""':
        return None
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def fields(text: str) -> list:
    return [unquote(f) for f in split_raw(text)]


def header(text: str) -> list:
    t = strip_cr(text)
    if t.startswith("\ufeff"):
        t = t[1:]
    return fields(t)


def trim(v):
    if v is None:
        return None
    return v.strip("".join(chr(c) for c in range(0x21)))


def basename(key: str) -> str:
    return key.rsplit("/", 1)[-1]


def hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def in_place_read_set(listing: pd.DataFrame, prefix="incoming/") -> pd.DataFrame:
    m = listing.object_key.str.startswith(prefix) & ~listing.object_key.map(lambda k: hidden(basename(k)))
    m &= (listing.storage_class != "GLACIER") & (listing.size_bytes > 0)
    return listing[m]


def raw_zone_winners(listing: pd.DataFrame, prefix="incoming/") -> pd.DataFrame:
    c = listing[listing.object_key.str.startswith(prefix)].copy()
    c["file_name"] = c.object_key.map(basename)
    c = c[(c.file_name != "") & (c.storage_class != "GLACIER")]
    idx = c.groupby("file_name").object_key.transform(lambda s: max(s, key=lambda k: k.encode("utf-8")))
    return c[c.object_key == idx]


def raw_zone_read_set(listing: pd.DataFrame, prefix="incoming/") -> pd.DataFrame:
    w = raw_zone_winners(listing, prefix)
    return w[~w.file_name.map(hidden) & (w.size_bytes > 0)]


def mapped_rows(objects: pd.DataFrame, lines: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    """Mapped text rows of the objects, and per object (mapped, missing, data records)."""
    keys = set(objects.object_key)
    sub = lines[lines.object_key.isin(keys)].sort_values(["object_key", "record_no"])
    info, rows = {}, []
    for key, grp in sub.groupby("object_key", sort=False):
        hdr_rows = grp[grp.record_no == 1]
        hdr = header(hdr_rows.text.iloc[0]) if len(hdr_rows) else []
        low = [h.lower() if h is not None else None for h in hdr]
        pos = [low.index(s.lower()) if s.lower() in low else -1 for s in SOURCE]
        missing = [s for s, p in zip(SOURCE, pos) if p < 0]
        data = grp[(grp.record_no > 1) & (grp.text.map(strip_cr) != "")]
        info[key] = {"mapped": not missing, "missing": missing, "rows_read": len(data)}
        if missing:
            continue
        for rn, text in zip(data.record_no, data.text):
            t = strip_cr(text)
            fs = fields(t)
            vals = [trim(fs[p]) if p < len(fs) else None for p in pos]
            rows.append([key, rn, t, *vals])
    for key in keys - set(info):
        info[key] = {"mapped": False, "missing": list(SOURCE), "rows_read": 0}
    return pd.DataFrame(rows, columns=["object_key", "record_no", "raw_text", *CANON]), info


INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def convert(v, kind):
    """(value, failed)"""
    if v is None:
        return None, False
    if kind == "str":
        return v, False
    if v == "":
        return None, False
    if kind in ("long", "int"):
        if not INT_RE.match(v):
            return None, True
        n = int(v)
        lim = 2**63 if kind == "long" else 2**31
        if not (-lim <= n < lim):
            return None, True
        return n, False
    if v.lower() == "nan":
        return math.nan, False
    if not DEC_RE.match(v):
        return None, True
    return float(v), False


def coerce_row(vals):
    out, err, bad = [], None, None
    for v, kind, name in zip(vals, KINDS, TARGET):
        x, failed = convert(v, kind)
        out.append(x)
        if failed and err is None:
            err, bad = name, v
    return out, err, bad


def normal_name(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


def clean_code(v):
    if v is None:
        return None
    c = v.strip().upper()
    return c if re.fullmatch(r"[A-Z]{3}", c) else None


def folder_date(key: str, prefix: str = "incoming/"):
    import datetime as dt

    m = re.fullmatch(re.escape(prefix) + r"([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)", key)
    if not m:
        return None
    try:
        return dt.date(int(m.group(2)), int(m.group(3)), int(m.group(4)))
    except ValueError:
        return None


def accepted_in_place(folder: str) -> pd.DataFrame:
    """Accepted typed rows of the objects read in place, with key, record and
    the object's write time."""
    listing = load(folder, "bucket_objects")
    lines = load(folder, "object_lines")
    objects = in_place_read_set(listing)
    mapped, _ = mapped_rows(objects, lines)
    out = []
    lm = dict(zip(objects.object_key, objects.last_modified))
    for r in mapped.itertuples():
        vals, err, _ = coerce_row([getattr(r, c) for c in CANON])
        if err is None:
            out.append([r.object_key, r.record_no, lm[r.object_key], *vals])
    return pd.DataFrame(out, columns=["object_key", "record_no", "last_modified", *TARGET], dtype=object)
