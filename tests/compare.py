"""Comparing query results as multisets of rows, independent of engine types."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def diff(got: Counter, exp: Counter, limit: int = 3) -> str:
    only_got = list((got - exp).elements())[:limit]
    only_exp = list((exp - got).elements())[:limit]
    return f"{sum(got.values())} vs {sum(exp.values())} rows; only ours {only_got}; only expected {only_exp}"
