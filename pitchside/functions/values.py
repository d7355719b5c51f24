"""Value rules for loading text into the warehouse types.

A value fails its type when it is non-null and does not convert exactly:
integers are an optional sign and digits within the type's range (leading
zeros are fine); decimals are an optional sign, digits, an optional
fraction and an optional exponent, or NaN in any case. A value that is
empty is null for numbers and stays the empty string for text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^(?i)nan$"

# Characters U+0000 to U+0020 at either end of a value; the CSV writer drops
# them, so the transform does too. No-break spaces are not among them.
OUTER_CONTROL = "".join(map(chr, range(0x21)))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column) -> Column:
    """``value`` as generator output, to be selected next to other columns.

    Spark copies a plain expression into every column and filter that refers to
    it: the same text is then matched many times, by generated methods too long
    for the JVM to compile. Exploding a one-element array keeps the row count
    and stops that.
    """
    return F.explode(F.array(value))


def trim_outer(value: str | Column) -> Column:
    """Drop leading and trailing characters U+0000 to U+0020; null stays null.

    Few values have any, and looking at both ends is much cheaper than trimming."""
    v = _col(value)
    return F.when((v < "!") | (F.substring(v, -1, 1) < "!"), F.btrim(v, F.lit(OUTER_CONTROL))).otherwise(v)


def convert(value: str | Column, data_type: T.DataType) -> Column:
    """The value in the target type, or null when it fails or is empty."""
    v = _col(value)
    if isinstance(data_type, T.StringType):
        return v
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (
            F.when(v.rlike(NAN_PATTERN), F.lit(float("nan")).cast(data_type))
            .when(v.rlike(DECIMAL_PATTERN), v.try_cast(data_type))
        )
    return v.try_cast(data_type)


def fails(value: str | Column, data_type: T.DataType, converted: Column | None = None) -> Column:
    """True when a non-empty, non-null value cannot be converted. ``converted``
    is the result of ``convert``, where it is at hand."""
    v = _col(value)
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    return v.isNotNull() & (v != "") & (convert(v, data_type) if converted is None else converted).isNull()
