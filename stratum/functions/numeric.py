"""Coordinate parsing and range rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as one number once commas are dots: optional outer white space, an optional sign,
# then decimal digits with an optional fraction and exponent, or NaN / Infinity.
_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal_comma(col, dtype: str = "float") -> Column:
    """Read coordinate text that may use a decimal comma as a 32-bit float.

    Every ',' becomes '.', then the text must be one decimal number (or NaN, Infinity, -Infinity),
    outer white space ignored; anything else ('1.234,5', 'n/a', '') and NULL give NULL. The cast
    rounds the decimal text straight to the nearest float. The pattern guard keeps Java-only
    spellings such as '1.5f' or hexadecimal literals from being accepted.
    """
    text = F.replace(_c(col), F.lit(","), F.lit("."))
    return F.when(text.rlike(_NUMBER), text.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def in_range(col, lo: float, hi: float) -> Column:
    """True inside [lo, hi]; NaN and infinities are outside; NULL gives NULL."""
    c = _c(col)
    return c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c)


def reset_out_of_range(col, lo: float, hi: float, fill: float = 0.0, dtype: str = "float") -> Column:
    """Set values outside [lo, hi] (NaN and infinities included) to ``fill``; it does not clamp.

    The test runs on the value already rounded to ``dtype``, so '90.000001' read as a float is 90 and
    stays. NULL stays NULL. The fill is cast to the column type so the result stays ``dtype``.
    """
    c = _c(col)
    return F.when(c.isNull(), c).when(in_range(c, lo, hi), c).otherwise(F.lit(fill).cast(dtype))
