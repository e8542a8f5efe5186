"""Text normalisation expressions.

Spark's ``lower`` applies the full Unicode default lower-case mapping (``'İ'`` becomes ``'i'`` plus a
combining dot above), and ``trim`` with no argument strips only U+0020 spaces, which is exactly what
the directory's cleansing asks for: no-break spaces, tabs and inner spaces stay.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_trim(col) -> Column:
    """Lower-case, then strip leading and trailing U+0020 spaces. NULL stays NULL."""
    return F.trim(F.lower(_c(col)))


def fold_case(col) -> Column:
    """Lower-case only; every space is kept ('Micro ' gives 'micro ')."""
    return F.lower(_c(col))


def merge_address(a1, a2, a3, sep: str = "|") -> Column:
    """Merge three nullable address lines into one value.

    Each line counts as '' when NULL and the three are joined with ``sep``. A join of nothing but
    separators gives NULL; otherwise every doubled separator is deleted (left to right, without
    overlap), then the text is lower-cased and stripped of outer spaces. So (A, NULL, C) gives 'ac',
    (A, B, NULL) gives 'a|b|' and (' ', NULL, NULL) gives ''.
    """
    joined = F.concat_ws(sep, *[F.coalesce(_c(a), F.lit("")) for a in (a1, a2, a3)])
    doubled = sep + sep
    merged = lower_trim(F.replace(joined, F.lit(doubled), F.lit("")))
    return F.when(joined == F.lit(doubled), F.lit(None).cast("string")).otherwise(merged)


def mask_digits(col) -> Column:
    """Replace every ASCII digit with 'D' and keep all other characters."""
    return F.translate(_c(col), "0123456789", "D" * 10)


def mask_shape(col) -> Column:
    """Replace ASCII digits with 'D' and ASCII letters with 'A'; keep everything else."""
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_c(col), "0123456789" + letters, "D" * 10 + "A" * len(letters))


def non_empty(col) -> Column:
    """True when the value is neither NULL nor ''."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))

