"""URL and phone expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sanitize_url(col, prefix: str = "http", fill: str = "") -> Column:
    """Keep values that start with ``prefix`` (case-sensitive); everything else, NULL included,
    becomes ``fill``."""
    c = _c(col)
    return F.when(c.startswith(prefix), c).otherwise(F.lit(fill))


def url_host(col) -> Column:
    """Host key of a web address, or NULL.

    Only values that start with 'http://' or 'https://' (any case, after stripping outer spaces)
    have one: the text up to the next '/', '?' or the end, lower-cased, without a leading 'www.'.
    """
    c = F.trim(_c(col))
    host = F.regexp_extract(c, r"^(?i)https?://([^/?]*)", 1)
    host = F.regexp_replace(F.lower(host), r"^www\.", "")
    return F.when(c.rlike(r"^(?i)https?://"), host)


def phone_key(col, min_digits: int = 7) -> Column:
    """The ASCII digits of a phone number, or NULL when there are fewer than ``min_digits``."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)
