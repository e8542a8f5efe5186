"""Column expressions: every function takes and returns ``Column`` objects, so they stay inside
Spark's generated code (no Python per row)."""

from stratum.functions.text import (
    fold_case,
    lower_trim,
    mask_digits,
    mask_shape,
    merge_address,
    non_empty,
)
from stratum.functions.numeric import in_range, parse_decimal_comma, reset_out_of_range
from stratum.functions.web import phone_key, sanitize_url, url_host
from stratum.functions.bodies import (
    is_json_array,
    listing_array,
    parse_listing_body,
    record_all_null,
)

__all__ = [
    "fold_case",
    "lower_trim",
    "mask_digits",
    "mask_shape",
    "merge_address",
    "non_empty",
    "in_range",
    "parse_decimal_comma",
    "reset_out_of_range",
    "phone_key",
    "sanitize_url",
    "url_host",
    "is_json_array",
    "listing_array",
    "parse_listing_body",
    "record_all_null",
]
