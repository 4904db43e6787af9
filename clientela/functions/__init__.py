"""Column-level helpers built from Spark's built-in functions (no Python UDFs)."""

from clientela.functions.currency import parse_amount
from clientela.functions.numeric import round_half_even, percent_text, null_if_nan
from clientela.functions.text import strip_spaces, normalize_code, normalize_operation

__all__ = [
    "parse_amount", "round_half_even", "percent_text", "null_if_nan",
    "strip_spaces", "normalize_code", "normalize_operation",
]
