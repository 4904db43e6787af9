"""Parsing of spending amounts delivered as currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions.text import strip_spaces

# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(c, dash_as_zero: bool = True) -> Column:
    """Turn text such as ' € 1,278.64 ' into 1278.64.

    Every euro sign and comma is removed, then surrounding white space.  A lone
    '-' reads as 0; a plain decimal number reads as itself; anything else,
    empty text included, is null.  European separators are not recognised
    ('€ 1.278,64' reads as 1.27864).
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned = strip_spaces(F.translate(col, "€,", ""))
    parsed = F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.cast("double"))
    if dash_as_zero:
        return F.when(cleaned == "-", F.lit(0.0)).otherwise(parsed)
    return parsed
