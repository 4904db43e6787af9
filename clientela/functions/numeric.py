"""Numeric formatting and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even on the scaled value.

    ``F.round`` rounds ties up (0.25 -> 0.3); scaling and ``rint`` gives 0.2.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def percent_text(c) -> Column:
    """A share already multiplied by 100 as text with two decimals and a '%' sign.

    ``format_number`` rounds half to even on the double's exact value; its
    thousands separators are removed.
    """
    return F.concat(F.regexp_replace(F.format_number(_col(c), 2), ",", ""), F.lit("%"))


def null_if_nan(c) -> Column:
    """NaN becomes null, so that aggregates skip it as a missing value."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))
