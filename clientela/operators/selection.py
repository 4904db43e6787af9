"""Column selection and row filters used by the reports."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.numeric import round_half_even

_log = logging.getLogger(__name__)


def select_columns(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Project ``columns`` in the given order.

    Strict mode raises on a column the table lacks; tolerant mode logs a
    warning and skips it, as the product reports do for absent flags.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing and strict:
        raise KeyError(f"columns not in the table: {missing}")
    if missing:
        _log.warning("skipping columns not in the table: %s", missing)
    return df.select(*[c for c in columns if c in present])


def select_family(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` followed by every column whose name starts with ``prefix``, in table order."""
    return df.select(*keep, df.colRegex(f"`^{re.escape(prefix)}.*`"))


def segment_cohort(df: DataFrame, column: str, label: str) -> DataFrame:
    """Rows of one segment, such as the young customers."""
    return df.where(F.col(column) == F.lit(label))


def value_shares(df: DataFrame, by: Sequence[str], column: str, digits: int = 3) -> DataFrame:
    """Per group, each non-null value of ``column`` with its rows and share, rounded half to even.

    Counting happens first, so the window only sees one row per group and value.
    """
    by = list(by)
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("filas"))
    per_group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    share = F.col("filas") / F.sum("filas").over(per_group)
    return counts.select(*by, column, "filas", round_half_even(share, digits).alias("cuota"))
