"""Derived per-row columns: product counts, holder flags and age segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.schema import AGE_EDGES, AGE_LABELS


def product_count(flags: Sequence[str]) -> Column:
    """Sum of the flags of one row, nulls counting 0 (an all-null row gives 0)."""
    total = F.lit(0).cast("long")
    for c in flags:
        total = total + F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))
    return total


def holder_flag(count: Column) -> Column:
    """1 when the count is above 0, else 0."""
    return F.when(count > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def holds_any(flags: Sequence[str]) -> Column:
    """True when any of the flags equals exactly 1 (nulls and 2 do not count)."""
    cond = F.lit(False)
    for c in flags:
        cond = cond | F.coalesce(F.col(c) == 1, F.lit(False))
    return cond


def age_segment(age, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS) -> Column:
    """Right-closed age bins with the lowest edge included; anything outside is null."""
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (col >= lo) & (col <= hi) if i == 0 else (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
