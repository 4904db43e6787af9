"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where two nulls match, keeping one copy of each key.

    Grouping keys such as a missing branch form their own group, so lookups on
    them must treat null as a value.  Spark plans ``<=>`` as an ordinary
    equi-join (hash or sort-merge), never as a nested loop.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__key_{k}" for k in keys])
