"""Comparisons between a cut and the previous cut present, per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUT = "fecha_corte"


def previous_cuts(df: DataFrame) -> DataFrame:
    """``(fecha_corte, corte_anterior)`` for every cut present; null for the first.

    One row per distinct cut, so the window below runs over a handful of rows and
    the result is broadcast wherever it is joined.
    """
    cuts = df.select(CUT).distinct()
    return cuts.withColumn("corte_anterior", F.lag(CUT).over(Window.orderBy(CUT)))


def pair_with_previous(df: DataFrame, key: str, columns: Sequence[str], suffix: str = "_anterior") -> DataFrame:
    """Rows of customers present in a cut and in its previous cut, with both cuts' ``columns``.

    The join is on (previous cut, customer), hash-partitioned on the customer id.
    """
    cuts = previous_cuts(df)
    current = df.select(CUT, key, *columns).join(F.broadcast(cuts), CUT).where(F.col("corte_anterior").isNotNull())
    earlier = df.select(
        F.col(CUT).alias("corte_anterior"), key, *[F.col(c).alias(c + suffix) for c in columns]
    )
    return current.join(earlier, ["corte_anterior", key])
