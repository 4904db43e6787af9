"""Wealth tiers: an exact rank cut into five equal-count tiers, thresholds and upgrade gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.joins import join_on
from clientela.operators.ordering import global_rank
from clientela.schema import TIER_LABELS


# Customers are ranked by wealth; ties go by the row's place in the deliveries.
RANK_KEY = ("totalpasta", "archivo", "fila")


def tier_label(order_col) -> F.Column:
    col = F.col(order_col) if isinstance(order_col, str) else order_col
    # Spark takes an array item for never null when the items are, so a null order needs its own test.
    return F.when(col.isNotNull(), F.element_at(F.array(*[F.lit(t) for t in TIER_LABELS]), col))


def wealth_tiers(
    df: DataFrame,
    by: Sequence[str] = ("fecha_corte",),
    value: str = "totalpasta",
    tie_break: Sequence[str] = ("archivo", "fila"),
    tiers: int = 5,
) -> DataFrame:
    """Add ``rango``, ``nivel_orden`` and ``nivel_categoria`` to every row.

    Rows with a value are ranked 1..n per group (ties by ``tie_break``); the
    tier is ``max(1, ceil(tiers * (rango - 1) / (n - 1)))`` in integer
    arithmetic, and 1 when n = 1, which equals cutting the ranks at their
    exact quantiles.  Rows without a value get null rank and tier.
    """
    by = list(by)
    present = df.where(F.col(value).isNotNull())
    ranked = global_rank(present, by, [value, *tie_break], "rango", size_col="__n")
    r, n = F.col("rango"), F.col("__n")
    order = F.when(n == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor((F.lit(tiers) * (r - 1) + n - 2) / (n - 1)))
    ).cast("int")
    ranked = ranked.withColumn("nivel_orden", order).drop("__n")
    missing = (
        df.where(F.col(value).isNull())
        .withColumn("rango", F.lit(None).cast("long"))
        .withColumn("nivel_orden", F.lit(None).cast("int"))
    )
    both = ranked.unionByName(missing)
    return both.withColumn("nivel_categoria", tier_label("nivel_orden"))


def assign_tiers(
    df: DataFrame, ranked: DataFrame, by: Sequence[str] = ("fecha_corte",), key: Sequence[str] = RANK_KEY
) -> DataFrame:
    """Add ``nivel_orden`` and ``nivel_categoria`` to every row of ``df``, as ``ranked`` has them.

    ``ranked`` is the result of ``wealth_tiers`` over the same rows.  Each group's tiers are told by
    the greatest ``key`` in them: at most five values a group, which are broadcast.
    """
    by, value, key = list(by), key[0], F.struct(*key)
    last = ranked.where("nivel_orden is not null").groupBy(*by, "nivel_orden").agg(F.max(key).alias("last"))
    ladder = last.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("nivel_orden", "last"))).alias("__ladder"))
    reached = F.filter("__ladder", lambda step: step["last"] >= key)
    order = F.when(F.col(value).isNotNull(), F.try_element_at(reached, F.lit(1))["nivel_orden"])
    tiered = join_on(df, F.broadcast(ladder), by, "left").withColumn("nivel_orden", order).drop("__ladder")
    return tiered.withColumn("nivel_categoria", tier_label("nivel_orden"))


def tier_thresholds(tiered: DataFrame, by: Sequence[str] = ("fecha_corte",), value: str = "totalpasta") -> DataFrame:
    """Per group and tier present: rows, minimum value, and the next higher tier present with its minimum."""
    by = list(by)
    per_tier = (
        tiered.where(F.col("nivel_orden").isNotNull())
        .groupBy(*by, "nivel_orden")
        .agg(F.count(F.lit(1)).alias("clientes"), F.min(value).alias("umbral"))
        .withColumn("nivel_categoria", tier_label("nivel_orden"))
    )
    ladder = Window.partitionBy(*by).orderBy("nivel_orden")
    return per_tier.withColumn("siguiente_categoria", F.lead("nivel_categoria").over(ladder)).withColumn(
        "umbral_siguiente", F.lead("umbral").over(ladder)
    ).select(*by, "nivel_categoria", "nivel_orden", "clientes", "umbral", "siguiente_categoria", "umbral_siguiente")


def attach_next_tier(
    tiered: DataFrame, thresholds: DataFrame, by: Sequence[str] = ("fecha_corte",), value: str = "totalpasta"
) -> DataFrame:
    """Add the next tier, its threshold and the non-negative gap to it (null for the top tier).

    The thresholds table has at most five rows per group and is broadcast.
    """
    by = list(by)
    lookup = thresholds.select(
        *by,
        "nivel_categoria",
        "siguiente_categoria",
        F.col("umbral_siguiente").alias("umbral_siguiente_categoria"),
    )
    out = join_on(tiered, F.broadcast(lookup), by + ["nivel_categoria"], "left")
    gap = F.col("umbral_siguiente_categoria") - F.col(value)
    return out.withColumn("gap_a_siguiente_categoria", F.when(gap < 0, F.lit(0.0)).otherwise(gap))
