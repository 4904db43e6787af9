"""Ranking without a single-partition window, and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.joins import join_on
from clientela.workspace import checkpointed

_POS = "__pos"
_PID = "__pid"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    rank_col: str,
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n within each ``by`` group, ascending by ``order``.

    Equivalent to ``row_number() over (partition by by order by order)`` but the
    rows are range-partitioned on the whole sort key, so a group (a monthly cut,
    say) spreads over many tasks and a heavily repeated value is split on the
    tie-break columns.  Each row's position inside its sorted partition is
    fixed by a checkpoint; a small table of per-partition counts gives every
    partition its offset.  ``order`` must be unique within a group for the rank
    to be deterministic.  ``size_col``, when given, receives the group's size.
    """
    by = list(by)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(c) for c in by] + [_as_col(o) for o in order]
    staged = checkpointed(
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn(_POS, F.monotonically_increasing_id())
    ).withColumn(_PID, F.shiftright(F.col(_POS), 33))
    counts = staged.groupBy(_PID, *by).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min(_POS).alias("__first")
    )
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    if size_col:
        counts = counts.withColumn(size_col, F.sum("__cnt").over(Window.partitionBy(*by)))
    counts = counts.drop("__cnt")
    ranked = join_on(staged, counts, [_PID] + by)
    ranked = ranked.withColumn(
        rank_col, (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).cast("long")
    )
    return ranked.drop(_POS, _PID, "__offset", "__first")


def top_k(df: DataFrame, by: Sequence[str], order: Sequence, k: int, pos_col: str) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k in ``pos_col``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group and a hot group
    (one branch with a tenth of all customers) costs no more than any other.
    """
    w = Window.partitionBy(*by).orderBy(*[_as_col(o) for o in order])
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= k)
