"""Groups of columns that are null together, whatever else is null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.workspace import saved

_WORD = 62


def missing_column_groups(df: DataFrame, by: str, columns: Sequence[str], share: float) -> DataFrame:
    """``by, columns, rows, share`` of every complete group that is null in ``share`` of a group's rows or more.

    A set of columns is complete if no further column is null in every row where all of the set are.
    Any set can be completed by the columns that its rows have in common, so complete sets say all.

    Rows are first counted by the set of their null columns, kept as bits.  Then each complete set grows
    by one column at a time and is completed again.  Growing only by columns after the last one added,
    and dropping sets that completion gives an earlier column, finds every set exactly once.
    """
    words = range(0, len(columns), _WORD)
    sets, patterns = ([f"{name}{i}" for i, _ in enumerate(words)] for name in ("set", "nulls"))
    place = {i: [1 << i % _WORD if i // _WORD == w else 0 for w in range(len(words))] for i in range(len(columns))}
    bit = [F.array(*(F.lit(place[i][w]).cast("long") for i in place)) for w in range(len(words))]
    earlier = [F.array(*(F.lit(sum(place[j][w] for j in range(i))).cast("long") for i in place)) for w in range(len(words))]

    def nulls(start: int) -> Column:
        return reduce(Column.bitwiseOR, (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(0).cast("long") for i, c in enumerate(columns[start : start + _WORD])))

    counted = saved(df.select(by, *(nulls(start).alias(p) for start, p in zip(words, patterns))).groupBy(by, *patterns).agg(F.count("*").alias("n")))
    # The columns that are null in every row come first; then one row per group of rows.
    common = counted.groupBy(by).agg(F.sum("n").alias("total"), *(F.bit_and(p).alias(s) for p, s in zip(patterns, sets)))
    found = [saved(common.select(by, *sets, F.col("total").alias("rows"), "total"))]
    rows = counted.join(found[0].select(by, *sets, "total"), by).withColumn("added", F.lit(-1))
    while True:
        at = F.col("column")
        new = reduce(Column.__or__, (F.get(b, at).bitwiseAND(F.col(p)).bitwiseAND(F.bitwise_not(s)) != 0 for b, p, s in zip(bit, patterns, sets)))
        grown = rows.withColumn("column", F.explode(F.sequence(F.col("added") + 1, F.lit(len(columns))))).where((at < len(columns)) & new)
        completed = grown.groupBy(by, *sets, "column").agg(
            F.sum("n").alias("rows"), F.first("total").alias("total"), *(F.bit_and(p).alias(f"new_{s}") for p, s in zip(patterns, sets))
        )
        same_before = reduce(Column.__and__, (F.get(e, at).bitwiseAND(F.col(f"new_{s}")) == F.get(e, at).bitwiseAND(F.col(s)) for e, s in zip(earlier, sets)))
        kept = saved(completed.where((F.col("rows") / F.col("total") >= share) & same_before))
        if kept.isEmpty():
            break
        found.append(kept.select(by, *(F.col(f"new_{s}").alias(s) for s in sets), "rows", "total"))
        joined = grown.join(kept.drop("rows", "total"), [by, *sets, "column"])
        rows = saved(joined.select(by, *patterns, "n", "total", *(F.col(f"new_{s}").alias(s) for s in sets), at.alias("added")))
    names = F.array_compact(F.array(*(F.when(F.col(sets[i // _WORD]).bitwiseAND(1 << i % _WORD) != 0, F.lit(c)) for i, c in enumerate(columns))))
    groups = reduce(DataFrame.union, found).select(by, names.alias("columns"), "rows", (F.col("rows") / F.col("total")).alias("share"))
    return groups.where(F.size("columns") > 0)
