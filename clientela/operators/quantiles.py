"""Exact quantiles and medians per group, computed without one task holding a group.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so
a monthly cut of a large portfolio would have to fit in one task.  Here an
approximate summary first proposes split points; every value is counted in the
interval (or split point) it falls in; prefix sums of those counts locate the
interval that holds each wanted order statistic; and only the rows of those
few intervals are sorted.  The result equals linear interpolation between the
order statistics at 0-based position (n - 1) * q, as ``percentile`` and
DuckDB's ``quantile_cont`` define it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from clientela.functions.numeric import null_if_nan
from clientela.operators.joins import join_on
from clientela.workspace import saved


def stack_numbers(df: DataFrame, by: Sequence[str], values: Sequence[Column]) -> DataFrame:
    """Long table ``(*by, orden, valor)`` with a row per input row and value; ``orden`` counts the values from 1.

    Whole Arrow columns are put below each other.  An ``explode`` of so many expressions compiles to a
    method too large for the JVM's compiler, which then interprets it for every value.
    """
    keys, width = len(by), len(values)

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.concat_arrays([batch.column(i)] * width) for i in range(keys)]
            number = pa.array(np.repeat(np.arange(1, width + 1, dtype=np.int32), batch.num_rows))
            stacked = pa.concat_arrays(batch.columns[keys:])
            yield pa.RecordBatch.from_arrays([*columns, number, stacked], names=[*by, "orden", "valor"])

    schema = StructType([df.schema[c] for c in by]).add("orden", IntegerType()).add("valor", DoubleType())
    wide = df.select(*by, *(value.cast("double").alias(f"__{i}") for i, value in enumerate(values)))
    return wide.mapInArrow(stack, schema)


def _search_steps(buckets: int) -> int:
    return max(1, (buckets - 1).bit_length())


def split_points(
    df: DataFrame, by: Sequence[str], values: Sequence[Column], buckets: int = 256, accuracy: int = 4000, **also: Callable[[Column], Column]
) -> DataFrame:
    """Per group and value, numbered from 1 in ``orden``, up to ``buckets - 1`` ascending points that split it into equal parts, as ``__s``.

    They come from one mergeable quantile sketch of about ``accuracy`` values.  The aggregates that
    ``also`` makes of each value are computed in the same scan.  The table is written once, so that all
    readers see the same points.  A group without values has points too, all infinite.
    """
    width = 2 ** _search_steps(buckets) - 1
    grid = F.array(*(F.lit(i / (width + 1)) for i in range(1, width + 1)))

    def figures(number: int, value: Column) -> Column:
        sketch = F.kll_sketch_agg_double(value, F.lit(accuracy)).alias("__k")
        return F.struct(F.lit(number).alias("orden"), F.count(value).alias("__n"), sketch, *(make(value).alias(name) for name, make in also.items()))

    # One row per group has the sketches of all its values: a task that keeps sketches for many keys starts to sort its rows.
    wide = df.groupBy(*by).agg(*(figures(i + 1, value).alias(f"__{i}") for i, value in enumerate(values)))
    rows = wide.select(*by, F.inline(F.array(*(f"__{i}" for i in range(len(values))))))
    points = F.when(F.col("__n") > 0, F.array_distinct(F.kll_sketch_get_quantile_double("__k", grid))).otherwise(F.array().cast("array<double>"))
    # Padded to the full width for the binary search.
    padded = F.concat("__s", F.array_repeat(F.lit(float("inf")), F.lit(width) - F.size("__s")))
    return saved(rows.select(*by, "orden", points.alias("__s"), *also).withColumn("__s", padded))


def in_intervals(rows: DataFrame, splits: DataFrame, by: Sequence[str], buckets: int = 256) -> DataFrame:
    """``rows(*by, __v)`` with ``__b``, the ascending number of the interval between ``splits`` that holds ``__v``.

    Odd numbers are the split points themselves, so a value repeated many times has its own.
    ``splits`` has one row per group and is sent to all tasks, so that no value moves.
    """
    steps = _search_steps(buckets)
    # Binary search: __i ends as the number of split points below the value.
    tagged = join_on(rows, F.broadcast(splits.select(*by, "__s")), by).withColumn("__i", F.lit(0))
    for step in (2 ** j for j in range(steps - 1, -1, -1)):
        probe = F.col("__i") + step
        tagged = tagged.withColumn(
            "__i", F.when(F.element_at("__s", probe) < F.col("__v"), probe).otherwise(F.col("__i"))
        )
    on_split = F.coalesce(F.try_element_at("__s", F.col("__i") + 1) == F.col("__v"), F.lit(False)).cast("int")
    return tagged.select(*rows.columns, (F.col("__i") * 2 + on_split).alias("__b"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    buckets: int = 256,
    accuracy: int = 4000,
    splits: DataFrame | None = None,
) -> DataFrame:
    """Rows ``(*by, q, <value>)``: the exact ``q`` quantile of ``value`` in each group.

    Nulls and NaN are skipped; a group without values yields no rows.  The
    intervals between consecutive split points hold at most about
    ``n / buckets + 2 n / accuracy`` rows, and a value repeated many times
    becomes a split point of its own whose rows need no sort at all.
    ``splits`` takes the group's ``split_points`` where a caller has them already.
    """
    by = list(by)
    if not by:
        df = df.withColumn("__all", F.lit(0))
        by = ["__all"]
        drop_all = True
    else:
        drop_all = False

    base = df.select(*by, null_if_nan(F.col(value).cast("double")).alias("__v")).where(
        F.col("__v").isNotNull()
    )
    if splits is None:
        splits = split_points(base, by, [F.col("__v")], buckets, accuracy)
    tagged = in_intervals(base, splits, by, buckets)

    stats = tagged.groupBy(*by, "__b").agg(
        F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi")
    )
    in_order = Window.partitionBy(*by).orderBy("__b")
    stats = stats.withColumn("__start", F.sum("__c").over(in_order) - F.col("__c")).withColumn(
        "__n", F.sum("__c").over(Window.partitionBy(*by))
    )

    # Each wanted order statistic: (quantile index, lower or upper neighbour, 0-based rank).
    wanted = []
    for i, q in enumerate(probs):
        pos = (F.col("__n") - 1) * F.lit(float(q))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(side).alias("side"), rank.cast("long").alias("r")))
    inside = F.filter(
        F.array(*wanted),
        lambda w: (w["r"] >= F.col("__start")) & (w["r"] < F.col("__start") + F.col("__c")),
    )
    # Written once: both branches below read it, and it has a few rows per group.
    located = saved(stats.withColumn("__w", inside).where(F.size("__w") > 0))

    # Intervals holding one distinct value answer directly; the others are sorted.
    direct = located.where(F.col("__lo") == F.col("__hi")).select(
        *by, "__n", F.explode("__w").alias("__t"), F.col("__lo").alias("__val")
    )
    to_sort = located.where(F.col("__lo") < F.col("__hi")).select(*by, "__b", "__start", "__n", "__w")
    within = Window.partitionBy(*by, "__b").orderBy("__v")
    # At most two intervals per wanted quantile and group.
    sorted_rows = (
        join_on(tagged, to_sort, by + ["__b"])
        .withColumn("__r", F.col("__start") + F.row_number().over(within) - 1)
        .withColumn("__w", F.filter("__w", lambda w: w["r"] == F.col("__r")))
        .where(F.size("__w") > 0)
        .select(*by, "__n", F.explode("__w").alias("__t"), F.col("__v").alias("__val"))
    )
    values = direct.unionByName(sorted_rows)

    probs_arr = F.array(*[F.lit(float(q)) for q in probs])
    out = values.groupBy(*by, F.col("__t.qi").alias("__qi")).agg(
        F.first("__n").alias("__n"),
        F.max(F.when(F.col("__t.side") == "lo", F.col("__val"))).alias("__vlo"),
        F.max(F.when(F.col("__t.side") == "hi", F.col("__val"))).alias("__vhi"),
    )
    q = F.element_at(probs_arr, F.col("__qi") + 1)
    pos = (F.col("__n") - 1) * q
    rlo, rhi = F.floor(pos), F.ceil(pos)
    interpolated = F.when(rlo == rhi, F.col("__vlo")).otherwise(
        (rhi - pos) * F.col("__vlo") + (pos - rlo) * F.col("__vhi")
    )
    out = out.select(*by, q.alias("q"), interpolated.alias(value))
    return out.drop("__all") if drop_all else out


def group_quantiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] | Mapping[str, Column], probs: Sequence[float]
) -> DataFrame:
    """Long table ``(*by, columna, q, valor)`` of exact quantiles of several columns.

    ``columns`` lists column names, or maps output names to column expressions
    (for example a column restricted to some rows).  The columns are stacked
    into one value column first, so all of them share one pass of split
    points, counts and sorts.
    """
    by = list(by)
    named = dict(columns) if isinstance(columns, Mapping) else {c: F.col(c) for c in columns}
    values = list(named.values())
    splits = split_points(df, by, [null_if_nan(value.cast("double")) for value in values])
    found = exact_quantiles(stack_numbers(df, by, values), by + ["orden"], "valor", probs, splits=splits)
    return found.select(*by, F.element_at(F.array(*map(F.lit, named)), F.col("orden")).alias("columna"), "q", "valor")


def group_medians(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] | Mapping[str, Column], prefix: str = ""
) -> DataFrame:
    """One row per ``by`` group with the exact median of each column (null when all are null).

    Groups whose values are all null get no row; callers join with a left join.
    """
    by = list(by)
    long = group_quantiles(df, by, columns, [0.5])
    keyed = by if by else []
    names = list(columns.keys()) if isinstance(columns, Mapping) else list(columns)
    agg = [F.max(F.when(F.col("columna") == c, F.col("valor"))).alias(prefix + c) for c in names]
    if keyed:
        return long.groupBy(*keyed).agg(*agg)
    return long.agg(*agg)
