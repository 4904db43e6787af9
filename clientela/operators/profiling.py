"""Profiling reports: summary statistics, null audits and missingness patterns.

Every report scans its input once per aggregate family: column statistics are
stacked into a long table so that one grouped aggregate covers all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clientela.functions.numeric import null_if_nan, round_half_even
from clientela.operators.joins import join_on
from clientela.operators.quantiles import exact_quantiles, in_intervals, split_points, stack_numbers
from clientela.workspace import saved


def stack_columns(df: DataFrame, by: Sequence[str], columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """Long table ``(*by, orden, columna, valor)`` with one row per input row and column."""
    pairs = [
        F.struct(
            F.lit(i + 1).alias("orden"),
            F.lit(c).alias("columna"),
            F.col(c).cast(value_type).alias("valor"),
        )
        for i, c in enumerate(columns)
    ]
    return df.select(*by, F.explode(F.array(*pairs)).alias("__kv")).select(
        *by, "__kv.orden", "__kv.columna", "__kv.valor"
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in table order."""
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def describe(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: n, mean, sample deviation, min, quartiles (interpolated) and max.

    Text columns must not be passed.  An all-null column gives n = 0 and null statistics.
    """
    by = list(by)
    # The first of three scans; the quantiles take one to count and one to sort the few values around them.
    basic = split_points(
        df, by, [null_if_nan(F.col(c).cast("double")) for c in columns],
        n=F.count, media=F.avg, desviacion=F.stddev_samp, minimo=F.min, maximo=F.max,
    )
    long = stack_numbers(df, by, [F.col(c) for c in columns])
    quartiles = exact_quantiles(long, [*by, "orden"], "valor", [0.25, 0.5, 0.75], splits=basic)
    wide = quartiles.groupBy(*by, "orden").agg(
        *[
            F.max(F.when(F.col("q") == q, F.col("valor"))).alias(name)
            for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))
        ]
    )
    out = join_on(basic, wide, by + ["orden"], "left")
    return out.select(
        *by, F.element_at(F.array(*map(F.lit, columns)), F.col("orden")).alias("columna"), "orden", "n", "media",
        F.when(F.col("n") >= 2, F.col("desviacion")).alias("desviacion"),
        "minimo", "p25", "p50", "p75", "maximo",
    )


def null_profile(df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per group and column: type name, null count and null percentage (half-even, one decimal), ranked."""
    by = list(by)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("columna"), F.lit(types[c]).alias("tipo"), F.col(f"__null_{i}").alias("nulos"))
        for i, c in enumerate(columns)
    ])
    long = counts.select(*by, "__rows", F.explode(entries).alias("__e")).select(
        *by, "__rows", "__e.columna", "__e.tipo", F.col("__e.nulos").cast("long").alias("nulos")
    )
    long = long.withColumn("pct", round_half_even(F.col("nulos") * 100.0 / F.col("__rows"), 1))
    ranked = Window.partitionBy(*by).orderBy(F.col("pct").desc(), F.col("columna").asc())
    return long.withColumn("orden", F.row_number().over(ranked).cast("int")).select(
        *by, "columna", "tipo", "nulos", "pct", "orden"
    )


def residual_nulls(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Columns still holding nulls per group, with count and half-even percentage."""
    profile = null_profile(df, by)
    return profile.where(F.col("nulos") > 0).select(*by, "columna", "nulos", "pct")


def missingness_patterns(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, each distinct list of null columns (in table order) and how many rows have it."""
    by = list(by)
    pattern = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (
        df.select(*by, pattern.alias("patron"))
        .groupBy(*by, "patron")
        .agg(F.count(F.lit(1)).alias("filas"))
        .select(*by, "patron", F.size("patron").cast("int").alias("num_columnas"), "filas")
    )


def unknown_category(df: DataFrame, by: Sequence[str], columns: Sequence[str], label: str) -> DataFrame:
    """Counts per value of each column, with nulls shown as an explicit ``label``."""
    by = list(by)
    long = stack_columns(df, by, columns, "string")
    return (
        long.withColumn("valor", F.coalesce(F.col("valor"), F.lit(label)))
        .groupBy(*by, "columna", "valor")
        .agg(F.count(F.lit(1)).alias("filas"))
    )


def zero_counts(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Per group and measure: rows where the measure's condition holds and their share in percent."""
    by = list(by)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(cond).alias(f"__m{i}") for i, cond in enumerate(measures.values())],
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("medida"), F.col(f"__m{i}").cast("long").alias("filas"))
        for i, name in enumerate(measures)
    ])
    return counts.select(*by, "__rows", F.explode(entries).alias("__e")).select(
        *by, "__e.medida", "__e.filas", (F.col("__e.filas") * 100.0 / F.col("__rows")).alias("pct")
    )


def pearson(df: DataFrame, by: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per group and pair: complete pairs n and Pearson r (null when n < 2 or a column is constant)."""
    by = list(by)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [
            F.count_if(both).alias(f"__n{i}"),
            F.covar_samp(xv, yv).alias(f"__c{i}"),
            F.stddev_samp(xv).alias(f"__sx{i}"),
            F.stddev_samp(yv).alias(f"__sy{i}"),
        ]
    stats = df.groupBy(*by).agg(*aggs)
    entries = []
    for i, (x, y) in enumerate(pairs):
        n = F.col(f"__n{i}").cast("long")
        denom = F.col(f"__sx{i}") * F.col(f"__sy{i}")
        r = F.when((n >= 2) & (denom > 0), F.try_divide(F.col(f"__c{i}"), denom))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("n"), r.alias("r")))
    return stats.select(*by, F.explode(F.array(*entries)).alias("__e")).select(*by, "__e.x", "__e.y", "__e.n", "__e.r")


def rank_separation(df: DataFrame, by: Sequence[str], code: str, columns: Sequence[str]) -> DataFrame:
    """How well the rank of each column tells the codes apart: ``*by, columna, n, codigos, separacion, h``.

    Only rows with both the code and the value count.  Equal values share their mean rank.
    ``separacion`` is the part of the ranks' variance that lies between the codes, and ``h`` the
    Kruskal-Wallis statistic corrected for ties; both are null with one code or one value only.

    A value's rank is the number of rows in the intervals below plus its rank inside its interval, so
    no task sorts all rows of a column.
    """
    keys = [*by, "columna"]
    coded = df.where(F.col(code).isNotNull())
    name = F.element_at(F.array(*map(F.lit, columns)), F.col("orden")).alias("columna")
    valued = stack_numbers(coded, [*by, code], [F.col(c) for c in columns]).select(*by, name, code, null_if_nan("valor").alias("__v"))
    splits = split_points(coded, by, [null_if_nan(F.col(c).cast("double")) for c in columns]).select(*by, name, "__s")
    counted = in_intervals(valued.where(F.col("__v").isNotNull()), splits, keys).groupBy(*keys, "__b", "__v", code).agg(F.count("*").alias("__c"))
    inside, equal = Window.partitionBy(*keys, "__b").orderBy("__v"), Window.partitionBy(*keys, "__b", "__v")
    # The mean rank of equal values inside their interval; from here on there are a few rows per interval.
    ranked = counted.withColumn("__r", F.sum("__c").over(inside) - (F.sum("__c").over(equal) - 1) / 2)
    parts = saved(ranked.groupBy(*keys, "__b", code).agg(
        F.sum("__c").alias("__c"), F.sum(F.col("__c") * F.col("__r")).alias("__s"), F.sum(F.col("__c") * F.col("__r") * F.col("__r")).alias("__q")
    ))
    intervals = parts.groupBy(*keys, "__b").agg(F.sum("__c").alias("__size"))
    below, n = F.sum("__size").over(Window.partitionBy(*keys).orderBy("__b")) - F.col("__size"), F.sum("__size").over(Window.partitionBy(*keys))
    # Ranks are counted from the middle of all ranks, which moves those of an interval by the same number.
    moved = join_on(parts, intervals.select(*keys, "__b", (below - (n + 1) / 2).alias("__o")), [*keys, "__b"])
    by_code = moved.groupBy(*keys, code).agg(
        F.sum("__c").alias("__rows"), F.sum(F.col("__s") + F.col("__o") * F.col("__c")).alias("__sum"),
        F.sum(F.col("__q") + 2 * F.col("__o") * F.col("__s") + F.col("__o") * F.col("__o") * F.col("__c")).alias("__squares"),
    )
    tested = by_code.groupBy(*keys).agg(
        F.sum("__rows").alias("n"), F.count("*").alias("codigos"), F.sum(F.col("__sum") * F.col("__sum") / F.col("__rows")).alias("__between"), F.sum("__squares").alias("__all")
    )
    apart = F.when((F.col("codigos") > 1) & (F.col("__all") > 0), F.col("__between") / F.col("__all"))
    # A column without values still has its row, and so has a group without codes.
    every = df.select(*by).distinct().select(*by, F.explode(F.array(*map(F.lit, columns))).alias("columna"))
    return join_on(every, tested, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("codigos", F.lit(0)).alias("codigos"), apart.alias("separacion"), ((F.col("n") - 1) * apart).alias("h")
    )
