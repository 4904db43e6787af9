"""Product holding reports over the 0/1 flags of a snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.functions.numeric import percent_text
from clientela.operators.features import holds_any, product_count
from clientela.operators.joins import join_on
from clientela.workspace import saved


def penetration(df: DataFrame, by: Sequence[str], flags: Sequence[str], customer: str = "id_cliente") -> DataFrame:
    """Per group and flag: rows equal to 1 and their share of the group's distinct customers as text.

    Flags absent from ``df`` are skipped.  Ranked by count descending, then name.
    """
    by = list(by)
    present = [c for c in flags if c in df.columns]
    stats = df.groupBy(*by).agg(
        F.count_distinct(customer).alias("__customers"),
        *[F.count_if(F.col(c) == 1).alias(f"__n{i}") for i, c in enumerate(present)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("tipo_cuenta"), F.col(f"__n{i}").cast("long").alias("cantidad"))
        for i, c in enumerate(present)
    ])
    long = stats.select(*by, "__customers", F.explode(entries).alias("__e")).select(
        *by, "__customers", "__e.tipo_cuenta", "__e.cantidad"
    )
    share = F.coalesce(F.try_divide(F.col("cantidad") * 100.0, F.col("__customers")), F.lit(0.0))
    ranked = Window.partitionBy(*by).orderBy(F.col("cantidad").desc(), F.col("tipo_cuenta").asc())
    return long.select(
        *by, "tipo_cuenta", "cantidad", percent_text(share).alias("porcentaje"),
        F.row_number().over(ranked).cast("int").alias("posicion"),
    )


def flag_totals(df: DataFrame, by: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Per group and flag: the sum of the flag's values (0 when all are null)."""
    by = list(by)
    present = [c for c in flags if c in df.columns]
    stats = df.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0).cast("long")).alias(f"__t{i}") for i, c in enumerate(present)]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("indicador"), F.col(f"__t{i}").alias("total")) for i, c in enumerate(present)])
    return stats.select(*by, F.explode(entries).alias("__e")).select(*by, "__e.indicador", "__e.total")


def family_penetration(df: DataFrame, by: Sequence[str], families: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per group and product family: rows, rows holding any product of the family, and their rate."""
    by = list(by)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("clientes"),
        *[F.count_if(holds_any(flags)).alias(f"__h{i}") for i, flags in enumerate(families.values())],
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("familia"), F.col(f"__h{i}").cast("long").alias("titulares"))
        for i, name in enumerate(families)
    ])
    return stats.select(*by, "clientes", F.explode(entries).alias("__e")).select(
        *by, "__e.familia", "clientes", "__e.titulares",
        (F.col("__e.titulares") / F.col("clientes")).alias("tasa"),
    )


def family_counts(df: DataFrame, by: Sequence[str], families: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per group, family and number of the family's products held (nulls as 0): rows."""
    by = list(by)
    entries = F.array(*[
        F.struct(F.lit(name).alias("familia"), product_count(flags).alias("num_productos"))
        for name, flags in families.items()
    ])
    long = df.select(*by, F.explode(entries).alias("__e")).select(*by, "__e.familia", "__e.num_productos")
    return long.groupBy(*by, "familia", "num_productos").agg(F.count(F.lit(1)).alias("clientes"))


def pair_statistics(df: DataFrame, by: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Support, confidence and lift of every pair of flags (a before b in ``flags``) held together.

    Each task multiplies its rows' 0/1 holding matrix by itself (numpy), giving
    per group the rows holding each flag (diagonal) and each pair; Spark then
    adds the partial matrices per group.  Per task the output is one entry per
    group and pair, whatever the number of rows, so the shuffle is tiny.
    Only pairs held together at least once are returned.
    """
    import numpy as np
    import pandas as pd

    by = list(by)
    k = len(flags)
    holds = [F.coalesce(F.col(c) == 1, F.lit(False)).cast("int").alias(f"__h{i}") for i, c in enumerate(flags)]
    rows = df.select(*by, *holds)
    key_fields = [rows.schema[c] for c in by]
    partial_schema = T.StructType(key_fields + [
        T.StructField("__a", T.IntegerType()), T.StructField("__b", T.IntegerType()),
        T.StructField("__n", T.LongType()), T.StructField("__rows", T.LongType()),
    ])
    upper_a, upper_b = np.triu_indices(k)

    def gram(batches):
        totals: dict = {}
        for batch in batches:
            keys = batch[by].astype(object).where(batch[by].notna(), None) if by else None
            matrix = batch[[f"__h{i}" for i in range(k)]].to_numpy(dtype=np.int64)
            groups = keys.groupby(by, dropna=False).indices if by else {(): np.arange(len(batch))}
            for key, idx in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                x = matrix[idx]
                g = x.T @ x
                if key in totals:
                    totals[key][0] += g
                    totals[key][1] += len(idx)
                else:
                    totals[key] = [g, len(idx)]
        for key, (g, n) in totals.items():
            counts = g[upper_a, upper_b]
            frame = pd.DataFrame({"__a": upper_a.astype("int32"), "__b": upper_b.astype("int32"), "__n": counts,
                                  "__rows": np.int64(n)})
            for j, c in enumerate(by):
                frame.insert(j, c, [key[j]] * len(frame))
            yield frame

    partial = rows.mapInPandas(gram, partial_schema)
    # One row per group and pair, read three times below.
    summed = saved(partial.groupBy(*by, "__a", "__b").agg(F.sum("__n").alias("__n"), F.sum("__rows").alias("__total")))
    singles = summed.where(F.col("__a") == F.col("__b"))
    na = singles.select(*by, "__a", F.col("__n").alias("na"), "__total")
    nb = singles.select(*by, F.col("__b"), F.col("__n").alias("nb"))
    pairs = summed.where((F.col("__a") < F.col("__b")) & (F.col("__n") > 0)).select(*by, "__a", "__b", F.col("__n").alias("ambos"))
    out = join_on(join_on(pairs, na, by + ["__a"]), nb, by + ["__b"])
    names = F.array(*[F.lit(c) for c in flags])
    return out.select(
        *by,
        F.element_at(names, F.col("__a") + 1).alias("producto_a"),
        F.element_at(names, F.col("__b") + 1).alias("producto_b"),
        "ambos", "na", "nb",
        (F.col("ambos") / F.col("__total")).alias("soporte"),
        (F.col("ambos") / F.col("na")).alias("confianza_a_b"),
        (F.col("ambos") / F.col("nb")).alias("confianza_b_a"),
        (F.col("ambos").cast("double") * F.col("__total") / (F.col("na").cast("double") * F.col("nb"))).alias("lift"),
    )
