"""Small hand-built tables for the cases where the obvious Spark call gives a wrong answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela.functions.currency import parse_amount
from clientela.functions.numeric import percent_text, round_half_even
from clientela.operators.cleaning import drop_sentinel, impute_median
from clientela.operators.enrich import enrich
from clientela.operators.features import age_segment, product_count
from clientela.operators.products import flag_totals, penetration
from clientela.operators.tiers import attach_next_tier, tier_thresholds, wealth_tiers
from clientela.schema import SNAPSHOT_COLUMNS

CUT = dt.date(2025, 1, 31)


def tiny_tiers(spark):
    rows = [(1, 0.0), (2, 10.0), (3, 10.0), (4, 50.0), (5, 200.0), (6, 900.0), (7, 5000.0), (8, None)]
    schema = "id_cliente long, totalpasta double"
    df = spark.createDataFrame(rows, schema).withColumn("fecha_corte", F.lit(CUT)).withColumn(
        "archivo", F.lit("a.xlsx")
    ).withColumn("fila", F.col("id_cliente") + 1)
    return df


def test_tiers_gaps_and_order(spark):
    tiered = wealth_tiers(tiny_tiers(spark))
    out = attach_next_tier(tiered, tier_thresholds(tiered))
    got = {r.id_cliente: (r.nivel_categoria, r.siguiente_categoria, r.umbral_siguiente_categoria,
                          r.gap_a_siguiente_categoria) for r in out.collect()}
    assert got == {
        1: ("Bronce", "Plata", 10.0, 10.0),
        2: ("Bronce", "Plata", 10.0, 0.0),
        3: ("Plata", "Oro", 50.0, 40.0),
        4: ("Oro", "Platino", 200.0, 150.0),
        5: ("Platino", "Black", 900.0, 700.0),
        6: ("Black", None, None, None),
        7: ("Black", None, None, None),
        8: (None, None, None, None),
    }
    order = out.orderBy(F.asc_nulls_last("gap_a_siguiente_categoria"), "id_cliente").select("id_cliente").collect()
    assert [r.id_cliente for r in order] == [2, 1, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("n", [1, 2, 5, 7, 9936])
def test_tier_sizes_are_exact_quantile_cuts(spark, n):
    df = spark.range(n).select(
        F.col("id").alias("id_cliente"), (F.col("id") % 13).cast("double").alias("totalpasta"),
        F.lit(CUT).alias("fecha_corte"), F.lit("f.xlsx").alias("archivo"), F.col("id").alias("fila"),
    )
    sizes = [r["count"] for r in wealth_tiers(df).groupBy("nivel_orden").count().orderBy("nivel_orden").collect()]
    if n == 9936:
        assert sizes == [1988, 1987, 1987, 1987, 1987]
    if n == 7:
        assert sizes == [2, 1, 1, 1, 2]
    if n == 1:
        assert sizes == [1]
    assert sum(sizes) == n


def test_tiers_never_fall_as_wealth_rises(spark):
    # A heavily repeated value (zero wealth) next to distinct values.
    df = spark.range(3000).select(
        F.col("id").alias("id_cliente"),
        F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.col("id") * 1.5).alias("totalpasta"),
        F.lit(CUT).alias("fecha_corte"), (F.col("id") % 7).cast("string").alias("archivo"), F.col("id").alias("fila"),
    )
    rows = sorted(wealth_tiers(df).collect(), key=lambda r: (r.totalpasta, r.archivo, r.fila))
    assert [r.rango for r in rows] == list(range(1, 3001))
    assert all(a.nivel_orden <= b.nivel_orden for a, b in zip(rows, rows[1:]))


def test_cleaning_order(spark):
    rows = [(1, 10, 1.0, 100.0), (2, None, 2.0, 200.0), (3, 9999, 100.0, 9000.0), (4, 20, None, None)]
    df = spark.createDataFrame(rows, "id_cliente long, antig long, sio_ahorro double, renta_final double").withColumn(
        "fecha_corte", F.lit(CUT)
    )
    step1 = impute_median(df, ["fecha_corte"], ["sio_ahorro"])
    kept = drop_sentinel(step1, "antig", 9999)
    step4 = impute_median(kept, ["fecha_corte"], ["renta_final"])
    got = {r.id_cliente: (r.sio_ahorro, r.renta_final) for r in step4.collect()}
    assert got == {1: (1.0, 100.0), 2: (2.0, 200.0), 4: (2.0, 150.0)}


def test_currency_text(spark):
    # Spending texts as delivered, including malformed ones invented for the test.
    cases = [
        (" € 1,278.64 ", 1278.64), ("-€1,000.50", -1000.5), ("€ 1.278,64", 1.27864), (" 12 ", 12.0),
        ("1e3", 1000.0), (" €  -  ", 0.0), (None, None), ("", None), ("n/d", None), ("euro 12.00", None),
        ("(12.00)", None), ("1d", None), ("1_000", None), ("\t5\t", 5.0),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.v for r in df.select(parse_amount("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_age_segments(spark):
    ages = [0.0, 30.0, 30.5, 45.0, 65.0, 66.0, 120.0, -1.0, 121.0, None]
    df = spark.createDataFrame([(a,) for a in ages], "edad double")
    got = [r.s for r in df.select(age_segment("edad").alias("s")).collect()]
    assert got == [
        "Joven (<=30)", "Joven (<=30)", "Adulto (31-45)", "Adulto (31-45)", "Senior (46-65)",
        "Jubilado (65+)", "Jubilado (65+)", None, None, None,
    ]


def test_flag_reports(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 1, 0), (2, 0, 1), (3, None, 0)], "id_cliente long, a int, b int").withColumn(
        "fecha_corte", F.lit(CUT)
    )
    assert [r.n for r in df.select(product_count(["a", "b"]).alias("n")).collect()] == [3, 1, 1, 0]
    pen = {r.tipo_cuenta: (r.cantidad, r.porcentaje, r.posicion) for r in penetration(df, ["fecha_corte"], ["a", "b", "zz"]).collect()}
    assert pen == {"a": (2, "66.67%", 1), "b": (1, "33.33%", 2)}
    totals = {r.indicador: r.total for r in flag_totals(df, ["fecha_corte"], ["a", "b"]).collect()}
    assert totals == {"a": 2, "b": 3}


def test_percent_and_rounding(spark):
    df = spark.createDataFrame([(0.125,), (0.25,), (12.345,)], "x double")
    texts = [r.t for r in df.select(percent_text("x").alias("t")).collect()]
    assert texts == ["0.12%", "0.25%", f"{12.345:.2f}%"]
    one_of_800 = spark.createDataFrame([(100.0 / 800,)], "x double").select(percent_text("x").alias("t")).first().t
    assert one_of_800 == "0.12%"
    rounded = [r.r for r in spark.createDataFrame([(0.25,), (0.35,), (2.5,)], "x double").select(round_half_even("x", 1).alias("r")).collect()]
    assert rounded == [0.2, 0.4, 2.5]


def test_enrich_keeps_columns_and_order(spark, tmp_path):
    values = {c: None for c in SNAPSHOT_COLUMNS}
    schema = T.StructType([T.StructField(c, T.StringType() if c in ("archivo", "gastos_tot", "tipcart") else T.DoubleType()) for c in SNAPSHOT_COLUMNS])
    row = dict(values, archivo="a.xlsx", fila=2.0, id_cliente=1.0, antig=5.0, edad=0.0, totalpasta=10.0, gastos_tot=" € 3 ")
    df = spark.createDataFrame([row, dict(row, fila=3.0, id_cliente=2.0, edad=40.0, totalpasta=20.0)], schema)
    df = df.withColumn("fecha_corte", F.lit(CUT)).withColumn("recibido_en", F.lit(dt.datetime(2025, 2, 3)))
    enriched, sentinels = enrich(df)
    assert enriched.columns[: len(SNAPSHOT_COLUMNS)] == SNAPSHOT_COLUMNS
    got = {r.id_cliente: (r.edad, r.gastos_tot, r.segmento_edad) for r in enriched.collect()}
    assert got == {1.0: (40.0, 3.0, "Adulto (31-45)"), 2.0: (40.0, 3.0, "Adulto (31-45)")}
    assert sentinels.count() == 0


def test_column_selection(spark):
    from clientela.operators.selection import select_columns, select_family, value_shares

    df = spark.createDataFrame([(1, 1, 0, 5)], "id_cliente long, ind_cuentaa int, ind_cvb int, otra int")
    assert select_columns(df, ["otra", "id_cliente"]).columns == ["otra", "id_cliente"]
    with pytest.raises(KeyError):
        select_columns(df, ["id_cliente", "falta"])
    assert select_columns(df, ["id_cliente", "falta"], strict=False).columns == ["id_cliente"]
    assert select_family(df, "ind_cuenta", keep=["id_cliente"]).columns == ["id_cliente", "ind_cuentaa"]
    shares = spark.createDataFrame([(1,), (1,), (0,), (None,)], "x int")
    got = {r.x: (r.filas, r.cuota) for r in value_shares(shares, [], "x").collect()}
    assert got == {1: (2, 0.667), 0: (1, 0.333)}
