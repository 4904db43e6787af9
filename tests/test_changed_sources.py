"""Tables follow their source, and cuts without usable rows still count as cuts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clientela.operators.master import attribute_drift
from clientela.plans import segmentation
from clientela.workspace import materialized, write_table


def test_tables_follow_their_source_and_old_results_stay_readable(spark, scratch_dir):
    folder = f"{scratch_dir}/changing"
    build = lambda: spark.read.parquet(f"{folder}/t.parquet")
    spark.range(3).write.parquet(f"{folder}/t.parquet")
    before = materialized(spark, folder, "copy", build)
    assert before.count() == materialized(spark, folder, "copy", build).count() == 3
    spark.range(5).write.mode("append").parquet(f"{folder}/t.parquet")
    assert materialized(spark, folder, "copy", build).count() == 8
    write_table(spark, folder, "copy", spark.range(1).toDF("id"))
    assert before.count() == 3


def test_ages_are_compared_in_full(spark):
    columns = "id_cliente long, fecha_corte date, oficina long, tipcart string, edad double, nivren long"
    snapshot = spark.createDataFrame([(1, dt.date(2025, 1, 31), 5, " a ", 34.04, 1), (2, dt.date(2025, 1, 31), 5, None, None, 1)], columns)
    master = spark.createDataFrame([(1, None, 5, "A", 34.01, 1), (2, None, 5, None, None, 1)], columns)
    assert [(r.id_cliente, r.atributo) for r in attribute_drift(snapshot, master).collect()] == [(1, "edad")]


def test_a_cut_without_wealth_is_still_the_previous_cut(spark, monkeypatch):
    rows = [(dt.date(2025, m, 28), 1, wealth, "joven") for m, wealth in ((1, 10.0), (2, None), (3, 30.0), (4, 35.0))]
    table = spark.createDataFrame(rows, "fecha_corte date, id_cliente long, totalpasta double, segmento_edad string")
    monkeypatch.setattr(segmentation, "enriched", lambda *_: table)
    found = segmentation.wealth_growth(spark, "").select("fecha_corte", F.col("variacion_total")).collect()
    assert [(r.fecha_corte.month, r.variacion_total) for r in found] == [(4, 5.0)]
