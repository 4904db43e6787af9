"""Queries whose result has no single exact answer, checked against their stated laws on sf0.01."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clientela.plans import base, exports, segmentation, snapshots
from clientela.sources.workbooks import latest_export, read_workbooks
from clientela.workspace import local_path, table_location


@pytest.fixture(scope="module")
def data_dir():
    from compare import data_root

    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_customers_within_error(spark, data_dir):
    approx = {(r.fecha_corte, r.oficina): r.clientes_aprox for r in snapshots.approx_distinct_customers(spark, data_dir).collect()}
    exact = {
        (r.fecha_corte, r.oficina): r.n
        for r in base.cartera(spark, data_dir).groupBy("fecha_corte", "oficina").agg(F.count_distinct("id_cliente").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - x) for k, x in exact.items()]
    assert all(e <= 0.15 * exact[k] + 1 for e, k in zip(errors, exact))
    within = sum(1 for e, k in zip(errors, exact) if e <= 0.05 * exact[k] + 1)
    assert within >= 0.95 * len(exact)


def test_approx_wealth_quantiles_within_rank_error(spark, data_dir):
    deciles = segmentation.approx_wealth_quantiles(spark, data_dir).collect()
    values = {}
    for r in base.enriched(spark, data_dir).select("fecha_corte", "totalpasta").where("totalpasta is not null").collect():
        values.setdefault(r.fecha_corte, []).append(r.totalpasta)
    assert len(deciles) == 9 * len(values)
    for r in deciles:
        vs = values[r.fecha_corte]
        n = len(vs)
        below = sum(1 for v in vs if v < r.valor) / n
        at_or_below = sum(1 for v in vs if v <= r.valor) / n
        assert below <= r.q + 0.01 and at_or_below >= r.q - 0.01


def test_approx_tiers_differ_by_at_most_one_near_boundaries(spark, data_dir):
    exact = {(r.fecha_corte, r.id_cliente): (r.nivel_orden, r.rango) for r in segmentation.wealth_tiers(spark, data_dir).collect()}
    sizes = {}
    for (cut, _), (order, _) in exact.items():
        if order is not None:
            sizes[cut] = sizes.get(cut, 0) + 1
    for r in segmentation.approx_wealth_tiers(spark, data_dir).collect():
        order, rank = exact[(r.fecha_corte, r.id_cliente)]
        if order is None:
            assert r.nivel_orden is None
            continue
        if r.nivel_orden != order:
            n = sizes[r.fecha_corte]
            assert abs(r.nivel_orden - order) == 1
            assert min(abs(rank - k * n / 5) for k in range(1, 5)) <= 0.01 * n + 1


def test_stratified_sample_sizes(spark, data_dir):
    sample = segmentation.stratified_review_sample(spark, data_dir)
    got = {(r.fecha_corte, r.nivel_categoria): r["count"] for r in sample.groupBy("fecha_corte", "nivel_categoria").count().collect()}
    strata = base.enriched(spark, data_dir).groupBy("fecha_corte", "nivel_categoria").count().collect()
    for s in strata:
        m = s["count"]
        k = got.get((s.fecha_corte, s.nivel_categoria), 0)
        assert k >= 1 and abs(k - 0.01 * m) <= 3 * math.sqrt(0.01 * m) + 1
    again = segmentation.stratified_review_sample(spark, data_dir)
    assert sorted(sample.collect(), key=repr) == sorted(again.collect(), key=repr)


def test_export_round_trip(spark, data_dir):
    manifest = exports.export_enriched(spark, data_dir).collect()
    enriched = base.enriched(spark, data_dir)
    per_cut = {r.fecha_corte: r["count"] for r in enriched.groupBy("fecha_corte").count().collect()}
    written = {}
    for m in manifest:
        written[m.fecha_corte] = written.get(m.fecha_corte, 0) + m.filas
    assert written == per_cut
    folder = latest_export(local_path(table_location(spark, data_dir, "exportacion_xlsx")))
    back = read_workbooks(spark, folder, enriched.schema, file_col="__file", row_col="__row").drop("__file", "__row")
    assert sorted(back.collect(), key=repr) == sorted(enriched.collect(), key=repr)
