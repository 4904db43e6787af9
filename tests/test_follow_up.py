"""Behaviour segments and upgrade chances keep their promises; tiers survive ties and missing wealth."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clientela.operators.tiers import assign_tiers, wealth_tiers
from clientela.plans import base, follow_up, upgrades

from compare import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_behaviour_segments_are_nearest_to_their_own_mean(spark, data_dir):
    names = follow_up.PLAIN_FEATURES + follow_up.AMOUNT_FEATURES
    segments = follow_up.behaviour_segments(spark, data_dir)
    rows = base.enriched(spark, data_dir).select("fecha_corte", "id_cliente", *names)
    table = rows.join(segments, ["fecha_corte", "id_cliente"]).toPandas()
    assert len(table) == rows.count() and set(table.segmento) == {1, 2, 3, 4, 5}
    x = table[names].astype(float)
    amounts = follow_up.AMOUNT_FEATURES
    x[amounts] = np.sign(x[amounts]) * np.log1p(x[amounts].abs())
    x = ((x - x.mean()) / x.std()).fillna(0).to_numpy()
    means = np.array([x[table.segmento == s].mean(axis=0) for s in range(1, 6)])
    nearest = ((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == table.segmento).mean() >= 0.99
    assert table.groupby("segmento").totalpasta.mean().is_monotonic_increasing


def test_upgrade_chances_separate_the_known_upgrades(spark, data_dir):
    table = upgrades.upgrade_propensity(spark, data_dir).toPandas()
    latest = table.fecha_corte == table.fecha_corte.max()
    assert table.fecha_corte.nunique() == 2 and table.etiqueta[latest].isna().all()
    assert table.probabilidad.between(0, 1).all()
    known = table.dropna(subset=["etiqueta"])
    up, rank = known.etiqueta == 1, known.probabilidad.rank()
    auc = (rank[up].sum() - up.sum() * (up.sum() + 1) / 2) / (up.sum() * (~up).sum())
    assert auc >= 0.7


def test_assigned_tiers_equal_the_ranked_ones(spark):
    cut = dt.date(2025, 1, 31)
    wealth = [None, 0.0, 0.0, 0.0, 0.0, 0.0, 7.0, 7.0, 9.0, None, 12.0]
    table = pd.DataFrame({"fecha_corte": cut, "archivo": "a", "fila": range(len(wealth)), "totalpasta": pd.array(wealth, "Float64")})
    rows = spark.createDataFrame(table.astype(object).where(table.notna(), None), "fecha_corte date, archivo string, fila int, totalpasta double")
    ranked = wealth_tiers(rows)
    columns = ["fila", "nivel_orden", "nivel_categoria"]
    expected = sorted(ranked.select(*columns).collect())
    assert sorted(assign_tiers(rows, ranked).select(*columns).collect()) == expected
    assert ranked.where("totalpasta is null").select(F.max("nivel_categoria")).first()[0] is None
