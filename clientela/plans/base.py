"""Shared inputs of the jobs: source tables, the consolidated snapshot and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientela.operators.cleaning import drop_sentinel
from clientela.operators.consolidate import latest_delivery_in_order
from clientela.operators.enrich import enrich_with_tiers
from clientela.schema import TENURE_SENTINEL
from clientela.sources.tables import load_table
from clientela.workspace import materialized, write_table

CUT = "fecha_corte"


def cartera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows as loaded from the workbooks: repeats, blank rows and re-deliveries included."""
    return load_table(spark, data_dir, "cartera")


def catalogue(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean monthly snapshot (one row per cut and customer), written once per application."""
    return materialized(
        spark, data_dir, "consolidado", lambda: latest_delivery_in_order(cartera(spark, data_dir)), partition_by=[CUT], in_order=True
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows of real customers: tenure other than 9999, null tenure kept."""
    return drop_sentinel(consolidated(spark, data_dir), "antig", TENURE_SENTINEL)


def _build_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, sentinel_rows, tiers = enrich_with_tiers(consolidated(spark, data_dir))
    write_table(spark, data_dir, "centinelas", sentinel_rows, partition_by=[CUT])
    write_table(spark, data_dir, "niveles_riqueza", tiers, partition_by=[CUT])
    return enriched


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table: every consolidated column, cleaned, plus the seven derived columns.

    Its files follow those of the consolidated snapshot, each of one cut or a few, so no row moves.
    """
    return materialized(spark, data_dir, "enriquecido", lambda: _build_enriched(spark, data_dir))
