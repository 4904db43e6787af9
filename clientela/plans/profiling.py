"""Profiling jobs: summary statistics, null audits, missingness and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.operators import column_groups
from clientela.operators import profiling as prof
from clientela.operators.features import product_count
from clientela.operators.joins import join_on
from clientela.operators.quantiles import group_medians
from clientela.plans.base import CUT, consolidated, customers, enriched
from clientela.schema import FLAG_COLUMNS, HOUSEHOLD_COLUMNS, UNKNOWN_LABEL, WORKBOOK_COLUMNS

# Key profile and spending columns summarised per cut (spending is still text and is left out).
SELECTED_COLUMNS = [
    "antig", "edad", "totalpasta", "renta_final", "nivren", "margecomercialut",
    "credit", "revolving", "tothipo", "nominaimp", "rdom", "tpv",
]


def describe_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the key columns per cut, on the raw snapshot."""
    return prof.describe(consolidated(spark, data_dir), [CUT], SELECTED_COLUMNS)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics for every numeric workbook column per cut, as one long table."""
    b = consolidated(spark, data_dir)
    numeric = set(prof.numeric_columns(b))
    columns = [c for c in WORKBOOK_COLUMNS if c in numeric]
    return prof.describe(b, [CUT], columns)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and null percentage of every snapshot column per cut, highest first."""
    b = consolidated(spark, data_dir)
    return prof.null_profile(b, [CUT], b.columns)


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty columns with the highest share of nulls per cut."""
    profile = null_profile(spark, data_dir).where(F.col("orden") <= 20)
    return profile.select(CUT, F.col("orden").alias("posicion"), "columna", "tipo", "nulos", "pct")


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct set of null workbook columns per cut and how many rows have it."""
    return prof.missingness_patterns(consolidated(spark, data_dir), [CUT], WORKBOOK_COLUMNS)


def missing_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of workbook columns that are missing together in at least 1% of a cut's rows, whatever else is."""
    groups = column_groups.missing_column_groups(consolidated(spark, data_dir), CUT, WORKBOOK_COLUMNS, 0.01)
    return groups.select(CUT, F.col("columns").alias("columnas"), F.col("rows").alias("filas"), F.col("share").alias("cuota"))


def unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household columns with missing values shown as an explicit unknown category, counted per cut."""
    return prof.unknown_category(consolidated(spark, data_dir), [CUT], HOUSEHOLD_COLUMNS, UNKNOWN_LABEL)


def means_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with and without a known income per cut: how many, mean age and mean engagement."""
    b = consolidated(spark, data_dir)
    return b.groupBy(CUT, F.col("renta_final").isNull().alias("sin_renta")).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.avg(F.when(F.col("edad") > 0, F.col("edad"))).alias("edad_media"),
        F.avg("sio_vinculacion").alias("vinculacion_media"),
    )


def zero_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with zero age, zero wealth, zero outflows or no product at all, per cut."""
    measures = {
        "edad": F.col("edad") == 0,
        "totalpasta": F.col("totalpasta") == 0,
        "impoped": F.col("impoped") == 0,
        "sin_productos": product_count(FLAG_COLUMNS) == 0,
    }
    return prof.zero_counts(consolidated(spark, data_dir), [CUT], measures)


def tenure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum tenure per cut after removing non-customer records."""
    return customers(spark, data_dir).groupBy(CUT).agg(
        F.count("antig").alias("n"),
        F.avg("antig").alias("antig_media"),
        F.min("antig").alias("antig_minima"),
        F.max("antig").alias("antig_maxima"),
    )


def wealth_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of income level with income and of age with wealth, per cut."""
    rows = customers(spark, data_dir).withColumn("edad", F.when(F.col("edad") != 0, F.col("edad")))
    return prof.pearson(rows, [CUT], [("nivren", "renta_final"), ("edad", "totalpasta")])


def income_by_level_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing income filled with the median of the customer's income level, flagged as imputed.

    Falls back to the cut's median when the whole level lacks income.
    """
    rows = customers(spark, data_dir).select(CUT, "id_cliente", "nivren", "renta_final")
    by_level = group_medians(rows, [CUT, "nivren"], ["renta_final"], prefix="__level_")
    by_cut = group_medians(rows, [CUT], ["renta_final"], prefix="__cut_")
    # Both median tables hold one row per cut (and income level).
    out = join_on(join_on(rows, F.broadcast(by_level), [CUT, "nivren"], "left"), F.broadcast(by_cut), [CUT], "left")
    return out.select(
        CUT, "id_cliente", "nivren", "renta_final",
        F.coalesce("renta_final", "__level_renta_final", "__cut_renta_final").alias("renta_imputada"),
        F.col("renta_final").isNull().cast("int").alias("renta_sin_dato"),
    )


def residual_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the enriched table that still hold nulls, per cut; empty means clean."""
    return prof.residual_nulls(enriched(spark, data_dir), [CUT])
