"""Follow-up jobs: accounts held, next offers, behaviour, retention, yearly upgrades and new branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.operators.cleaning import drop_sentinel
from clientela.operators.clusters import cluster_rows, signed_log
from clientela.operators.consolidate import latest_delivery
from clientela.operators.features import product_count
from clientela.operators.offers import next_offers
from clientela.operators.products import pair_statistics
from clientela.operators.selection import select_columns, select_family
from clientela.operators.tiers import tier_label, wealth_tiers as rank_tiers
from clientela.plans.base import CUT, catalogue, consolidated, enriched
from clientela.plans.segmentation import wealth_tiers
from clientela.schema import ACCOUNT_FLAGS, FLAG_COLUMNS, TENURE_SENTINEL
from clientela.sources.tables import load_table
from clientela.workspace import saved, write_table

PROTECTION_FLAGS = ["ind_asvidaestgarcol", "ind_asvidaestulinkc", "ind_restorvrf"]
FINANCING_FLAGS = ["ind_credf", "ind_credv", "ind_hipfix", "ind_hipmixt", "ind_hipoteca", "ind_hipvar"]

# Features of the behaviour segments: these as they are, the amounts on a signed logarithmic scale.
PLAIN_FEATURES = ["antig", "edad", "nivren", "rdom"]
AMOUNT_FEATURES = [
    "totalpasta", "renta_final", "gastos_tot", "margecomercialut", "credit", "revolving", "tothipo", "nominaimp", "tpv",
]


def account_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's account and card flags, with the number of products held in each group.

    Flags that the table lacks are left out with a warning.
    """
    e = enriched(spark, data_dir)
    groups = {
        "num_cuentas": select_family(e, "ind_cuenta").columns,
        "num_tarjetas": select_family(e, "ind_cv").columns,
        "num_proteccion": [c for c in PROTECTION_FLAGS if c in e.columns],
        "num_financiacion": [c for c in FINANCING_FLAGS if c in e.columns],
    }
    wanted = select_columns(e, [CUT, "id_cliente", *ACCOUNT_FLAGS], strict=False).columns
    return e.select(*wanted, *[product_count(flags).alias(name) for name, flags in groups.items()])


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products to offer each customer next, per cut, by what holders of the same products hold."""
    e = enriched(spark, data_dir)
    return next_offers(e, pair_statistics(e, [CUT], FLAG_COLUMNS), FLAG_COLUMNS)


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of similar profile and spending, numbered from the least to the most wealth.

    Table ``segmentos_perfil`` gets the size and the feature means of each segment.
    """
    names = PLAIN_FEATURES + AMOUNT_FEATURES
    features = {c: F.col(c).cast("double") for c in PLAIN_FEATURES} | {c: signed_log(c) for c in AMOUNT_FEATURES}
    grouped = saved(cluster_rows(enriched(spark, data_dir).select(CUT, "id_cliente", *names), features, clusters=5))
    profile = grouped.groupBy("grupo").agg(F.count(F.lit(1)).alias("clientes"), *[F.avg(c).alias(c) for c in names])
    # One row per segment.
    order = Window.orderBy(F.col("totalpasta").asc_nulls_first(), "grupo")
    profile = saved(profile.withColumn("segmento", F.row_number().over(order)))
    write_table(spark, data_dir, "segmentos_perfil", profile.select("segmento", "clientes", *names))
    numbered = grouped.select(CUT, "id_cliente", "grupo").join(F.broadcast(profile.select("grupo", "segmento")), "grupo")
    return numbered.select(CUT, "id_cliente", "segmento")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the cut they joined in: how many are present in every later cut, their wealth and investors.

    The first cohort holds everyone already present.  A cohort keeps its row in cuts where nobody is left.
    """
    e = enriched(spark, data_dir).select(CUT, "id_cliente", "totalpasta", "tiene_inversion")
    joined = e.withColumn("cohorte", F.min(CUT).over(Window.partitionBy("id_cliente")))
    figures = saved(joined.groupBy("cohorte", CUT).agg(
        F.count(F.lit(1)).alias("presentes"), F.sum("totalpasta").alias("pasta_total"),
        F.count_if(F.col("tiene_inversion") == 1).alias("inversores"),
    ))
    # A handful of rows from here on: one per cut, then one per pair of cuts.
    later = Window.orderBy(CUT).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cuts = figures.select(CUT).distinct().select(F.col(CUT).alias("cohorte"), F.collect_list(CUT).over(later).alias("later"))
    cuts = cuts.select("cohorte", F.explode("later").alias(CUT))
    initial = figures.where(F.col("cohorte") == F.col(CUT)).select("cohorte", F.col("presentes").alias("iniciales"))
    present = F.coalesce("presentes", F.lit(0).cast("long"))
    return initial.join(cuts, "cohorte").join(figures, ["cohorte", CUT], "left").select(
        "cohorte", CUT, "iniciales", present.alias("presentes"), (present / F.col("iniciales")).alias("retencion"),
        "pasta_total", F.coalesce("inversores", F.lit(0).cast("long")).alias("inversores"),
    )


def tier_year_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's wealth tier next to the one held twelve cuts earlier.

    Cuts come from ``cartera`` and, where it lacks them, from ``cartera_previa``, the year before.
    """
    tier = F.col("nivel_orden")
    own = consolidated(spark, data_dir).select(CUT).distinct()
    before = latest_delivery(load_table(spark, data_dir, "cartera_previa")).join(F.broadcast(own), CUT, "left_anti")
    before = saved(before.select(CUT, "id_cliente", "antig", "totalpasta", "archivo", "fila"))
    ranked = rank_tiers(drop_sentinel(before, "antig", TENURE_SENTINEL)).select(CUT, "id_cliente", tier)
    tiers = saved(wealth_tiers(spark, data_dir).select(CUT, "id_cliente", tier).unionByName(ranked))
    cuts = own.union(before.select(CUT).distinct())
    cuts = cuts.withColumn("corte_anterior", F.lag(CUT, 12).over(Window.orderBy(CUT))).where("corte_anterior is not null")
    earlier = tiers.select(
        F.col(CUT).alias("corte_anterior"), "id_cliente", tier.alias("orden_anterior"), F.lit(True).alias("presente")
    )
    return tiers.join(F.broadcast(cuts), CUT).join(earlier, ["corte_anterior", "id_cliente"], "left").select(
        CUT, "id_cliente", "corte_anterior",
        tier_label(tier).alias("nivel_actual"), tier_label("orden_anterior").alias("nivel_anterior"),
        F.coalesce("presente", F.lit(False)).alias("presente_antes"),
        F.coalesce(tier > F.col("orden_anterior"), F.lit(False)).alias("sube"),
        F.coalesce(tier < F.col("orden_anterior"), F.lit(False)).alias("baja"),
    )


def branch_reassignment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new branch for every customer of a closed one: the region's open branch with the most customers.

    Ties go to the smallest branch number; a region without an open branch gives nulls.
    """
    b = consolidated(spark, data_dir).select(CUT, "id_cliente", "oficina")
    branches = catalogue(spark, data_dir, "oficinas")
    closed_on = F.coalesce(F.col("fecha_cierre") <= F.col(CUT), F.lit(False))
    affected = b.join(F.broadcast(branches.select("oficina", "zona", "fecha_cierre")), "oficina").where(closed_on)
    sizes = b.groupBy(CUT, "oficina").agg(F.count(F.lit(1)).alias("clientes"))
    open_branches = (
        affected.select(CUT, "zona").distinct().join(F.broadcast(branches), "zona")
        .where(~closed_on & (F.col("fecha_apertura") <= F.col(CUT)))
        .join(sizes, [CUT, "oficina"], "left")
        .select(CUT, "zona", "oficina", "nombre", F.coalesce("clientes", F.lit(0).cast("long")).alias("clientes"))
    )
    # One row per cut and region.
    largest = open_branches.groupBy(CUT, "zona").agg(
        F.max_by(F.struct("oficina", "nombre", "clientes"), F.struct("clientes", -F.col("oficina"))).alias("nueva")
    )
    return affected.join(F.broadcast(largest), [CUT, "zona"], "left").select(
        CUT, "id_cliente", "oficina", "zona", F.col("nueva.oficina").alias("oficina_nueva"),
        F.col("nueva.nombre").alias("nombre_nueva"), F.col("nueva.clientes").alias("clientes_nueva"),
    )
