"""Product jobs: penetration, totals, young investors, product families and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.operators import products as prod
from clientela.operators.ordering import top_k
from clientela.operators.selection import segment_cohort, value_shares
from clientela.operators.sequences import frequent_sequences
from clientela.plans.base import CUT, catalogue, enriched
from clientela.schema import FLAG_COLUMNS, INVESTMENT_FLAGS, YOUNG
from clientela.workspace import saved


def account_flags(spark: SparkSession, data_dir: str) -> list[str]:
    """Flags of the account and card report: catalogue positions 0 to 15, in position order.

    The product catalogue is a fixed table of one row per flag column.
    """
    rows = catalogue(spark, data_dir, "productos").where(F.col("posicion") <= 15).orderBy("posicion").collect()
    return [r["columna"] for r in rows]


def product_families(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Family name to its flag columns, families in catalogue order of their first flag."""
    rows = catalogue(spark, data_dir, "productos").orderBy("posicion").collect()
    families: dict[str, list[str]] = {}
    for r in rows:
        families.setdefault(r["familia"], []).append(r["columna"])
    return families


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding each account and card product per cut and their share, largest first."""
    return prod.penetration(enriched(spark, data_dir), [CUT], account_flags(spark, data_dir))


def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each account and card flag per cut (a second count that adds values)."""
    return prod.flag_totals(enriched(spark, data_dir), [CUT], account_flags(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten account and card products with the largest totals per cut."""
    totals = indicator_totals(spark, data_dir)
    top = top_k(totals, [CUT], [F.col("total").desc(), F.col("indicador").asc()], 10, "posicion")
    return top.select(CUT, F.col("posicion").cast("int").alias("posicion"), "indicador", "total")


def _young(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_cohort(enriched(spark, data_dir), "segmento_edad", YOUNG)


def young_investment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of young customers per cut who hold any investment product, and who hold none."""
    shares = value_shares(_young(spark, data_dir), [CUT], "tiene_inversion", 3)
    return shares.select(CUT, "tiene_inversion", F.col("filas").alias("clientes"), "cuota")


def holdings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Young customers per cut by number of investment products and investor flag."""
    return _young(spark, data_dir).groupBy(CUT, "num_prod_inversion", "tiene_inversion").agg(
        F.count(F.lit(1)).alias("clientes")
    )


def gateway_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among young investors, the share holding each investment product, per cut, ranked."""
    rows = _young(spark, data_dir).where(F.col("tiene_inversion") == 1)
    stats = rows.groupBy(CUT).agg(
        F.count(F.lit(1)).alias("jovenes_inversores"),
        *[F.count_if(F.col(c) == 1).alias(f"__h{i}") for i, c in enumerate(INVESTMENT_FLAGS)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("producto"), F.col(f"__h{i}").cast("long").alias("titulares"))
        for i, c in enumerate(INVESTMENT_FLAGS)
    ])
    long = stats.select(CUT, "jovenes_inversores", F.explode(entries).alias("__e")).select(
        CUT, "__e.producto", "__e.titulares", "jovenes_inversores"
    )
    ranked = Window.partitionBy(CUT).orderBy(F.col("titulares").desc(), F.col("producto").asc())
    return long.select(
        CUT, "producto", "titulares", "jovenes_inversores",
        (F.col("titulares") / F.col("jovenes_inversores")).alias("cuota"),
        F.row_number().over(ranked).cast("int").alias("posicion"),
    )


def penetration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers holding each product family per cut, age segment and wealth tier."""
    return prod.family_penetration(
        enriched(spark, data_dir), [CUT, "segmento_edad", "nivel_categoria"], product_families(spark, data_dir)
    )


def penetration_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers holding each product family per cut and branch, with the branch's region."""
    rates = prod.family_penetration(enriched(spark, data_dir), [CUT, "oficina"], product_families(spark, data_dir))
    zones = catalogue(spark, data_dir, "oficinas").select("oficina", "zona")
    out = rates.join(F.broadcast(zones), "oficina", "left")
    return out.select(CUT, "oficina", "zona", "familia", "clientes", "titulares", "tasa")


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products held together per cut, with support, confidence and lift."""
    return prod.pair_statistics(enriched(spark, data_dir), [CUT], FLAG_COLUMNS)


def product_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cut and product family by number of the family's products held."""
    return prod.family_counts(enriched(spark, data_dir), [CUT], product_families(spark, data_dir))


def product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which customers take up products over the cuts, as far as 0.1% of all follow them.

    A product counts from the first cut where the customer holds it, and ``jovenes`` are the followers
    who were young when they took up the last one.
    """
    rows = enriched(spark, data_dir)
    # Day and age segment in one number, so that the earliest day brings its segment along.
    taken = F.unix_date(CUT) * 2 + F.coalesce(F.col("segmento_edad") == YOUNG, F.lit(False)).cast("int")
    first = rows.groupBy("id_cliente").agg(*(F.min(F.when(F.col(c) == 1, taken)).alias(c) for c in FLAG_COLUMNS))
    events = F.array(*(
        F.struct(F.shiftright(c, 1).alias("at"), F.lit(c).alias("item"), (F.col(c) % 2 != 0).alias("mark"), F.col(c).isNotNull().alias("held"))
        for c in FLAG_COLUMNS
    ))
    held = saved(first.select(F.filter(events, lambda e: e["held"]).alias("events")))
    found = frequent_sequences(held, 0.001)
    return found.select(
        F.col("sequence").alias("secuencia"), F.col("followers").alias("clientes"), F.col("confidence").alias("confianza"), F.col("marked").alias("jovenes")
    )


__all__ = [
    "product_penetration", "indicator_totals", "top_products", "young_investment_share", "holdings_histogram",
    "gateway_products", "penetration_by_segment", "penetration_by_branch", "cross_sell_pairs",
    "product_count_distribution", "product_sequences",
]
