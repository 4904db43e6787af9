"""Segmentation jobs: enrichment, wealth tiers, upgrade gaps and segment reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.functions.text import normalize_code
from clientela.operators.cohorts import pair_with_previous
from clientela.operators.features import product_count
from clientela.operators.joins import join_on
from clientela.operators.ordering import global_rank, top_k
from clientela.operators.profiling import rank_separation
from clientela.operators.quantiles import group_medians, group_quantiles
from clientela.operators.tiers import tier_label, wealth_tiers as rank_tiers
from clientela.plans.base import CUT, catalogue, customers, enriched
from clientela.schema import FLAG_COLUMNS, TIER_LABELS, YOUNG
from clientela.workspace import materialized, write_table

# Columns whose power to tell the portfolio codes apart is compared.
SEPARATING_COLUMNS = [
    "antig", "edad", "totalpasta", "renta_final", "gastos_tot", "nivren",
    "margecomercialut", "credit", "revolving", "tothipo", "nominaimp", "rdom", "tpv",
]


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each cut and add holdings, age segment, wealth tier and upgrade gap.

    The full enriched table (all snapshot columns plus the seven derived ones)
    is written partitioned by cut, the non-customer records are written to
    their own quarantine table, and a report of rows and columns written per
    cut is written beside them.
    """
    e = enriched(spark, data_dir)
    report = e.groupBy(CUT).agg(F.count(F.lit(1)).alias("filas")).withColumn(
        "columnas", F.lit(len(e.columns)).cast("int")
    )
    write_table(spark, data_dir, "enriquecido_informe", report)
    return e.select(
        CUT, "id_cliente", "antig", "edad", "totalpasta", "renta_final", "gastos_tot", "fase",
        "sio_vinculacion", "num_prod_inversion", "tiene_inversion", "segmento_edad", "nivel_categoria",
        "siguiente_categoria", "umbral_siguiente_categoria", "gap_a_siguiente_categoria",
    )


def wealth_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by wealth within each cut and cut the ranks into five equal-count tiers."""
    # The enrichment ranks the same rows (real customers, wealth unchanged) and writes the tiers.
    enriched(spark, data_dir)
    rows = customers(spark, data_dir).select(CUT, "id_cliente", "totalpasta", "archivo", "fila")
    tiered = materialized(spark, data_dir, "niveles_riqueza", lambda: rank_tiers(rows), partition_by=[CUT])
    return tiered.select(CUT, "id_cliente", "totalpasta", "rango", "nivel_orden", "nivel_categoria")


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum wealth of each tier per cut and the ladder to the next tier present."""
    e = enriched(spark, data_dir)
    order = F.array_position(F.array(*[F.lit(t) for t in TIER_LABELS]), F.col("nivel_categoria")).cast("int")
    per_tier = (
        e.where(F.col("nivel_categoria").isNotNull())
        .groupBy(CUT, "nivel_categoria")
        .agg(F.count(F.lit(1)).alias("clientes"), F.min("totalpasta").alias("umbral"))
        .withColumn("nivel_orden", order)
    )
    ladder = Window.partitionBy(CUT).orderBy("nivel_orden")
    return per_tier.select(
        CUT, "nivel_categoria", "nivel_orden", "clientes", "umbral",
        F.lead("nivel_categoria").over(ladder).alias("siguiente_categoria"),
        F.lead("umbral").over(ladder).alias("umbral_siguiente"),
    )


def closest_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers per cut closest to the next wealth tier."""
    e = enriched(spark, data_dir)
    top = top_k(e, [CUT], [F.col("gap_a_siguiente_categoria").asc_nulls_last(), F.col("id_cliente").asc()], 10, "posicion")
    return top.select(
        CUT, F.col("posicion").cast("int").alias("posicion"), "id_cliente", "nivel_categoria", "totalpasta",
        "siguiente_categoria", "umbral_siguiente_categoria", "gap_a_siguiente_categoria",
    )


def upgrade_candidates_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cut and branch, the ten customers closest to the next tier, with the branch's name and region."""
    e = enriched(spark, data_dir).where(F.col("gap_a_siguiente_categoria").isNotNull())
    top = top_k(e, [CUT, "oficina"], ["gap_a_siguiente_categoria", "id_cliente"], 10, "posicion")
    branches = catalogue(spark, data_dir, "oficinas").select("oficina", "nombre", "zona")
    out = top.join(F.broadcast(branches), "oficina", "left")
    return out.select(
        CUT, "oficina", F.col("posicion").cast("int").alias("posicion"), "nombre", "zona", "id_cliente",
        "nivel_categoria", "siguiente_categoria", "totalpasta", "gap_a_siguiente_categoria",
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per cut: customers, wealth, income, spending, investors and young investors."""
    e = enriched(spark, data_dir)
    invests = F.col("tiene_inversion") == 1
    young = F.col("segmento_edad") == YOUNG
    totals = e.groupBy(CUT).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("totalpasta").alias("pasta_total"),
        F.avg("totalpasta").alias("pasta_media"),
        F.sum("gastos_tot").alias("gasto_total"),
        F.count_if(invests).alias("inversores"),
        F.count_if(young).alias("jovenes"),
        F.count_if(young & invests).alias("jovenes_inversores"),
        F.count_if(F.col("nivel_categoria") == "Black").alias("black"),
    )
    medians = group_medians(e, [CUT], ["totalpasta", "renta_final"], prefix="__med_")
    out = join_on(totals, medians, [CUT], "left")
    return out.select(
        CUT, "clientes", "pasta_total", "pasta_media",
        F.col("__med_totalpasta").alias("pasta_mediana"),
        F.col("__med_renta_final").alias("renta_mediana"),
        "gasto_total",
        F.col("inversores").cast("long").alias("inversores"),
        F.try_divide(F.col("inversores").cast("double"), F.col("clientes")).alias("tasa_inversion"),
        F.col("jovenes").cast("long").alias("jovenes"),
        F.col("jovenes_inversores").cast("long").alias("jovenes_inversores"),
        F.col("black").cast("long").alias("black"),
    )


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cut and branch: customers, wealth and its median, investors and share in the top tier."""
    e = enriched(spark, data_dir)
    keys = [CUT, "oficina"]
    totals = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("totalpasta").alias("pasta_total"),
        F.count_if(F.col("tiene_inversion") == 1).alias("inversores"),
        F.count_if(F.col("nivel_categoria") == "Black").alias("__black"),
    )
    medians = group_medians(e, keys, ["totalpasta"], prefix="__med_")
    branches = catalogue(spark, data_dir, "oficinas").select("oficina", "nombre", "zona", "tipo")
    out = join_on(totals, medians, keys, "left").join(F.broadcast(branches), "oficina", "left")
    return out.select(
        CUT, "oficina", "nombre", "zona", "tipo", "clientes", "pasta_total",
        F.col("__med_totalpasta").alias("pasta_mediana"),
        F.col("inversores").cast("long").alias("inversores"),
        (F.col("__black") / F.col("clientes")).alias("cuota_black"),
    )


def age_wealth_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per five-year age band and power of ten of wealth, per cut (positive wealth only)."""
    e = enriched(spark, data_dir).where((F.col("totalpasta") > 0) & F.col("edad").isNotNull())
    band = (F.floor(F.col("edad") / 5) * 5).cast("double")
    power = F.floor(F.log10("totalpasta")).cast("int")
    return e.groupBy(CUT, band.alias("edad_desde"), power.alias("potencia")).agg(F.count(F.lit(1)).alias("clientes"))


def segment_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, investors, wealth and spending per cut, age segment and wealth tier."""
    e = enriched(spark, data_dir)
    return e.groupBy(CUT, "segmento_edad", "nivel_categoria").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(F.col("tiene_inversion") == 1).cast("long").alias("inversores"),
        F.sum("totalpasta").alias("pasta_total"),
        F.sum("gastos_tot").alias("gasto_total"),
        F.avg("gastos_tot").alias("gasto_medio"),
    )


def wealth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and wealth per branch, with subtotals per region and a total, per cut, in one table."""
    e = enriched(spark, data_dir).select(CUT, "oficina", "totalpasta")
    branches = catalogue(spark, data_dir, "oficinas").select("oficina", "zona")
    rows = e.join(F.broadcast(branches), "oficina", "left")
    rolled = rows.rollup(CUT, "zona", "oficina").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("totalpasta").alias("pasta_total"),
        F.avg("totalpasta").alias("pasta_media"),
        F.grouping_id(CUT, "zona", "oficina").alias("__level"),
    )
    level = F.when(F.col("__level") == 0, "oficina").when(F.col("__level") == 1, "zona").when(F.col("__level") == 3, "total")
    return rolled.where(F.col("__level") < 7).select(
        CUT, level.alias("nivel"), "zona", "oficina", "clientes", "pasta_total", "pasta_media"
    )


def portfolio_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cut, portfolio code and wealth tier, with each cell's share of its code."""
    e = enriched(spark, data_dir)
    cells = e.groupBy(CUT, normalize_code("tipcart").alias("codigo"), "nivel_categoria").agg(
        F.count(F.lit(1)).alias("clientes")
    )
    per_code = Window.partitionBy(CUT, "codigo")
    codes = catalogue(spark, data_dir, "tipos_cartera").select(F.col("tipcart").alias("codigo"), "segmento")
    out = cells.withColumn("cuota_codigo", F.col("clientes") / F.sum("clientes").over(per_code))
    out = out.join(F.broadcast(codes), "codigo", "left")
    return out.select(CUT, "codigo", "nivel_categoria", "segmento", "clientes", "cuota_codigo")


def profile_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of wealth inside each portfolio code per cut: count, mean, extremes, quartiles."""
    e = enriched(spark, data_dir).select(CUT, normalize_code("tipcart").alias("codigo"), "totalpasta")
    keys = [CUT, "codigo"]
    basic = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count("totalpasta").alias("n"),
        F.avg("totalpasta").alias("media"),
        F.min("totalpasta").alias("minimo"),
        F.max("totalpasta").alias("maximo"),
    )
    quartiles = group_quantiles(e, keys, ["totalpasta"], [0.25, 0.5, 0.75]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == q, F.col("valor"))).alias(n) for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    codes = catalogue(spark, data_dir, "tipos_cartera").select(F.col("tipcart").alias("codigo"), "descripcion")
    out = join_on(basic, quartiles, keys, "left").join(F.broadcast(codes), "codigo", "left")
    return out.select(CUT, "codigo", "descripcion", "clientes", "n", "media", "minimo", "p25", "p50", "p75", "maximo")


def portfolio_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each key column separates the portfolio codes per cut, to test that wealth does it best."""
    rows = enriched(spark, data_dir).withColumn("codigo", normalize_code("tipcart"))
    return rank_separation(rows, [CUT], "codigo", SEPARATING_COLUMNS)


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cut moving from each wealth tier to each other since the previous cut."""
    e = enriched(spark, data_dir).select(CUT, "id_cliente", "nivel_categoria")
    pairs = pair_with_previous(e, "id_cliente", ["nivel_categoria"])
    out = pairs.groupBy(CUT, F.col("nivel_categoria_anterior").alias("nivel_anterior"),
                        F.col("nivel_categoria").alias("nivel_actual")).agg(F.count(F.lit(1)).alias("clientes"))
    labels = F.array(*[F.lit(t) for t in TIER_LABELS])
    before = F.array_position(labels, F.col("nivel_anterior"))
    now = F.array_position(labels, F.col("nivel_actual"))
    known = F.col("nivel_anterior").isNotNull() & F.col("nivel_actual").isNotNull()
    return out.select(
        CUT, "nivel_anterior", "nivel_actual", "clientes",
        F.coalesce(known & (now > before), F.lit(False)).alias("sube"),
        F.coalesce(known & (now < before), F.lit(False)).alias("baja"),
    )


def wealth_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of wealth since the previous cut per cut and current age segment."""
    e = enriched(spark, data_dir).select(CUT, "id_cliente", "totalpasta", "segmento_edad")
    delta = F.col("totalpasta") - F.col("totalpasta_anterior")
    # A cut without wealth values is still the previous cut of the next one, so nulls go last.
    pairs = pair_with_previous(e, "id_cliente", ["totalpasta", "segmento_edad"]).where(delta.isNotNull())
    return pairs.groupBy(CUT, "segmento_edad").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum(delta).alias("variacion_total"),
        F.avg(delta).alias("variacion_media"),
        F.count_if(delta > 0).cast("long").alias("crecen"),
        F.count_if(delta < 0).cast("long").alias("decrecen"),
    )


def approx_wealth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth deciles per cut from an approximate quantile summary (rank error at most 0.1%)."""
    e = enriched(spark, data_dir)
    probs = [i / 10 for i in range(1, 10)]
    deciles = e.groupBy(CUT).agg(F.percentile_approx("totalpasta", probs, 1000).alias("__d"))
    entries = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("__d").alias("valor"))
    return deciles.select(CUT, F.explode(entries).alias("__e")).select(CUT, "__e.q", "__e.valor")


def approx_wealth_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wealth tiers from approximate quintile cut points, for cuts too large for an exact rank.

    The cut points are a handful of values per cut and are broadcast to the rows.
    """
    rows = customers(spark, data_dir).select(CUT, "id_cliente", "totalpasta")
    points = rows.groupBy(CUT).agg(F.percentile_approx("totalpasta", [0.2, 0.4, 0.6, 0.8], 1000).alias("__c"))
    tagged = rows.join(F.broadcast(points), CUT, "left")
    below = F.lit(1)
    for k in range(1, 5):
        below = below + F.when(F.element_at("__c", k) < F.col("totalpasta"), 1).otherwise(0)
    order = F.when(F.col("totalpasta").isNotNull(), below).cast("int")
    return tagged.select(CUT, "id_cliente", "totalpasta", order.alias("nivel_orden")).withColumn(
        "nivel_categoria", tier_label("nivel_orden")
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of customers from every cut and wealth tier (at least one each).

    Each row gets a seeded pseudo-random key.  Rows whose key falls under a
    generous per-stratum threshold become candidates, and the candidates are
    ranked by key within their stratum to keep exactly round(1% of m) rows, at
    least one; candidates are about 1% of the rows, so the rank is cheap.
    """
    fraction, seed = 0.01, 42
    e = enriched(spark, data_dir).select(CUT, "nivel_categoria", "id_cliente", "totalpasta", "oficina")
    keyed = e.withColumn(
        "__u", (F.xxhash64(F.lit(seed), CUT, "id_cliente").bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    )
    strata = [CUT, "nivel_categoria"]
    sizes = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("__m"))
    target = F.greatest(F.lit(1), F.rint(F.col("__m") * fraction)).cast("long")
    # Expected candidates: target + 6 standard deviations + 10; the exact rank keeps `target`.
    sizes = sizes.withColumn("__k", target).withColumn(
        "__t", F.least(F.lit(1.0), (F.col("__k") + 6 * F.sqrt(F.col("__k")) + 10) / F.col("__m"))
    )
    candidates = join_on(keyed, F.broadcast(sizes), strata).where(F.col("__u") < F.col("__t"))
    ranked = global_rank(candidates, strata, ["__u", "id_cliente"], "__r")
    picked = ranked.where(F.col("__r") <= F.col("__k"))
    return picked.select(CUT, "nivel_categoria", "id_cliente", "totalpasta", "oficina")


def customers_without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cut holding no product and no wealth: candidates for activation or closure."""
    e = enriched(spark, data_dir)
    out = e.where((product_count(FLAG_COLUMNS) == 0) & (F.col("totalpasta") == 0))
    return out.select(CUT, "id_cliente", "oficina", "antig", "edad", "segmento_edad")




def tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cut and customer, the number of consecutive cuts spent in the current wealth tier.

    A run continues while the customer appears in every cut present and keeps
    the same tier (a missing tier is a value of its own); a cut without the
    customer ends the run.  Each customer has at most one row per cut, so the
    per-customer windows hold at most one row per cut.
    """
    from clientela.operators.cohorts import previous_cuts

    e = enriched(spark, data_dir).select(CUT, "id_cliente", "nivel_categoria")
    cuts = previous_cuts(e)
    history = Window.partitionBy("id_cliente").orderBy(CUT)
    rows = e.join(F.broadcast(cuts), CUT).withColumn("__prev_cut", F.lag(CUT).over(history)).withColumn(
        "__prev_tier", F.lag("nivel_categoria").over(history)
    )
    continues = F.coalesce(
        (F.col("__prev_cut") == F.col("corte_anterior")) & F.col("__prev_tier").eqNullSafe(F.col("nivel_categoria")),
        F.lit(False),
    )
    runs = rows.withColumn("__run", F.sum(F.when(continues, 0).otherwise(1)).over(history))
    within_run = Window.partitionBy("id_cliente", "__run").orderBy(CUT)
    return runs.select(
        CUT, "id_cliente", "nivel_categoria", F.row_number().over(within_run).cast("long").alias("cortes_en_nivel")
    )
