"""Jobs on the delivered snapshot rows and the consolidated snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.functions.currency import parse_amount
from clientela.functions.text import normalize_code
from clientela.operators.cohorts import pair_with_previous, previous_cuts
from clientela.plans.base import CUT, cartera, catalogue, consolidated, enriched
from clientela.schema import FLAG_COLUMNS, TENURE_SENTINEL
from clientela.table_store import TableStore
from clientela.workspace import table_location, write_table


def consolidate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cut and customer, the latest delivery winning; B is written partitioned by cut."""
    b = consolidated(spark, data_dir)
    return b.select(CUT, "id_cliente", "archivo", "fila", "recibido_en")


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cut at each cleaning checkpoint: raw, with id, consolidated, sentinel and clean."""
    raw = cartera(spark, data_dir).groupBy(CUT).agg(
        F.count(F.lit(1)).alias("filas_brutas"), F.count("id_cliente").alias("ids_no_nulos")
    )
    b = consolidated(spark, data_dir).groupBy(CUT).agg(
        F.count(F.lit(1)).alias("clientes_consolidados"),
        F.count_if(F.col("antig") == TENURE_SENTINEL).alias("centinela"),
    )
    out = raw.join(b, CUT, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        CUT, "filas_brutas", "ids_no_nulos",
        F.coalesce("clientes_consolidados", zero).alias("clientes_consolidados"),
        F.coalesce(F.col("centinela").cast("long"), zero).alias("centinela"),
        (F.coalesce("clientes_consolidados", zero) - F.coalesce(F.col("centinela").cast("long"), zero)).alias(
            "clientes_limpios"
        ),
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the raw load repeats itself per cut: blank rows, copies, in-file repeats, re-deliveries."""
    raw = cartera(spark, data_dir).select(CUT, "archivo", "fila", "id_cliente")
    totals = raw.groupBy(CUT).agg(
        F.count(F.lit(1)).alias("filas_brutas"),
        F.count_if(F.col("id_cliente").isNull()).alias("filas_en_blanco"),
    )
    distinct_rows = raw.dropDuplicates(["archivo", "fila"]).groupBy(CUT).agg(
        F.count(F.lit(1)).alias("__pairs"),
        F.count("id_cliente").alias("__pairs_with_id"),
    )
    in_file = raw.where(F.col("id_cliente").isNotNull()).select(CUT, "archivo", "id_cliente").distinct()
    per_file = in_file.groupBy(CUT).agg(F.count(F.lit(1)).alias("__file_ids"))
    resent = (
        in_file.groupBy(CUT, "id_cliente").agg(F.count(F.lit(1)).alias("__files"))
        .groupBy(CUT).agg(F.count_if(F.col("__files") >= 2).alias("clientes_reenviados"))
    )
    b = consolidated(spark, data_dir).groupBy(CUT).agg(F.count(F.lit(1)).alias("filas_consolidadas"))
    out = totals.join(distinct_rows, CUT, "left").join(per_file, CUT, "left").join(resent, CUT, "left").join(b, CUT, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        CUT,
        "filas_brutas",
        F.col("filas_en_blanco").cast("long").alias("filas_en_blanco"),
        (F.col("filas_brutas") - F.col("__pairs")).alias("filas_repetidas"),
        (F.coalesce("__pairs_with_id", zero) - F.coalesce("__file_ids", zero)).alias("repetidos_en_archivo"),
        F.coalesce(F.col("clientes_reenviados").cast("long"), zero).alias("clientes_reenviados"),
        F.coalesce("filas_consolidadas", zero).alias("filas_consolidadas"),
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an id and exact distinct ids, per cut and over the whole table (cut null)."""
    raw = cartera(spark, data_dir).select(CUT, "id_cliente")
    per_cut = raw.groupBy(CUT).agg(
        F.count("id_cliente").alias("filas_con_id"), F.count_distinct("id_cliente").alias("clientes_distintos")
    )
    overall = raw.agg(
        F.count("id_cliente").alias("filas_con_id"), F.count_distinct("id_cliente").alias("clientes_distintos")
    ).select(F.lit(None).cast("date").alias(CUT), "filas_con_id", "clientes_distintos")
    return per_cut.unionByName(overall)


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct spending text with the amount it parses to and how often it occurs.

    Rows are counted per text first, so the parser runs once per distinct value.
    """
    counted = cartera(spark, data_dir).groupBy("gastos_tot").agg(F.count(F.lit(1)).alias("filas"))
    amount = parse_amount("gastos_tot")
    return counted.select(
        "gastos_tot", amount.alias("importe"), F.coalesce(amount, F.lit(0.0)).alias("importe_o_cero"), "filas"
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per cut and branch from HyperLogLog sketches.

    A sketch is built per delivered file and the sketches are merged per
    (cut, branch), so files and cuts can be combined without rescanning rows.
    """
    per_file = cartera(spark, data_dir).groupBy(CUT, "oficina", "archivo").agg(
        F.hll_sketch_agg("id_cliente", 12).alias("__sketch")
    )
    merged = per_file.groupBy(CUT, "oficina").agg(F.hll_union_agg("__sketch").alias("__sketch"))
    return merged.select(CUT, "oficina", F.hll_sketch_estimate("__sketch").cast("long").alias("clientes_aprox"))


def validate_rows(rows: DataFrame, branches: DataFrame, portfolios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshot rows into ``(passed, failed)``; failed rows carry ``motivos``, the failed rule codes.

    The two catalogues are fixed, small tables and are broadcast.
    """
    known_branches = branches.select(F.col("oficina").alias("__known_oficina"))
    known_codes = portfolios.select(F.col("tipcart").alias("__known_code"))
    code = normalize_code("tipcart")
    checked = (
        rows.withColumn("__code", code)
        .join(F.broadcast(known_branches), F.col("oficina") == F.col("__known_oficina"), "left")
        .join(F.broadcast(known_codes), F.col("__code") == F.col("__known_code"), "left")
    )
    # greatest and least skip nulls: an integer flag outside {0, 1} shows in one of them,
    # and both are null only when every flag is null.
    flags = [F.col(c) for c in FLAG_COLUMNS]
    high, low = F.greatest(*flags), F.least(*flags)
    bad_flag = F.coalesce((high > 1) | (low < 0), F.lit(False))
    all_null = high.isNull()
    rules = [
        ("id_nulo", F.col("id_cliente").isNull()),
        ("edad_fuera_de_rango", F.col("edad").isNotNull() & ((F.col("edad") < 0) | (F.col("edad") > 120))),
        ("antig_negativa", F.coalesce(F.col("antig") < 0, F.lit(False))),
        ("pasta_negativa", F.coalesce(F.col("totalpasta") < 0, F.lit(False))),
        ("indicador_invalido", bad_flag),
        ("indicadores_nulos", all_null),
        ("cartera_desconocida", F.col("__code").isNotNull() & F.col("__known_code").isNull()),
        ("oficina_desconocida", F.col("oficina").isNotNull() & F.col("__known_oficina").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    tagged = checked.withColumn("motivos", reasons).drop("__code", "__known_code", "__known_oficina")
    passed = tagged.where(F.size("motivos") == 0).drop("motivos")
    failed = tagged.where(F.size("motivos") > 0)
    return passed, failed


def validate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of loaded rows breaking a value rule, with all their reasons; written as a table.

    The other rows are passed on unchanged, each once, as table ``filas_validas``.
    """
    # Copies of a loaded row are identical and fail the same rules, so the rules run on the raw rows.
    rows = cartera(spark, data_dir)
    passed, failed = validate_rows(rows, catalogue(spark, data_dir, "oficinas"), catalogue(spark, data_dir, "tipos_cartera"))
    failed = failed.dropDuplicates(["archivo", "fila"])
    write_table(spark, data_dir, "filas_validas", passed.dropDuplicates(["archivo", "fila"]))
    written = write_table(spark, data_dir, "filas_en_cuarentena", failed, partition_by=[CUT])
    return written.select("archivo", "fila", CUT, "id_cliente", "motivos")


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert snapshot rows into the current-customer table; a row replaces the stored one only
    when its cut is newer.

    ``current`` holds one row per customer with ``primer_corte`` and ``num_cortes``;
    ``incoming`` holds snapshot rows of cuts not merged before (any number of cuts).
    """
    columns = incoming.columns
    latest = Window.partitionBy("id_cliente").orderBy(F.col(CUT).desc())
    counted = incoming.groupBy("id_cliente").agg(
        F.min(CUT).alias("primer_corte"), F.count_distinct(CUT).alias("num_cortes")
    )
    newest = (
        incoming.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1).drop("__rn")
        .join(counted, "id_cliente")
    )
    if current is None:
        return newest.select(*columns, "primer_corte", "num_cortes")
    stored = current.select(*columns, "primer_corte", "num_cortes")
    both = stored.unionByName(newest.select(*columns, "primer_corte", "num_cortes"))
    winner = Window.partitionBy("id_cliente").orderBy(F.col(CUT).desc())
    totals = both.groupBy("id_cliente").agg(
        F.min("primer_corte").alias("__first"), F.sum("num_cortes").alias("__cuts")
    )
    top = both.withColumn("__rn", F.row_number().over(winner)).where(F.col("__rn") == 1).drop("__rn")
    return top.join(totals, "id_cliente").select(
        *columns, F.col("__first").alias("primer_corte"), F.col("__cuts").alias("num_cortes")
    )


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-customer table: every snapshot column of each customer's latest row plus
    ``primer_corte``, ``num_cortes`` and ``activo``.

    The table is stored, and cuts that it doesn't have yet are merged into it.  A merge can't take rows
    back, so the table is built anew when a cut that was merged before has changed.
    """
    store = TableStore(spark, table_location(spark, data_dir, "clientes_actuales"))
    b = consolidated(spark, data_dir)
    # File and sheet row fix a row's content.  One checksum per cut.
    mark = F.sum(F.xxhash64("id_cliente", "archivo", "fila").cast("decimal(38,0)")).cast("string")
    found = {r[CUT]: r.marca for r in b.groupBy(CUT).agg(mark.alias("marca")).collect()}
    merged = {r[CUT]: r.marca for r in store.read("cortes").collect()} if "cortes" in store else {}
    if any(found.get(cut) != marca for cut, marca in merged.items()):
        merged = {}
    new = sorted(set(found) - set(merged))
    if new or "cortes" not in store:
        current = merge_current(store.read("clientes") if merged else None, b.where(F.col(CUT).isin(new)))
        active = F.coalesce(F.col(CUT) == F.lit(max(found, default=None)), F.lit(False))
        marks = spark.createDataFrame(sorted(found.items()), f"{CUT} date, marca string")
        store.commit({"clientes": current.withColumn("activo", active), "cortes": marks}, afresh=True)
    return store.read("clientes")


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent snapshot row, first cut, number of cuts and whether it is active."""
    return current_table(spark, data_dir).select(
        "id_cliente", CUT, "archivo", "fila", "primer_corte", "num_cortes", "activo"
    )


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cut: customers, and those gained, lost and kept since the previous cut."""
    b = consolidated(spark, data_dir).select(CUT, "id_cliente")
    sizes = b.groupBy(CUT).agg(F.count(F.lit(1)).alias("clientes"))
    kept = pair_with_previous(b, "id_cliente", []).groupBy(CUT).agg(F.count(F.lit(1)).alias("__kept"))
    cuts = previous_cuts(b)
    prev_sizes = sizes.select(F.col(CUT).alias("corte_anterior"), F.col("clientes").alias("__prev"))
    out = sizes.join(F.broadcast(cuts), CUT).join(prev_sizes, "corte_anterior", "left").join(kept, CUT, "left")
    has_prev = F.col("corte_anterior").isNotNull()
    kept_n = F.coalesce(F.col("__kept"), F.lit(0).cast("long"))
    return out.select(
        CUT, "clientes",
        F.when(has_prev, F.col("clientes") - kept_n).alias("altas"),
        F.when(has_prev, F.col("__prev") - kept_n).alias("bajas"),
        F.when(has_prev, kept_n).alias("permanecen"),
    )


def product_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cut and product: customers compared with the previous cut, take-ups and give-ups."""
    b = consolidated(spark, data_dir)
    pairs = pair_with_previous(b, "id_cliente", FLAG_COLUMNS, suffix="__antes")
    aggs = [F.count(F.lit(1)).alias("comparados")]
    for i, c in enumerate(FLAG_COLUMNS):
        now = F.coalesce(F.col(c) == 1, F.lit(False))
        before = F.coalesce(F.col(c + "__antes") == 1, F.lit(False))
        aggs += [F.count_if(now & ~before).alias(f"__up{i}"), F.count_if(before & ~now).alias(f"__down{i}")]
    stats = pairs.groupBy(CUT).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("producto"), F.col(f"__up{i}").cast("long").alias("contratados"),
                 F.col(f"__down{i}").cast("long").alias("cancelados"))
        for i, c in enumerate(FLAG_COLUMNS)
    ])
    return stats.select(CUT, "comparados", F.explode(entries).alias("__e")).select(
        CUT, "__e.producto", "comparados", "__e.contratados", "__e.cancelados"
    )


def closed_branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers assigned, at a cut, to a branch already closed by that cut's date."""
    b = consolidated(spark, data_dir).select(CUT, "id_cliente", "oficina")
    closed = catalogue(spark, data_dir, "oficinas").where(F.col("fecha_cierre").isNotNull()).select(
        "oficina", "nombre", "fecha_cierre"
    )
    out = b.join(F.broadcast(closed), "oficina").where(F.col("fecha_cierre") <= F.col(CUT))
    return out.select(CUT, "id_cliente", "oficina", "nombre", "fecha_cierre")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the consolidated and the enriched snapshot per cut."""
    b = consolidated(spark, data_dir)
    e = enriched(spark, data_dir)
    rows_b = b.groupBy(CUT).agg(F.count(F.lit(1)).alias("filas_b"))
    rows_e = e.groupBy(CUT).agg(F.count(F.lit(1)).alias("filas_enriquecidas"))
    out = rows_b.join(rows_e, CUT, "left")
    return out.select(
        CUT, "filas_b", F.lit(len(b.columns)).cast("int").alias("columnas_b"),
        F.coalesce("filas_enriquecidas", F.lit(0).cast("long")).alias("filas_enriquecidas"),
        F.lit(len(e.columns)).cast("int").alias("columnas_enriquecidas"),
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery log against loaded rows per file: missing, unlogged, miscounted or ok."""
    loaded = cartera(spark, data_dir).groupBy("archivo").agg(
        F.count_distinct("fila").alias("__cargadas"),
        F.min(CUT).alias("__corte"),
        F.min("recibido_en").alias("__recibido"),
    )
    log = catalogue(spark, data_dir, "entregas").select(
        "archivo", F.col(CUT).alias("__log_corte"), F.col("recibido_en").alias("__log_recibido"),
        "filas_declaradas", F.lit(True).alias("__logged"),
    )
    both = log.join(loaded, "archivo", "full_outer")
    cargadas = F.coalesce(F.col("__cargadas"), F.lit(0).cast("long"))
    logged = F.col("__logged").isNotNull()
    estado = (
        F.when(~logged, F.lit("no_registrado"))
        .when(F.col("__cargadas").isNull(), F.lit("no_cargado"))
        .when(cargadas != F.col("filas_declaradas"), F.lit("descuadre"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "archivo",
        F.coalesce("__log_corte", "__corte").alias(CUT),
        F.coalesce("__log_recibido", "__recibido").alias("recibido_en"),
        "filas_declaradas",
        cargadas.alias("filas_cargadas"),
        F.when(logged, cargadas - F.col("filas_declaradas")).alias("diferencia"),
        estado.alias("estado"),
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from cut to receipt per logged file, lateness, and files overtaken by a later cut's file."""
    log = catalogue(spark, data_dir, "entregas")
    per_cut = log.groupBy(CUT).agg(F.min("recibido_en").alias("__first_receipt"))
    # Earliest receipt among files of strictly later cuts; the cut table has one row per cut.
    later = Window.orderBy(F.col(CUT).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_cut = per_cut.withColumn("__later_min", F.min("__first_receipt").over(later)).drop("__first_receipt")
    loaded = cartera(spark, data_dir).groupBy("archivo").agg(F.count_distinct("fila").alias("__filas"))
    day_us = 86400 * 1000000
    delay = F.floor((F.unix_micros("recibido_en") - F.unix_date(CUT).cast("long") * day_us) / day_us).cast("long")
    out = log.join(F.broadcast(per_cut), CUT, "left").join(loaded, "archivo", "left")
    return out.select(
        "archivo", CUT, "recibido_en", "version",
        delay.alias("retraso_dias"),
        (delay > 31).alias("tardio"),
        F.coalesce(F.col("__later_min") < F.col("recibido_en"), F.lit(False)).alias("fuera_de_orden"),
        F.coalesce(F.col("__filas"), F.lit(0).cast("long")).alias("filas"),
    )




__all__ = [
    "consolidate_snapshots", "customer_count", "duplicate_audit", "distinct_customers", "parse_currency",
    "approx_distinct_customers", "validate_snapshot_rows", "current_customers", "customer_flows",
    "product_adoption", "closed_branch_customers", "table_shape", "reconcile_deliveries", "delivery_latency",
    "validate_rows", "merge_current",
]
