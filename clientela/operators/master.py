"""The customer master fed by a change feed: normalisation, merge, history and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.text import normalize_code, normalize_operation
from clientela.operators.ordering import global_rank
from clientela.schema import OPERATIONS

MASTER_VALUES = ["oficina", "tipcart", "edad", "renta_final", "nivren"]
MASTER_COLUMNS = ["id_cliente", *MASTER_VALUES, "ultima_novedad", "actualizado_en", "num_cambios"]


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Each change once, with ``op`` = the operation trimmed, upper-cased and without accents."""
    return changes.dropDuplicates(["id_novedad"]).withColumn("op", normalize_operation("operacion"))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Normalised changes whose operation is ALTA, MODIFICACION or BAJA."""
    return normalized_changes(changes).where(F.col("op").isin(*OPERATIONS))


def unknown_operations(changes: DataFrame) -> DataFrame:
    """Normalised changes with an operation that cannot be applied (set aside, not merged)."""
    return normalized_changes(changes).where(~F.col("op").isin(*OPERATIONS) | F.col("op").isNull())


def _latest_per_customer(changes: DataFrame) -> DataFrame:
    """Per customer: the last change by (event time, change id) and the number of changes."""
    last = F.max_by(F.struct(*changes.columns), F.struct("registrado_en", "id_novedad")).alias("__last")
    latest = changes.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(last, F.count(F.lit(1)).alias("__count"))
    return latest.select("__last.*", "__count")


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge valid, not yet applied changes into the master state (inserts, updates and removals).

    The state keeps one row per customer ever seen, removed customers included
    (``presente`` false), so that an older change arriving late cannot bring a
    removed customer back.  A change takes effect only if it is later, by
    (event time, change id), than the customer's last applied change; every
    change counts in ``num_cambios``.
    """
    latest = _latest_per_customer(changes).select(
        "id_cliente",
        *[F.when(F.col("op") != "BAJA", F.col(c)).alias(c) for c in MASTER_VALUES],
        F.col("id_novedad").alias("ultima_novedad"),
        F.col("registrado_en").alias("actualizado_en"),
        F.col("__count").alias("num_cambios"),
        (F.col("op") != "BAJA").alias("presente"),
    )
    if state is None:
        return latest
    old = state.select(*[F.col(c).alias(f"__old_{c}") for c in state.columns])
    both = latest.join(old, latest["id_cliente"] == old["__old_id_cliente"], "full_outer")
    newer = F.col("__old_id_cliente").isNull() | (
        F.col("id_cliente").isNotNull()
        & (
            (F.col("actualizado_en") > F.col("__old_actualizado_en"))
            | (
                (F.col("actualizado_en") == F.col("__old_actualizado_en"))
                & (F.col("ultima_novedad") > F.col("__old_ultima_novedad"))
            )
        )
    )
    def pick(c: str):
        return F.when(newer, F.col(c)).otherwise(F.col(f"__old_{c}")).alias(c)

    return both.select(
        F.coalesce("id_cliente", "__old_id_cliente").alias("id_cliente"),
        *[pick(c) for c in MASTER_VALUES + ["ultima_novedad", "actualizado_en", "presente"]],
        (F.coalesce("num_cambios", F.lit(0)) + F.coalesce("__old_num_cambios", F.lit(0))).cast("long").alias("num_cambios"),
    )


def present_customers(state: DataFrame) -> DataFrame:
    """The master as users see it: customers present after their last change."""
    return state.where(F.col("presente")).select(*MASTER_COLUMNS)


def version_history(changes: DataFrame) -> DataFrame:
    """One row per version opened by an ALTA or MODIFICACION, with its validity interval.

    A version closes at the customer's next valid change (of any kind); it is
    open (``vigente``) while no later change exists.  Changes are numbered once
    over the whole feed by (customer, event time, change id) with a distributed
    rank, and each is joined to the change numbered next: the join key is
    unique, so a customer with very many changes spreads over many tasks.
    """
    ranked = global_rank(changes, [], ["id_cliente", "registrado_en", "id_novedad"], "__r")
    following = ranked.select(
        (F.col("__r") - 1).alias("__r"),
        F.col("id_cliente").alias("__next_cliente"),
        F.col("registrado_en").alias("__next_en"),
    )
    paired = ranked.join(following, "__r", "left")
    closes = F.when(F.col("__next_cliente") == F.col("id_cliente"), F.col("__next_en"))
    versions = paired.withColumn("valido_hasta", closes).where(F.col("op") != "BAJA")
    return versions.select(
        "id_cliente", *MASTER_VALUES, "id_novedad",
        F.col("registrado_en").alias("valido_desde"), "valido_hasta",
        F.col("valido_hasta").isNull().alias("vigente"),
    )


def change_problems(changes: DataFrame, known_customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Changes failing a rule, with ``motivos`` in rule order; ``changes`` must be normalised.

    ``known_customers`` holds distinct customer ids; ``branches`` is the fixed
    branch catalogue (broadcast).
    """
    valid = F.col("op").isin(*OPERATIONS)
    sets_values = valid & (F.col("op") != "BAJA")
    instants = (
        changes.where(valid).groupBy("id_cliente", "registrado_en").agg(F.count(F.lit(1)).alias("__same"))
    )
    ids = known_customers.select(F.col("id_cliente").alias("__known_id"))
    catalogue = branches.select(F.col("oficina").alias("__known_oficina"))
    checked = (
        changes.join(instants, ["id_cliente", "registrado_en"], "left")
        .join(ids, F.col("id_cliente") == F.col("__known_id"), "left")
        .join(F.broadcast(catalogue), F.col("oficina") == F.col("__known_oficina"), "left")
    )
    others = F.coalesce(F.col("__same"), F.lit(0)) - F.when(valid, 1).otherwise(0)
    missing = F.col("oficina").isNull() | F.col("tipcart").isNull() | F.col("edad").isNull() | F.col("nivren").isNull()
    rules = [
        ("operacion_desconocida", ~F.coalesce(valid, F.lit(False))),
        ("cliente_desconocido", F.col("__known_id").isNull()),
        ("valores_nulos", F.coalesce(sets_values, F.lit(False)) & missing),
        ("oficina_desconocida", F.col("oficina").isNotNull() & F.col("__known_oficina").isNull()),
        ("empate", others >= 1),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return checked.withColumn("motivos", reasons).where(F.size("motivos") > 0).select(
        "id_novedad", "id_cliente", "operacion", "registrado_en", "motivos"
    )


def attribute_drift(snapshot: DataFrame, master: DataFrame) -> DataFrame:
    """Attributes on which a customer's latest snapshot and the master disagree, as text.

    Two nulls agree; a null and a value disagree.  Portfolio codes are compared
    trimmed and upper-cased; ages are compared in full and written with one decimal.
    """
    def text(c: str, side: str):
        col = F.col(f"{side}_{c}")
        if c == "tipcart":
            return normalize_code(col)
        if c == "edad":
            return F.when(col.isNotNull(), F.format_string("%.1f", col))
        return col.cast("long").cast("string")

    attrs = ["oficina", "tipcart", "edad", "nivren"]
    s = snapshot.select("id_cliente", "fecha_corte", *[F.col(c).alias(f"s_{c}") for c in attrs])
    m = master.select("id_cliente", *[F.col(c).alias(f"m_{c}") for c in attrs])
    both = s.join(m, "id_cliente")
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("atributo"), text(c, "s").alias("valor_instantanea"), text(c, "m").alias("valor_maestro"),
            (F.col(f"s_{c}").eqNullSafe(F.col(f"m_{c}")) if c == "edad" else text(c, "s").eqNullSafe(text(c, "m"))).alias("igual"),
        )
        for c in attrs
    ])
    long = both.select("id_cliente", "fecha_corte", F.explode(entries).alias("__e")).where("not __e.igual")
    return long.select("id_cliente", "__e.atributo", "fecha_corte", "__e.valor_instantanea", "__e.valor_maestro")
