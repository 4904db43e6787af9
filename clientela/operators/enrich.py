"""The enrichment job's transformation: raw consolidated cut to cleaned, segmented rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.cleaning import (
    drop_sentinel,
    parse_currency_column,
    quarantine_sentinel,
    sentinel_to_null,
)
from clientela.operators.joins import join_on
from clientela.operators.quantiles import group_medians
from clientela.workspace import checkpointed, saved
from clientela.operators.features import age_segment, holder_flag, product_count
from clientela.operators.tiers import RANK_KEY, assign_tiers, attach_next_tier, tier_thresholds, wealth_tiers
from clientela.schema import (
    DERIVED_COLUMNS,
    FIRST_MEDIAN_COLUMNS,
    INVESTMENT_FLAGS,
    SECOND_MEDIAN_COLUMNS,
    TENURE_SENTINEL,
)


def enrich(consolidated: DataFrame, by: Sequence[str] = ("fecha_corte",)) -> tuple[DataFrame, DataFrame]:
    """Return ``(enriched, sentinel_rows)`` for a consolidated snapshot (see ``enrich_with_tiers``)."""
    enriched, sentinel_rows, _ = enrich_with_tiers(consolidated, by)
    return enriched, sentinel_rows


def enrich_with_tiers(
    consolidated: DataFrame, by: Sequence[str] = ("fecha_corte",)
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(enriched, sentinel_rows, tiers)`` for a consolidated snapshot.

    ``tiers`` holds the wealth rank and tier of every kept row, taken from the
    same ranking pass as the enriched table.

    Per cut, in this order (the order changes the medians):
    1. null ``fase`` and scores take the cut's median over all its rows;
    2. rows with tenure 9999 are set aside, null tenure is kept;
    3. age 0 becomes null and spending text becomes an amount (0 when unparseable);
    4. null income and age take the cut's median over the remaining rows.
    All fourteen medians come from one pass: the income and age medians are
    taken over the rows that steps 2 and 3 keep and clean.  Then the
    investment count and flag, the age segment, the wealth tier and the gap to
    the next tier are added.  The enriched table keeps every input column, in
    order, followed by the seven derived columns.
    """
    by = list(by)
    columns = consolidated.columns
    kept_row = ~F.col("antig").eqNullSafe(F.lit(TENURE_SENTINEL))
    median_inputs = {c: F.col(c) for c in FIRST_MEDIAN_COLUMNS}
    median_inputs["renta_final"] = F.when(kept_row, F.col("renta_final"))
    median_inputs["edad"] = F.when(kept_row & (F.col("edad") != 0), F.col("edad"))
    # One row per cut, fixed by a checkpoint so that both outputs reuse it, and broadcast to the rows.
    medians = checkpointed(group_medians(consolidated, by, median_inputs, prefix="__med_"))
    with_medians = join_on(consolidated, F.broadcast(medians), by, "left")

    step1 = with_medians
    for c in FIRST_MEDIAN_COLUMNS:
        step1 = step1.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}")))
    sentinel_rows = quarantine_sentinel(step1, "antig", TENURE_SENTINEL).select(*columns)
    kept = drop_sentinel(step1, "antig", TENURE_SENTINEL)
    kept = sentinel_to_null(kept, "edad", 0)
    kept = parse_currency_column(kept, "gastos_tot")
    step4 = kept
    for c in SECOND_MEDIAN_COLUMNS:
        step4 = step4.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__med_{c}")))
    step4 = step4.select(*columns)

    count = product_count(INVESTMENT_FLAGS)
    featured = step4.select(
        "*",
        count.alias("num_prod_inversion"),
        holder_flag(count).alias("tiene_inversion"),
        age_segment("edad").alias("segmento_edad"),
    )
    # Only the ranking key is sorted; the wide rows find their tier by its last key and never move.
    tiers = saved(wealth_tiers(drop_sentinel(consolidated, "antig", TENURE_SENTINEL).select(*by, "id_cliente", *RANK_KEY), by))
    tiered = assign_tiers(featured, tiers, by)
    enriched = attach_next_tier(tiered, tier_thresholds(tiers, by), by)
    tiers = tiers.select(*by, "id_cliente", "totalpasta", "rango", "nivel_orden", "nivel_categoria")
    return enriched.select(*columns, *DERIVED_COLUMNS), sentinel_rows, tiers
