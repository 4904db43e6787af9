"""Which customers will reach a higher wealth tier by the next cut."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.operators.clusters import signed_log
from clientela.plans.base import CUT, enriched
from clientela.schema import TIER_LABELS
from clientela.workspace import saved, write_table

GAP = "gap_a_siguiente_categoria"
# Read as they are, and on a signed logarithmic scale.
PLAIN_FEATURES = ["edad", "antig", "nivren", "fase", "num_prod_inversion", "sio_ahorro", "sio_captacion", "sio_vinculacion"]
AMOUNT_FEATURES = ["totalpasta", GAP, "umbral_siguiente_categoria", "renta_final", "gastos_tot"]


def _features() -> Column:
    relative_gap = F.col(GAP) / (1 + F.abs("umbral_siguiente_categoria"))
    features = [relative_gap, F.col("orden"), *[F.col(c) for c in PLAIN_FEATURES], *[signed_log(c) for c in AMOUNT_FEATURES]]
    return array_to_vector(F.array(*[F.coalesce(x.cast("double"), F.lit(-1.0)) for x in features]))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a higher wealth tier in the next cut, for the customers of the two latest cuts.

    The model learns from the cuts before these two.  The second latest cut carries what became of
    each customer, to test the model; the latest is the forecast, also written as table
    ``prevision_ascensos``.  Without earlier cuts to learn from, every chance is 0.5.
    """
    order = F.array_position(F.array(*[F.lit(t) for t in TIER_LABELS]), F.col("nivel_categoria"))
    e = enriched(spark, data_dir).withColumn("orden", order)
    # One row per cut.
    by_cut = Window.orderBy(F.col(CUT).desc())
    cuts = e.select(CUT).distinct().select(
        CUT, F.lag(CUT).over(by_cut).alias("siguiente_corte"), F.row_number().over(by_cut).alias("antiguedad_corte")
    )
    later = e.select(F.col(CUT).alias("siguiente_corte"), "id_cliente", F.col("orden").alias("orden_siguiente"))
    rows = saved(
        e.where("siguiente_categoria is not null").join(F.broadcast(cuts), CUT)
        .join(later, ["siguiente_corte", "id_cliente"], "left")
        .select(
            CUT, "id_cliente", "nivel_categoria", GAP, "antiguedad_corte", _features().alias("features"),
            (F.col("orden_siguiente") > F.col("orden")).cast("int").alias("etiqueta"),
        )
    )
    known = rows.where("antiguedad_corte > 2 and etiqueta is not null").withColumn("label", F.col("etiqueta").cast("double"))
    wanted = rows.where("antiguedad_corte <= 2")
    if known.isEmpty():
        scored = wanted.withColumn("probabilidad", F.lit(0.5))
    else:
        model = GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, subsamplingRate=0.7, seed=42).fit(known)
        scored = model.transform(wanted).withColumn("probabilidad", vector_to_array("probability").getItem(1))
    out = saved(scored.select(CUT, "id_cliente", "nivel_categoria", GAP, "etiqueta", "probabilidad", "antiguedad_corte"))
    write_table(spark, data_dir, "prevision_ascensos", out.where("antiguedad_corte = 1").drop("etiqueta", "antiguedad_corte"))
    return out.drop("antiguedad_corte")
