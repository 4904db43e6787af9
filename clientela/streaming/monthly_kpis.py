"""Per-cut headline figures kept current while snapshot rows stream in.

Every micro-batch records, under its batch id, the raw row counts and latest
receipt per cut, and the batch's candidate winners per (cut, customer).  It
then republishes the figures of the cuts it touched from everything recorded
so far, so a late re-delivery corrects figures already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientela.operators.consolidate import latest_delivery
from clientela.operators.features import holds_any
from clientela.schema import INVESTMENT_FLAGS
from clientela.streaming.batches import batch_of_file, mark_committed, read_batches, write_batch

CUT = "fecha_corte"
_RAW = T.StructType([
    T.StructField(CUT, T.DateType()), T.StructField("filas", T.LongType()), T.StructField("ultimo", T.TimestampType())
])
_CANDIDATES = T.StructType([
    T.StructField(CUT, T.DateType()), T.StructField("id_cliente", T.LongType()), T.StructField("recibido_en", T.TimestampType()),
    T.StructField("archivo", T.StringType()), T.StructField("fila", T.LongType()), T.StructField("totalpasta", T.DoubleType()),
    T.StructField("inversor", T.BooleanType()),
])
_FIGURES = T.StructType([
    T.StructField(CUT, T.DateType()), T.StructField("filas_recibidas", T.LongType()),
    T.StructField("ultimo_recibido", T.TimestampType()), T.StructField("clientes", T.LongType()),
    T.StructField("pasta_total", T.DoubleType()), T.StructField("inversores", T.LongType()),
])


def figures(raw: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per cut: rows received, latest receipt, and customers, wealth and investors after consolidation."""
    received = raw.groupBy(CUT).agg(F.sum("filas").alias("filas_recibidas"), F.max("ultimo").alias("ultimo_recibido"))
    winners = latest_delivery(candidates).groupBy(CUT).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("totalpasta").alias("pasta_total"),
        F.count_if("inversor").cast("long").alias("inversores"),
    )
    out = received.join(winners, CUT, "left")
    return out.select(
        CUT, "filas_recibidas", "ultimo_recibido",
        F.coalesce("clientes", F.lit(0).cast("long")).alias("clientes"), "pasta_total",
        F.coalesce("inversores", F.lit(0).cast("long")).alias("inversores"),
    )


def winners_of(batch: DataFrame) -> DataFrame:
    """The batch's winning row per cut and customer, with only the few columns that the figures need."""
    return latest_delivery(batch.select(
        CUT, "id_cliente", "recibido_en", "archivo", "fila", "totalpasta", holds_any(INVESTMENT_FLAGS).alias("inversor")
    ))


def start_monthly_kpis(rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the live figures over the streaming snapshot rows ``rows``; results go under ``out_dir``."""
    spark = rows.sparkSession
    base = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        raw = batch.groupBy(CUT).agg(F.count(F.lit(1)).alias("filas"), F.max("recibido_en").alias("ultimo"))
        write_batch(raw, f"{base}/raw", batch_id)
        write_batch(winners_of(batch), f"{base}/candidates", batch_id)
        mark_committed(spark, f"{base}/raw", batch_id)
        mark_committed(spark, f"{base}/candidates", batch_id)
        touched = spark.read.parquet(f"{base}/raw/batch_id={batch_id}").select(CUT).distinct()
        all_raw = read_batches(spark, f"{base}/raw", _RAW).join(F.broadcast(touched), CUT)
        all_candidates = read_batches(spark, f"{base}/candidates", _CANDIDATES).join(F.broadcast(touched), CUT)
        write_batch(figures(all_raw, all_candidates), f"{base}/published", batch_id)
        mark_committed(spark, f"{base}/published", batch_id)

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published figures of every cut."""
    from pyspark.sql import Window

    published = read_batches(spark, f"{out_dir.rstrip('/')}/published", _FIGURES)
    with_batch = published.withColumn("__batch", batch_of_file())
    latest = Window.partitionBy(CUT).orderBy(F.col("__batch").desc())
    return with_batch.withColumn("__rn", F.row_number().over(latest)).where("__rn = 1").drop("__rn", "__batch")
