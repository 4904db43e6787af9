"""Batch-keyed storage shared by the streaming jobs, written and listed through Spark.

Every output and every commit marker is a Parquet folder, so the bookkeeping
works on any file system Spark can write (HDFS, object stores, local disks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

_COMMITS = StructType([StructField("batch_id", LongType())])


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's rows to ``folder/batch_id=<id>``, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def mark_committed(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Record that batch ``batch_id`` of ``folder`` is complete."""
    marker = spark.createDataFrame([(batch_id,)], _COMMITS).coalesce(1)
    marker.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/_commits/batch_id={batch_id}")


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a commit marker in ``folder``, ascending (one small row per batch)."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{folder.rstrip('/')}/_commits/*")
        return sorted(r.batch_id for r in commits.select("batch_id").distinct().collect())
    except AnalysisException:
        return []


def read_batches(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All committed batch outputs of ``folder`` (only those with an id below ``before`` when given)."""
    ids = [i for i in committed_batches(spark, folder) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{folder.rstrip('/')}/batch_id={i}" for i in ids]
    return spark.read.schema(schema).parquet(*paths)


def batch_of_file() -> F.Column:
    """The batch id a row was written by, from its file path."""
    return F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long")
