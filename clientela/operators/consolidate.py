"""Consolidation of delivered snapshot rows: one row per cut and customer."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Wide rows that a task sorts in memory.
TASK_ROWS = 200_000


def winner_order() -> list:
    """The winning delivery of a (cut, customer): latest receipt, then greatest file, then smallest row."""
    return [F.col("recibido_en").desc(), F.col("archivo").desc(), F.col("fila").asc()]


def latest_delivery(df: DataFrame, keys: Sequence[str] = ("fecha_corte", "id_cliente")) -> DataFrame:
    """Keep, for each key, the row of the latest delivery; drop rows with a null customer id.

    Repeated loads of a row are exact copies, so they never change the winner;
    a re-delivered file overrides earlier files only for the customers it
    carries.  ``row_number() = 1`` is planned with a partial limit before the
    shuffle, so repeats are collapsed map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    return (
        df.where(F.col("id_cliente").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def latest_delivery_in_order(df: DataFrame, keys: Sequence[str] = ("fecha_corte", "id_cliente")) -> DataFrame:
    """``latest_delivery`` with the rows in ranges of ``keys``, ready to be written in parts by the first key.

    The wide rows move once, and the number of tasks grows with the rows, so that each sorts its own in memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))
    return latest_delivery(df.where(F.col("id_cliente").isNotNull()).repartitionByRange(tasks, *keys), keys)
