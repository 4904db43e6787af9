"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents, drawn by a hash of ``doc_id``.

    ``usable`` is a condition on ``doc_id``.  Null labels are left out; of several labels of one
    document the highest counts.
    """
    rows = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    drawn = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
