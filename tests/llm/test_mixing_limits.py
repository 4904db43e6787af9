"""No document is taken more often than the mix allows, empty ones of a small source included."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientela.llm import mixing


def test_no_row_is_taken_a_fourth_time(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("small").alias("source"), F.lit(0).alias("size"))
    # A source at its limit whose threshold still lies above some hashes.
    plan = spark.createDataFrame([("asmall", 10, 30.0, 3, 1 << 35)], "key string, source_size long, target double, whole int, threshold long")
    assert {r.repeats for r in mixing.mix_sources(docs, plan).select("repeats").distinct().collect()} == {3}
