"""Prepare a corpus for training: drop toxic texts, near-duplicates, repeats and benchmark leaks, then mix.

``run`` applies the stages of ``STAGES`` in order.  Each takes the documents that its predecessor
kept, is written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.contamination import contamination, is_contaminated
from clientela.llm.mixing import measured, mix_sources, mixing_plan
from clientela.llm.repeated_passages import remove_repeated_passages
from clientela.llm.similar_texts import similar_texts
from clientela.llm.toxicity import learn_lexicon, score_toxicity
from clientela.sources.tables import load_table
from clientela.workspace import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity, by a lexicon learned from all labels."""
    documents = load_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(documents, load_table(spark, data_dir, "labels"), F.lit(True))
    return score_toxicity(docs.select(*COLUMNS), lexicon).where(F.col("toxicity") < TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.

    Rows that repeat both id and text are one document.  Documents without an id all stay.
    """
    groups = similar_texts(docs)
    surplus = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.select(*COLUMNS).join(surplus, "doc_id", "left_anti")
    once = kept.where("doc_id is not null").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return once.select(*COLUMNS).unionByName(kept.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one has too."""
    cut = remove_repeated_passages(docs.select(*COLUMNS))
    changed = F.when(F.col("n_repeated") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with less than 5 % of their words in benchmark passages.

    Each is judged by its own text, also where rows share an id or have none.
    """
    key = F.xxhash64("doc_id", "text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), load_table(spark, data_dir, "benchmark"))
    leaked = found.where(is_contaminated()).select(F.col("doc_id").alias("_key")).distinct()
    return docs.select(*COLUMNS, key.alias("_key")).join(leaked, "_key", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks for, with ``copy`` from 1."""
    mixed = mix_sources(docs.select(*COLUMNS), mixing_plan(measured(docs))).where("repeats > 0")
    return mixed.select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
