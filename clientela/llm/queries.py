"""Jobs over the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm import (
    contamination, lexical_search, lm_score, main_text, mixing, packing, quality, repeated_passages, similar_texts, toxicity,
)
from clientela.sources.tables import load_table


def fold(folds: int) -> Column:
    """Fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; fold 1 of 3 is held out from learning."""
    documents, labels = (load_table(spark, data_dir, t) for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(documents, labels, fold(3) != 1)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_terms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that the sources weigh 1, 2 and 3 in turn."""
    sizes = mixing.measured(load_table(spark, data_dir, "documents"))
    mixed = mixing.mix_sources(sizes, mixing.mixing_plan(sizes))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; fold 0 of 5 is held out from learning."""
    documents, labels = (load_table(spark, data_dir, t) for t in ("documents", "labels"))
    scored = quality.score_quality(documents.select("doc_id", "text"), quality.fit_quality(documents, labels, fold(5) != 0))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = main_text.extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def dialogue_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like the conversations than like the documents at large."""
    documents = load_table(spark, data_dir, "documents")
    return lm_score.cross_entropy_difference(documents, load_table(spark, data_dir, "conversations"), documents)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return similar_texts.similar_texts(load_table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long passages that an earlier document has too."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(documents)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that stand in a benchmark passage; 5 % of them contaminate it."""
    found = contamination.contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(load_table(spark, data_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = load_table(spark, data_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return lexical_search.search(load_table(spark, data_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
