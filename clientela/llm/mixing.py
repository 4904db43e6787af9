"""Mixing sources to target weights by hash thresholds, without sorting or shuffling documents.

Every document has a fixed hash.  A source's share is reached by taking all its documents a whole
number of times, and once more those whose hash lies below the source's threshold.  The threshold
comes from a histogram of words by source and hash slot.  The slot where the budget ends is split
again into finer slots, and only that one, until it holds next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.workspace import saved

LEVELS = 3
LEVEL_BITS = 12
MOST_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``key, source_size, target`` for every source of ``sizes(key, size)``.

    Sources take ``weights`` in the order of ``key``, repeating.  Together the targets make up all
    words.  None is above ``MOST_REPEATS`` times its source; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("key")) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (number % len(weights)).cast("int")).cast("double"))
    limit = (F.col("source_size") * MOST_REPEATS).cast("double")
    # With the sources in the order of limit to weight, those at their limit come first.
    by_ratio = Window.orderBy(limit / F.col("weight"), "key")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy())
    level = (all_words - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levelled.select("key", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def _key() -> Column:
    return F.when(F.col("source").isNull(), F.lit("b")).otherwise(F.concat(F.lit("a"), F.col("source")))


def _hash() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << LEVELS * LEVEL_BITS))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document; ``size`` counts the text's words, 0 for null."""
    return saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source of ``sizes(doc_id, source, size)``: its words, target, whole repeats and hash threshold.

    Sources are ordered by code point, null last, and take ``weights`` in that order, repeating.
    """
    hashed = sizes.select(_key().alias("key"), "size", _hash().alias("hash"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = source_targets(hashed, weights).withColumn("whole", whole.cast("int"))
    budget = saved(sources.withColumns({"rest": F.col("target") - F.col("whole") * F.col("source_size"), "slot": F.lit(0).cast("long")}))
    for level in range(LEVELS):
        finer = F.shiftright("hash", (LEVELS - 1 - level) * LEVEL_BITS)
        inside = hashed.join(budget.select("key", "slot", "rest"), "key").where(F.shiftright(finer, LEVEL_BITS) == F.col("slot"))
        histogram = inside.groupBy("key", finer.alias("finer")).agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        up_to = F.sum("words").over(Window.partitionBy("key").orderBy("finer"))
        end = F.struct("finer", "words", (F.col("rest") - F.col("up_to") + F.col("words")).alias("left"))
        ends = histogram.withColumn("up_to", up_to).where("up_to > rest").groupBy("key").agg(F.min_by(end, "finer").alias("end"))
        budget = saved(budget.select("key", "source_size", "target", "whole").join(ends, "key", "left").select(
            "key", "source_size", "target", "whole", F.coalesce("end.finer", F.lit(0)).alias("slot"),
            F.coalesce("end.left", F.lit(0.0)).alias("rest"), F.coalesce("end.words", F.lit(0)).alias("words"),
        ))
    threshold = F.col("slot") + (F.col("rest") * 2 > F.col("words")).cast("long")
    return saved(budget.select("key", "source_size", "target", "whole", threshold.alias("threshold")))


def mix_sources(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``repeats``, the times the mix takes a row.

    Each source's taken words come near its target, and no row is taken more than three times.  Rows
    of a source with equal ``doc_id`` are taken alike, and a rerun takes the same ones.  Columns that
    ``documents`` has under the added names are replaced.
    """
    kept = documents.drop("source_size", "target", "repeats")
    joined = kept.alias("d").join(plan.alias("p"), _key() == F.col("p.key"))
    again = (_hash() < F.col("p.threshold")).cast("int")
    return joined.select("d.*", "p.source_size", "p.target", F.least(F.col("p.whole") + again, F.lit(MOST_REPEATS)).alias("repeats"))
