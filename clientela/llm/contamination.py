"""Benchmark decontamination: document words that stand inside a passage of a benchmark item.

The method is winnowing.  Every run of four words is hashed, and of each ten neighbouring hashes the
smallest is kept as a fingerprint.  Two texts that share thirteen words in a row share ten
neighbouring hashes, hence a fingerprint, so no shared passage of that length is missed.  Documents
that share a fingerprint with an item are then compared with it word by word: a hit is extended
along the alignment, and counts where thirteen words in a row are equal.

Items of fewer than thirteen words are a passage as a whole.  Fingerprints do not cover them, so
documents are searched for runs of exactly those lengths, for as many lengths as occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.workspace import checkpointed

PASSAGE_WORDS = 13
GRAM_WORDS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Characters beyond ASCII other than small letters and signs, which ``lower`` might change.
_MIGHT_CHANGE = r"[^\x00-\xBF\xDF-\xF6\xF8-\xFF\u2010-\u2027]"


def words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII, with A to Z lower-cased.

    ``lower`` is far faster than ``translate`` and does the same for texts without foreign capitals.
    """
    text = F.coalesce(text, F.lit(""))
    small = F.when(text.rlike(_MIGHT_CHANGE), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(small, _SEPARATORS), "")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _neighbours(values: Column, by: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each value and the one ``by`` places on."""

    def body(v: Column) -> Column:
        kept = F.greatest(F.size(v) - by, F.lit(0))
        return F.zip_with(F.slice(v, 1, kept), F.slice(v, by + 1, kept), combine)

    return _bound(values, body)


def fingerprints(words: Column) -> Column:
    """The distinct smallest hashes of ten neighbouring runs of four words."""
    hashes = _neighbours(words, 1, lambda a, b: F.xxhash64(a, b))
    hashes = _neighbours(hashes, 2, lambda a, b: F.xxhash64(a, b))
    for by in (1, 2, 4, 2):  # smallest of 2, 4, 8 and 10 neighbours
        hashes = _neighbours(hashes, by, lambda a, b: F.least(a, b))
    return F.array_distinct(hashes)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents(doc_id, text)``.

    ``n_hit`` counts the words inside any passage of ``benchmark(item_id, text)``, and ``items``
    lists the items with such passages, sorted as strings.  Null and empty texts have no words and
    no hits.  Repeated rows get equal results.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    long_items = items.where(F.size("item_words") >= PASSAGE_WORDS)
    short_items = items.where(F.size("item_words") < PASSAGE_WORDS)

    split = texts.select("doc_id", "text_hash", words(F.col("text")).alias("words"))
    sketches = checkpointed(
        split.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), fingerprints(F.col("words")).alias("prints"))
    )
    of_items = long_items.select(F.explode(fingerprints(F.col("item_words"))).alias("print"), "item_id").distinct()
    of_texts = sketches.select("doc_id", "text_hash", F.explode("prints").alias("print"))
    candidates = of_texts.join(of_items, "print").select("doc_id", "text_hash", "item_id").distinct()
    lengths = [r[0] for r in short_items.select(F.size("item_words")).distinct().collect()]
    for n in sorted(lengths):
        runs = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.xxhash64(F.slice("words", i, n)))
        found = split.where(F.size("words") >= n).select("doc_id", "text_hash", F.explode(F.array_distinct(runs)).alias("run"))
        wanted = short_items.where(F.size("item_words") == n).select("item_id", F.xxhash64("item_words").alias("run"))
        candidates = candidates.union(found.join(wanted, "run").select("doc_id", "text_hash", "item_id").distinct())
    candidates = checkpointed(candidates)
    length = F.least(F.size("item_words"), F.lit(PASSAGE_WORDS))
    items = items.withColumn("passages", F.transform(F.sequence(F.lit(1), F.size("item_words") - length + 1), lambda i: F.slice("item_words", i, length)))

    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("doc_id", "text_hash")]
    hit_texts = texts.alias("t").join(candidates.alias("c"), same).select("t.*", "item_id").distinct()
    matched = (
        hit_texts.withColumn("words", words(F.col("text"))).join(items, "item_id")
        .select("doc_id", "text_hash", "item_id", F.explode(_found(F.col("words"), F.col("item_words"), F.col("passages"))).alias("passage"))
    )
    spans = matched.select("doc_id", "text_hash", "item_id", "passage.start", "passage.end")
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(in_order), F.lit(0))
    hits = (
        spans.withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
        .groupBy("doc_id", "text_hash").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("doc_id", "text_hash")]
    return sketches.alias("t").join(hits.alias("h"), same, "left").select(
        "t.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated() -> Column:
    """Whether 5 % or more of a document's words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def _found(doc: Column, item: Column, passages: Column) -> Column:
    """Spans ``start, end`` (from 0, end excluded) of ``doc`` that equal one of the item's passages."""
    length = F.size(passages[0])
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(doc) - length + 1, F.lit(1))),
        lambda i: F.array_contains(item, F.get(doc, i - 1)) & F.array_contains(passages, F.slice(doc, i, length)),
    )
    return F.transform(starts, lambda i: F.struct((i - 1).alias("start"), (i - 1 + length).alias("end")))
