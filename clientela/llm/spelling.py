"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Then their
reduced forms, in which a few symbols stand for all letters, are at most one edit apart too.  So every
word looks up all reduced forms within one edit of its own, which are few as the alphabet is small,
among the reduced forms of the vocabulary.  The words found that way are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.workspace import saved

SYMBOLS = 12
#: Reduced forms are looked up in a bitmap first.  Its size is fixed; a larger vocabulary fills it more.
_BITMAP_BITS = 26
_BITMAP_ROW = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_NUMBERS_AT_ONCE = 1 << 22
_WORDS_AT_ONCE = 300_000

#: Latin-1 letters, with A to Z in lower case; every other character separates words.
LETTERS = bytes(c if chr(c).isalpha() else 32 for c in range(128)).lower() + bytes(32 for _ in range(64)) + bytes(range(192, 256))


def words(text: str | None) -> list[bytes]:
    """The text's words in order, as Latin-1, so that a letter is a byte."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(documents: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word, n`` of all words with ``shortest`` letters or more that occur ``fewest`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counted: Counter[bytes]) -> pa.RecordBatch:
            long = [(word.decode("latin-1"), n) for word, n in counted.items() if len(word) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        counted: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counted.update(words(text.as_py()))
                if len(counted) > _WORDS_AT_ONCE:
                    yield rows(counted)
                    counted = Counter()
        yield rows(counted)

    counted = documents.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _scrambled(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def reduced_keys(letters: np.ndarray, neighbours: bool) -> np.ndarray:
    """Keys of the reduced forms of words of equal length, given as one row of letters each.

    One key a word, or with ``neighbours`` those of all forms within one edit as well, some repeated.
    """
    n, length = letters.shape
    power = _powers(length + 1)
    symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    upto = np.zeros((n, length + 1), dtype=np.uint64)
    np.cumsum(symbols * power[:length], axis=1, out=upto[:, 1:])
    whole = upto[:, -1:]
    if not neighbours:
        return _scrambled(whole)
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = upto[:, :-1] + (whole - upto[:, 1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
    replaced = (whole - symbols * power[:length])[:, :, None] + power[:length, None] * every
    inserted = (upto + (whole - upto) * np.uint64(_BASE))[:, :, None] + power[:, None] * every
    return _scrambled(np.concatenate([whole, deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1))


def _by_length(found: list[str], numbers_a_letter: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letters of the words of each length, a bounded number at a time."""
    lengths = np.array([len(word) for word in found])
    for length in np.unique(lengths):
        positions = np.flatnonzero(lengths == length)
        step = max(1, _NUMBERS_AT_ONCE // (numbers_a_letter * int(length)))
        for some in (positions[i : i + step] for i in range(0, len(positions), step)):
            yield some, np.frombuffer("".join(found[i] for i in some).encode("latin-1"), np.uint8).reshape(len(some), length)


def with_keys(vocabulary: DataFrame) -> DataFrame:
    """``word, n, key`` with the key of each word's reduced form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, dtype=np.uint64)
            for some, letters in _by_length(batch.column("word").to_pylist(), 2):
                keys[some] = reduced_keys(letters, neighbours=False)[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, key long")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Which values the last bits of the keys take: at most 8 MB, whatever the number of keys."""
    bit = F.col("key").bitwiseAND((1 << _BITMAP_BITS) - 1)
    filled = keys.select(F.floor(bit / _BITMAP_ROW).alias("row"), (bit % _BITMAP_ROW).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((1 << _BITMAP_BITS) // 8, dtype=np.uint8)
    for row in filled.toLocalIterator():
        bitmap[row.row * _BITMAP_ROW // 8 :][: _BITMAP_ROW // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return bitmap


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of words one edit apart, in both directions.

    ``vocabulary`` has distinct words of Latin-1 letters with their counts ``n``.
    """
    vocabulary = saved(with_keys(vocabulary))
    bitmap = _bitmap(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, letters in _by_length(batch.column("word").to_pylist(), 2 * SYMBOLS + 3):
                keys = reduced_keys(letters, neighbours=True)
                bit = keys & np.uint64((1 << _BITMAP_BITS) - 1)
                row, column = np.nonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                key = keys[row, column]
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                first = np.ones(len(row), dtype=bool)
                first[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                words_found = batch.select(["word", "n"]).take(pa.array(some[row[first]]))
                yield pa.RecordBatch.from_arrays([*words_found.columns, pa.array(key[first].view(np.int64))], names=["word", "n", "key"])

    wanted = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, key long")
    others = vocabulary.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return wanted.join(others, "key").where(F.levenshtein("word", "other", 1) == 1).drop("key")


def follow(pointers: DataFrame) -> DataFrame:
    """``word, root`` where ``pointers(word, form)`` lead in the end; each round doubles the steps taken."""
    pointers = saved(pointers.select("word", F.col("form").alias("root")))
    while True:
        further = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(pointers.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        pointers = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return pointers


def spelling_variants(documents: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``documents(text)`` with the usual form of each: ``word, n, n_near, form, form_n, root``.

    A word's form is the most frequent word one edit away (ties: the first by code point), if it occurs
    ``ratio`` times as often or more; ``root`` is where the forms lead, the word itself without one.
    Words are runs of Latin-1 letters, A to Z in lower case, of ``shortest`` letters and ``fewest``
    occurrences or more.  Null texts have none, repeated rows count again, other columns are ignored.
    """
    vocabulary = saved(word_counts(documents, shortest, fewest))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = saved(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    ))
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
