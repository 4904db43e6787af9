"""Packing documents into training sequences of a fixed size without padding.

Whole sequences are cut off long documents.  What remains of each document is shorter than a
sequence, and a histogram of these lengths, never longer than a sequence has tokens, describes them
all.  A linear program over patterns, lengths that fill a sequence exactly, says how often to use
each pattern.  Its columns are generated as needed: a knapsack table finds the cheapest pattern
under the program's prices.  The rounded result is a short list of places per length, and each
document finds its own by its rank among the documents of equal length.  Only the few documents
that no pattern takes are laid end to end and cut where a sequence ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from clientela.llm.tokens import encoder
from clientela.workspace import saved

#: Column generation ends when a round adds less than this share of all sequences.
LEAST_GAIN = 5e-4
_PATTERNS_A_ROUND = 100
_ROWS_AT_ONCE = 500
_PLACE = "rest long, first long, last long, each long, sequence long, offset long, stream long"


def tokenized(documents: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """``doc_id, ids`` of every row, with its place among the rows that the same task read.

    ``nth`` counts the task's earlier rows whose last ``length % size`` ids are as many, and
    ``whole_before`` their whole sequences.  A null text is empty; ``end_id`` closes every text.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(definition), TaskContext.get().partitionId()
        seen, whole = [0] * size, 0
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                ids, nth, whole_before = [], [], []
                for text in rows.column("text"):
                    ids.append(encode(text.as_py() or "") + end)
                    n = len(ids[-1]) // 4
                    nth.append(seen[n % size])
                    whole_before.append(whole)
                    seen[n % size] += 1
                    whole += n // size
                columns = [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(nth, pa.int64()), pa.array(whole_before, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "part", "nth", "whole_before"])

    own = [StructField("ids", BinaryType()), StructField("part", IntegerType()), StructField("nth", LongType()), StructField("whole_before", LongType())]
    rows = documents.select("doc_id", "text")
    return saved(rows.mapInArrow(run, StructType([rows.schema["doc_id"], *own])), compression="zstd")


class _Program:
    """Take patterns as often as possible without using more documents of a length than there are.

    Solved by the revised simplex method: ``inverse`` belongs to the basis, ``amount`` holds its
    values, and ``patterns`` its columns, where None stands for unused documents of a length.
    """

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, size: int) -> None:
        self.lengths, self.size = lengths, size
        self.inverse = np.eye(len(lengths))
        # Slightly unequal amounts keep steps from being empty.
        self.amount = counts + np.random.default_rng(0).random(len(lengths)) * 1e-3
        self.patterns: list[np.ndarray | None] = [None] * len(lengths)
        self.used = np.zeros(len(lengths), dtype=bool)

    def cheapest(self, price: np.ndarray) -> Iterator[np.ndarray]:
        """For each length, the cheapest pattern with it, cheapest first, as the number of documents per length."""
        cost, last = np.full(self.size + 1, np.inf), np.zeros(self.size + 1, dtype=int)
        cost[0] = 0
        for total in range(1, self.size + 1):
            fitting = np.searchsorted(self.lengths, total, side="right")
            if fitting:
                costs = cost[total - self.lengths[:fitting]] + price[:fitting]
                last[total] = costs.argmin()
                cost[total] = costs[last[total]]
        with_length = price + cost[self.size - self.lengths]
        for chosen in np.argsort(with_length, kind="stable"):
            if with_length[chosen] == np.inf:
                return
            pattern, left = np.zeros(len(price)), self.size
            while left:
                pattern[chosen] += 1
                left -= self.lengths[chosen]
                chosen = last[left]
            yield pattern

    def enter(self, direction: np.ndarray, pattern: np.ndarray | None) -> None:
        """Bring a column into the basis in place of the one that it uses up first."""
        steps = np.full(len(direction), np.inf)
        np.divide(self.amount, direction, out=steps, where=direction > 1e-9)
        row = steps.argmin()
        self.amount -= steps[row] * direction
        self.amount[row] = steps[row]
        self.inverse[row] /= direction[row]
        others = np.flatnonzero(np.abs(direction) > 1e-12)
        others = others[others != row]
        self.inverse[others] -= np.outer(direction[others], self.inverse[row])
        self.patterns[row], self.used[row] = pattern, pattern is not None

    def direction(self, pattern: np.ndarray) -> np.ndarray:
        held = np.flatnonzero(pattern)
        return self.inverse[:, held] @ pattern[held]

    def start(self) -> None:
        """Use up the lengths one by one by patterns of those that have most documents left."""
        while True:
            price = np.full(len(self.lengths), np.inf)
            np.divide(1, self.amount, out=price, where=~self.used & (self.amount > 0))
            taken = np.zeros(len(price), dtype=bool)
            for pattern in self.cheapest(price):
                if not (taken & (pattern > 0)).any():
                    taken |= pattern > 0
                    self.enter(self.direction(pattern), pattern)
            if not taken.any():
                return

    def improve(self) -> None:
        """One round of column generation."""
        entered = 0
        for pattern in self.cheapest(np.maximum(self.used @ self.inverse, 0)):
            direction = self.direction(pattern)
            if self.used @ direction < 1 - 1e-6:
                self.enter(direction, pattern)
                entered += 1
            if entered == _PATTERNS_A_ROUND:
                break
        while (price := self.used @ self.inverse).min() < -1e-7:
            self.enter(self.inverse[:, price.argmin()].copy(), None)

    def solve(self) -> list[tuple[np.ndarray, float]]:
        """The patterns with the times to use each."""
        most = (self.lengths * self.amount).sum() / self.size
        self.start()
        before = -np.inf
        while (now := self.amount[self.used].sum()) - before > LEAST_GAIN * most:
            before = now
            self.improve()
        return [(pattern, amount) for pattern, amount in zip(self.patterns, self.amount) if pattern is not None]


def whole_patterns(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Patterns that fill ``size`` exactly with the whole times to use each.

    ``counts`` tells how many documents each of the ascending ``lengths`` has, and none is used more
    often.  Amounts are rounded down, then those with the largest fractions take one more if they can.
    """
    left, chosen = counts.astype(np.int64), []
    for pattern, amount in sorted(_Program(lengths, counts, size).solve(), key=lambda found: -(found[1] % 1)):
        held = pattern > 0
        times = max(0, min(int(amount), int((left[held] // pattern[held]).min())))
        left = left - times * pattern.astype(np.int64)
        chosen.append((pattern.astype(np.int64), times))
    rounded = []
    for pattern, times in chosen:
        if (pattern <= left).all():
            left, times = left - pattern, times + 1
        if times:
            rounded.append((pattern, times))
    return rounded


def places(lengths: np.ndarray, counts: np.ndarray, size: int) -> tuple[list[tuple[int, ...]], int, int]:
    """Where the documents of each length go, the number of patterned sequences, and the ids left for cutting.

    Rows are ``_PLACE``: documents number ``first`` to ``last`` of length ``rest`` lie ``each`` to a
    sequence, from ``sequence`` and ``offset`` on; or end to end from ``stream`` on.
    """
    rows, sequence, used = [], 0, np.zeros(len(lengths), dtype=np.int64)
    for pattern, times in whole_patterns(lengths, counts, size) if len(lengths) else []:
        offset = 0
        for i in np.flatnonzero(pattern):
            each, first = int(pattern[i]), int(used[i])
            used[i] += each * times
            rows.append((int(lengths[i]), first, int(used[i]), each, sequence, offset, None))
            offset += each * int(lengths[i])
        sequence += times
    stream = 0
    for length, first, count in zip(lengths.tolist(), used.tolist(), counts.tolist()):
        if first < count:
            rows.append((length, first, count, None, None, None, stream))
            stream += (count - first) * length
    return rows, sequence, stream


def _ends(stream: int, size: int) -> list[int]:
    """Where the sequences after the last full one start: the rest is cut into powers of two."""
    starts, rest = [stream - stream % size], stream % size
    while rest:
        starts.append(starts[-1] + (1 << rest.bit_length() - 1))
        rest -= 1 << rest.bit_length() - 1
    return starts


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``documents(doc_id, text)`` into sequences of ``size`` token ids.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``, where
    ``ids`` are unsigned 32-bit numbers, little-endian.  Every id of every row lies in one piece, and
    every sequence is full but for the last few, whose sizes are powers of two.  A null or empty text
    is one ``end_id``; rows with equal or null ``doc_id`` are packed apart; other columns are ignored.
    """
    tokens = tokenized(documents, Path(tokenizer_file).read_text(encoding="utf-8"), size, end_id)
    n = (F.octet_length("ids") / 4).cast("long")
    tokens = tokens.withColumns({"n": n, "rest": n % size, "whole": F.floor(n / size)})
    by_part = saved(tokens.groupBy("part", "rest").agg(F.count("*").alias("rows"), F.sum("whole").alias("wholes")))
    histogram = by_part.where("rest > 0").groupBy("rest").agg(F.sum("rows").alias("rows")).orderBy("rest").collect()
    lengths, counts = (np.array([r[c] for r in histogram], dtype=np.int64) for c in ("rest", "rows"))
    rows, patterned, stream = places(lengths, counts, size)
    ends = _ends(stream, size)
    first_whole = patterned + ends[0] // size + len(ends) - 1

    def earlier(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per task of the first pass, so a window over all of them stays small.
    parts = by_part.groupBy("part").agg(F.sum("wholes").alias("wholes")).select("part", earlier("wholes", Window).alias("earlier_wholes"))
    before = by_part.select("part", "rest", earlier("rows", Window.partitionBy("rest")).alias("earlier_rows")).join(parts, "part")
    # At most a few places for each length below the size.
    plan = F.broadcast(tokens.sparkSession.createDataFrame(rows, _PLACE).withColumnRenamed("rest", "of_rest"))
    rank = F.col("earlier_rows") + F.col("nth")
    ranked = tokens.join(before, ["part", "rest"]).withColumn("rank", rank)
    placed = ranked.join(plan, (F.col("rest") == F.col("of_rest")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")), "left")

    nth, cut_from = F.col("rank") - F.col("first"), F.col("whole") * size
    in_stream = F.col("stream") + nth * F.col("rest")
    ends_inside = F.filter(
        F.concat(F.array((F.floor(in_stream / size) + 1) * size), F.array(*map(F.lit, ends[1:])).cast("array<bigint>")),
        lambda end: (end > in_stream) & (end < in_stream + F.col("rest")),
    )
    starts = F.concat(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("whole")), lambda i: i * size),
        F.coalesce(F.transform(ends_inside, lambda end: cut_from + end - in_stream), F.array().cast("array<bigint>")),
    )
    pieces = placed.withColumn("starts", F.filter(starts, lambda start: start < F.col("n"))).select(
        "*", F.posexplode("starts").alias("piece", "start"),
    )
    start, end = F.col("start"), F.coalesce(F.get("starts", F.col("piece") + 1), F.col("n"))
    at = in_stream + start - cut_from
    passed = F.filter(F.array(*map(F.lit, ends)).cast("array<bigint>"), lambda begin: begin <= at)
    in_tail = at >= ends[0]
    sequence = (
        F.when(start < cut_from, first_whole + F.col("earlier_wholes") + F.col("whole_before") + F.floor(start / size))
        .when(F.col("each").isNotNull(), F.col("sequence") + F.floor(nth / F.col("each")))
        .when(in_tail, patterned + ends[0] // size + F.size(passed) - 1)
        .otherwise(patterned + F.floor(at / size))
    )
    offset = (
        F.when(start < cut_from, F.lit(0))
        .when(F.col("each").isNotNull(), F.col("offset") + nth % F.col("each") * F.col("rest"))
        .when(in_tail, at - F.array_max(passed))
        .otherwise(at % size)
    )
    return pieces.select(
        "doc_id", "start", (end - start).alias("length"), F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        F.col("n").alias("doc_tokens"), sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"),
    )
