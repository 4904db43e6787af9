"""Similarity join of whole texts: groups of texts whose word shingles overlap by 80 % or more.

The method is a parity-sketch join.  A text's distinct shingles are dealt into parts, and each part
keeps the XOR of its shingles' hashes.  A shingle that only one of two texts has changes one part,
so texts that differ in d shingles differ in at most d parts.  Two texts that overlap enough
therefore agree in some whole part, and an equality join on parts finds every candidate.

- Texts are banded by their number of shingles, because the allowed difference follows the size. A
  text also writes the parts of the next band when its partners can lie there.
- Up to ``EXACT_DIFFERENCE`` differing shingles there are more filled parts than differences, so an
  untouched part always exists (a text that leaves too many parts empty deals again with the next
  seed, and both partners write every seed up to their own).
- Beyond that, fewer parts than differences are enough: with k parts and d differences about
  k exp(-d / k) parts stay untouched.  k makes that ``UNTOUCHED_PARTS`` for the largest difference
  allowed, so a pair exactly at the threshold is missed with a probability below e^-16, and any
  closer pair with a far smaller one.

Equal sets share one node, and candidates are checked by the exact overlap of their shingles.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm import hashing
from clientela.llm.components import connected_components
from clientela.workspace import saved

BAND_RATIO = 1.5
EXACT_DIFFERENCE = 30
UNTOUCHED_PARTS = 16
PIVOT_ROUNDS = 2
#: How many of a component's nearest pairs are verified in the rounds before all that remain are.
NEAREST_PAIRS = (1, 10)
CONTENTS = "node long, level long, shingles array<long>, sketch array<long>"
#: Overlap of 80 % or more of the union, in whole numbers.
NUMERATOR, DENOMINATOR = 80, 100


@lru_cache(maxsize=None)
def band_limits(band: int) -> int:
    """Largest number of shingles in a band; bands start at 1, 2, 3 and then grow by half."""
    return 0 if band < 0 else max(band_limits(band - 1) + 1, int(band_limits(band - 1) * BAND_RATIO))


def band_of(size: int) -> int:
    band = 0
    while band_limits(band) < size:
        band += 1
    return band


@lru_cache(maxsize=None)
def parts_of_band(band: int) -> tuple[int, int]:
    """Number of parts, and how many of them must be filled (0: any number)."""
    difference = 2 * band_limits(band) * (DENOMINATOR - NUMERATOR) // (DENOMINATOR + NUMERATOR)
    if difference <= EXACT_DIFFERENCE:
        return difference + 1 + difference // 5, difference + 1
    parts = difference // 4
    while parts * math.exp(-difference / parts) < UNTOUCHED_PARTS:
        parts += 1
    return parts, 0


def parts(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch parts that a text with these distinct shingles joins on."""
    size = len(shingles)
    if not size:
        return shingles
    out = []
    for band in range(band_of(size), band_of(size * DENOMINATOR // NUMERATOR) + 1):
        count, filled = parts_of_band(band)
        for seed in range(64):
            dealt = hashing.mix(shingles + np.uint64(seed * 1000 + band + 1))
            part = ((dealt >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            part = part[order]
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            parity = np.bitwise_xor.reduceat(dealt[order], first)
            out.append(hashing.mix(parity + hashing.mix(part[first] + np.uint64(band * 1000 + seed))))
            if len(first) >= filled:
                break
    return np.concatenate(out)


def _shingle_set(text: bytes) -> np.ndarray:
    found = np.sort(hashing.shingles(hashing.words(text)[0]))
    new = np.ones(len(found), dtype=bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    return found[new]


def _node(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles; 0 for the empty one."""
    if not len(shingles):
        return 0
    both = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(hashing.shingles(both)[0].astype(np.int64))


def _sets(batch: pa.RecordBatch) -> dict:
    sets = [_shingle_set(t) for t in batch["bytes"].to_pylist()]
    return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "node": [_node(s) for s in sets]}


def _sketches(batch: pa.RecordBatch) -> dict:
    sets = [_shingle_set(t) for t in batch["bytes"].to_pylist()]
    found = [parts(s) for s in sets]
    nodes = np.repeat(np.array([_node(s) for s in sets], np.int64), [len(f) for f in found])
    return {"part": np.concatenate([*found, np.empty(0, np.uint64)]).astype(np.int64), "node": nodes}


def bit_sketch(shingles: np.ndarray, level: int) -> np.ndarray:
    """``2 ** level`` bits, each the parity of the shingles dealt to it.

    A shingle that only one of two texts has flips one bit, so the number of bits in which two
    sketches differ is never more than the number of shingles in which the texts do.
    """
    bits = np.bincount((shingles & np.uint64((1 << level) - 1)).astype(np.int64), minlength=1 << level) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _contents(batch: pa.RecordBatch) -> dict:
    sets = [_shingle_set(t) for t in batch["bytes"].to_pylist()]
    levels = [max(6, len(s).bit_length() + 1) for s in sets]
    arrays = {
        "shingles": [s.astype(np.int64) for s in sets],
        "sketch": [bit_sketch(*x) for x in zip(sets, levels, strict=True)],
    }
    return {"node": [_node(s) for s in sets], "level": levels} | {k: pa.array(v, pa.list_(pa.int64())) for k, v in arrays.items()}


def _differing_bits() -> Column:
    """Number of bits in which nodes ``a`` and ``b`` differ, for nodes whose levels are at most one apart.

    The XOR of a sketch's halves is the sketch of the level below, so the larger one is folded.
    """

    def folded(one: str, other: str) -> Column:
        sketch = F.col(f"{one}.sketch")
        half = (F.size(sketch) / 2).cast("int")
        halves = F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half)
        fold = F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))
        return F.when(F.col(f"{one}.level") > F.col(f"{other}.level"), fold).otherwise(sketch)

    differing = F.zip_with(folded("a", "b"), folded("b", "a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda n, x: n + x)


def _may_be_similar() -> Column:
    """Whether nodes ``a`` and ``b`` are near enough in size and differ in few enough bits."""
    a, b = F.col("a.size"), F.col("b.size")
    near_in_size = DENOMINATOR * F.least(a, b) >= NUMERATOR * F.greatest(a, b)
    return near_in_size & ((DENOMINATOR + NUMERATOR) * _differing_bits() <= (DENOMINATOR - NUMERATOR) * (a + b))


def _verified(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs of nodes whose shingle sets overlap by 80 % or more.

    Only the sets that some pair needs are moved.
    """
    pairs = saved(pairs)

    def sets(side: str) -> DataFrame:
        needed = pairs.select(F.col(side).alias("node")).distinct()
        return contents.join(needed, "node", "left_semi").select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))

    left, right = sets("a"), sets("b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(DENOMINATOR * both >= NUMERATOR * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def similar_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between texts that overlap by
    80 % or more.  Texts without words (null and empty ones too) have no shingles and stay alone.
    Repeated rows are equal texts.  A null ``doc_id`` takes part, but never names a group unless the
    whole group has none.  Other columns are ignored.
    """
    texts = documents.select("doc_id", hashing.utf8().alias("bytes"))
    rows = saved(hashing.map_rows(texts, _sets, "doc_id long, n_shingles long, node long"))

    sketches = hashing.map_rows(texts, _sketches, "part long, node long")
    by_node = Window.partitionBy("part").orderBy("node")
    beside = sketches.withColumns({"before": F.lag("node").over(by_node), "after": F.lead("node").over(by_node)})
    members = saved(beside.where("before <> node or after <> node").select("part", "node").distinct())

    linked_nodes = members.select("node").distinct()
    chosen = rows.join(linked_nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    contents = saved(
        hashing.map_rows(texts.join(chosen.select(F.col("doc_id").alias("id")).distinct(), F.expr("doc_id <=> id"), "left_semi"), _contents, CONTENTS)
        .dropDuplicates(["node"])
    )
    groups = _grouped(members, contents)
    named = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _grouped(members: DataFrame, contents: DataFrame) -> DataFrame:
    """``(node, component)`` over all links between nodes that share a part.

    Large groups of near copies are merged first: in each round every node is compared with one
    pivot per part, which needs as many pairs as nodes.  What is still apart after these rounds is
    paired across components, so no link between components is lost.  Pairs whose bit sketches
    differ too much are dropped inside that join.  Of the rest, the nearest pairs of each component
    are verified first, as the links that they give make most other pairs needless.
    """
    links, groups = None, members.select("node", F.col("node").alias("component")).limit(0)

    def merge(pairs: DataFrame) -> None:
        nonlocal links, groups
        found = saved(_verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), contents))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = connected_components(links)

    def with_component(rows: DataFrame, node: str, component: str) -> DataFrame:
        names = groups.select(F.col("node").alias(node), F.col("component").alias(component))
        return rows.join(names, node, "left").withColumn(component, F.coalesce(component, node))

    current = members
    for turn in range(PIVOT_ROUNDS + 1):
        named = with_component(current, "node", "component")
        pivot = F.min_by(F.struct("node", "component"), F.xxhash64("component", "node", F.lit(turn))).alias("pivot")
        mixed = named.groupBy("part").agg(pivot, F.min("component").alias("low"), F.max("component").alias("high"))
        named = saved(named.join(mixed.where("low < high").select("part", "pivot"), "part"))
        current = named.select("part", "node")
        if turn < PIVOT_ROUNDS:
            apart = named.where(F.col("component") != F.col("pivot.component"))
            shared = apart.groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b")).agg(F.count("*").alias("n"))
            merge(shared.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))

    sketches = contents.select("node", "level", F.size("shingles").alias("size"), "sketch")
    parts_of = named.groupBy("node").agg(F.collect_set("part").alias("parts"))
    rows = saved(named.select("part", "node", "component").join(sketches.join(parts_of, "node"), "node"))
    same_part = (F.col("a.part") == F.col("b.part")) & (F.col("a.component") < F.col("b.component"))
    once = F.array_min(F.array_intersect("a.parts", "b.parts")) == F.col("a.part")
    pairs = rows.alias("a").join(rows.alias("b"), same_part & _may_be_similar() & once)
    pairs = saved(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), _differing_bits().alias("differing")))
    for nearest in (*NEAREST_PAIRS, None):
        pairs = with_component(with_component(pairs, "a", "of_a"), "b", "of_b").where("of_a <> of_b")
        if nearest is None:
            merge(pairs)
        else:
            sides = pairs.select("a", "b", "differing", F.explode(F.array("of_a", "of_b")).alias("component"))
            rank = F.row_number().over(Window.partitionBy("component").orderBy("differing", "a", "b"))
            tested = saved(sides.withColumn("rank", rank).where(F.col("rank") <= nearest).select("a", "b").distinct())
            merge(tested)
            pairs = pairs.join(tested, ["a", "b"], "left_anti").select("a", "b", "differing")
    return groups
