"""Repeated passages: near-duplicate runs of fifty words or more that an earlier document has too.

The method is compact windows.  For one hash function, the Cartesian tree over a text's shingle
hashes groups all its subsequences by their smallest hash: a node stands for every subsequence that
contains the node and stays within its window.  Only windows of at least the wanted length matter,
and a text of n shingles has about 2 n / length of them.  Two similar passages share their smallest
hash with the probability of their similarity, so windows are joined on it, for several functions.
Where enough functions agree on two documents, the places where both windows can hold a passage are
compared shingle by shingle.

Every document is compared with the first one, by ``doc_id``, that has the same smallest hash, so a
passage in a million documents makes a million pairs.  That first document may have only a phrase of
the passage.  So windows that no repeated passage explains are compared again, with the first
document that also has the same words around the smallest hash: the same run of 47 words, or the same
smallest shingles by two further functions.  An exact run of fifty words is found this way, unless
the first document with 47 of its words in a row has no more than 49 of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm import hashing
from clientela.workspace import saved, saved_meanwhile

PASSAGE_WORDS = 50
PASSAGE_SHINGLES = PASSAGE_WORDS - hashing.SHINGLE_WORDS + 1
SIMILARITY = 0.8
FUNCTIONS = 4
AGREEING = 2
#: Runs of equal words are looked for at places this many words apart.
RUN_STEP = 4


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest, by ``pick``, of every run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return pick(values[:-rest], values[rest:]) if rest else values


def compact_windows(values: np.ndarray, least: int) -> np.ndarray:
    """``left, at, right`` of every node of the Cartesian tree whose window has ``least`` values.

    Only a value that is the smallest of some run of ``least`` values has such a window.  The nearest
    smaller values, where its window ends, are of the same kind, so a stack of these few is enough.
    Of equal values the first is the smallest.
    """
    if len(values) < least:
        return np.empty((0, 3), np.int64)
    edge = np.zeros(least - 1, values.dtype)
    lowest = np.concatenate([edge, _sliding(values, least, np.minimum), edge])
    at = np.flatnonzero(_sliding(lowest, least, np.maximum) == values)
    left, right, open_nodes = np.zeros(len(at), np.int64), np.full(len(at), len(values) - 1), []
    places, heights = at.tolist(), values[at].tolist()
    for node, height in enumerate(heights):
        while open_nodes and heights[open_nodes[-1]] > height:
            right[open_nodes.pop()] = places[node] - 1
        if open_nodes:
            left[node] = places[open_nodes[-1]] + 1
        open_nodes.append(node)
    return np.stack([left, at, right], axis=1)[right - left + 1 >= least]


def _windows(batch: pa.RecordBatch) -> dict:
    """Windows of each text; the function's number stands in the last bits of the smallest hash."""
    doc_id, rows, values = [], [], []
    for doc, text in zip(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), strict=True):
        shingles = hashing.shingles(hashing.words(text)[0])
        for function in range(FUNCTIONS if len(shingles) >= PASSAGE_SHINGLES else 0):
            hashes = hashing.mix(shingles + np.uint64(function + 1))
            found = compact_windows(hashes, PASSAGE_SHINGLES)
            rows.append(found)
            values.append(hashes[found[:, 1]] // np.uint64(FUNCTIONS) * np.uint64(FUNCTIONS) + np.uint64(function))
            doc_id += [doc] * len(found)
    table = np.concatenate([np.empty((0, 3), np.int64), *rows]).astype(np.int32)
    columns = dict(zip(("left", "at", "right"), table.T, strict=True))
    return columns | {"doc_id": pa.array(doc_id, pa.int64()), "value": np.concatenate([*values, np.empty(0, np.uint64)]).astype(np.int64)}


def _nested(orders: list[np.ndarray], left: int, right: int, first: int, last: int) -> list[list[int]]:
    """Places of the smallest value in each order, for all passages from ``first`` to ``last`` or longer within a window."""
    if not orders:
        return [[]]
    out = []
    while right - left + 1 >= PASSAGE_SHINGLES:
        at = left + int(orders[0][left : right + 1].argmin())
        out += [[at, *rest] for rest in _nested(orders[1:], left, right, min(first, at), max(last, at))]
        if at < first:
            left = at + 1
        elif at > last:
            right = at - 1
        else:
            break
    return out


def _keys(shingles: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """The number of a window and a key, for every key of what stands around the windows' smallest hashes.

    A passage around such a hash reaches half its length to one side at least, and these shingles are
    the first keys.  The ``whole`` ones are runs of nearly a passage's length, in steps, so that every
    longer run has one of them; and the smallest hashes of a passage by further functions, which
    changed words mostly leave as they are.
    """
    if whole:
        length = PASSAGE_SHINGLES - RUN_STEP
        before = np.minimum(np.arange(0, length + RUN_STEP, RUN_STEP), length)
    else:
        length = PASSAGE_SHINGLES // 2
        before = np.array([0, length])
    first = at[:, None] - before
    window, column = np.nonzero((first >= left[:, None]) & (first + length <= right[:, None]))
    first, own = first[window, column], shingles[at[window]]
    if not whole:
        return window, hashing.mix(shingles[first] * np.uint64(3) + shingles[first + length] * np.uint64(5) + own)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.mix(shingles), dtype=np.uint64)])
    runs = hashing.mix(sums[first + length + 1] - sums[first] + own)
    orders = [hashing.mix(shingles + np.uint64(FUNCTIONS + 1 + k)) for k in range(2)]
    nested = [(i, *found) for i, (a, l, r) in enumerate(zip(at.tolist(), left.tolist(), right.tolist(), strict=True)) for found in _nested(orders, l, r, a, a)]
    numbers, one, other = np.array(nested, dtype=np.int64).reshape(-1, 3).T
    alike = hashing.mix(shingles[one] * np.uint64(3) + shingles[other] * np.uint64(5) + shingles[at[numbers]])
    return np.concatenate([window, numbers]), np.concatenate([runs, alike])


def _contexts(batch: pa.RecordBatch, whole: bool) -> dict:
    """Every window of each text once for each of its keys."""
    windows = batch["windows"]
    ends = np.cumsum(np.diff(windows.offsets.to_numpy()))
    columns = dict(zip(("at", "left", "right", "open"), (c.to_numpy(zero_copy_only=False) for c in windows.flatten().flatten()), strict=True))
    keys, rows, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for text, end in zip(batch["bytes"].to_pylist(), ends.tolist(), strict=True):
        places = (columns[c][start:end].astype(np.int64) for c in ("at", "left", "right"))
        window, found = _keys(hashing.shingles(hashing.words(text)[0]), *places, whole)
        rows.append(start + window)
        keys.append(found)
        start = end
    row = np.concatenate(rows)
    doc_id = np.repeat(batch["doc_id"].to_numpy(), np.diff(ends, prepend=0))
    return {name: values[row] for name, values in columns.items()} | {"doc_id": doc_id[row], "value": np.concatenate(keys).astype(np.int64)}


def _regions(batch: pa.RecordBatch) -> dict:
    """The wanted part of each earlier document, as text."""
    out, last, starts, ends = [], None, None, None
    for text, left, right in zip(*(batch[c].to_pylist() for c in ("bytes", "left", "right")), strict=True):
        if text is not last and text != last:
            last, (_, starts, ends) = text, hashing.words(text)
        out.append(text[starts[left] : ends[right + hashing.SHINGLE_WORDS - 1]])
    return {"doc_id": batch["doc_id"], "first_doc": batch["first_doc"], "part": pa.array(out, pa.binary())}


def similar_spans(shingles: np.ndarray, region: np.ndarray) -> list[tuple[int, int]]:
    """First and last shingle of every passage of a text that is similar to a part of ``region``.

    A passage begins and ends with shared shingles.  It may bridge changed words, however many stand
    together, as long as the whole of it stays similar; the longest such passages are found.
    """
    values, places = np.unique(region, return_index=True)
    at = np.flatnonzero(np.isin(shingles, values))
    if len(at) < PASSAGE_SHINGLES * SIMILARITY:
        return []
    cuts = np.flatnonzero(np.diff(at) > 1) + 1
    opens, closes = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]]) - 1
    first, last = at[opens], at[closes]
    # The middle of a run tells how far it is shifted; its ends may be phrases that the region has elsewhere too.
    middle = at[(opens + closes) // 2]
    shift = places[np.searchsorted(values, shingles[middle])] - middle
    found, done = [], -1
    for i in range(len(first)):
        own = last[i:] - first[i] + 1
        other = own + shift[i:] - shift[i]
        both = closes[i:] - opens[i] + 1
        alike = (other > 0) & (both >= SIMILARITY * (own + other - both))
        alike[0] = True
        for j in i + np.flatnonzero(alike & (own >= PASSAGE_SHINGLES) & (last[i:] > done))[::-1]:
            if j == i or _similar(shingles[first[i] : last[j] + 1], region[max(0, first[i] + shift[i]) : last[j] + shift[j] + 1]):
                found.append((int(first[i]), int(last[j])))
                done = last[j]
                break
    return found


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the sets of shingles are similar."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= SIMILARITY * (len(a) + len(b) - both)


def _spans(batch: pa.RecordBatch) -> dict:
    """The repeated passages of each text, by their first and last shingle."""
    out = []
    for doc, text, regions in zip(*(batch[c].to_pylist() for c in ("doc_id", "bytes", "regions")), strict=True):
        shingles = hashing.shingles(hashing.words(text)[0])
        for region in regions:
            found = similar_spans(shingles, hashing.shingles(hashing.words(region["part"])[0]))
            out += [(doc, region["first_doc"], *span) for span in found]
    types = {"doc_id": pa.int64(), "first_doc": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    return {name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(types.items())}


def _cut(text: bytes, spans: list[dict]) -> tuple[str, int, int, list[int]]:
    """The text without its repeated passages, its words, those cut, and the documents they repeat."""
    words, starts, ends = hashing.words(text)
    repeated = np.zeros(len(words) + 2, dtype=np.int8)
    for span in spans:
        repeated[1 + span["first"] : 1 + span["last"] + hashing.SHINGLE_WORDS] = 1
    edges = np.flatnonzero(np.diff(repeated))
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : starts[first]])
        at = ends[end - 1]
    kept.append(text[at:])
    rest = text if len(kept) == 1 else b"\n".join(piece.strip() for piece in kept if piece.strip())
    return rest.decode("utf-8", "replace"), len(words), int(repeated.sum()), sorted({span["first_doc"] for span in spans})


def _shared(windows: DataFrame) -> DataFrame:
    """Windows whose ``value`` an ``open`` one of a later document has, with the first document's window as ``first``."""
    # A hash that very many documents share is reduced to its first window before the shuffle.
    first = windows.groupBy("value").agg(
        F.min(F.struct("doc_id", "at", "left", "right")).alias("first"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("to")
    )
    # Saved, so that Spark can split the join where many windows have one hash.
    return windows.join(saved(first.where("first.doc_id < to").drop("to")), "value")


def _pairs(shared: DataFrame, agreeing: int) -> DataFrame:
    """Documents to compare with a first document, and the part of it that can hold a passage."""
    before = F.least(F.col("at") - F.col("left"), F.col("first.at") - F.col("first.left"))
    after = F.least(F.col("right") - F.col("at"), F.col("first.right") - F.col("first.at"))
    return (
        shared.where("open and doc_id <> first.doc_id").where(before + after + 1 >= PASSAGE_SHINGLES)
        .groupBy("doc_id", F.col("first.doc_id").alias("first_doc"))
        .agg(
            F.count_distinct(F.pmod("value", F.lit(FUNCTIONS))).alias("agreeing"),
            F.min(F.col("first.at") - before).alias("left"), F.max(F.col("first.at") + after).alias("right"),
        )
        .where(F.col("agreeing") >= agreeing).drop("agreeing")
    )


def _repeats(named: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id, first_doc, first, last`` of every repeated passage between the ``pairs``."""
    # Both joins deal the same rows by doc_id, so Spark can shuffle the texts once for the two.
    sources = pairs.alias("pair").join(named.alias("source"), F.col("pair.first_doc") == F.col("source.doc_id"))
    sources = sources.select("pair.*", hashing.utf8("source.text").alias("bytes"))
    regions = hashing.map_rows(sources, _regions, "doc_id long, first_doc long, part binary")
    by_document = regions.groupBy("doc_id").agg(F.collect_list(F.struct("first_doc", "part")).alias("regions"))
    texts = named.select("doc_id", hashing.utf8().alias("bytes")).join(by_document, "doc_id")
    return saved(hashing.map_rows(texts, _spans, "doc_id long, first_doc long, first int, last int"))


def _by_document(windows: DataFrame) -> DataFrame:
    return windows.groupBy("doc_id").agg(F.collect_set(F.struct("at", "left", "right", "open")).alias("windows"))


def _unexplained(named: DataFrame, shared: DataFrame, repeats: DataFrame) -> DataFrame:
    """Pairs by ``shared`` windows outside the passages found so far that also have words around their smallest hash in common."""
    spans = repeats.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    inside = F.exists("spans", lambda span: F.col("at").between(span["first"], span["last"]))
    later = shared.where("doc_id <> first.doc_id").join(spans, "doc_id", "left").where(~F.coalesce(inside, F.lit(False)))
    later = saved(later.select("value", "doc_id", "at"))
    left = shared.drop("open", "first").join(saved(later.select("value").distinct()), "value", "left_semi")
    left = left.join(later.withColumn("open", F.lit(True)), ["value", "doc_id", "at"], "left").fillna(False, "open")
    texts = named.select("doc_id", hashing.utf8().alias("bytes"))

    def keyed(by_document: DataFrame, whole: bool) -> DataFrame:
        schema = "value long, doc_id long, left int, at int, right int, open boolean"
        return hashing.map_rows(texts.join(by_document, "doc_id"), lambda batch: _contexts(batch, whole), schema)

    with saved_meanwhile(keyed(_by_document(left), False), compression="zstd") as halves:
        left = saved(_by_document(_shared(halves)), compression="zstd")
    with saved_meanwhile(keyed(left, True), compression="zstd") as wholes:
        return saved(_pairs(_shared(wholes), 1))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and what was cut.

    Adds ``n_words``, ``n_repeated`` and ``repeats_of``, the ids of earlier documents.  The first
    document with a passage keeps it.  A text without repeats stays as it is, null too.  Rows of one
    ``doc_id`` are never compared with each other, and rows without one are left alone.  Columns
    that ``documents`` has under the added names are replaced.
    """
    kept = documents.drop("n_words", "n_repeated", "repeats_of")
    named = kept.where("doc_id is not null")
    schema = "value long, doc_id long, left int, at int, right int"
    windows = hashing.map_rows(named.select("doc_id", hashing.utf8().alias("bytes")), _windows, schema)
    # Tables of windows are larger than the texts; zstd packs their small numbers well.
    with saved_meanwhile(windows, compression="zstd") as windows:
        shared = saved(_shared(windows.withColumn("open", F.lit(True))), compression="zstd")
    repeats = _repeats(named, saved(_pairs(shared, AGREEING)))
    repeats = repeats.unionByName(_repeats(named, _unexplained(named, shared, repeats)))
    by_document = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first_doc", "first", "last")).alias("_spans"))

    names = [c for c in kept.columns if c != "text"]
    joined = named.join(by_document, "doc_id", "left").unionByName(kept.where("doc_id is null"), allowMissingColumns=True)
    joined = joined.withColumn("text", F.col("text").cast("binary"))
    added = ["text", "n_words", "n_repeated", "repeats_of"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def cut(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist(), strict=True):
                rest, *counts = _cut(text or b"", found or [])
                rows.append((None if text is None else rest, *counts))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch[c] for c in names] + columns, names=names + added)

    types_of = {f.name: f.dataType.simpleString() for f in kept.schema}
    out = ", ".join([f"`{c}` {types_of[c]}" for c in names] + ["text string, n_words long, n_repeated long, repeats_of array<long>"])
    return joined.select(*names, "text", "_spans").mapInArrow(cut, out).select(*kept.columns, *added[1:])
