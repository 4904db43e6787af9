"""Language-model scoring by cross-entropy difference between a target and a background model.

Two word n-gram models share one vocabulary, the 64-bit hashes of all words.  One model counts the
target texts and the other the background.  Each token's loss under both models is taken, and the
mean difference over a document says how much more it reads like the target than like the background.

Words and word pairs are counted exactly.  The documents are dealt to blocks of bounded size.  A block
sends every word and pair it holds once, with its own counts, to the ranges of hashes that they belong
to.  There the counts of all blocks are added up, and each block gets back the sums in the order of what
it sent.  So a word costs little to move however often it occurs, and no table of pairs is ever stored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm import hashing

PAIR_WEIGHT = 0.6
MODELS = ("target", "background")
# Characters of a block's texts, all of which one task holds in memory.
BLOCK_CHARS = 12_000_000

_SENT = "range long, block long, model int, terms binary, times binary"
_SUMS = "block long, range long, target binary, background binary, target_tokens long, background_tokens long, vocabulary long"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their lowest bytes first, then the next ones and so on, which compresses well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _terms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word (odd) and of its pair with the word before it (even); a text begins after hash 0."""
    before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
    return words | np.uint64(1), hashing.mix(before * np.uint64(3) + words) & ~np.uint64(1)


def _block_terms(texts: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each text, the distinct ones of all in order, the place of every key among them, and their counts."""
    of_text = [_terms(hashing.words(text)[0]) for text in texts]
    keys = np.concatenate([np.empty(0, np.uint64), *(k for both in of_text for k in both)])
    return of_text, *np.unique(keys, return_inverse=True, return_counts=True)


def _send(texts: list[bytes], block: int | None, model: int, ranges: int) -> pa.Table:
    """The distinct terms of ``texts`` with their counts, one row for every range of keys, empty ones included."""
    _, terms, _, times = _block_terms(texts)
    starts = np.array([(r << 64) // ranges for r in range(ranges)], np.uint64)
    cuts = [*np.searchsorted(terms, starts).tolist(), len(terms)]
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pa.table({
        "range": pa.array(range(ranges), pa.int64()),
        "block": pa.array([block] * ranges, pa.int64()),
        "model": pa.array([model] * ranges, pa.int32()),
        # Steps between sorted keys are shorter than the keys.
        "terms": pa.array([_packed(np.diff(terms[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
        "times": pa.array([_packed(times[p]) for p in parts], pa.binary()),
    })


def _add_up(sent: pa.Table) -> pa.Table:
    """Sums over one range of keys, for each block in the order of the terms that it sent."""
    sent = sent.to_pydict()
    terms = [np.cumsum(_unpacked(t), dtype=np.uint64) for t in sent["terms"]]
    distinct, at = np.unique(np.concatenate(terms), return_inverse=True)
    ends = np.cumsum([len(t) for t in terms])
    places = np.split(at, ends[:-1])
    sums = np.zeros((len(MODELS), len(distinct)), np.int64)
    for place, model, times in zip(places, sent["model"], sent["times"], strict=True):
        if model >= 0:
            sums[model, place] += _unpacked(times).astype(np.int64)
    is_word = (distinct & np.uint64(1)).astype(bool)
    tokens = sums[:, is_word].sum(axis=1).tolist()
    vocabulary = int(np.count_nonzero(sums[:, is_word].any(axis=0)))
    asked = [(block, place) for block, place in zip(sent["block"], places, strict=True) if block is not None]
    n = len(asked)
    return pa.table({
        "block": pa.array([block for block, _ in asked], pa.int64()),
        "range": pa.array(sent["range"][:1] * n, pa.int64()),
        **{m: pa.array([_packed(sums[i, place]) for _, place in asked], pa.binary()) for i, m in enumerate(MODELS)},
        **{f"{m}_tokens": pa.array([tokens[i]] * n, pa.int64()) for i, m in enumerate(MODELS)},
        "vocabulary": pa.array([vocabulary] * n, pa.int64()),
    })


def _own_counts(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs among ``keys``."""
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[at]


def _score(documents: pa.Table, sums: pa.Table) -> pa.Table:
    """Mean losses of a block's documents under both models.

    A token's probability is its pair's share interpolated with the word's.  The background has
    counted the document itself, so there the document's own counts are taken off first.
    """
    of_text, _, at, _ = _block_terms(documents["bytes"].to_pylist())
    sums = sums.sort_by("range")
    vocabulary = sum(sums["vocabulary"].to_pylist())
    counts = [np.concatenate([_unpacked(part) for part in sums[m].to_pylist()]).astype(np.int64) for m in MODELS]
    totals = [sum(sums[f"{m}_tokens"].to_pylist()) for m in MODELS]
    sizes, losses, start = [], ([], []), 0
    for words, pairs in of_text:
        n = len(words)
        sizes.append(n)
        of_word, of_pair = at[start : start + n], at[start + n : start + 2 * n]
        start += 2 * n
        if not n:
            for loss in losses:
                loss.append(None)
            continue
        own_word, own_pair = _own_counts(words), _own_counts(pairs)
        for model, (count, total) in enumerate(zip(counts, totals, strict=True)):
            word, pair, size = count[of_word], count[of_pair], total
            if MODELS[model] == "background":
                word, pair, size = word - own_word, pair - own_pair, total - n
            # The beginning of a text counts like a word that stands before every token.
            before = np.concatenate([[size], word[:-1]])
            single = (word + 1) / (size + vocabulary)
            chance = PAIR_WEIGHT * np.minimum(1.0, pair / (before + 1)) + (1 - PAIR_WEIGHT) * single
            losses[model].append(float(-np.log(chance).mean()))
    return pa.table({
        "doc_id": documents["doc_id"], "n_tokens": pa.array(sizes, pa.int64()),
        **{f"{m}_loss": pa.array(loss, pa.float64()) for m, loss in zip(MODELS, losses, strict=True)},
    })


def _characters(texts: DataFrame) -> int:
    return texts.agg(F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))).first()[0]


def cross_entropy_difference(documents: DataFrame, target: DataFrame, background: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, difference`` for every row of ``documents``.

    Losses are means per token in nats.  A low ``difference`` marks documents that read like the
    texts of ``target`` rather than those of ``background``; both need only ``text``.  The background
    contains the documents, so each is scored by what the others say.  Null and
    empty texts have no tokens and null losses.
    """
    same = documents.sameSemantics(background)
    others = [(MODELS.index("target"), target)] + ([] if same else [(MODELS.index("background"), background)])
    blocks = math.ceil((_characters(documents) + sum(_characters(texts) for _, texts in others)) / BLOCK_CHARS) or 1
    # Documents that are not the background themselves only ask for counts.
    own_model = MODELS.index("background") if same else -1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    dealt = documents.select(block, F.col("doc_id").cast("long").alias("doc_id"), hashing.utf8().alias("bytes"))

    def send_block(key: tuple, texts: pa.Table) -> pa.Table:
        return _send(texts["bytes"].to_pylist(), key[0].as_py(), own_model, blocks)

    def send_batches(model: int):
        def run(batches):
            for batch in batches:
                yield from _send(batch["bytes"].to_pylist(), None, model, blocks).to_batches()
        return run

    sent = dealt.groupBy("block").applyInArrow(send_block, _SENT)
    for model, texts in others:
        sent = sent.unionByName(texts.select(hashing.utf8().alias("bytes")).mapInArrow(send_batches(model), _SENT))
    sums = sent.groupBy("range").applyInArrow(_add_up, _SUMS)
    scored = dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(_score, _SCORES)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
