"""Ranked lexical search for a set of queries over all documents.

One pass over the texts keeps, for each document, how often it has each term of the queries.  The
counts of documents and terms over the whole corpus give every term its weight.  A second pass
scores the documents in blocks, term at a time and rarest first.  A document gets an accumulator
when one of the terms seen so far occurs in it.  Once the terms left cannot lift a new document to
the score that the k best of the block already have, no more accumulators are made, and those that
exist are updated exactly.  The best of all blocks are the best of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clientela.workspace import saved

#: Queries are answered together until they have so many terms, which bounds what tasks hold of them.
TERMS_AT_ONCE = 100_000
_ROWS_AT_ONCE = 8192
#: Letters, digits and all bytes of other characters make up terms; A to Z become lower case.
_LETTERS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(128)).lower() + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """The queries with their terms, in blocks of bounded size."""
    block, size = [], 0
    ordered = queries.groupBy("query_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    for row in ordered.toLocalIterator():
        block.append((row.query_id, Counter(terms(row.text))))
        size += len(block[-1][1])
        if size >= TERMS_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: how often it has those of ``vocabulary``, by number."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, counts = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                counted = Counter(own)
                shared = counted.keys() & number.keys()
                n.append(len(own))
                found.append([number[term] for term in shared])
                counts.append([counted[term] for term in shared])
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"]).filter(pa.array(np.array(n, dtype=np.int64) > 0))

    rows = documents.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("n long, terms array<int>, counts array<int>")])
    return saved(rows.mapInArrow(run, schema))


def best_of_block(
    postings: dict[int, tuple[np.ndarray, np.ndarray]], query: list[tuple[int, int]], size: int, k: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that may be among the ``k`` best, with their scores.

    ``postings`` gives each term's documents, ascending, and what one use of the term adds to their
    scores.  ``query`` holds ``(term, uses)``, rarest first.  ``least`` is a score that ``k`` documents
    elsewhere have; documents with less may be left out.
    """
    present = [(*postings[term], uses) for term, uses in query if term in postings]
    left = sum(int(added.max()) * uses for _, added, uses in present)
    score = np.zeros(size, dtype=np.int64)
    survivors: np.ndarray | None = None
    for docs, added, uses in present:
        if survivors is None:
            # Not worth looking for the k-th score before it can be above what is left.
            if left < least or (left < int(score.max(initial=0)) and size >= k and left < np.partition(score, size - k)[size - k]):
                survivors = np.flatnonzero(score)
        if survivors is None:
            score[docs] += added * uses
        elif len(survivors):
            at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
            score[survivors] += np.where(docs[at] == survivors, added[at], 0) * uses
        left -= int(added.max()) * uses
    found = np.flatnonzero(score >= max(1, least))
    if len(found) > k:
        found = found[score[found] >= np.partition(score[found], len(found) - k)[len(found) - k]]
    return found, score[found]


def _search_block(documents: DataFrame, block: list[tuple[object, Counter[bytes]]], k: int) -> DataFrame:
    vocabulary = sorted(set().union(*(counted for _, counted in block)))
    index = term_counts(documents, vocabulary)
    total = index.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # One row per term of the queries.
    frequency = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
    number = {term: i for i, term in enumerate(vocabulary)}
    asked = [[(number[term], uses) for term, uses in counted.items() if number[term] in weight] for _, counted in block]
    for query in asked:
        query.sort(key=lambda used: (frequency[used[0]], used[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [0] * len(asked)
        for batch in (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _ROWS_AT_ONCE)):
            lists, size = batch.column("terms"), batch.num_rows
            doc = np.repeat(np.arange(size), np.diff(lists.offsets.to_numpy()))
            term, uses = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            order = np.argsort(term, kind="stable")
            doc, term, uses = doc[order], term[order], uses[order]
            length = 25 + 75 * batch.column("n").to_numpy() * total.documents // total.terms
            added = 1_000_000_000 * uses // (1000 * uses + 8 * length[doc])
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            postings = {
                int(term[a]): (doc[a:b], added[a:b] * weight[int(term[a])]) for a, b in zip(starts, [*starts[1:], len(term)])
            }
            rows, queries, scores = [], [], []
            for i, query in enumerate(asked):
                docs, score = best_of_block(postings, query, size, k, least[i])
                if len(docs) >= k:
                    least[i] = max(least[i], int(np.partition(score, len(score) - k)[len(score) - k]))
                rows.append(docs)
                queries.append(np.full(len(docs), i))
                scores.append(score)
            found = batch.column("doc_id").take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(queries)), found, pa.array(np.concatenate(scores))], names=["query", "doc_id", "score"])

    result = StructType([StructField("query", StructType.fromDDL("query long")["query"].dataType), index.schema["doc_id"], *StructType.fromDDL("score long")])
    best = index.mapInArrow(run, result)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id, rank, doc_id, score``.

    ``documents`` has ``doc_id, text`` and ``queries`` has ``query_id, text``.  A rare term counts more,
    further uses of a term in a document add less and less, and long documents need more of them.
    Only scores above 0 count; equal scores rank by ``doc_id``, missing ids last.  Repeated documents
    rank apart.  Repeated queries count once, and different texts of one ``query_id`` are one query.
    Null texts have no terms.
    """
    spark = documents.sparkSession
    schema = StructType([queries.schema["query_id"], *StructType.fromDDL("rank int"), documents.schema["doc_id"], *StructType.fromDDL("score long")])
    answers = spark.createDataFrame([], schema)
    for block in query_blocks(queries):
        named = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], StructType([*StructType.fromDDL("query long"), queries.schema["query_id"]]))
        found = _search_block(documents, block, k).join(F.broadcast(named), "query").select("query_id", "rank", "doc_id", "score")
        answers = answers.union(found)
    return answers
