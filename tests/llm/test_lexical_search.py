"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from clientela.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), found) for found in TERM.findall(text or "")]


def brute(documents: list[tuple[int, str | None]], queries: dict[int, str | None], k: int) -> list[tuple[int, int, int, int]]:
    found = [(i, terms(text)) for i, text in documents]
    found = [(i, own) for i, own in found if own]
    count, total, out = len(found), sum(len(own) for _, own in found), []
    frequency = {t: sum(t in own for _, own in found) for q in queries.values() for t in terms(q)}
    for query, text in queries.items():
        scored = []
        for i, own in found:
            length = 25 + 75 * len(own) * count // total
            score = 0
            for term in terms(text):
                if uses := own.count(term):
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[term] + 1))) * (10**9 * uses // (1000 * uses + 8 * length))
            if score:
                scored.append((-score, i))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_terms_are_letters_digits_and_other_characters():
    for text in ("It's A_B-c3 é×日本 Ärger\x7f9", None, "", " .,", "İX", "\x80\x85a b"):
        assert [t.decode() for t in lexical_search.terms(text)] == terms(text)


def test_search_equals_scoring_everything(spark):
    chosen = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(vocabulary[min(59, int(chosen.expovariate(0.1)))] for _ in range(n))
    documents = [(i, text(chosen.randrange(1, 60))) for i in range(400)]
    # Copies tie, and a tie at the tenth place must go to the smallest id.
    documents += [(1000 - i, "W50 w51; w52") for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 20_000)]
    queries = {1: "w50 w51 w51 W52", 2: text(30), 3: text(8), 4: None, 5: "nowhere", 6: "w0", 7: " ".join(vocabulary)}
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in documents], "doc_id long, text string, score long, rank int, query_id string").repartition(6)
    asked = spark.createDataFrame([*queries.items(), (3, queries[3])], "query_id long, text string")
    rows = lexical_search.search(docs, asked).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id, r.score) for r in rows) == brute(documents, queries, 10)


def test_no_accumulators_are_made_once_the_rest_is_too_little():
    rare, common = np.array([3, 5]), np.arange(10)
    postings = {0: (rare, np.array([100, 90])), 1: (common, np.full(10, 7))}
    docs, scores = lexical_search.best_of_block(postings, [(0, 1), (1, 2)], 10, 2)
    assert docs.tolist() == [3, 5] and scores.tolist() == [114, 104]
    # With three wanted, the common term's documents tie for the third place and all stay.
    docs, scores = lexical_search.best_of_block(postings, [(0, 1), (1, 2)], 10, 3)
    assert len(docs) == 10 and scores.min() == 14


def test_search_in_several_blocks_and_over_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, "a b"), (2, "a c")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "b"), (2, "c"), (None, "a")], "query_id long, text string")
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 1)
    rows = lexical_search.search(docs, asked, 2).collect()
    assert sorted((r.query_id or 0, r["rank"], r.doc_id) for r in rows) == [(0, 1, 1), (0, 2, 1), (1, 1, 1), (1, 2, 1), (2, 1, 2)]
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0
