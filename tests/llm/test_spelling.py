"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from clientela.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counted = Counter(lower(run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in counted.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in kept if one_edit(w, o)] for w in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        form[word] = best if best and kept[best] >= 5 * kept[word] else None
    out = {}
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (kept[word], len(near[word]), form[word], form[word] and kept[form[word]], root)
    return out


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long").repartition(4)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}


def test_variants_equal_brute_force(spark):
    chosen = random.Random(2)
    letters, texts = "abcdeñÉ", [None, "", "12 ++", "İstanbul ÀÉÎÕÜß×÷ÿ " * 6, "z" * 3000 + " ", *["y" * 2999 + " " + "y" * 3000] * 6]
    for _ in range(60):
        word = "".join(chosen.choice(letters) for _ in range(chosen.randrange(5, 10)))
        for k in range(5):
            # Each is one edit from the one before and rarer, so forms make chains.
            texts.append(f"{word}, {word.upper()}-" * chosen.choice([3, 900 // 6**k + 1]))
            at, change = chosen.randrange(len(word)), chosen.choice(["", "a", "bc"])
            word = word[:at] + change + word[at + 1 :]
    expected = brute(texts)
    assert found(spark, texts) == expected
    assert any(form and root != form for _, _, form, _, root in expected.values())


def test_ties_go_to_the_first_by_code_point_and_chains_have_one_root(spark):
    words = {"abcdef": 5, "abcdez": 30, "abcdeb": 30, "abcdebé": 200, "bcdebé": 2000, "lonelyword": 9}
    rows = found(spark, [f"{w} " * n for w, n in words.items()])
    assert rows["abcdef"] == (5, 2, "abcdeb", 30, "bcdebé")
    assert rows["lonelyword"] == (9, 0, None, None, "lonelyword") and rows["bcdebé"][2] is None


def test_reduced_neighbours_hold_every_edit():
    row = lambda word: np.frombuffer(word.encode("latin-1"), np.uint8)[None, :]
    near = set(spelling.reduced_keys(row("palabra"), neighbours=True)[0].tolist())
    for other in ("palabra", "palabrá", "alabra", "palabr", "paxlabra", "palabraz", "zpalabra", "pelabra"):
        assert spelling.reduced_keys(row(other), neighbours=False)[0, 0] in near


def test_no_words_at_all(spark):
    assert found(spark, []) == found(spark, [None, "short ab"]) == {}
