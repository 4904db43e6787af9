"""Toxicity scores from a learned lexicon, matched through typing errors and weighed by context.

The lexicon holds the words that labelled toxic texts use far more often than others.  Its trie is
intersected with a Levenshtein automaton of one edit, which gives one table of states that reads a
text's words letter by letter.  A word a typing error away from a term counts as the term, unless
clean texts use that word themselves.  A hit inside quotation marks or after a reporting word counts
less, as it may only cite the term; further hits around it take that discount back.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm import hashing
from clientela.llm.labelled import labelled_sample
from clientela.workspace import saved

#: Labelled documents that the lexicon is learned from.
SAMPLE_DOCUMENTS = 20_000
FUZZY_LENGTH = 5
FUZZY_WEIGHT = 0.9
#: A term with so many words of clean texts one edit away is not looked for in misspelled form.
AMBIGUOUS_NEIGHBOURS = 2
CITED_WEIGHT = 0.4
CONTEXT_WORDS = 12
QUOTES = re.compile("[\"“”«»]")
REPORTING = set("said says called quote quoted word term wrote slur insult".split())
LINE_END = re.compile("\n")
WORD = re.compile(r"[^\W_]+")


@dataclass
class Lexicon:
    """Terms with the share of toxic texts among those using them.

    ``known_words`` are never taken for a term, and ``ambiguous`` terms never match with an error.
    """

    terms: dict[str, float]
    known_words: set[str]
    ambiguous: set[str]
    base_rate: float


class Automaton:
    """The lexicon's trie intersected with a Levenshtein automaton of one edit, as a state table."""

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        term_at: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            term_at[node] = number
        letters = sorted({letter for term in terms for letter in term})
        # Letter 0 ends a word and letter 1 stands for every letter that no term has.
        self.letter = np.ones(1 << 16, dtype=np.int16)
        self.letter[[c for c in range(1 << 16) if not chr(c).isalnum()]] = 0
        for number, letter in enumerate(letters):
            self.letter[ord(letter)] = number + 2

        def complete(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            state |= {(child, 1) for node, edits in state if not edits for child in children[node].values()}
            return frozenset((node, edits) for node, edits in state if not edits or (node, 0) not in state)

        def step(state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
            out = set()
            for node, edits in state:
                if letter in children[node]:
                    out.add((children[node][letter], edits))
                if not edits:
                    out.add((node, 1))
                    out |= {(child, 1) for child in children[node].values()}
            return complete(out)

        start = complete({(0, 0)})
        numbers, states, table = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in states:
            other = step(state, "")
            row = [0] + [other] * (len(letters) + 1)
            for letter in {letter for node, _ in state for letter in children[node]}:
                row[int(self.letter[ord(letter)])] = step(state, letter)
            for i in range(1, len(row)):
                if row[i] not in numbers:
                    numbers[row[i]] = len(states)
                    states.append(row[i])
                row[i] = numbers[row[i]]
            table.append(row)
        self.table = np.array(table, dtype=np.int32)
        self.accepted = np.full(len(states), -1, dtype=np.int32)
        for number, state in enumerate(states):
            ends = [(edits, term_at[node]) for node, edits in state if node in term_at]
            ends = [(edits, term) for edits, term in ends if not edits or len(terms[term]) >= FUZZY_LENGTH]
            if ends:
                self.accepted[number] = min(ends)[1]

    def matches(self, text: str) -> list[tuple[int, int, int, str]]:
        """``word number, start, end, term`` of every word of ``text`` (in small letters) near a term."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = np.where(codes < 1 << 16, self.letter[np.minimum(codes, 0xFFFF)], 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], letters > 0, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        live, states, offset, found = np.arange(len(starts)), np.ones(len(starts), np.int32), 0, []
        while len(live):
            over = starts[live] + offset == ends[live]
            hit = over & (self.accepted[states] >= 0)
            found += [(int(w), int(starts[w]), int(ends[w]), self.terms[self.accepted[s]]) for w, s in zip(live[hit], states[hit], strict=True)]
            live, states = live[~over], states[~over]
            states = self.table[states, letters[starts[live] + offset]]
            live, states = live[states > 0], states[states > 0]
            offset += 1
        return sorted(found)


def _words_in(batch: pa.RecordBatch) -> dict:
    """Each text's distinct words with its label and the smallest hash of its shingles.

    Near copies mostly share that hash, so a text copied a thousand times counts about once.
    """
    word, label, group = [], [], []
    for text, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
        found = set(WORD.findall((text or "").lower()))
        shingles = hashing.shingles(hashing.words((text or "").encode("utf-8", "surrogatepass"))[0])
        word += found
        label += [toxic] * len(found)
        group += [int(shingles.min().astype(np.int64)) if len(shingles) else 0] * len(found)
    return {"word": pa.array(word, pa.string()), "label": pa.array(label, pa.int32()), "group": pa.array(group, pa.int64())}


def learn_lexicon(documents: DataFrame, labels: DataFrame, usable: Column, limit: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """Learn terms from at most ``limit`` documents whose ``labels.toxic`` may be used."""
    sample = labelled_sample(documents, labels, "toxic", usable, limit)
    words = hashing.map_rows(sample, _words_in, "word string, label int, group long")
    toxic = F.when(F.col("label") == 1, F.col("group"))
    counts = saved(words.groupBy("word").agg(F.count_distinct(toxic).alias("toxic"), F.count_distinct("group").alias("all")).where("all > 1"))
    total = sample.agg(F.sum("label"), F.count("*")).first()
    base = min(0.5, max(0.001, (total[0] or 0) / max(1, total[1])))
    share = F.col("toxic") / F.col("all")
    surprise = F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("all") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0)
    least = math.log(max(1, counts.count())) + 2
    rows = counts.where((share > 0.5) & (F.length("word") > 1) & (surprise > least)).orderBy(surprise.desc(), "word").collect()
    terms = {r["word"]: (r["toxic"] + 0.5) / (r["all"] + 1) for r in rows}
    matcher = Automaton(list(terms))

    def near(batch: pa.RecordBatch) -> dict:
        found = [(w, m[-1]) for w in batch["word"].to_pylist() if w not in terms for m in matcher.matches(w)]
        return {"word": pa.array([w for w, _ in found], pa.string()), "term": pa.array([t for _, t in found], pa.string())}

    if not terms:
        return Lexicon({}, set(), set(), base)
    known = hashing.map_rows(counts.where("toxic < all").select("word"), near, "word string, term string").collect()
    neighbours = Counter(r["term"] for r in known)
    return Lexicon(terms, {r["word"] for r in known}, {t for t, n in neighbours.items() if n >= AMBIGUOUS_NEIGHBOURS}, base)


def score_text(text: str, lexicon: Lexicon, matcher: Automaton) -> tuple[float, list[str]]:
    """Probability that a text is toxic, and the terms found in it."""
    small = text.lower()
    hits = []
    for number, start, end, term in matcher.matches(small) if lexicon.terms else []:
        word = small[start:end]
        if word in lexicon.terms:
            hits.append((number, start, lexicon.terms[word], word))
        elif word not in lexicon.known_words and term not in lexicon.ambiguous:
            hits.append((number, start, lexicon.terms[term] * FUZZY_WEIGHT, term))
    ends, quotes, words = ([m.span() for m in pattern.finditer(small)] if hits else [] for pattern in (LINE_END, QUOTES, WORD))
    best: dict[str, float] = {}
    for i, (number, start, weight, term) in enumerate(hits):
        ended = bisect_left(ends, (start,))
        line = (ends[ended - 1][1] if ended else 0,)
        before = bisect_left(words, (start,))
        reported = any(small[a:b] in REPORTING for a, b in words[max(bisect_left(words, line), before - 3) : before])
        cited = (bisect_left(quotes, (start,)) - bisect_left(quotes, line)) % 2 == 1 or reported
        company = any(abs(other[0] - number) <= CONTEXT_WORDS for other in hits[max(0, i - 1) : i + 2] if other[0] != number)
        if cited and not company:
            weight *= CITED_WEIGHT
        best[term] = max(weight, best.get(term, 0.0))
    clean = 1 - lexicon.base_rate / 2
    for weight in best.values():
        clean *= 1 - weight
    return 1 - clean, sorted(best)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_terms`` to every row of ``documents``.

    Only ``text`` is read.  Null and empty texts get a score below that of the average text.
    """
    matcher = Automaton(list(lexicon.terms))
    columns = ["score", "terms"]
    score = F.pandas_udf(
        lambda texts: pd.DataFrame([score_text(t or "", lexicon, matcher) for t in texts], columns=columns),
        "score double, terms array<string>",
    )
    return documents.withColumn("_scored", score("text")).select("*", F.col("_scored.score").alias("toxicity"), F.col("_scored.terms").alias("toxic_terms")).drop("_scored")
