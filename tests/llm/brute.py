"""Plain Python versions of the operators, for comparison on small tables."""

from __future__ import annotations

import re

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable over links of 80 % shingle overlap."""
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def benchmark_hits(texts: dict[int, str | None], items: dict[int, str | None]) -> dict[int, tuple[int, int, list[str]]]:
    """Words, hit words and items with passages, per text."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    passages: dict[tuple[str, ...], set[str]] = {}
    for item, text in items.items():
        found = split(text)
        n = min(13, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            passages.setdefault(tuple(found[i : i + n]), set()).add(str(item))
    out = {}
    for doc, text in texts.items():
        found, hit, by = split(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) in passages:
                    hit |= set(range(i, i + n))
                    by |= passages[tuple(found[i : i + n])]
        out[doc] = (len(found), len(hit), sorted(by))
    return out
