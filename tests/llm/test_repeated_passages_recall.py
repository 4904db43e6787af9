"""Near copies of passages are found, and texts that repeat themselves take no longer than others."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from brute import shingles

from clientela.llm.repeated_passages import PASSAGE_SHINGLES, compact_windows, remove_repeated_passages
from clientela.workspace import workspace_root


def prose(chosen: random.Random, n: int) -> list[str]:
    """Words made up for the tests."""
    return ["".join(chosen.choice("abcdefghijk") for _ in range(6)) for _ in range(n)]


def test_near_copies_of_passages_are_found(spark):
    chosen, rows, alike = random.Random(5), [], []
    for k in range(120):
        passage = prose(chosen, chosen.randint(90, 160))
        changed = list(passage)
        # Changed words keep a distance from the ends, so that brute force needs to compare whole passages only.
        for place in chosen.sample(range(20, len(passage) - 20), chosen.randint(0, 3)):
            changed[place] = "changed"
        rows += [(3 * k, " ".join(prose(chosen, 40) + passage[:40])), (3 * k + 1, " ".join(prose(chosen, 60) + passage)), (3 * k + 2, " ".join(changed + prose(chosen, 60)))]
        one, other = shingles(" ".join(passage)), shingles(" ".join(changed))
        if 100 * len(one & other) >= 80 * len(one | other):
            alike.append(3 * k + 2)
    found = {r.doc_id: r.n_repeated for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(alike) > 80 and sum(found[i] >= 85 for i in alike) >= 0.9 * len(alike)
    assert not any(found[i] for i in found if i % 3 < 2)


def test_windows_of_equal_values():
    windows = compact_windows(np.full(80_000, 7, np.uint64), PASSAGE_SHINGLES)
    assert len(windows) == 80_000 - PASSAGE_SHINGLES + 1 and (windows[:, 0] == windows[:, 1]).all()
    assert len(compact_windows(np.arange(PASSAGE_SHINGLES - 1), PASSAGE_SHINGLES)) == 0


def test_tables_of_windows_give_their_space_back(spark):
    text = " ".join(prose(random.Random(3), 400))
    steps = Path(workspace_root(spark).removeprefix("file:")) / "clientela/steps"
    before = set(steps.glob("*"))
    remove_repeated_passages(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    kept = [spark.read.parquet(str(step)).columns for step in set(steps.glob("*")) - before]
    # Only windows that another document shares stay; those carry the first document's window too.
    assert kept and all("first" in columns for columns in kept if {"left", "at", "right"} <= set(columns))
