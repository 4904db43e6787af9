"""All stages on a small corpus, made up so that each stage has something to decide."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    chosen = random.Random(11)
    prose = lambda n: " ".join("".join(chosen.choice("abcdefghijk") for _ in range(6)) for _ in range(n))
    clean = {i: prose(120) for i in range(60)}
    # "zzyzx" stands for an insult.
    toxic = {100 + i: prose(30) + " zzyzx " + prose(30) for i in range(30)}
    passage, leak = prose(70), prose(40)
    special = {
        200: clean[0] + " more", 201: clean[1], 202: prose(80) + " " + passage, 203: passage + " " + prose(80),
        204: prose(50) + " " + leak, 205: "", 206: None,
    }
    texts = clean | toxic | special
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t)) for i, t in texts.items()]
    # One id has a clean and a leaked text, and some rows have no id.
    rows += [(204, prose(60), "en", "a", 1), (None, prose(60), "en", "a", 1), (None, leak, "en", "b", 1), (3, clean[3], "en", "b", len(clean[3]))]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, leak)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch_dir}/corpus/{name}.parquet")

    mixed = corpus_pipeline.run(spark, f"{scratch_dir}/corpus").collect()
    kept = {(r.doc_id, r.text) for r in mixed if r.text}
    ids = {i for i, _ in kept}
    assert not ids & (set(toxic) | {200, 201}) and ids <= set(clean) | {202, 203, 204, None}
    by_id = dict(kept)
    assert passage in by_id.get(202, passage) and passage not in by_id.get(203, "")
    assert not any(leak in text for _, text in kept)
    assert len({(r.doc_id, r.text, r.copy) for r in mixed}) == len(mixed) and max(r.copy for r in mixed) <= 3
    docs = spark.createDataFrame(*tables["documents"])
    left = {(r.doc_id, r.text) for r in corpus_pipeline.drop_contaminated(spark, docs, f"{scratch_dir}/corpus").collect()}
    assert left == {(r[0], r[1]) for r in rows if leak not in (r[1] or "")}
