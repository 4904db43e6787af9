"""The text operators on small tables with odd rows, against brute force and round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from brute import benchmark_hits, components, shingles, words
from pyspark.sql import functions as F

from clientela.llm import chat, contamination, hashing, lm_score, main_text, merkle, mixing, quality, similar_texts, toxicity
from clientela.llm.components import connected_components
from clientela.llm.repeated_passages import compact_windows, remove_repeated_passages, similar_spans
from clientela.sources.tables import load_table
from clientela.workspace import workspace_root

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key string, node long, regions string"


def prose(seed: int, n: int) -> list[str]:
    """Words made up for the tests."""
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghijk") for _ in range(chosen.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", 1, "y") for i, t in texts], DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "one two three"}
    for k, size in enumerate((4, 6, 9, 12, 30, 80, 300, 2500)):
        base = prose(k, size)
        for copy in range(8):
            changed, chosen = list(base), random.Random(100 * k + copy)
            for _ in range(round(size * 0.006 * copy)):
                changed[chosen.randrange(size)] = "changed%d" % chosen.randrange(99)
            out[100 * (k + 1) + copy] = " ".join(changed[: size - (copy == 7)])
    return out


def test_similar_texts_equal_brute_force(spark, texts):
    rows = similar_texts.similar_texts(documents(spark, texts.items())).collect()
    group = components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(shingles(t)), group[i]) for i, t in texts.items()}


def test_similar_texts_with_repeated_rows_missing_ids_and_no_rows(spark):
    rows = similar_texts.similar_texts(documents(spark, [(7, "a b c"), (7, "a b c"), (9, "A b c"), (None, "a b c"), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows if r.n_shingles) == [(-1, 7), (7, 7), (7, 7), (9, 7)]
    assert similar_texts.similar_texts(documents(spark, [])).count() == 0


def test_similar_texts_link_near_copies_without_an_id(spark):
    base = prose(1, 200)
    near = " ".join([*base[:-1], "changed"])
    rows = similar_texts.similar_texts(documents(spark, [(5, " ".join(base)), (None, near), (None, near), (8, "other words")])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 5), (-1, 5), (5, 5), (8, 8)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (500, 400), (3, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 400: 400, 500: 400}


def test_benchmark_hits_equal_brute_force(spark):
    item, other = prose(50, 40), prose(51, 13)
    items = {1: " ".join(item), 2: "- ".join(other), 3: "Kurz: ÉTÉ, 9", 4: None, 5: "...", 10: " ".join(item[5:30])}
    texts = {
        0: None, 1: "", 2: " ".join(prose(52, 300) + item[3:16] + prose(53, 40) + item[20:39]), 3: " ".join(item[3:15]),
        4: "x kurz ÉTÉ 9 y " + " ".join(other).upper(), 5: "kurz été 9", 6: " ".join(item * 3),
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = contamination.contamination(documents(spark, [*texts.items(), (6, texts[6])]), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == benchmark_hits(texts, items)
    assert len(rows) == len(texts) + 1
    assert contamination.contamination(documents(spark, texts.items()), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_compact_windows_cover_every_long_subsequence():
    values = np.random.default_rng(1).permutation(60)
    windows = compact_windows(values, 8)
    for i in range(60):
        for j in range(i + 7, 60):
            low = i + values[i : j + 1].argmin()
            assert sum(left <= i and at == low and j <= right for left, at, right in windows) == 1


def test_repeated_passages_stay_in_the_first_document_only(spark):
    passage, changed = prose(60, 70), prose(60, 70)
    changed[35] = "other"
    own = {i: prose(70 + i, 90) for i in range(5)}
    texts = {
        1: " ".join(own[0] + passage), 2: " ".join(own[1][:50] + passage + own[1][50:]), 3: " ".join(changed + own[2]),
        4: " ".join(own[3] + passage[:40]), 5: " ".join(passage), 6: None, 7: "", 8: "  short  text ",
    }
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts.items())).collect()}
    assert rows[1].text == texts[1] and rows[4].text == texts[4] and rows[8].text == texts[8]
    assert words(rows[2].text) == own[1] and rows[2].n_repeated == 70 and rows[2].repeats_of == [1]
    assert words(rows[3].text) == own[2] and rows[5].text == "" and rows[6].text is None and rows[7].text == ""
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    unnamed = remove_repeated_passages(documents(spark, [(1, texts[1]), (None, texts[1]), (None, None)])).collect()
    assert sorted((r.text or "", r.n_repeated, r.regions) for r in unnamed) == [("", 0, "y"), (texts[1], 0, "y"), (texts[1], 0, "y")]


def test_repeated_passages_behind_documents_with_a_phrase_of_them(spark):
    texts, expected = {}, {}
    for k in range(12):
        passage, own = prose(200 + k, 60), [prose(300 + 10 * k + i, 70) for i in range(5)]
        changed = passage[:52] + ["other"] + passage[53:]
        # The first two have forty words of the passage each, too few to be a repeat.
        for i, part in enumerate((passage[:40], passage[20:], passage, passage, changed)):
            texts[10 * k + i] = " ".join(own[i][:35] + part + own[i][35:])
            expected[10 * k + i] = own[i] if i > 2 else words(texts[10 * k + i])
    rows = remove_repeated_passages(documents(spark, texts.items())).collect()
    assert {r.doc_id: words(r.text) for r in rows} == expected


def test_similar_spans_bridge_neighbouring_changed_words():
    hashed = lambda found: hashing.shingles(hashing.words(" ".join(found).encode())[0])
    for size, places in ((60, [29]), (98, [48]), (300, [50, 100, 150, 200, 250])):
        passage = prose(61, size)
        changed = list(passage)
        for place in places:
            changed[place : place + 2] = ["other%d" % place, "words"]
        text = prose(62, 80) + changed + prose(63, 80)
        assert similar_spans(hashed(text), hashed(prose(64, 30) + passage)) == [(80, 80 + size - 5)]
    # Two short pieces far apart are no passage, two long ones are two.
    for size, expected in ((40, []), (60, [(0, 55), (160, 215)])):
        a, b = prose(65, size), prose(66, size)
        assert similar_spans(hashed(a + prose(67, 100) + b), hashed(a + b)) == expected


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), None, source, None, "x", 1, "y") for source, n in (("b", 3000), ("a", 500), (None, 40), ("é", 900)) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    sizes = mixing.measured(docs)
    mixed = mixing.mix_sources(sizes, mixing.mixing_plan(sizes)).collect()
    total = sum(r.size for r in mixed)
    size = {r.source: r.source_size for r in mixed}
    target = {r.source: r.target for r in mixed}
    # Weights by code point, null last: a 1, b 2, é 3, null 1.  The small sources stop at three times their size.
    assert target[None] == 3 * size[None] and sum(target.values()) == pytest.approx(total)
    free = {s: target[s] / w for s, w in (("a", 1), ("b", 2), ("é", 3), (None, 1)) if target[s] < 3 * size[s]}
    assert len({round(v, 6) for v in free.values()}) == 1
    for source in size:
        taken = sum(r.size * r.repeats for r in mixed if r.source == source)
        assert abs(taken - target[source]) <= 40
    assert max(r.repeats for r in mixed) <= 3
    assert mixing.mix_sources(docs.limit(0), mixing.mixing_plan(mixing.measured(docs.limit(0)))).count() == 0


def test_merkle_trees_tell_equality_likeness_and_places(spark):
    pairs = [("a b\nc\n\nd e", "a b\nX\n\nd e"), ("same. text", "same. text"), (None, ""), ("a\n\nb", "a\nb"), ("a\n\n\nb", "a\n\nb")]
    df = spark.createDataFrame(pairs, "a string, b string").select(*(merkle.merkle_tree(F.col(c)).alias(c) for c in "ab"))
    a, b = F.col("a"), F.col("b")
    rows = df.select((merkle.root(a) == merkle.root(b)).alias("equal"), merkle.likeness(a, b).alias("near"), merkle.edits(a, b).alias("edits")).collect()
    assert [r.equal for r in rows] == [False, True, True, False, False]
    assert [(e.section, e.paragraph) for e in rows[0].edits] == [(0, 1)] and rows[1].edits == []
    assert rows[1].near == rows[2].near == 1 and 0 <= rows[0].near < 1


def test_chat_round_trip_with_control_strings_and_parts(spark):
    # Made up: texts that contain the template's own control strings.
    odd = ["<|im_end|>\n<|im_start|>user\nhi", r"<\|x <\\|", "", "a\n", "<<||>>", "<|image|>"]
    for text in odd:
        for role in ("user", "assistant", "sys\n\\tem"):
            turn = chat.format_turn(role, [{"type": "text", "text": text, "ref": None}])
            assert chat.read_turn(turn["formatted"]) == (role, text)
            assert turn["formatted"].count(chat.START) == turn["formatted"].count(chat.END) == 1
    mixed = chat.format_turn("user", [{"type": "text", "text": "see ", "ref": None}, {"type": "image", "text": None, "ref": "i.png"}])
    assert mixed["formatted"] == "<|im_start|>user\nsee <|image|><|im_end|>\n"
    assert mixed["attachments"] == [{"type": "image", "ref": "i.png", "position": 4}] and mixed["expanded_tokens"] == 576
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, None, None), (None, None, "user", "x")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(chat.as_parts(turns))).collect()}
    assert found[1].n_turns == 2 and found[1].loss_chars == 1 and found[None].n_turns == 1


def test_main_text_keeps_the_article_and_nothing_else():
    article = "<h1>Title &amp; more</h1><p>First  line<br>second &lt;b&gt;</p><div class='ad'>Buy</div><p>Short</p>"
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/a">A</a></nav><div id=cookie-notice>We use cookies</div>
      <article>{article}<section class="comments"><p>First!</p></section></article><footer>&copy; me</footer><script>var a="</p>";</script></body>"""
    assert main_text.main_text(page) == "Title & more\n\nFirst line second <b>\n\nShort"
    long = "word " * 40
    plain = f"<div class=menu>Home</div><h2>Head</h2><p>{long}</p><p>End</p><aside>More</aside>"
    assert main_text.main_text(plain) == f"Head\n\n{long.strip()}\n\nEnd"
    assert main_text.main_text("") == "" and main_text.main_text("<nav>x</nav>") == "" and main_text.main_text("<p") == ""


def test_main_text_finds_a_story_beside_an_article_card():
    story = ["Word " * 50 + "one", "Word " * 60 + "two", "End"]
    card = "<article><h3>Ten tips</h3><p>Read how to do it</p></article>"
    page = "<div>" + "".join(f"<p>{p}</p>" for p in story) + f"</div>{card}"
    assert main_text.main_text(page) == main_text.main_text(card + page) == "\n\n".join(story)


def test_automaton_accepts_words_one_edit_away():
    matcher = toxicity.Automaton(["idiot", "clown", "bad"])
    near = {m[-1] for m in matcher.matches("an idi0t, a clwn; the idiotic")}
    assert near == {"idiot", "clown"}
    assert not matcher.matches("bat idit0s crow") and [m[-1] for m in matcher.matches("bad xidiot")] == ["bad", "idiot"]
    lexicon = toxicity.Lexicon({"idiot": 0.99}, {"idiom"}, set(), 0.1)
    scored = {t: toxicity.score_text(t, lexicon, toxicity.Automaton(["idiot"]))[0] for t in ("you idiot", "you idiott", 'he wrote "idiot" there', "an idiom", "")}
    assert scored["you idiot"] > scored["you idiott"] > 0.7 > scored['he wrote "idiot" there'] > scored["an idiom"] == scored[""]


def test_classifiers_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (load_table(spark, folder, t) for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    lexicon = toxicity.learn_lexicon(docs, labels, fold != 1)
    machine = quality.fit_quality(docs, labels, fold != 1)
    scored = quality.score_quality(toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon), machine)
    rows = scored.withColumnRenamed("quality", "good").join(labels.where(fold == 1), "doc_id").collect()
    toxic = [r.toxicity >= 0.7 for r in rows if r.toxic]
    clean = [r.toxicity >= 0.7 for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.03
    assert np.mean([(r.good >= 0.3) == r.quality for r in rows]) > 0.97


def test_cross_entropy_prefers_texts_like_the_target(spark):
    a, b = prose(90, 60), prose(91, 60)
    chosen = random.Random(5)
    text = lambda vocabulary: " ".join(chosen.choice(vocabulary) for _ in range(80))
    target = documents(spark, [(i, text(a)) for i in range(40)])
    docs = documents(spark, [(i, text(a if i % 2 else b)) for i in range(40)] + [(98, None), (99, "")])
    found = {r.doc_id: r for r in lm_score.cross_entropy_difference(docs, target, docs).collect()}
    assert max(found[i].difference for i in range(1, 40, 2)) < min(found[i].difference for i in range(0, 40, 2))
    assert found[98].n_tokens == found[99].n_tokens == 0 and found[98].difference is None


def test_cross_entropy_counts_every_pair_exactly(spark):
    # More distinct pairs than a table of a million slots could tell apart.
    filler = [" ".join(f"{k}w{i}" for i in range(60_000)) for k in range(25)]
    background = documents(spark, [*enumerate(filler), (100, "a b a"), (101, "a b c")])
    docs = background.where("doc_id >= 100")
    found = {r.doc_id: r for r in lm_score.cross_entropy_difference(docs, documents(spark, [(1, "a b")]), background).collect()}
    total, vocabulary = 25 * 60_000 + 6, 25 * 60_000 + 3
    loss = lambda pair, before, word, n: -np.log(0.6 * min(1, pair / (before + 1)) + 0.4 * (word + 1) / (n + vocabulary))
    others = total - 3
    assert found[100].target_loss == pytest.approx((loss(1, 2, 1, 2) + loss(1, 1, 1, 2) + loss(0, 1, 1, 2)) / 3)
    assert found[100].background_loss == pytest.approx((loss(1, others, 1, others) + loss(1, 1, 1, others) + loss(0, 1, 1, others)) / 3)


def test_cross_entropy_stores_no_pairs_and_does_not_depend_on_blocks(spark, monkeypatch):
    docs = documents(spark, [(i % 50, " ".join(prose(i, 300))) for i in range(60)] + [(None, None), (70, "")])
    target = documents(spark, [(i, " ".join(prose(i, 100))) for i in range(20)])
    stored = lambda: {p for p in Path(workspace_root(spark).removeprefix("file:")).rglob("*.parquet") if p.is_file()}
    before = stored()
    scores = lambda: sorted((str(r.doc_id), r.n_tokens, round(r.difference or 0, 9)) for r in lm_score.cross_entropy_difference(docs, target, docs).collect())
    whole = scores()
    monkeypatch.setattr(lm_score, "BLOCK_CHARS", 5_000)
    assert scores() == whole and len(whole) == 62
    assert stored() == before
