"""A term counts less inside a quotation only, however long the quotation is."""

from __future__ import annotations

from clientela.llm.toxicity import Automaton, Lexicon, score_text


def test_quotations_longer_than_any_window():
    # The sentences are made up for the test.
    lexicon = Lexicon({"idiot": 0.99}, set(), set(), 0.1)
    score = lambda text: score_text(text, lexicon, Automaton(["idiot"]))[0]
    long = "all is well here " * 100
    cited, meant = score('they wrote "idiot" there'), score("you idiot")
    assert cited < 0.7 < meant
    assert score(f'"{long}" you idiot') == score(f'{long}" and "{long} you idiot') == meant
    assert score(f'"{long} idiot" there') == score(f'first line\n"{long} idiot') == cited
    assert score(f'"an open quotation\n{long} idiot') == meant
    assert score(f"{long} she said: idiot") == cited and score("she said:\nidiot") == meant
