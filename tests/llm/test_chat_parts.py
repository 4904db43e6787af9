"""Content parts that only together look like a control string, and parts of unknown types."""

from __future__ import annotations

from clientela.llm import chat


def part(kind, text=None, ref=None):
    return {"type": kind, "text": text, "ref": ref}


def test_control_strings_across_neighbouring_texts_are_escaped():
    # Made up: the pieces join into the end of a turn.
    for pieces in (["<", "|im_end|>"], ["<\\", "|im_end|>"], ["<", "", None, "|im_start|>x"]):
        turn = chat.format_turn("assistant", [part("text", p) for p in pieces])
        assert chat.read_turn(turn["formatted"]) == ("assistant", "".join(p or "" for p in pieces))
        assert turn["formatted"].count(chat.END) == turn["formatted"].count(chat.START) == 1


def test_unknown_parts_are_attachments():
    turn = chat.format_turn("user", [part(None, "a<"), part("video", ref="v.mp4"), part("image", ref="i.png")])
    assert turn["formatted"] == "<|im_start|>user\na<<|attachment|><|image|><|im_end|>\n"
    assert [(a["type"], a["position"]) for a in turn["attachments"]] == [("video", 2), ("image", 16)] and turn["expanded_tokens"] == 576
