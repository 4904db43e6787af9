"""Token ids of whole texts."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

_INSIDE_WHITE_SPACE = re.compile(r"\s (?:\s|\Z)")
_MOST_PARTS = 400_000
#: Where byte-level tokenizers split a text.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(model: dict) -> dict[bytes, int] | None:
    """The byte-pair model's tokens as bytes with their ids, or None where merges don't follow the ids."""
    vocabulary = model.get("vocab", {})
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model.get("merges", [])]
    if model.get("type") != "BPE" or merged != sorted(merged):
        return None
    # Printable bytes stand for themselves; the others are written as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    return {bytes(byte[letter] for letter in token): number for token, number in vocabulary.items()}


class Encoder:
    """Encodes texts with a tokenizer definition of the ``tokenizers`` library, special tokens as plain text.

    A byte-level tokenizer never joins the letters on both sides of a space, so each part between
    spaces is encoded once and then looked up.  Where its merges follow the ids, ``tiktoken`` encodes
    the parts, which is several times faster.  Texts with a space inside other white space, and other
    tokenizers, take the plain way.  The ids are the same.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        settings = json.loads(definition)
        split = settings.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self._by_part = bool(plain) and not settings.get("normalizer")
        self._parts: dict[str, bytes] = {}
        if self._by_part and (ranks := byte_ranks(settings["model"])):
            import tiktoken

            self._ids = tiktoken.Encoding("parts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(definition)
            tokenizer.encode_special_tokens = True
            self._ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, text: str) -> bytes:
        return array("I", self._ids(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers, little-endian."""
        if not self._by_part or _INSIDE_WHITE_SPACE.search(text):
            return self._encode(text)
        first, *parts = text.split(" ")
        new = set(parts).difference(self._parts)
        if len(self._parts) + len(new) > _MOST_PARTS:
            self._parts.clear()
            new = set(parts)
        for part in new:
            self._parts[part] = self._encode(" " + part)
        return self._encode(first) + b"".join(map(self._parts.__getitem__, parts))


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a Python worker, kept from task to task."""
    return Encoder(definition)
