"""Token ids of texts, as little-endian 32-bit bytes, with a bounded memory of words already encoded."""

from __future__ import annotations

import json
import os
import re

import numpy as np

# the split pattern that byte-level BPE vocabularies of this kind are trained with
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 250_000
LONGEST_REMEMBERED = 40

_ENCODERS: dict[str, Encoder] = {}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _load(path: str):
    """A fast encoder with the vocabulary and special tokens of a byte-level ``tokenizer.json``.

    Its ids are those of the ``tokenizers`` library, which takes several times
    as long for short texts. In the file, each byte of a token is written as a
    printable character: itself if printable, else the next free one from 256.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class Encoder(dict):
    """Maps a word to the ids of the word with a space before it.

    A byte-level tokenizer always starts a new piece at a single space between
    two other characters, so a text can be cut there and each part encoded by
    itself. Most parts are words seen before.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = _load(path)
        self.special = sorted(self.model.special_tokens_set)

    def ids(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.ids(" " + word)
        if len(self) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null or empty text."""
        if not text:
            return b""
        if any(mark in text for mark in self.special):
            return np.array(self.model.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        if DOUBLE_SPACE.search(text) or text[0] == " " or text[-1] == " ":
            first, *rest = LONE_SPACE.split(text)
        else:
            first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
