"""A byte-level BPE vocabulary read from a tokenizer file, shared by the token operators."""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata

WHITE = "\t-\r \x85\xa0  -     　"
DEFAULT_FILE = "byte_bpe_50k.json"


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@functools.cache
def _ranges(kind: str) -> str:
    """The characters of a general category (``L`` or ``N``) as the inside of a character class."""
    out, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == kind
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(out)


@functools.cache
def word_pattern() -> re.Pattern:
    """Splits text into the words inside which tokens are merged.

    The classes are spelled out because ``re`` counts characters such as ``²`` as letters. They list
    hundreds of ranges, so runs of ASCII characters with nothing else behind them are tried first.
    """
    letter, digit = _ranges("L"), _ranges("N")
    ascii_only = "(?![^\\x00-\\x7f])"
    return re.compile(
        f" ?[A-Za-z]++{ascii_only}|'(?:[stmd]|re|ve|ll)| ?[\\x00-\\x08\\x0e-\\x1f!-/:-@\\[-`{{-\\x7f]++{ascii_only}| ?[0-9]++{ascii_only}"
        f"| ?[{letter}]+| ?[{digit}]+| ?[^{WHITE}{letter}{digit}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Vocabulary, merge table and special strings of one tokenizer file.

    Merged tokens must be numbered in merge order, as they are in byte-level vocabularies; a
    lower id then always merges first.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = spec["model"]["vocab"]
        self.special = special
        self.ids = {bytes(symbols[c] for c in word): i for word, i in vocab.items() if word not in special}
        self.bytes = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for data, i in self.ids.items():
            self.bytes[i] = data
        for text, i in special.items():
            self.bytes[i] = text.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}
        order = list(self.merges.values())
        if order != sorted(order):
            raise ValueError(f"{path}: merged tokens are not numbered in merge order")
        self.longest = max(map(len, self.ids))
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")

    @functools.cached_property
    def edges(self) -> tuple[list[list[tuple[int, int]]], list[list[tuple[int, int]]]]:
        """For each token, what stood at its right and at its left edge while it was merged.

        Each entry is a token and the id of the merge that ended it (``sys.maxsize``: none did).
        """
        right = [[(t, sys.maxsize)] for t in range(len(self.bytes))]
        left = [[(t, sys.maxsize)] for t in range(len(self.bytes))]
        for (a, b), t in self.merges.items():
            right[t] = [*right[b][:-1], (b, t), (t, sys.maxsize)]
            left[t] = [*left[a][:-1], (a, t), (t, sys.maxsize)]
        return right, left

    def first_crossing(self, a: int, b: int) -> int:
        """The first merge across the border of two neighbouring tokens, ``sys.maxsize`` if there is none.

        Merges happen in the order of their ids, equal ones from left to right. So a merge crosses
        the border when it comes before those that end the two tokens it takes.
        """
        right, left = self.edges
        first = sys.maxsize
        for x, x_ends in right[a]:
            for y, y_ends in left[b]:
                merged = self.merges.get((x, y))
                if merged is not None and merged < x_ends and merged <= y_ends and merged < first:
                    first = merged
        return first


@functools.cache
def load_bpe(path: str) -> ByteBpe:
    """The vocabulary, read once per process."""
    return ByteBpe(path)
