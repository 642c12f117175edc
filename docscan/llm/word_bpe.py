"""Token ids of vocabularies that mark word ends and drop white space."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from docscan.llm.bpe import _byte_symbols

DEFAULT_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Up to here, characters stay as they are when they are normalised.
LATIN_END = 0x300
NOT_LATIN = re.compile(f"[^\\x00-{chr(LATIN_END - 1)}]")


def _latin(kind: str) -> str:
    """The Latin characters of a general category (``L``, ``N``), and their white space for ``Z``."""
    inside = lambda c: c.isspace() and c not in "\x1c\x1d\x1e\x1f" if kind == "Z" else unicodedata.category(c)[0] == kind
    return "".join(c for c in map(chr, range(LATIN_END)) if inside(c))


LETTER, DIGIT, WHITE = map(_latin, "LNZ")
WORDS = re.compile(f"[a-z]++(?![^\\x00-\\x7f])|'(?:[stmd]|re|ve|ll)|[{LETTER}]+|[{DIGIT}]|[^{WHITE}{LETTER}{DIGIT}]+")


class WordBpe:
    """Encodes whole texts as the tokenizers library does with the file at ``path``, without adding tokens.

    Latin texts are cut into words here and merged by a faster library. All others, and those that
    may hold special strings, go to the tokenizers library itself.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        symbols = _byte_symbols()
        # A space stands for the word end: no word holds one, and it joins the last byte before any other merge.
        to_bytes = lambda word: bytes(symbols[c] for c in word.removesuffix(WORD_END)) + b" " * word.endswith(WORD_END)
        ranks = {to_bytes(word): i for word, i in vocab.items()}
        self.merge = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def encode(self, text: str) -> np.ndarray:
        if NOT_LATIN.search(text) or "<|" in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        words = WORDS.findall(text.lower())
        return self.merge(" ".join(words) + " ") if words else np.zeros(0, "<u4")


@functools.cache
def load_word_bpe(path: str | None = None) -> WordBpe:
    """The vocabulary at ``path``, or the 49k one in the folder that TOKENIZER_DIR names, read once per process."""
    return WordBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
