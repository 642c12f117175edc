"""Token counts of every prefix of a text, by dynamic programming over its prefixes.

The last token of a prefix is the one vocabulary entry that ends there and does not merge with
the last token of what stands before it. So the count of a prefix follows from a shorter prefix,
and one pass over a text gives the exact count at every position. Truncation and budget questions
are then look-ups: no text is encoded again.
"""

from __future__ import annotations

import functools
import re
import sys
from array import array
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.bpe import WHITE, ByteBpe, load_bpe, tokenizer_file, word_pattern

# Words and token pairs whose results one Python worker remembers (about 100 MB).
CACHED = 1 << 18
SPACES = re.compile(f"[{WHITE}]{{2,}}(?=[^{WHITE}])")


class PrefixCounter:
    """Counts the tokens of every prefix of a text."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.split = word_pattern().findall
        self.tokens = ahocorasick.Automaton()
        for data, token in bpe.ids.items():
            self.tokens.add_word(data.decode("latin-1"), (token, len(data)))
        self.tokens.make_automaton()
        self.steps = functools.lru_cache(CACHED)(self._steps)
        self.apart = functools.lru_cache(CACHED)(self._apart)

    def word(self, data: bytes) -> list[int]:
        """Token count of every byte prefix of a word, the empty one included."""
        counts, last, apart, solved = [0], [-1], self.apart, 0
        # Tokens that end at each position, the longest first; exactly one of them fits.
        for end, (token, size) in self.tokens.iter(data.decode("latin-1")):
            if end == solved:
                start = end + 1 - size
                if not start or apart(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    solved += 1
        return counts

    def _apart(self, before: int, token: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        return self.bpe.first_crossing(before, token) == sys.maxsize

    def _steps(self, word: str) -> bytes:
        """By how much each character of a word changes the token count, as 32-bit integers."""
        data = word.encode()
        counts = self.word(data)
        if len(data) != len(word):
            starts = [i for i, b in enumerate(data) if b & 0xC0 != 0x80]
            counts = [counts[i] for i in [*starts, len(data)]]
        if word in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut after its first letter, a contraction is a quote and a word
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        counts = np.cumsum(np.frombuffer(b"".join(map(self.steps, self.split(text))), np.int32), dtype=np.int32)
        for run in SPACES.finditer(text):
            # The last space of a run goes with the next word; a prefix that ends there keeps the run whole.
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = before + np.frombuffer(self.steps(run[0]), np.int32).sum()
        return counts

    def text(self, text: str) -> np.ndarray:
        """``counts[i]``: tokens of ``text[: i + 1]``; special strings count as one token."""
        parts, base, at = [], 0, 0
        for special in self.bpe.special_pattern.finditer(text):
            counts = self._plain(text[at : special.end() - 1]) + base
            before = counts[special.start() - at - 1] if special.start() > at else base
            base, at = int(before) + 1, special.end()
            parts += [counts, np.array([base], np.int32)]
        return np.concatenate([*parts, self._plain(text[at:]) + base]) if parts else self._plain(text)


@functools.cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(load_bpe(path))


def count_tokens(docs: DataFrame, budget: int = 1024, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", keep_prefixes: bool = False) -> DataFrame:
    """One row per input row: ``key``, ``n_bytes``, ``n_tokens`` and ``budget_chars``.

    ``budget_chars`` is the length in characters of the longest prefix of at most ``budget``
    tokens. ``keep_prefixes`` adds ``prefix_tokens``, the count at every character, from which any
    other budget or cut can be answered later. A null text counts as empty; a null key and
    repeated rows are kept as they are. Other columns of ``docs`` are not read.
    """
    path = tokenizer_file(tokenizer)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long, budget_chars long"

    def count(batches):
        counter = _counter(path)
        for batch in batches:
            tokens, fits, prefixes = [], [], []
            for value in batch["text"]:
                counts = counter.text(value.as_py())
                within = np.flatnonzero(counts <= budget)
                tokens.append(int(counts[-1]) if len(counts) else 0)
                fits.append(int(within[-1]) + 1 if len(within) else 0)
                if keep_prefixes:
                    prefixes.append(counts)
            size = pc.binary_length(batch["text"]).cast(pa.int64())
            columns = {key: batch["key"], "n_bytes": size, "n_tokens": pa.array(tokens, pa.int64()), "budget_chars": pa.array(fits, pa.int64())}
            if keep_prefixes:
                columns["prefix_tokens"] = pa.array(prefixes, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(count, schema + (", prefix_tokens array<int>" if keep_prefixes else ""))
