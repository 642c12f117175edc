"""Removal of passages that an earlier document already has.

Every word starts a suffix of its text. Suffixes are grouped by a prefix of the key of their first
words, as long as it takes for a group to fit into memory. Inside a group, suffixes that agree in
all of these words stand under one node; all but those of the first document are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm import windows


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words that ``gone`` marks and the white space between them; all else stays as it is."""
    start, end, _ = windows.word_spans(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    edges = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    first, last = start[edges[:-1] == 1].tolist(), end[edges[1:] == -1].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)]))


def remove_repeats(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` without the passages that a document of a smaller ``key`` has.

    A passage is any run of ``size`` words or more; it is cut out from its first word to its last.
    Documents are compared as they came in, not as they are left. The result has the columns
    ``key``, ``text`` (what stays, with its white space), ``n_words``, ``n_removed`` and ``other``, a
    struct of the remaining columns. A null text has no words and stays null. Rows without a ``key``
    come after all others and don't count as earlier than each other; rows with equal ids don't either.
    """
    total = windows.text_bytes(docs, text)
    bits = windows.fragment_bits(total)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (key, text)]
    blocks = docs.select(
        windows.id_blocks(docs, key, total).cast("int").alias("block"), F.col(key).alias("id"), F.col(text).alias("text"),
        (F.struct(*rest) if rest else F.struct(F.lit(None).cast("string").alias("none"))).alias("other"),
    )

    def send(group: tuple, table: pa.Table) -> pa.Table:
        keys, _, _ = windows.text_windows(windows.one_chunk(table["text"]).fill_null(""), size)
        return windows.send_keys(np.unique(keys), group[0].as_py(), bits)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # nulls come last
        texts = windows.one_chunk(table["text"])
        keys, n_windows, n_words = windows.text_windows(texts.fill_null(""), size)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        # Rows of one id are one document here; the number of the document grows with its id.
        ids = windows.one_chunk(table["id"])
        number = np.cumsum(np.append(False, ids[1:].fill_null(-1).to_numpy(False) != ids[:-1].fill_null(-1).to_numpy(False))[: len(ids)])
        document = np.repeat(number, n_windows)
        repeated = windows.read_flags(replies, distinct, bits)[which] | (document > document[first][which] if len(keys) else np.zeros(0, bool))
        kept, removed, at = [], [], 0
        for value, n, words in zip(texts, n_windows.tolist(), n_words.tolist()):
            left, n_gone = value.as_buffer().to_pybytes() if value.is_valid else None, 0
            starts = np.flatnonzero(repeated[at : at + n])
            at += n
            if len(starts):
                change = np.zeros(words + 1, np.int64)
                change[starts] += 1
                change[starts + size] -= 1
                gone = np.cumsum(change[:-1]) > 0
                left, n_gone = cut_words(left, gone), int(gone.sum())
            kept.append(left)
            removed.append(n_gone)
        return pa.table({
            key: table["id"], "text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "other": table["other"],
        })

    sent = blocks.select("block", "id", "text", "other").groupBy("block").applyInArrow(send, windows.SENT)
    replies = windows.earlier_keys(sent)
    kind, other = docs.schema[key].dataType.simpleString(), blocks.schema["other"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(remove, f"{key} {kind}, text string, n_words long, n_removed long, other {other}")
