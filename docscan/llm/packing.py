"""Cost-balanced packing of tokenised documents into training sequences."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.bpe import load_bpe, tokenizer_file

# Tokens that a task packs at once (8 MB); each such group leaves no padding.
GROUP_TOKENS = 2_000_000
END_ID = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    bpe = load_bpe(path)
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=bpe.ids, special_tokens=bpe.special)


def attention_cost(length, size: int):
    """Estimated work on a piece: linear layers, plus attention, which is quadratic in its length."""
    return length + length * length / size


def assign(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts; returns (document, start, length, sequence, offset).

    There are as many sequences of ``size`` tokens as the documents fill, and the rest goes to
    sequences of a power of two each, which need no padding either. Longest first, each document
    goes whole to the sequence of lowest cost that has room for it. Only when none has, it is cut
    to fill the one with most room. Documents beyond ``size`` first fill sequences of their own.
    """
    total = int(lengths.sum())
    room = np.array([size] * (total // size) + [1 << b for b in reversed(range(size.bit_length())) if total % size >> b & 1])
    limit, cost, placed = room.copy(), np.zeros(len(room)), []
    whole = 0
    for doc in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[doc]) - size + 1, size):
            placed.append((doc, start, size, whole, 0))
            room[whole] = 0
            whole += 1
    rest = lengths % size
    for doc in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        left, end = int(rest[doc]), int(lengths[doc])
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[to]))
            placed.append((doc, end - left, length, to, int(limit[to] - room[to])))
            room[to] -= length
            cost[to] += attention_cost(length, size)
            left -= length
    return placed


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` tokens (a power of two).

    A document's tokens are its ids and then ``END_ID``; a null or empty text is that one id. Each
    row is a piece: ``key``, ``start`` and ``length`` within the document, its ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, and its place: ``sequence_id`` and ``offset``.
    Each task packs the documents it reads in groups of about ``GROUP_TOKENS``, so nothing is
    shuffled and a repeated task gives the same sequences. Repeated rows are separate documents;
    null keys are kept; other columns aren't read.
    """
    if size & (size - 1):
        raise ValueError("the sequence size must be a power of two")
    path = tokenizer_file(tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches):
        encode, first = _encoding(path).encode_to_numpy, TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def flush():
            nonlocal keys, ids, held, first
            lengths = np.array([len(i) for i in ids])
            doc, start, length, sequence, offset = np.array(assign(lengths, size), np.int64).T
            pieces = [ids[d][s : s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            batch = pa.RecordBatch.from_pydict({
                key: pa.concat_arrays(keys).take(pa.array(doc)),
                "start": start, "length": length, "ids": pa.array(pieces, pa.binary()), "doc_tokens": lengths[doc],
                "sequence_id": sequence + first, "offset": offset,
            })
            first += int(sequence.max()) + 1
            keys, ids, held = [], [], 0
            return batch

        for batch in batches:
            begun = 0
            for row, value in enumerate(batch["text"]):
                tokens = np.append(encode(value.as_py(), allowed_special="all"), END_ID).astype("<u4")
                ids.append(tokens)
                held += len(tokens)
                if held >= GROUP_TOKENS:
                    keys.append(batch["key"][begun : row + 1])
                    begun = row + 1
                    yield flush()
            if begun < len(batch):
                keys.append(batch["key"][begun:])
        if ids:
            yield flush()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(pack, f"{key} {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
