"""Windows of words as 64-bit keys, and a way to find the keys that several blocks of documents share.

Blocks hold some megabytes of text each. A block sends each of its distinct keys once, to the task
that handles the key's part of the key order, and gets one bit back for each. So a window that
stands in very many documents costs no more than one key per block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docscan.session import new_work_dir

BLOCK_BYTES = 12_000_000  # text in a block
FRAGMENT_KEYS = 3_000_000  # keys that one task compares
CHUNK_BYTES = 1 << 20  # text whose words are coded at once
BASE, STEP = np.uint64(0x9E3779B97F4A7C15 | 5), np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later steps neither repeat it nor depend on an executor."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * STEP
    codes = (codes ^ (codes >> np.uint64(29))) * BASE
    return codes ^ (codes >> np.uint64(32))


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = np.ones((2, size), np.uint64)
    for table, b in zip(tables, (BASE, INVERSE)):
        np.cumprod(np.broadcast_to(b, size - 1), out=table[1:])
    return tuple(tables)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and text offsets of successive texts, about ``CHUNK_BYTES`` at once."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and how many words each text has."""
    inside = np.append(~WHITE[data], False)
    begins = inside & ~np.append(False, inside[:-1])
    begins[offsets[:-1]] = inside[offsets[:-1]]
    ends = ~inside[1:] | begins[1:]
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends & inside[:-1]) + 1
    return start, end, np.diff(np.searchsorted(start, offsets))


class SpanCodes:
    """Codes of any spans of some bytes, from running sums over them."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        up, self.down = _powers(1 << (max(len(data), CHUNK_BYTES) - 1).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(codes[data] * up[: len(data)]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def _window_keys(words: np.ndarray, counts: np.ndarray, size: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    keys = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        keys[: len(words) - j] = keys[: len(words) - j] * STEP + words[j:]
    first, windows = np.cumsum(counts) - counts, np.maximum(counts - size + 1, 0)
    valid = np.arange(len(words)) - np.repeat(first, counts) < np.repeat(windows, counts)
    if short:
        for n in range(1, size):
            at = first[counts == n]
            key = np.full(len(at), n, np.uint64)
            for j in range(n):
                key = key * STEP + words[at + j]
            keys[at], valid[at] = key, True
        windows = np.where(counts, np.maximum(windows, 1), 0)
    return mix(keys[valid]), windows


def text_windows(texts: pa.Array, size: int, short: bool = False, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all windows of ``size`` words, and how many windows and words each text has.

    Words are what stands between ASCII white space. ``short`` makes fewer words one window;
    ``lower`` ignores the case of ASCII letters.
    """
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    parts = []
    for data, offsets in text_chunks(texts):
        start, end, counts = word_spans(data, offsets)
        words = SpanCodes(data, codes)(start, end)
        parts.append((*_window_keys(words, counts, size, short), counts))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def block_count(size: int) -> int:
    return size // BLOCK_BYTES + 1


def id_blocks(docs: DataFrame, key: str, size: int) -> Column:
    """Numbers blocks of about equal row counts in the order of ``key``; equal ids share a block, nulls come last."""
    blocks = block_count(size)
    shares = [i / blocks for i in range(1, blocks)]
    found = docs.agg(F.percentile_approx(key, shares, 10 * blocks)).first()[0] if shares else []
    bounds = sorted(set(found or []))
    # The bounds in groups: a row is compared with the first of each group, then inside one group.
    step = int(len(bounds) ** 0.5) + 1
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    if not groups:
        return F.lit(0)
    below = lambda values: F.size(F.filter(values, lambda b: b < F.col(key)))
    group = below(F.lit([g[0] for g in groups]))
    inside = below(F.element_at(F.array(*map(F.lit, groups)), F.greatest(group, F.lit(1))))
    return F.when(F.col(key).isNull(), len(bounds)).otherwise(F.greatest(group - 1, F.lit(0)) * step + inside)


def fragment_bits(size: int) -> int:
    """How many leading bits of a key name its fragment, so that no fragment holds too many keys."""
    return max(size // 6 // FRAGMENT_KEYS, 1).bit_length()


def _fragment_edges(keys: np.ndarray, bits: int) -> list[int]:
    """Where each fragment's keys begin among sorted ones, and where the last end."""
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(keys)]


def send_keys(keys: np.ndarray, block: int, bits: int) -> pa.Table:
    """The distinct keys of a block, sorted, as one message to each fragment."""
    edges = _fragment_edges(keys, bits)
    parts = [(f, keys[a:b].tobytes()) for f, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table({"fragment": pa.array([f for f, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()), "keys": pa.array([k for _, k in parts], pa.binary())})


SENT = "fragment int, block int, keys binary"
REPLIES = "block int, fragment int, flags binary"


def earlier_keys(sent: DataFrame) -> DataFrame:
    """For each message a flag per key: whether a block of a lower number has it too."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("block")
        parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        flags = np.zeros(len(keys), bool)
        flags[order[1:]] = keys[order][1:] == keys[order][:-1]
        flags = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": table["block"], "fragment": table["fragment"], "flags": pa.array(flags, pa.binary())})

    return sent.groupBy("fragment").applyInArrow(compare, REPLIES)


def read_flags(replies: pa.Table, keys: np.ndarray, bits: int) -> np.ndarray:
    """The flags of a block's distinct, sorted keys, from all fragments' replies."""
    flags = np.zeros(len(keys), bool)
    first = _fragment_edges(keys, bits)
    for fragment, packed in zip(replies["fragment"].to_pylist(), replies["flags"]):
        a, b = first[fragment], first[fragment + 1]
        flags[a:b] = np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=b - a)
    return flags


COUNTED = "fragment int, block int, keys binary, uses binary"
TOTALS = "block int, fragment int, uses binary"
MOST_USES = np.iinfo(np.uint16).max  # more are counted as so many


def send_uses(keys: np.ndarray, uses: np.ndarray, block: int, bits: int) -> pa.Table:
    """As :func:`send_keys`, with how many documents of the block have each key.

    Only the 32 bits after those that name the fragment are sent, half of a key. Fewer than one key in a
    thousand has these in common with another one and is counted together with it.
    """
    short, uses = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32), np.minimum(uses, MOST_USES).astype(np.uint16)
    edges = _fragment_edges(keys, bits)
    filled = [(f, a, b) for f, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    parts = lambda values: pa.array([values[a:b].tobytes() for _, a, b in filled], pa.binary())
    return pa.table({"fragment": pa.array([f for f, *_ in filled], pa.int32()), "block": pa.array([block] * len(filled), pa.int32()), "keys": parts(short), "uses": parts(uses)})


def total_uses(sent: DataFrame) -> DataFrame:
    """For each message of :func:`send_uses` how many documents of all blocks have each key: never too few."""

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), np.uint32) for k in table["keys"]]
        keys, uses = np.concatenate(parts), np.concatenate([np.frombuffer(u.as_buffer(), np.uint16) for u in table["uses"]])
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        sums = np.minimum(np.add.reduceat(uses[order], np.flatnonzero(new), dtype=np.int64), MOST_USES)
        totals = np.empty(len(keys), np.uint16)
        totals[order] = sums[np.cumsum(new) - 1]
        totals = [t.tobytes() for t in np.split(totals, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": table["block"], "fragment": table["fragment"], "uses": pa.array(totals, pa.binary())})

    return sent.groupBy("fragment").applyInArrow(add, TOTALS)


def read_uses(replies: pa.Table, keys: np.ndarray, bits: int) -> np.ndarray:
    """The totals for a block's distinct, sorted keys, from all fragments' replies."""
    uses = np.zeros(len(keys), np.uint16)
    first = _fragment_edges(keys, bits)
    for fragment, totals in zip(replies["fragment"].to_pylist(), replies["uses"]):
        uses[first[fragment] : first[fragment + 1]] = np.frombuffer(totals.as_buffer(), np.uint16)
    return uses


def one_chunk(column: pa.ChunkedArray) -> pa.Array:
    """A table's column as one array."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
