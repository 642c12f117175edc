"""Packing of whole documents into few training sequences by a grouping genetic algorithm.

Documents are dealt into groups of bounded size, and each group is packed on its own. A group that
best fit alone packs into the fewest possible sequences is finished. For every other one, several islands
each breed a population of packings, and after each round every island's best packing moves on to
the next island. All rounds are Spark jobs over the groups that are still open.
"""

from __future__ import annotations

import bisect
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read
from docscan.llm.word_bpe import load_word_bpe

END_ID = 1
GROUP_PIECES = 30_000  # pieces packed together; a packing takes 120 KB
ISLANDS, ROUNDS = 3, 3
POPULATION, CHILDREN = 6, 25  # packings an island keeps, and those it breeds in a round


def cut_documents(docs: DataFrame, size: int = 4096, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each document, in pieces of ``size`` where it is longer: ``key, piece, start, length, ids``.

    ``ids`` holds little-endian 32-bit integers, ``END_ID`` last. A null or empty text is that one id.
    Repeated rows are separate documents; null keys are kept; other columns aren't read.
    """

    def cut(batches):
        encode = load_word_bpe(tokenizer).encode
        for batch in batches:
            rows, starts, pieces = [], [], []
            for row, value in enumerate(batch["text"]):
                ids = np.append(encode(value.as_py()), END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    rows.append(row)
                    starts.append(start)
                    pieces.append(ids[start : start + size].tobytes())
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_pydict({
                key: batch["key"].take(pa.array(rows, pa.int64())), "piece": (start // size).astype(np.int32), "start": start,
                "length": np.array([len(p) // 4 for p in pieces], np.int64), "ids": pa.array(pieces, pa.binary()),
            })

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"{key} {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary")


def fewest(lengths: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can go below.

    For every cut ``k`` up to half a sequence: pieces above ``size - k`` take a sequence each, and so do
    those above half; what else is longer than ``k`` must fit beside the latter or needs further ones.
    """
    count = np.bincount(lengths, minlength=size + 1)
    n, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(size + 1)))
    k = np.arange(size // 2 + 1)
    half = size // 2 + 1
    alone, large = n[-1] - n[size - k + 1], n[size - k + 1] - n[np.minimum(half, size - k + 1)]
    beside = large * size - (total[size - k + 1] - total[np.minimum(half, size - k + 1)])
    small = total[half] - total[k]
    return int((alone + large + np.maximum(-((beside - small) // size), 0)).max())


def fit_best(items: np.ndarray, lengths: np.ndarray, size: int, place: np.ndarray, room: list[int]) -> None:
    """Puts ``items`` in turn into the sequence that they leave least room in, opening new ones where none has room."""
    by_room: dict[int, list[int]] = {}
    free = 0  # bit r: a sequence with room for r tokens exists
    for sequence, left in enumerate(room):
        if left:
            by_room.setdefault(left, []).append(sequence)
            free |= 1 << left
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        wide = free >> length
        if wide:
            left = length + (wide & -wide).bit_length() - 1
            sequence = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
        else:
            left, sequence = size, len(room)
            room.append(size)
        place[item] = sequence
        left -= length
        room[sequence] = left
        if left:
            by_room.setdefault(left, []).append(sequence)
            free |= 1 << left


def pack_in_order(order: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence of each piece after best fit in the given order."""
    place = np.empty(len(lengths), np.int32)
    fit_best(order, lengths, size, place, [])
    return place


def swap_in(displaced: np.ndarray, lengths: np.ndarray, place: np.ndarray, room: list[int], rng: np.random.Generator) -> np.ndarray:
    """Fills sequences up by exchanging a document for a longer displaced one, as far as it has room; returns who is displaced then."""
    waiting = sorted(zip(lengths[displaced].tolist(), displaced.tolist()))
    inside = np.flatnonzero(place >= 0)
    inside = rng.permutation(inside[np.array(room)[place[inside]] > 0])
    for item, length, sequence in zip(inside.tolist(), lengths[inside].tolist(), place[inside].tolist()):
        at = bisect.bisect_right(waiting, (length + room[sequence], len(place))) - 1
        if at >= 0 and waiting[at][0] > length:
            longer, other = waiting.pop(at)
            place[other], place[item] = sequence, -1
            room[sequence] += length - longer
            bisect.insort(waiting, (length, item))
    return np.array([item for _, item in reversed(waiting)], np.int64)


def cross(first: np.ndarray, second: np.ndarray, lengths: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with whole sequences of both parents.

    A choice of the second parent's fullest sequences is taken over. Sequences of the first that hold
    any of their documents are dissolved, and so are some of its emptiest ones. The documents that
    this displaces are exchanged for shorter ones where that fills a sequence up, and what is left
    goes, longest first, where it fits best.
    """
    fill = np.bincount(second, lengths).astype(int)
    fullest = np.argsort(-fill, kind="stable")[: len(fill) // 2 + 1]
    injected = np.zeros(len(fill), bool)
    injected[rng.choice(fullest, rng.integers(1, len(fullest) // 8 + 2), replace=False)] = True
    taken = injected[second]
    fill = np.bincount(first, lengths).astype(int)
    dissolved = np.zeros(len(fill), bool)
    dissolved[first[taken]] = True
    emptiest = np.argsort(fill * rng.uniform(0.5, 1, len(fill)))[: len(fill) // 5 + 2]
    dissolved[rng.choice(emptiest, rng.integers(1, len(emptiest) + 1), replace=False)] = True
    displaced = np.flatnonzero(dissolved[first] & ~taken)
    kept = np.where(taken, second + len(fill), first)
    kept[displaced] = -1
    stays = kept >= 0
    place = np.full(len(lengths), -1, np.int32)
    names, place[stays] = np.unique(kept[stays], return_inverse=True)
    room = (size - np.bincount(place[stays], lengths[stays], len(names))).astype(int).tolist()
    fit_best(swap_in(displaced, lengths, place, room, rng), lengths, size, place, room)
    return place


def quality(place: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Smaller is better: the number of sequences, then how evenly they are filled."""
    fill = np.bincount(place, lengths)
    return len(fill), -float(np.square(fill).sum())


def breed(packings: list[np.ndarray], lengths: np.ndarray, size: int, bound: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The best packings of an island after a round, the best one first. It stops when one needs ``bound`` sequences."""
    rated = {quality(p, lengths): p for p in reversed(packings)}  # equally good packings are mostly the same one
    for _ in range(CHILDREN):
        ranks = sorted(rated)
        if ranks[0][0] <= bound:
            break
        first, second = rng.integers(0, len(ranks), 2)
        packing = cross(rated[ranks[first]], rated[ranks[second]], lengths, size, rng)
        rated.setdefault(quality(packing, lengths), packing)
        rated = {rank: rated[rank] for rank in sorted(rated)[:POPULATION]}
    return [rated[rank] for rank in sorted(rated)[:POPULATION]]


ISLAND = "group long, island int, items binary, lengths binary, bound int, sequences int, packings array<binary>"


def _island(group: int, island: int, items: bytes, lengths: np.ndarray, bound: int, packings: list[np.ndarray]) -> pa.Table:
    row = [group, island, items, lengths.tobytes(), bound, int(packings[0].max()) + 1, [p.tobytes() for p in packings]]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.binary())]
    names = [c.split()[0] for c in ISLAND.split(", ")]
    return pa.table({n: pa.array([v], k) for n, v, k in zip(names, row, kinds)})


def settle(table: pa.Table, size: int) -> pa.Table:
    """A group's first packing by best fit, longest first; where that isn't proven best, one population for each island."""
    table = table.sort_by("item")
    items, lengths = table["item"].to_numpy().tobytes(), table["length"].to_numpy()
    group, bound = table["group"][0].as_py(), fewest(lengths, size)
    first = pack_in_order(np.argsort(-lengths, kind="stable"), lengths, size)
    if first.max() + 1 <= bound:
        return _island(group, 0, items, lengths, bound, [first])
    made = []
    for island in range(ISLANDS):
        rng = np.random.default_rng([group, island])
        orders = (np.argsort(-lengths * rng.uniform(0.7, 1, len(lengths)), kind="stable") for _ in range(POPULATION - 1))
        made.append(_island(group, island, items, lengths, bound, [first, *(pack_in_order(o, lengths, size) for o in orders)]))
    return pa.concat_tables(made)


def evolve(table: pa.Table, size: int, turn: int) -> pa.Table:
    """One round of one island, whose rows are its own population and the packing that has moved in."""
    rows = sorted(table.to_pylist(), key=lambda r: -len(r["packings"]))
    own, lengths = rows[0], np.frombuffer(rows[0]["lengths"], np.int64)
    packings = [np.frombuffer(p, np.int32) for r in rows for p in r["packings"]]
    rng = np.random.default_rng([own["group"], own["island"], turn])
    return _island(own["group"], own["island"], own["items"], lengths, own["bound"], breed(packings, lengths, size, own["bound"], rng))


def _round(size: int, turn: int):
    return lambda table: evolve(table, size, turn)


def _placements(batches):
    """The sequence and offset of each item of the groups' best packings."""
    for batch in batches:
        for row in batch.to_pylist():
            place, lengths = np.frombuffer(row["packings"][0], np.int32), np.frombuffer(row["lengths"], np.int64)
            order = np.argsort(place, kind="stable")
            ends = np.cumsum(lengths[order])
            begins = ends - lengths[order]
            first = np.append(True, place[order][1:] != place[order][:-1])
            offset = begins - np.maximum.accumulate(np.where(first, begins, 0))
            yield pa.RecordBatch.from_pydict({
                "item": np.frombuffer(row["items"], np.int64)[order], "sequence_id": (row["group"] << 32) + place[order].astype(np.int64), "offset": offset,
            })


def pack_pieces(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with the sequence that each is in and its place there: ``sequence_id`` and ``offset``.

    ``length`` must be from 1 to ``size``. Pieces stay whole; a full one is a sequence of its own, with a
    negative id. Columns of those two names are replaced; all others, nulls and repeated rows are kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = write_and_read(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    partial = rows.where(F.col("length") < size)
    groups = partial.count() // GROUP_PIECES + 1
    loads = partial.select("item", F.col("length").cast("long").alias("length"), F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
    islands = write_and_read(loads.groupBy("group").applyInArrow(lambda table: settle(table, size), ISLAND), "packings")
    solved = lambda table: table.where("sequences <= bound")
    found = [solved(islands)]
    for turn in range(ROUNDS):
        islands = islands.join(solved(islands).select("group").distinct(), "group", "left_anti")
        if islands.isEmpty():
            break
        moved = islands.withColumns({"island": (F.col("island") + 1) % ISLANDS, "packings": F.slice("packings", 1, 1)})
        both = islands.unionByName(moved).select(islands.columns)
        evolved = both.groupBy("group", "island").applyInArrow(_round(size, turn), ISLAND)
        islands = write_and_read(evolved, "packings")
        found.append(islands if turn == ROUNDS - 1 else solved(islands))
    every = functools.reduce(DataFrame.unionByName, found)
    best = every.groupBy("group").agg(F.min_by(F.struct("items", "lengths", F.slice("packings", 1, 1).alias("packings")), F.struct("sequences", "island")).alias("best"))
    placed = best.select("group", "best.*").mapInArrow(_placements, "item long, sequence_id long, offset long")
    # Full pieces have no placement.
    joined = rows.join(placed, "item", "left")
    return joined.select(*pieces.columns, F.coalesce("sequence_id", -1 - F.col("item")).alias("sequence_id"), F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))
