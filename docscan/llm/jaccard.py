"""Jaccard join of documents on their word n-grams, by fragments of the global n-gram order.

The order of all n-grams is cut into fragments, which are handled apart. A first pass counts, fragment
by fragment, how many different documents have each n-gram. Only documents that share enough of theirs
can have a partner. The same counts order n-grams by rarity, and documents that share none of their
rarest ones can't be partners either.
That leaves families of documents. Inside a family, the overlaps of pairs are again counted by
fragments and summed. A large family is compared part by part, in several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm import windows
from docscan.llm.cells import meet_in_cells
from docscan.llm.graph import components

FAMILY_FRAGMENTS = 4  # parts of the order of a family's n-grams
PART_GRAMS = 4_000_000  # n-grams in a part of a family; a task holds two parts


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct n-gram keys of each text, one after another, and their counts."""
    keys, counts, _ = windows.text_windows(texts, size, short=True, lower=True)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    keys, text = keys[order], text[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)]
    return keys[new], np.bincount(text[new], minlength=len(counts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.append(np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype))
    end = np.cumsum(counts)
    return total[end] - total[end - counts]


def document_sets(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``id``, the number of distinct n-grams ``n``, and a 128-bit fingerprint ``x``, ``y`` of the set."""

    def describe(batches):
        for batch in batches:
            keys, counts = _sets(batch["text"], size)
            x, y = (_sums(windows.mix(keys ^ np.uint64(salt)), counts).view(np.int64) for salt in (1, 2))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "n": pa.array(counts, pa.int64()), "x": x, "y": y})

    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(describe, f"id {docs.schema[key].dataType.simpleString()}, n long, x long, y long")


def possible_partners(docs: DataFrame, classes: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """``id``, ``n`` and n-grams of the classes that share enough n-grams with others to have a partner.

    The first ``rarest`` of the ``grams`` are the rarest shared ones: partners have one of these in common.
    ``classes`` has one ``id`` for each set of n-grams, so copies aren't counted as others.
    """
    total = windows.text_bytes(docs, text)
    bits = windows.fragment_bits(total)
    block = F.pmod(F.xxhash64("id"), F.lit(windows.block_count(total))).cast("int").alias("block")
    blocks = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(block, "id", "text")
    members = classes.select(block, "id").groupBy("block").agg(F.collect_set("id").alias("ids"))

    def own(table: pa.Table, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids, n-grams and their counts of a block's classes; repeated rows count once."""
        found = table["id"].fill_null(0).to_numpy()
        at = np.flatnonzero(np.isin(found, ids) & table["id"].is_valid().to_numpy())
        at = at[np.unique(found[at], return_index=True)[1]]
        return (found[at], *_sets(windows.one_chunk(table["text"].take(pa.array(at))), size))

    def send(group: tuple, table: pa.Table, chosen: pa.Table) -> pa.Table:
        keys = own(table, _ids(chosen))[1] if len(chosen) else np.zeros(0, np.uint64)
        return windows.send_uses(*np.unique(keys, return_counts=True), group[0].as_py(), bits)

    def pick(table: pa.Table, replies: pa.Table) -> pa.Table:
        chosen = replies.filter(replies["uses"].is_null())
        if not len(chosen):
            return pa.table({"id": table["id"][:0], "n": pa.array([], pa.int64()), "rarest": pa.array([], pa.int32()), "grams": pa.array([], pa.list_(pa.int64()))})
        ids, keys, counts = own(table, _ids(chosen))
        distinct, which = np.unique(keys, return_inverse=True)
        uses = windows.read_uses(replies.filter(replies["uses"].is_valid()), distinct, bits)[which]
        spare = _sums((uses > 1).astype(np.int64), counts) + percent * -counts // 100
        enough, ends = np.flatnonzero(spare >= 0), np.cumsum(counts)
        grams = []
        for a, b in zip((ends - counts)[enough], ends[enough]):
            # N-grams of one document only come last; all documents order the others alike.
            order = np.lexsort((keys[a:b], uses[a:b], uses[a:b] < 2))
            grams.append(keys[a:b][order].view(np.int64))
        return pa.table({"id": pa.array(ids[enough], table["id"].type), "n": counts[enough], "rarest": pa.array(spare[enough] + 1, pa.int32()), "grams": pa.array(grams, pa.list_(pa.int64()))})

    sent = blocks.groupBy("block").cogroup(members.groupBy("block")).applyInArrow(send, windows.COUNTED)
    replies = windows.total_uses(sent).withColumn("ids", F.lit(None).cast(members.schema["ids"].dataType))
    chosen = members.select("block", F.lit(-1).alias("fragment"), F.lit(None).cast("binary").alias("uses"), "ids")
    kind = docs.schema[key].dataType.simpleString()
    return blocks.groupBy("block").cogroup(replies.unionByName(chosen).groupBy("block")).applyInArrow(pick, f"id {kind}, n long, rarest int, grams array<long>")


def _ids(chosen: pa.Table) -> np.ndarray:
    return np.concatenate([i.values.to_numpy() for i in chosen["ids"]])


def families(sets: DataFrame) -> DataFrame:
    """Puts documents into one family when they share one of the rarest n-grams that partners must share."""
    rarest = sets.select("id", F.explode(F.slice("grams", F.lit(1), F.col("rarest"))).alias("gram"))
    first = rarest.groupBy("gram").agg(F.min("id").alias("a"))
    return components(rarest.join(first, "gram").select("a", F.col("id").alias("b")))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in several ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def join_family(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each document of a family reaches by links.

    A document is compared only with those not reached yet that share one of the rarest n-grams that
    partners must share. So a family of many separate groups costs little more than the groups, and a
    large group of near copies takes one comparison for each document rather than one for each pair.
    """
    counts = np.array([len(s) for s in sets])
    ends = np.cumsum(counts)
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_uses = np.argsort(uses, kind="stable")
    place = np.empty(len(uses), np.int64)
    place[by_uses] = np.arange(len(uses))
    row = np.repeat(np.arange(len(sets)), counts)
    order = np.sort(row * len(uses) + place[gram])  # each document's n-grams, the rarest first
    gram, uses = order % len(uses), uses[by_uses]
    bounds = np.searchsorted(np.cumsum(uses), len(gram) * np.arange(1, FAMILY_FRAGMENTS) / FAMILY_FRAGMENTS)
    cuts = np.searchsorted(order, np.arange(len(sets))[:, None] * len(uses) + np.concatenate([[0], bounds, [len(uses)]]))
    telling = counts + percent * -counts // 100 + 1
    tells = np.arange(len(gram)) - np.repeat(ends - counts, counts) < np.repeat(telling, counts)
    is_open, marked = np.ones(len(sets), bool), np.zeros(len(uses), bool)

    def holders() -> tuple[np.ndarray, np.ndarray]:
        """The open documents that each n-gram is among the rarest of, and where each n-gram's begin."""
        at = np.flatnonzero(tells & is_open[row])
        return row[at[np.argsort(gram[at], kind="stable")]], np.append(0, np.cumsum(np.bincount(gram[at], minlength=len(uses))))

    def linked(one: int) -> np.ndarray:
        """The open documents that link with ``one``: overlaps are summed fragment by fragment, as long as they can still suffice."""
        own = gram[ends[one] - counts[one] : ends[one]]
        rarest = own[: telling[one]]
        near = held[_ranges(begin[rarest], begin[rarest + 1] - begin[rarest])]
        near = np.unique(near[is_open[near]])
        needed, overlap = -(-percent * (counts[near] + counts[one]) // (100 + percent)), np.zeros(len(near), np.int64)
        marked[own] = True
        for a, b in zip(range(FAMILY_FRAGMENTS), range(1, FAMILY_FRAGMENTS + 1)):
            sizes = cuts[near, b] - cuts[near, a]
            overlap += _sums(marked[gram[_ranges(cuts[near, a], sizes)]].astype(np.int64), sizes)
            possible = overlap + np.minimum(ends[near] - cuts[near, b], ends[one] - cuts[one, b]) >= needed
            near, needed, overlap = near[possible], needed[possible], overlap[possible]
        marked[own] = False
        return near

    component, left, listed = ids.copy(), len(sets), len(sets)
    held, begin = holders()
    for start in np.argsort(-np.bincount(row, uses[gram] > 1) / counts, kind="stable"):  # those with least of their own first
        if not is_open[start]:
            continue
        is_open[start], reached, left = False, [start], left - 1
        for one in reached:  # grows meanwhile
            if not left:
                break
            if 2 * left < listed:
                (held, begin), listed = holders(), left
            near = linked(one)
            is_open[near], left = False, left - len(near)
            reached += near.tolist()
        component[reached] = ids[reached].min()
    return component


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest key reachable by links, the own one included.
    Fewer words than ``size`` are one n-gram; ASCII case is ignored. A null or blank text has no
    n-grams and links with nothing. Rows that share an integer ``key`` are one document; one without a key takes the
    component of its copies, if any. Other columns aren't read.
    """
    docs = docs.select(key, text)
    described = windows.write_and_read(document_sets(docs, size, key, text), "document-sets")
    classes = windows.write_and_read(described.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("id")), "classes")
    sets = windows.write_and_read(possible_partners(docs, classes.where("id is not null"), size, percent, key, text), "partners")
    family = families(sets).select("id", F.col("component").alias("family"))

    def join(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        return pa.table({"id": table["id"], "component": join_family(ids, [g.values.to_numpy() for g in table["grams"]], percent)})

    kind = docs.schema[key].dataType.simpleString()
    members = meet_in_cells(sets.join(family, "id"), ["family"], "id", F.col("n"), PART_GRAMS)
    joined = members.select("id", "grams", "family", "low", "high").groupBy("family", "low", "high").applyInArrow(join, f"id {kind}, component {kind}")
    reached = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")))
    named = classes.join(reached, "id", "left").select("n", "x", "y", F.coalesce("component", "id").alias("component"))
    return described.join(named, ["n", "x", "y"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
