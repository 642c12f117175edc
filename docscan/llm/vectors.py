"""Near-duplicate vectors through learned binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's coordinates make a
balanced code. Each code is cut into parts, one for each hash table. Vectors that share a part in
any table are compared by the cosine of the original vectors. Large buckets are compared part by
part, in several tasks. Each length of vectors has a rotation and buckets of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.llm.cells import meet_in_cells
from docscan.llm.graph import components
from docscan.llm.windows import write_and_read

SAMPLE = 10_000  # vectors of one length that its rotation is fitted on at most; all vectors are indexed
FEW = 100  # so many vectors of one length are all compared; a rotation fitted on them would part close ones
TABLES = 8
COMPARED = 2048  # rows of a bucket that are compared at once
PART_ROWS = 16_384  # rows in a part of a bucket; a task holds two parts


def fit_rotation(vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the sample and the rotation that loses least when coordinates become signs."""
    mean = vectors.mean(axis=0)
    _, axes = np.linalg.eigh((vectors - mean).T @ (vectors - mean))
    projected = (vectors - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (u @ v).T
    return mean, axes @ rotation


def code_parts(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """For each vector the value of each part of its code."""
    bits = (vectors - mean) @ rotation > 0
    return np.stack([part @ (1 << np.arange(part.shape[1])) for part in np.array_split(bits, min(TABLES, bits.shape[1]), axis=1)], axis=1)


def fit_rotations(valid: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray] | None]:
    """Mean and rotation for each length that two vectors or more have; None where they are few."""
    found = {}
    for width, count in valid.groupBy(F.size("vector")).count().where("count > 1").collect():
        found[width] = None
        if count > FEW:
            sample = valid.where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
            found[width] = fit_rotation(np.stack(sample.select("vector").toPandas()["vector"]))
    return found


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group labels after the groups at both ends of each edge (row numbers) became one."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if np.array_equal(new, label):
            return label
        label = new


def link_bucket(ids: np.ndarray, vectors: np.ndarray, parts: np.ndarray, copies: np.ndarray, table: int, least: float, side: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one bucket, how many vectors each links with, and the smallest id it reaches.

    A pair that an earlier table has in one bucket too is left to that table. With ``across``, only
    pairs of vectors on different sides count.
    """
    order = np.argsort(side, kind="stable")
    ids, vectors, parts, copies, side = ids[order], vectors[order], parts[order], copies[order], side[order]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(0, len(ids), COMPARED):
        for b in range(a, len(ids), COMPARED):
            if across and side[a] == side[b : b + COMPARED][-1]:
                continue
            near = unit[a : a + COMPARED] @ unit[b : b + COMPARED].T >= least
            x, y = np.nonzero(near)
            x, y = x + a, y + b
            own = (x < y) & ~(parts[x, :table] == parts[y, :table]).any(axis=1)
            if across:
                own &= side[x] != side[y]
            x, y = x[own], y[own]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            label = merge_labels(label, x, y)
    smallest = ids.copy()
    np.minimum.at(smallest, label, ids)
    back = np.argsort(order)
    return links[back], smallest[label][back]


def link_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per input row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``least``; every link is
    checked with the original values. ``n_links`` counts other rows linked directly, and
    ``component_id`` is the smallest integer key reachable by links, the own one included; its row
    is kept. Links can be missed when two codes differ in every part. Vectors of different lengths don't
    link. A null label, a null or zero vector and one with null or non-finite values link with
    nothing, and so do rows without a key.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    rotations = fit_rotations(valid)
    # Equal vectors are one vector with a number of copies.
    groups = valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    if not rotations:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    def index(batches):
        for batch in batches:
            widths = pc.list_value_length(batch["vector"])
            for width in widths.unique().to_pylist():
                if width in rotations:
                    some = batch.filter(pc.equal(widths, width))
                    values = some["vector"].flatten().to_numpy().reshape(-1, width)
                    parts = code_parts(values, *rotations[width]).astype(np.int32) if rotations[width] else np.zeros((len(some), 1), np.int32)
                    yield pa.RecordBatch.from_pydict({**{c: some[c] for c in ("label", "vector", "id", "copies")}, "parts": pa.array(list(parts), pa.list_(pa.int32()))})

    kind, tag = rows.schema["id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()
    coded = groups.select("label", "vector", "id", "copies").mapInArrow(index, f"label {tag}, vector array<double>, id {kind}, copies long, parts array<int>")
    coded = write_and_read(coded, "vectors")
    buckets = meet_in_cells(coded.select("*", F.size("vector").alias("width"), F.posexplode("parts").alias("table", "part")), ["label", "width", "table", "part"], "id", F.lit(1), PART_ROWS)

    def link(bucket: pa.Table) -> pa.Table:
        ids = bucket["id"].to_numpy()
        matrix = lambda name: np.stack(bucket[name].to_numpy())
        table, low, high = (bucket[c][0].as_py() for c in ("table", "low", "high"))
        links, reached = link_bucket(
            ids, matrix("vector"), matrix("parts"), bucket["copies"].to_numpy(), table, least, bucket["side"].to_numpy(), low != high
        )
        return pa.table({"id": bucket["id"], "links": links, "reached": pa.array(reached, bucket["id"].type)})

    found = write_and_read(buckets.groupBy("label", "width", "table", "part", "low", "high").applyInArrow(link, f"id {kind}, links long, reached {kind}"), "links")
    reached = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(reached, "id", "left")
    named = coded.join(counted, "id").select(
        "label", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    own = F.coalesce("component", "id")
    return rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce(F.when(F.col("id").isNotNull(), F.col("links")), F.lit(0)).alias("n_links"),
        F.when(F.col("id").isNotNull(), own).alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )
