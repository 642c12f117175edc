"""Exact deduplication as a stream with disk-backed state.

Documents arrive as a stream. For each digest of a text, keyed state on disk holds the smallest
document id, where its text is stored, and how often it came. It never expires during a run; each
run starts with an empty state and compares the documents it is given. Copies that one task reads
are combined before they reach the state, so a text with very many copies is no burden. Digests
that came more than once are hits: there, whole texts are compared, and texts that only share a
digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.llm.windows import write_and_read
from docscan.session import new_work_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each partition has a store of its own; reserving log space for all of them takes gigabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise(text: Column) -> Column:
    """White space counts as one space wherever it stands; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_of_each(arrived: DataFrame, work: str) -> DataFrame:
    """Run all of the ``arrived`` stream through the state in ``work``; returns ``digest``, ``first`` and ``copies``.

    ``first`` holds the smallest id and the row its text is stored in.
    """
    spark = arrived.sparkSession
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "stored")
    state = arrived.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies"))

    def keep(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure replaces what it wrote.
        changed.write.mode("overwrite").parquet(f"{work}/first/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = state.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return latest_state(spark, work, state)


def latest_state(spark: SparkSession, work: str, state: DataFrame) -> DataFrame:
    """The state from what its batches changed: a first row only gets smaller, a count only larger."""
    changed = spark.read.schema(state.schema).parquet(f"{work}/first")
    return changed.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """All rows of ``docs``, each with the row that stays of its equal texts.

    The columns are ``row`` (a struct of what came in), ``digest``, ``keep_id``, ``group_size`` and
    ``kept``. Texts are equal when they are identical but for the amount and kind of ASCII white
    space between words; null counts as empty. The row of the smallest ``key`` stays, rows without
    one come last, and of rows that are the same in both just one stays.
    """
    spark = docs.sparkSession
    rows = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    content = write_and_read(docs.select(rows, F.col(key).alias("id"), digest(normalise(F.col(text))).alias("digest"), F.monotonically_increasing_id().alias("stored")), "content")
    work = new_work_dir(spark, "exact-dedup")
    arrived = spark.readStream.schema(content.schema).parquet(content.inputFiles()[0].rsplit("/", 1)[0]) if content.inputFiles() else None
    if arrived is None:
        return content.select("row", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    first = first_of_each(arrived.select("id", "digest", "stored"), work)
    first = write_and_read(first, "first")

    # Hits: compare whole texts with the first one's.
    whole = normalise(F.col(f"row.`{text}`")).alias("whole")
    hits = content.join(first.where("copies > 1"), "digest").select("digest", "id", "stored", whole, F.col("first.stored").alias("original"))
    hits = write_and_read(hits, "hits")
    originals = hits.where("stored = original").select("digest", F.col("whole").alias("expected"))
    other = write_and_read(hits.join(originals, "digest").where("whole <> expected").select("digest", "id", "stored", "whole"), "collisions")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "stored")
    apart = other.groupBy("digest", "whole").agg(F.min(place).alias("own_first"), F.count("*").alias("own_copies"))
    apart = other.join(apart, ["digest", "whole"]).select("stored", "own_first", "own_copies")
    fewer = other.groupBy("digest").agg(F.count("*").alias("fewer"))

    first = first.join(fewer, "digest", "left").select("digest", "first", (F.col("copies") - F.coalesce("fewer", F.lit(0))).alias("copies"))
    found = content.join(first, "digest").join(apart, "stored", "left")
    chosen = F.coalesce("own_first", "first")
    return found.select("row", "digest", chosen["id"].alias("keep_id"), F.coalesce("own_copies", "copies").alias("group_size"), (chosen["stored"] == F.col("stored")).alias("kept"))
