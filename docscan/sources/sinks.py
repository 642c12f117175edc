"""Writers: JSON batches, bulk-load search files, keyed upserts into the index and document store.

No search-server, broker or document-store connector ships with Spark. Sinks are therefore
either Spark writers given by format and options (``SinkSpec``, e.g. a connector's format with
its id option, on a cluster that has the connector) or the folder sink here: a keyed table whose
batches are written idempotently by batch id and read back as the latest row per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def write_json_batches(df: DataFrame, path: str, batch_col: str = "batch", mode: str = "errorifexists", rebalance: bool = True) -> Observation:
    """Writes ``df`` as JSON records, one folder per batch (``<path>/batch=<n>/``).

    With ``rebalance`` the rows are first rebalanced on the batch column: a batch's rows gather
    in one task, so each folder gets one file rather than one per input task, and adaptive
    execution still splits a batch too large for one task. Pass ``False`` when ``df`` is
    already laid out by batch. Returns an observation whose ``get`` holds ``records`` (rows
    written) after the write. By default an existing ``path`` is an error, never replaced.
    """
    obs = Observation("json_batches")
    out = df.hint("rebalance", batch_col) if rebalance else df
    out.observe(obs, F.count(F.lit(1)).alias("records")).write.mode(mode).partitionBy(batch_col).json(path)
    return obs


def bulk_lines(docs: DataFrame, index: str, id_col: str | None = "doc_id", doc_col: str = "document") -> DataFrame:
    """Bulk-load text: per document an action line (with ``_id`` when ``id_col`` is given) and the document line."""
    meta = F.struct(F.lit(index).alias("_index"), *([F.col(id_col).cast("string").alias("_id")] if id_col else []))
    action = F.to_json(F.struct(meta.alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


def export_search_documents(docs: DataFrame, path: str, index: str, id_col: str | None = "doc_id", doc_col: str = "document") -> Observation:
    """Writes newline-delimited bulk-load files to a new folder; every document carries its id, so
    loading the files again is idempotent."""
    obs = Observation("bulk_export")
    bulk_lines(docs, index, id_col, doc_col).observe(obs, F.count(F.lit(1)).alias("documents")).write.mode("errorifexists").text(path)
    return obs


@dataclass
class SinkSpec:
    """A Spark writer: ``df.write.format(format).options(**options).mode(mode).save(path)``."""

    format: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    mode: str = "append"

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        writer = df.write.format(self.format).options(**self.options).mode(self.mode)
        writer.save(self.path) if self.path else writer.save()


@dataclass
class KeyedFolderSink:
    """A keyed table in a folder: each batch is written under ``batch=<id>``, replacing any earlier
    write of the same batch, and the table reads back as the row with the greatest ``order`` per key.

    Replaying a batch changes nothing, and a later batch can never replace a row by one that
    orders lower, so the content after any sequence of batches is the same as after one load.
    """

    path: str
    key: str = "image_name"
    order: tuple = ("timestamp", "file", "line")
    schema: str = "image_name string, timestamp timestamp, ocr_text string, image_file string, file string, line string"

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(self.schema).parquet(self.path)
        order = [F.col(c).desc_nulls_last() for c in self.order]
        w = Window.partitionBy(self.key).orderBy(*order)
        return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

    def compact(self, spark: SparkSession, path: str) -> KeyedFolderSink:
        """A new sink at ``path`` with the current rows only, which later batches can be written to.

        Its first batch has the id -1, so that no batch of a stream replaces it. The old folder stays.
        """
        new = replace(self, path=path)
        new.write(self.read(spark), -1)
        return new


def load_to_sinks(df: DataFrame, sinks: list, batch_id: int = 0) -> None:
    """Delivers the same rows to every sink, computing them once (persisted for the duration)."""
    df = df.persist()
    try:
        for sink in sinks:
            sink.write(df, batch_id)
    finally:
        df.unpersist()
