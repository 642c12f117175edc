"""Jobs over the recognition stream's JSON-lines output (``ocr_output``): parse, load, batch, export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.operators import page_records as R
from docscan.session import new_work_dir, read_table, table_glob
from docscan.sources.sinks import KeyedFolderSink, export_search_documents, load_to_sinks, write_json_batches
from docscan.streaming.pages import load_page_record_stream

log = logging.getLogger(__name__)

PAGE_COLUMNS = ("image_name", "timestamp", "ocr_text", "image_file")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_page_records(read_table(spark, tables_dir, "ocr_output"))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.current_page_records(_parsed(spark, tables_dir))


def page_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every output line as a typed page record, corrupt lines marked."""
    return _parsed(spark, tables_dir).select("file", "image_name", "event_time", "ocr_text", "image_file", "corrupt")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, unreadable lines and loaded pages of one load of the output."""
    return R.load_counts(_parsed(spark, tables_dir))


def page_record_loading(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Loads one current record per image into the index and the document store, quarantining bad lines.

    Both sinks are keyed by image name, so loading again gives the same content. Returns the
    index's content as read back.
    """
    work = work or new_work_dir(spark, "page-load")
    parsed = _parsed(spark, tables_dir).persist()
    try:
        index, store = KeyedFolderSink(f"{work}/index"), KeyedFolderSink(f"{work}/store")
        load_to_sinks(R.current_page_records(parsed), [index, store], batch_id=0)
        # Like the sinks, a repeated load replaces what this batch wrote.
        bad = R.quarantined_lines(parsed).withColumn("batch", F.lit(0))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{work}/quarantine")
        counts = R.load_counts(parsed).first()
        log.info("page load: %s", counts.asDict() if counts else {})
    finally:
        parsed.unpersist()
    return index.read(spark).select(*PAGE_COLUMNS)


def page_record_batches(spark: SparkSession, tables_dir: str, out_path: str | None = None, docs_per_batch: int = 5) -> DataFrame:
    """Page records grouped five documents to a batch, each batch written as its own folder of JSON."""
    parsed = _parsed(spark, tables_dir)
    # Every loadable name has a current record, so the names need no ranking.
    names = parsed.filter(R.is_loadable()).select("image_name")
    batched = R.record_batches(R.current_page_records(parsed).select(*PAGE_COLUMNS), docs_per_batch, names)
    path = out_path or new_work_dir(spark, "page-batches")
    obs = write_json_batches(batched, path)
    log.info("page batches: %s records written", obs.get.get("records"))
    # The written batches are the result: read them back rather than recompute them.
    return spark.read.schema("image_name string, doc_name string, batch bigint").json(path)


def search_document_export(spark: SparkSession, tables_dir: str, out_path: str | None = None, index: str = "pages") -> DataFrame:
    """Page records as bulk-load search documents keyed by image name, written as bulk files."""
    docs = R.search_documents(_pages(spark, tables_dir))
    path = out_path or new_work_dir(spark, "page-export")
    obs = export_search_documents(docs, path, index, id_col="doc_id")
    log.info("page export: %s documents", obs.get.get("documents"))
    return docs


def page_record_stream_load(spark: SparkSession, tables_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the output lines into the index and the document store, micro-batch by micro-batch.

    The lines are the ``ocr_output`` table followed as a file source; the query runs until all
    lines are consumed. Returns the index's content, which equals a one-off load of all lines.
    """
    work = work or new_work_dir(spark, "page-stream-load")
    reader = spark.readStream.schema("file string, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(table_glob(tables_dir, "ocr_output"))
    index, store = KeyedFolderSink(f"{work}/index"), KeyedFolderSink(f"{work}/store")
    query = load_page_record_stream(lines, index, store, f"{work}/quarantine", f"{work}/checkpoint", trigger=None)
    query.awaitTermination()
    return index.read(spark).select(*PAGE_COLUMNS)

