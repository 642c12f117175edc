"""Recognition jobs over a scan folder of page images, with an OCR engine supplied by the caller."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docscan.functions.encoding import base64_unbroken
from docscan.functions.names import IMAGE_FOLDER, IMAGE_SUFFIX, page_doc_name
from docscan.operators.ids import assign_ids
from docscan.operators.recognition import recognize_pages
from docscan.sources.images import read_bytes_by_name
from docscan.sources.readers import list_files
from docscan.sources.sinks import write_json_batches

log = logging.getLogger(__name__)

PAGE_RECORD_SCHEMA = "image_name string, doc_name string, ocr_text string, image_file string, error string, batch bigint"


def batch_page_ocr(spark: SparkSession, scan_root: str, engine, out_path: str, docs_per_batch: int = 5) -> DataFrame:
    """Recognises every page image of ``<scan_root>data/image/`` and writes page records as JSON,
    one folder per ``docs_per_batch`` documents (numbered by document name).

    The listing reads names only; documents are numbered from the names; each task then reads
    the bytes of its own pages, runs the engine and encodes them, so neither image bytes nor
    texts are shuffled. A page whose engine call fails, or that is empty, keeps a null text and
    image and a non-null ``error``. Returns the written records.
    """
    seen = Observation("files_seen")
    listing = list_files(spark, scan_root + IMAGE_FOLDER, IMAGE_SUFFIX).select("name").observe(seen, F.count(F.lit(1)).alias("files"))
    pages = listing.select(
        F.concat(F.lit(IMAGE_FOLDER), F.col("name")).alias("image_name"), page_doc_name("name").alias("doc_name")
    )
    numbered = assign_ids(pages.select("doc_name").distinct(), "doc_name", id_col="doc_number")
    # Names are rebalanced by batch before any bytes are read, so each batch folder is written by
    # one task (adaptive execution splits an oversized batch) and only names cross the shuffle.
    batched = (
        pages.join(numbered, "doc_name")
        .withColumn("batch", F.floor(F.col("doc_number") / F.lit(docs_per_batch)).cast("long"))
        .hint("rebalance", "batch")
    )
    recognised = recognize_pages(read_bytes_by_name(batched, scan_root), engine)
    ok = F.col("error").isNull()
    records = recognised.select(
        "image_name",
        "doc_name",
        F.when(ok, F.col("ocr_text")).alias("ocr_text"),
        F.when(ok, base64_unbroken("content")).alias("image_file"),
        "error",
        "batch",
    )
    obs = write_json_batches(records, out_path, rebalance=False)
    log.info("batch recognition: %s files seen, %s page records written", seen.get.get("files"), obs.get.get("records"))
    return spark.read.schema(PAGE_RECORD_SCHEMA).json(out_path).select(
        "image_name", "doc_name", "batch", "ocr_text", "image_file", "error"
    )
