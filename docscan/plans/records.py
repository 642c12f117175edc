"""Record jobs: document names, copies, gap-free ids, line wrap, pagination and search export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.operators import pages as P
from docscan.operators.ids import assign_ids
from docscan.operators.search import distinct_records
from docscan.session import new_work_dir, read_table, store
from docscan.sources.sinks import export_search_documents

log = logging.getLogger(__name__)

RECORD_COLUMNS = ("record_id", "description", "specialty_code", "medical_specialty", "sample_name", "transcription", "keywords")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "records")


def document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, doc_name`` per distinct record."""
    df = _records(spark, tables_dir).select("record_id", "medical_specialty", "specialty_code")
    return P.name_documents(distinct_records(df)).select("record_id", "doc_name")


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids held more than once, with the number of rows and whether all copies are equal.

    Ids are counted first on the id column alone; only rows of repeated ids are then compared in
    full, as the smallest and largest row of each id (equal exactly when all rows are equal).
    """
    records = _records(spark, tables_dir)
    repeated = store(records.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2), "repeated-ids")
    rows = records.join(repeated, "record_id", "left_semi")
    row = F.struct(*[F.col(c) for c in RECORD_COLUMNS[1:]])
    compared = rows.groupBy("record_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return repeated.join(compared, "record_id").select(
        "record_id", F.col("copies").cast("long").alias("copies"), F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def record_gap_free_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, id``: distinct records numbered 0, 1, 2, ... in record order."""
    ids = _records(spark, tables_dir).select("record_id").distinct()
    return assign_ids(ids, "record_id")


def text_line_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's transcription wrapped into numbered lines of at most 60 characters."""
    df = distinct_records(_records(spark, tables_dir).select("record_id", "transcription"))
    return P.text_lines(df)


def record_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's transcription as named pages of 28 lines."""
    df = _records(spark, tables_dir).select("record_id", "medical_specialty", "specialty_code", "transcription")
    pages = P.paginate_text(P.name_documents(distinct_records(df)))
    return P.name_pages(pages).select("record_id", "doc_name", "page_index", "page_count", "image_name", "page_text")


def record_search_export(spark: SparkSession, tables_dir: str, out_path: str | None = None, index: str = "records") -> DataFrame:
    """Distinct records with gap-free ids and their seven fields as text; written as bulk-load files."""
    records = distinct_records(_records(spark, tables_dir))
    ids = assign_ids(records.select("record_id"), "record_id")
    fields = F.array(*[F.col(c).cast("string") for c in RECORD_COLUMNS]).alias("fields")
    docs = records.join(ids, "record_id").select("id", "record_id", fields)
    path = out_path or new_work_dir(spark, "record-export")
    obs = export_search_documents(
        docs.select("id", F.to_json(F.struct("record_id", "fields")).alias("document")), path, index, id_col="id"
    )
    log.info("record export: %s documents written to %s", obs.get.get("documents"), path)
    return docs
