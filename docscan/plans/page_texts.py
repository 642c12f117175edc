"""Jobs that judge and tag the recognised page texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.operators import misreads
from docscan.operators import page_texts as T
from docscan.operators.keywords import keyword_phrases
from docscan.operators.page_records import current_page_texts, parse_page_records
from docscan.operators.pages import name_documents
from docscan.operators.search import RECORD_TEXT_COLUMNS, corpus, corpus_words, count_terms, distinct_records
from docscan.session import read_table, store


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_page_texts(parse_page_records(read_table(spark, tables_dir, "ocr_output")))


def page_keyword_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recognised page with the dictionary keywords that its text contains, to browse scans by keyword."""
    return T.tag_pages(_pages(spark, tables_dir), keyword_phrases(read_table(spark, tables_dir, "records")))


def recognition_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record, the share of its words that its pages reproduce and the share of recognised words that are right."""
    records = read_table(spark, tables_dir, "records").select("record_id", "medical_specialty", "specialty_code", "transcription")
    return T.text_agreement(name_documents(distinct_records(records)), _pages(spark, tables_dir))


def ocr_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and reason, how many pages failed recognition."""
    return T.failure_summary(read_table(spark, tables_dir, "recognition_results"))


def misread_term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recognised term that no record contains, with the record term it probably misreads, so
    that searches can find misread pages."""
    records = corpus(distinct_records(read_table(spark, tables_dir, "records")), "record_id", RECORD_TEXT_COLUMNS)
    known = store(count_terms(corpus_words(records)).groupBy("term").agg(F.count("tf").alias("df")), "known-terms")
    found = count_terms(corpus_words(corpus(_pages(spark, tables_dir), "image_name", ["ocr_text"])))
    unknown = found.groupBy("term").agg(F.count("tf").alias("pages")).join(known, "term", "left_anti")
    return misreads.suggest_terms(unknown, known)
