"""Keyword jobs over the ``records`` table: cleanup, split, pairs, lists and the JSON dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.operators import keywords as K
from docscan.session import new_work_dir, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "records")


def keyword_note_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record row (copies kept) with its keywords cut before the first upper-case NOTE."""
    df = _records(spark, tables_dir).select("record_id", "medical_specialty", "keywords")
    return K.clean_keywords(df)


def keyword_cleanup_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the records the cleanup would change, with old and new keyword strings."""
    df = _records(spark, tables_dir).select("record_id", "keywords").filter(F.col("keywords").contains(K.NOTE_MARKER))
    return K.changed_keywords(df.dropDuplicates(["record_id"]))


def keyword_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept keyword of each distinct record, numbered from 1 in string order."""
    df = _records(spark, tables_dir).select("record_id", "medical_specialty", "keywords").filter(F.col("keywords").isNotNull())
    split = K.split_keywords(df.dropDuplicates(["record_id"]))
    return split.select("record_id", "position", "medical_specialty", "keyword")


def specialty_keyword_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique (specialty, keyword) pairs, exact comparison."""
    return K.distinct_keywords(_records(spark, tables_dir).select("medical_specialty", "keywords"))


def specialty_keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct keywords per specialty with their number."""
    pairs = K.distinct_keywords(_records(spark, tables_dir).select("medical_specialty", "keywords"))
    return K.keyword_lists(pairs)


def keyword_specialty_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that several specialties share, with those specialties; case is ignored."""
    return K.shared_keywords(_records(spark, tables_dir).select("medical_specialty", "keywords"))


def keyword_dictionary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Per specialty a one-member JSON object of its sorted keywords; also written as one JSON object file."""
    members = K.keyword_dictionary(_records(spark, tables_dir))
    path = out_path or new_work_dir(spark, "keyword-dictionary")
    K.dictionary_lines(members).write.mode("errorifexists").text(path)
    return members


def keyword_dictionary_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword dictionary with case ignored for the marker, keywords and specialties."""
    return K.keyword_dictionary(_records(spark, tables_dir), ignore_case=True)

