"""Estimates for very large corpora: vocabulary sizes per specialty and frequent-term document counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.functions.text import tokens
from docscan.operators.keywords import cut_at_marker, keyword_parts
from docscan.operators.search import RECORD_TEXT_COLUMNS, corpus, distinct_records
from docscan.session import read_table

# Relative standard deviation of the distinct-count sketches (HyperLogLog++ with 2^14 registers).
DISTINCT_RSD = 0.01
# Share of records a term must reach to be reported by the frequent-term job.
MIN_DOCUMENT_SHARE = 0.001


def approx_specialty_vocabulary(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per specialty, estimated distinct cleaned keywords and distinct transcription terms.

    Each task keeps one fixed-size sketch per specialty, so the shuffle carries sketches, not
    terms, and a specialty holding a large share of the records costs no more than a small one.
    Terms are de-duplicated within each record first, which cuts the rows fed to the sketches.
    """
    records = read_table(spark, tables_dir, "records").select("medical_specialty", "keywords", "transcription")
    keywords = records.select("medical_specialty", F.explode(keyword_parts(cut_at_marker("keywords"))).alias("k")).groupBy(
        "medical_specialty"
    ).agg(F.approx_count_distinct("k", rsd).alias("keywords"))
    terms = records.select("medical_specialty", F.explode(F.array_distinct(tokens("transcription"))).alias("t")).groupBy(
        "medical_specialty"
    ).agg(F.approx_count_distinct("t", rsd).alias("terms"))
    specialties = records.select("medical_specialty").distinct()
    return (
        specialties.join(keywords, "medical_specialty", "left")
        .join(terms, "medical_specialty", "left")
        .select(
            "medical_specialty",
            F.coalesce("keywords", F.lit(0)).cast("long").alias("keywords"),
            F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
        )
    )


def approx_term_document_frequency(spark: SparkSession, tables_dir: str, min_share: float = MIN_DOCUMENT_SHARE) -> DataFrame:
    """Document frequency of every term found in at least ``min_share`` of the records.

    Terms are made distinct within each record before counting, so each task sends one partial
    count per term it saw; the counts are exact, which is within any error bound an estimate
    would be given, and cost no more than a sketch of the same terms would.
    """
    records = read_table(spark, tables_dir, "records")
    n = records.select("record_id").distinct().count()
    docs = corpus(distinct_records(records), "record_id", RECORD_TEXT_COLUMNS)
    df = docs.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df_estimate"))
    return df.filter(F.col("df_estimate") >= F.lit(min_share * n)).select("term", F.col("df_estimate").cast("long"))
