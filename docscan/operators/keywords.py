"""Keyword strings → a cleaned keyword dictionary per specialty.

Each record carries a comma list of keywords that may end in upper-case ``NOTE`` boilerplate.
The chain is: cut at the marker → split on ',' then '/' → trim spaces → drop empties →
distinct (specialty, keyword) pairs → sorted list per specialty → one JSON member per specialty.
Everything runs as column expressions; the only shuffles are the pair de-duplication and the
per-specialty grouping, both combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docscan.functions.text import tokens

# Text from which keyword strings are cut as boilerplate (case-sensitive, also inside words).
NOTE_MARKER = "NOTE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_at_marker(keywords, marker: str = NOTE_MARKER) -> Column:
    """The text before the first ``marker``; text without it unchanged; null stays null."""
    return F.substring_index(_col(keywords), marker, 1)


def keyword_parts(cleaned) -> Column:
    """Array of keywords: split on ',', each piece on '/', trimmed of U+0020, empties dropped."""
    pieces = F.flatten(F.transform(F.split(_col(cleaned), ","), lambda p: F.split(p, "/")))
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def clean_keywords(df: DataFrame, col: str = "keywords", marker: str = NOTE_MARKER) -> DataFrame:
    """Every row with ``col`` cut before the first ``marker``."""
    return df.withColumn(col, cut_at_marker(col, marker))


def changed_keywords(df: DataFrame, key: str = "record_id", col: str = "keywords", marker: str = NOTE_MARKER) -> DataFrame:
    """Only the rows the cleanup changes: ``key, old_keywords, new_keywords``."""
    return df.filter(F.col(col).contains(marker)).select(
        key, F.col(col).alias("old_keywords"), cut_at_marker(col, marker).alias("new_keywords")
    )


def split_keywords(df: DataFrame, col: str = "keywords", marker: str = NOTE_MARKER, keep=("record_id", "medical_specialty")) -> DataFrame:
    """One row per kept keyword with its ``position`` from 1; repeats within a row are kept."""
    return df.select(*keep, F.posexplode(keyword_parts(cut_at_marker(col, marker))).alias("_pos", "keyword")).select(
        *keep, (F.col("_pos") + 1).alias("position"), "keyword"
    )


def distinct_keywords(df: DataFrame, specialty: str = "medical_specialty", col: str = "keywords", marker: str = NOTE_MARKER) -> DataFrame:
    """Unique ``(specialty, keyword)`` pairs, exact comparison."""
    return df.select(specialty, F.explode(keyword_parts(cut_at_marker(col, marker))).alias("keyword")).distinct()


def keyword_lists(pairs: DataFrame, specialty: str = "medical_specialty") -> DataFrame:
    """``specialty, keywords, n``: distinct keywords per specialty sorted by code point."""
    return (
        pairs.filter(F.col(specialty).isNotNull())
        .groupBy(specialty)
        .agg(F.sort_array(F.collect_set("keyword")).alias("keywords"))
        .withColumn("n", F.size("keywords").cast("long"))
    )


def shared_keywords(df: DataFrame, specialty: str = "medical_specialty", col: str = "keywords") -> DataFrame:
    """``keyword, specialties, n``: keywords that at least two specialties use, whatever their case."""
    pairs = distinct_keywords(df, specialty, col).select(
        F.lower("keyword").alias("keyword"), F.trim(F.lower(specialty)).alias("specialty")
    )
    sets = pairs.groupBy("keyword").agg(F.sort_array(F.collect_set("specialty")).alias("specialties"))
    return sets.withColumn("n", F.size("specialties").cast("long")).filter(F.col("n") >= 2)


def keyword_phrases(df: DataFrame, col: str = "keywords") -> DataFrame:
    """``phrase, words``: each keyword as its search tokens joined by one space, and their number."""
    keywords = df.select(F.explode(keyword_parts(cut_at_marker(col))).alias("keyword")).distinct()
    words = keywords.select(tokens("keyword").alias("tokens"))
    phrases = words.select(F.array_join("tokens", " ").alias("phrase"), F.size("tokens").alias("words"))
    return phrases.filter(F.col("words") > 0).distinct()


def keyword_json(lists: DataFrame, specialty: str = "medical_specialty") -> DataFrame:
    """``specialty, keyword_json``: each list rendered as a one-member JSON object."""
    return lists.select(specialty, F.to_json(F.create_map(F.col(specialty), F.col("keywords"))).alias("keyword_json"))


def keyword_dictionary(records: DataFrame, ignore_case: bool = False, marker: str = NOTE_MARKER) -> DataFrame:
    """Records → ``medical_specialty, keyword_json``.

    With ``ignore_case`` the specialty and keyword text are lower-cased before the marker (also
    lower-cased) is sought, so the result does not depend on the case of any input.
    """
    df = records.select("medical_specialty", "keywords")
    if ignore_case:
        df = df.select(F.lower("medical_specialty").alias("medical_specialty"), F.lower("keywords").alias("keywords"))
        marker = marker.lower()
    return keyword_json(keyword_lists(distinct_keywords(df, marker=marker)))


def dictionary_lines(json_members: DataFrame, specialty: str = "medical_specialty") -> DataFrame:
    """One column ``line``: the lines of a single JSON object with all specialties as members, in order.

    All lines are in one partition, to be written as one file. Its task sorts on disk when needed and
    passes one specialty on at a time, so the dictionary can outgrow its memory.
    """
    members = json_members.select(F.lit(False).alias("end"), F.col(specialty).alias("name"), F.expr("substring(keyword_json, 2, length(keyword_json) - 2)").alias("member"))
    end = json_members.sparkSession.range(1).select(F.lit(True).alias("end"), F.lit(None).cast("string").alias("name"), F.lit("}").alias("member"))
    lines = members.union(end).repartition(1).sortWithinPartitions("end", "name")
    # In a single partition these ids are the row numbers from 0.
    before = F.when(F.monotonically_increasing_id() == 0, "{").when(F.col("end"), "").otherwise(",")
    return lines.select(F.concat(before, "member").alias("line"))
