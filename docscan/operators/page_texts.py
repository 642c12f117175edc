"""What the recognised page texts hold: dictionary phrases, and the words of the records they show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docscan.functions.names import IMAGE_FOLDER, IMAGE_SUFFIX
from docscan.functions.text import tokens
from docscan.session import store


def tag_pages(pages: DataFrame, phrases: DataFrame) -> DataFrame:
    """``image_name, phrase, occurrences``: each phrase with the number of places where it starts in a page.

    ``pages`` holds ``image_name, ocr_text``; ``phrases`` holds ``phrase`` (tokens joined by one space)
    and ``words``. Each page's runs of tokens, of those lengths that phrases have, are looked up in
    the phrases. The lengths come to Spark's driver: there are no more than words in the longest phrase.
    """
    phrases = store(phrases, "phrases")
    lengths = sorted(r.words for r in phrases.select("words").distinct().collect())
    page = pages.select("image_name", F.explode(F.array(tokens("ocr_text"))).alias("tokens"))
    # One row per page and length, so that a long page's runs are never held together for all lengths.
    page = page.select("*", F.explode(F.lit(lengths).cast("array<int>")).alias("words")).filter(F.size("tokens") >= F.col("words"))
    starts = F.sequence(F.lit(1), F.size("tokens") - F.col("words") + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, F.col("words")), " "))
    # explode_outer, because explode would compute the runs a second time to filter on their number.
    found = page.select("image_name", F.explode_outer(runs).alias("phrase")).join(phrases.select("phrase"), "phrase")
    return found.groupBy("image_name", "phrase").agg(F.count(F.lit(1)).alias("occurrences"))


def page_document(image_name) -> F.Column:
    """The document that a page image's full name stands for; null for names of another form.

    A document name ends in ``_<code>``, and a code may be negative, so ``_-3`` is no page suffix.
    """
    name = F.col(image_name)
    prefix, suffix = len(IMAGE_FOLDER), len(IMAGE_SUFFIX)
    inner = F.substring(name, F.lit(prefix + 1), F.length(name) - prefix - suffix)
    document = F.when(inner.rlike(r"_-[0-9]+\z"), inner).otherwise(F.regexp_replace(inner, r"-[0-9]+\z", ""))
    return F.when(name.startswith(IMAGE_FOLDER) & name.endswith(IMAGE_SUFFIX), document)


def text_agreement(records: DataFrame, pages: DataFrame) -> DataFrame:
    """How well the recognised pages of each record reproduce its transcription, word by word.

    ``records`` holds ``record_id, doc_name, transcription``, ``pages`` holds ``image_name, ocr_text``.
    Both sides meet as counts per document and word, so no text is joined, and a word that fills a
    record costs one row per task. Records without any page are left out.
    """

    def words(text):
        # The null word stands for the record or page itself.
        return F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), tokens(text))).alias("word")

    source = records.select("doc_name", "record_id", words("transcription"), F.lit(1).alias("s"), F.lit(0).alias("p"))
    shown = pages.select(
        page_document("image_name").alias("doc_name"), F.lit(None).cast("long").alias("record_id"), words("ocr_text"), F.lit(0).alias("s"), F.lit(1).alias("p")
    )
    counts = source.unionByName(shown).groupBy("doc_name", "word").agg(F.max("record_id").alias("record_id"), F.sum("s").alias("s"), F.sum("p").alias("p"))
    word = F.col("word").isNotNull()

    def total(n):
        return F.coalesce(F.sum(F.when(word, n)), F.lit(0))

    totals = counts.groupBy("doc_name").agg(
        F.max("record_id").alias("record_id"),
        F.sum(F.when(~word, F.col("p"))).alias("pages"),
        total(F.col("s")).alias("source_words"),
        total(F.col("p")).alias("recognised_words"),
        total(F.least("s", "p")).alias("matched_words"),
    )
    return totals.filter(F.col("record_id").isNotNull() & (F.col("pages") > 0)).select(
        "record_id", "pages", "source_words", "recognised_words", "matched_words",
        F.try_divide("matched_words", "source_words").alias("recall"),
        F.try_divide("matched_words", "recognised_words").alias("precision"),
    )


def failure_summary(results: DataFrame) -> DataFrame:
    """``day, reason, pages, failures`` of recognition results with an error, by UTC day and the
    error's text before its first colon."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    failed = results.filter(F.col("error").isNotNull()).select(
        day.alias("day"), F.trim(F.substring_index("error", ":", 1)).alias("reason"), "image_name"
    )
    return failed.groupBy("day", "reason").agg(F.count_distinct("image_name").alias("pages"), F.count(F.lit(1)).alias("failures"))
