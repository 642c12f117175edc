"""Records → named documents → lines → pages, and page files → page records.

Page flow is by character count: text is folded to single spaces, then filled greedily into lines
of at most ``line_chars`` characters of whole words (a longer word stands alone), and lines into
pages of ``page_lines``. All of it is column expressions on one row per record, so no shuffle
is needed however long a transcription is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docscan.functions.encoding import base64_unbroken
from docscan.functions.names import (
    IMAGE_FOLDER,
    document_name,
    file_name,
    in_image_folder,
    page_doc_name,
    page_image_name,
    page_number,
)
from docscan.functions.text import fold_layout_space
from docscan.operators.layout import index_maps

# Default page geometry: 28 lines of at most 60 characters.
LINE_CHARS = 60
PAGE_LINES = 28


def name_documents(records: DataFrame) -> DataFrame:
    """Adds ``doc_name`` = ``<specialty letters and digits>_<record_id>_<specialty_code>``."""
    return records.withColumn("doc_name", document_name("medical_specialty", "record_id", "specialty_code"))


def wrap_lines(text, line_chars: int = LINE_CHARS) -> Column:
    """Array of lines: greedy fill of whole words; empty text gives one empty line."""
    folded = fold_layout_space(text)
    pattern = rf"([^ ][\s\S]{{0,{line_chars - 1}}}|[^ ]+)(?: |\z)"
    lines = F.regexp_extract_all(folded, F.lit(pattern), 1)
    return F.when(F.size(lines) == 0, F.array(F.lit(""))).otherwise(lines)


def text_lines(df: DataFrame, text_col: str = "transcription", line_chars: int = LINE_CHARS, page_lines: int = PAGE_LINES, keep=("record_id",)) -> DataFrame:
    """One row per line: ``page_index, line_index, line``."""
    return df.select(*keep, F.posexplode(wrap_lines(text_col, line_chars)).alias("_n", "line")).select(
        *keep,
        F.floor(F.col("_n") / page_lines).cast("int").alias("page_index"),
        (F.col("_n") % page_lines).cast("int").alias("line_index"),
        "line",
    )


def paginate_text(df: DataFrame, text_col: str = "transcription", line_chars: int = LINE_CHARS, page_lines: int = PAGE_LINES, keep=("record_id", "doc_name")) -> DataFrame:
    """One row per page: ``page_index, page_count, page_text`` (lines joined by '\\n')."""
    # One row holding the array: the text is wrapped once, not again for each page.
    wrapped = df.select(*keep, F.explode(F.array(wrap_lines(text_col, line_chars))).alias("_lines"))
    lines = F.col("_lines")
    n_pages = F.floor((F.size(lines) + page_lines - 1) / page_lines).cast("int")
    pages = F.transform(
        F.sequence(F.lit(0), n_pages - 1),
        lambda p: F.array_join(F.slice(lines, p * page_lines + 1, F.lit(page_lines)), "\n"),
    )
    return (
        wrapped.select(*keep, F.explode(F.array(pages)).alias("_pages"))
        .select(*keep, F.size("_pages").alias("page_count"), F.posexplode("_pages").alias("page_index", "page_text"))
        .select(*keep, "page_index", "page_count", "page_text")
    )


def name_pages(pages: DataFrame) -> DataFrame:
    """Adds ``image_name``: ``doc.jpg`` for a one-page document, else ``doc-<page>.jpg``."""
    return pages.withColumn("image_name", page_image_name("doc_name", "page_index", "page_count"))


def name_pages_by_count(pages: DataFrame) -> DataFrame:
    """As :func:`name_pages` for pages that lack ``page_count``: counts them per document first."""
    counted = pages.withColumn("page_count", F.count(F.lit(1)).over(Window.partitionBy("doc_name")))
    return name_pages(counted)


def encode_images(pages: DataFrame, content: str = "content", out: str = "image_file") -> DataFrame:
    """Adds ``out``: the page bytes as unbroken standard base64."""
    return pages.withColumn(out, base64_unbroken(content))


def list_page_files(files: DataFrame, root: str, suffix: str | None = ".jpg") -> DataFrame:
    """Files directly in the image folder with the suffix (case-sensitive); adds ``name``."""
    return files.filter(in_image_folder("path", root, suffix)).withColumn("name", file_name("path"))


def document_page_counts(listing: DataFrame) -> DataFrame:
    """``doc_name, pages, complete`` per document of a listing with ``name``.

    Complete: exactly one unsuffixed page and no numbered ones, or numbered pages 0..pages-1 once each.
    """
    pages = listing.select(page_doc_name("name").alias("doc_name"), page_number("name").alias("page"))
    agg = pages.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("page").isNull(), 1)).alias("plain"),
        F.count_distinct("page").alias("distinct_pages"),
        F.min("page").alias("lo"),
        F.max("page").alias("hi"),
    )
    single = (F.col("pages") == 1) & (F.col("plain") == 1)
    numbered = (
        (F.col("plain") == 0)
        & (F.col("distinct_pages") == F.col("pages"))
        & (F.col("lo") == 0)
        & (F.col("hi") == F.col("pages") - 1)
    )
    return agg.select("doc_name", F.col("pages").cast("long"), (single | numbered).alias("complete"))


def page_records(pages: DataFrame, word_index: DataFrame | None = None, image_prefix: str = IMAGE_FOLDER) -> DataFrame:
    """Page files (``name, content``) → ``image_name, image_file[, ocr_data]``.

    ``word_index`` (``image_name`` = file name, ``word_key, positions``) is attached as one map a page when
    given. A page with only rows without positions has an empty map, a page without any row has none.
    """
    if word_index is None:
        return pages.select(F.concat(F.lit(image_prefix), "name").alias("image_name"), base64_unbroken("content").alias("image_file"))
    # Bytes are encoded after the grouping, so a shuffle moves raw bytes, not their longer base64.
    files = pages.select(F.col("name").alias("image_name"), F.struct("content").alias("file"))
    rows = word_index.select("image_name", "word_key", "positions").unionByName(files, allowMissingColumns=True)
    found = index_maps(rows, F.collect_list("file").alias("files"), F.bool_or(F.col("file").isNull()).alias("has_layout"))
    # Pages without a file have nothing to explode and are left out.
    return found.select("image_name", "ocr_data", "has_layout", F.explode("files").alias("file")).select(
        F.concat(F.lit(image_prefix), "image_name").alias("image_name"),
        base64_unbroken("file.content").alias("image_file"),
        F.when(F.col("has_layout"), F.col("ocr_data")).alias("ocr_data"),
    )
