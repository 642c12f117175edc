"""Page records written by the recognition stream: parsing, current record per image, batches.

A page record line is one JSON object with ``image_name``, ``timestamp`` (text), ``image_text`` and
``image_file`` (base64, often wrapped as ``b'...'``). Lines may be torn, replayed under another
file name, or lack members; parsing never fails a job, it marks the line instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docscan.functions.encoding import strip_bytes_wrapper, utc_timestamp
from docscan.functions.names import file_name, page_doc_name
from docscan.operators.ids import assign_ids
from docscan.session import store


# Longest text that is parsed. The parser gives up on much longer ones, which must not pass for broken lines.
MAX_JSON_CHARS = 100_000_000


def json_object(text) -> Column:
    """The text parsed as a JSON variant when it is exactly one JSON object, else null.

    The text is put into an array before an end mark. Only a single value leaves two items there. A
    text beyond ``MAX_JSON_CHARS`` fails the job, so that no page is taken for a broken line.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = F.when(F.length(text) > MAX_JSON_CHARS, F.raise_error(F.lit("a JSON line is too long to be parsed"))).otherwise(text)
    strict = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')), "array<variant>", strict)
    return F.when((F.size(items) == 2) & F.schema_of_variant(items[0]).startswith("OBJECT"), items[0])


def accept_repeated_members(df: DataFrame) -> None:
    """Lets the session of ``df`` parse JSON objects that name a member twice; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def string_member(obj: Column, name: str) -> Column:
    """Member ``name`` of a JSON object variant when it is a string; absent, null or other types give null."""
    member = F.variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(obj, f"$.{name}", "string"))


def parse_page_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``file, image_name, event_time, ocr_text, image_file, corrupt`` per line, repeats kept.

    ``corrupt`` marks lines that are not JSON objects; their other fields are null.
    """
    accept_repeated_members(lines)
    obj = json_object(line_col)
    parsed = lines.select("file", F.col(line_col).alias("line"), obj.alias("_obj"))
    return parsed.select(
        "file",
        "line",
        string_member(F.col("_obj"), "image_name").alias("image_name"),
        utc_timestamp(string_member(F.col("_obj"), "timestamp")).alias("event_time"),
        string_member(F.col("_obj"), "image_text").alias("ocr_text"),
        strip_bytes_wrapper(string_member(F.col("_obj"), "image_file")).alias("image_file"),
        F.col("_obj").isNull().alias("corrupt"),
    )


def is_loadable() -> Column:
    """A parsed line can be loaded when it is a JSON object with a string ``image_name``."""
    return ~F.col("corrupt") & F.col("image_name").isNotNull()


def current_page_records(parsed: DataFrame) -> DataFrame:
    """One current record per image: the latest ``event_time`` (nulls last), then greatest file, then line.

    ``row_number() = 1`` lets Spark keep one row per image on each task before the shuffle, so an
    image replayed many times costs one row per task.
    """
    w = Window.partitionBy("image_name").orderBy(
        F.col("event_time").desc_nulls_last(), F.col("file").desc(), F.col("line").desc()
    )
    return (
        parsed.filter(is_loadable())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("image_name", F.col("event_time").alias("timestamp"), "ocr_text", "image_file", "file", "line")
    )


def current_page_texts(parsed: DataFrame) -> DataFrame:
    """``image_name, timestamp, ocr_text`` of the current record of each image, for jobs that need no images.

    The same records as :func:`current_page_records`, but whole lines, which hold the images, are
    compared and shuffled only for names whose latest time and file come with different texts.
    """
    latest = Window.partitionBy("image_name").orderBy(F.col("event_time").desc_nulls_last(), F.col("file").desc())
    narrow = parsed.filter(is_loadable()).select("image_name", "event_time", "file", F.struct("ocr_text").alias("found"))
    last = narrow.withColumn("_rank", F.rank().over(latest)).filter(F.col("_rank") == 1)
    per_name = last.groupBy("image_name").agg(
        F.first("event_time").alias("timestamp"), F.min("found").alias("least"), F.max("found").alias("most")
    )
    per_name = store(per_name, "page-texts")
    agree = F.col("least").eqNullSafe(F.col("most"))
    tied = store(per_name.filter(~agree).select("image_name"), "tied-pages")
    by_line = current_page_records(parsed.join(tied, "image_name", "left_semi"))
    return per_name.filter(agree).select("image_name", "timestamp", "most.ocr_text").unionByName(
        by_line.select("image_name", "timestamp", "ocr_text")
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with their file."""
    return parsed.filter(~is_loadable()).select("file", "line")


def load_counts(parsed: DataFrame) -> DataFrame:
    """One row: ``files_seen, lines, bad_lines, loaded`` for a load of parsed lines."""
    good = is_loadable()
    return parsed.agg(
        F.count_distinct("file").alias("files_seen"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~good, F.lit(1))).alias("bad_lines"),
        F.count_distinct(F.when(good, F.col("image_name"))).alias("loaded"),
    )


def record_batches(pages: DataFrame, docs_per_batch: int = 5, names: DataFrame | None = None) -> DataFrame:
    """Adds ``doc_name`` and ``batch``: documents numbered from 0 by name, ``docs_per_batch`` per batch.

    Every page lands in exactly one batch and only the last batch may be short. ``names`` may give
    the pages' ``image_name`` from a cheaper source than ``pages``.
    """
    doc_name = page_doc_name(file_name("image_name")).alias("doc_name")
    named = pages.select("*", doc_name)
    numbered = assign_ids((pages if names is None else names).select(doc_name).distinct(), "doc_name", id_col="doc_number")
    return named.join(numbered, "doc_name").withColumn(
        "batch", F.floor(F.col("doc_number") / F.lit(docs_per_batch)).cast("long")
    ).drop("doc_number")


def search_documents(pages: DataFrame) -> DataFrame:
    """``doc_id, document``: a bulk-load JSON document per page, keyed by image name; null members omitted."""
    return pages.select(
        F.col("image_name").alias("doc_id"),
        F.to_json(F.struct("image_name", "image_file", "ocr_text")).alias("document"),
    )
