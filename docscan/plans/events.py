"""Page-announcement jobs over the page topic (``page_events``) and the scan folder (``page_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.functions.names import IMAGE_FOLDER, IMAGE_SUFFIX, page_doc_name
from docscan.operators import events as E
from docscan.operators.page_records import current_page_texts, parse_page_records
from docscan.operators.pages import list_page_files
from docscan.session import new_work_dir, read_table, store, table_glob
from docscan.streaming.pages import page_stream_rows, publish_page_events, read_page_events, write_page_stream

SCAN_ROOT = "file:/srv/scans/"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_events")


def _listing(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    files = read_table(spark, tables_dir, "page_files").select("path", "length", "modificationTime")
    return list_page_files(files, root, IMAGE_SUFFIX)


def page_event_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its image name, event time and whether the name is usable."""
    parsed = E.parse_page_events(_events(spark, tables_dir))
    return parsed.select("partition", "offset", "image_name", "event_time", "valid")


def page_event_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages announced more than once and how far apart the repeats arrived."""
    return E.repeated_events(E.parse_page_events(_events(spark, tables_dir)))


def page_event_orphans(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """Announced names with no image in the scan folder, with how often and when they were announced."""
    files = read_table(spark, tables_dir, "page_files").select("path")
    return E.orphan_events(E.parse_page_events(_events(spark, tables_dir)), files, root)


def late_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages created earlier than an earlier message of the same topic partition."""
    return E.late_events(E.parse_page_events(_events(spark, tables_dir)))


def page_event_publish(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One keyless JSON message per page image, published to a folder of JSON lines.

    On a cluster with the Kafka connector the same rows go to the topic with
    :func:`docscan.streaming.pages.publish_page_events` and ``fmt='kafka'``.
    """
    messages = E.publish_page_events(_listing(spark, tables_dir))
    publish_page_events(messages, out_path or new_work_dir(spark, "page-topic"), fmt="json")
    return messages


def record_ocr_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: page files, how many were announced and how many have recognised text."""
    listing = _listing(spark, tables_dir).select(F.concat(F.lit(IMAGE_FOLDER), F.col("name")).alias("image_name"), "name")
    announced = E.parse_page_events(_events(spark, tables_dir)).select("image_name").filter(F.col("image_name").isNotNull()).distinct()
    pages = current_page_texts(parse_page_records(read_table(spark, tables_dir, "ocr_output")))
    text_present = F.regexp_replace(F.coalesce("ocr_text", F.lit("")), r"[\s\f]+", "") != ""
    recognised = pages.filter(text_present).select("image_name")
    flagged = (
        listing.join(announced.withColumn("a", F.lit(1)), "image_name", "left")
        .join(recognised.withColumn("r", F.lit(1)), "image_name", "left")
        .withColumn("doc_name", page_doc_name("name"))
    )
    return flagged.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("pages"), F.count("a").alias("announced"), F.count("r").alias("recognised")
    )


def page_backfill(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Announces again every page image that still lacks recognised text.

    Returns those pages with the number of their earlier announcements. The messages go to a folder
    of JSON lines, or to the topic as for :func:`page_event_publish`.
    """
    listing = E.publish_page_events(_listing(spark, tables_dir))
    texts = current_page_texts(parse_page_records(read_table(spark, tables_dir, "ocr_output")))
    # Stored, so that exactly the pages returned are announced.
    pages = store(E.pages_without_text(listing, texts, E.parse_page_events(_events(spark, tables_dir))), "backfill")
    messages = pages.select(F.to_json(F.struct("image_name")).alias("value"))
    publish_page_events(messages, out_path or new_work_dir(spark, "page-topic"), fmt="json")
    return pages


def page_stream_sink(spark: SparkSession, tables_dir: str, out_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streams the page topic into a JSON-lines folder (time as text) and returns the sink's content.

    The topic here is the ``page_events`` table followed as a file source; the query runs until
    everything available is consumed, and rerunning it with the same checkpoint adds nothing.
    """
    work = new_work_dir(spark, "page-stream")
    path = out_path or f"{work}/sink"
    checkpoint = checkpoint or f"{work}/checkpoint"
    raw = read_page_events(spark, table_glob(tables_dir, "page_events"), fmt="parquet")
    query = write_page_stream(page_stream_rows(raw), path, checkpoint, trigger=None)
    query.awaitTermination()
    return spark.read.schema("image_name string, timestamp string").json(path)

