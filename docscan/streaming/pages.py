"""Page announcements and recognition as Structured Streaming queries.

* :func:`read_page_events` subscribes to the page topic (Kafka) or follows a folder of files with
  the same ``key, value, topic, partition, offset, timestamp`` columns.
* :func:`write_page_stream` appends JSON lines with the time as text to a folder sink; the file
  sink's commit log and the checkpoint make a restart neither repeat nor lose rows.
* :func:`ocr_stream` adds the image, its recognised text and its base64 to each announcement.
* :func:`recognize_once` does so only once for each page, however often it is announced.
* :func:`load_page_record_stream` upserts the recognition output into the index and the document
  store micro-batch by micro-batch (``foreachBatch``), quarantining unreadable lines; replays of
  a batch are harmless because every sink write is keyed by batch id.
* :func:`keep_page_index` brings the same output into a stored term index, batch by batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docscan.functions.encoding import base64_unbroken, timestamp_text
from docscan.functions.names import resolves_under
from docscan.operators.events import parse_page_events
from docscan.operators.page_index import PageIndex
from docscan.operators.page_records import current_page_records, parse_page_records, quarantined_lines
from docscan.operators.recognition import engine_of, page_text, recognize_pages
from docscan.sources.images import open_folder, read_bytes_by_name
from docscan.sources.sinks import KeyedFolderSink

# Broker columns of a page-topic message.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
PAGE_TOPIC = "scan-pages"
DEFAULT_TRIGGER = "10 seconds"


def read_page_events(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    topic: str = PAGE_TOPIC,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of raw page-topic messages.

    ``fmt='kafka'`` subscribes to ``topic`` on the brokers ``source``; any file format (e.g.
    ``'parquet'`` or ``'json'``) follows the folder or glob ``source`` for new files holding the
    same broker columns.
    """
    reader = spark.readStream
    if fmt == "kafka":
        reader = reader.format("kafka").option("kafka.bootstrap.servers", source).option("subscribe", topic)
        reader = reader.options(**(options or {}))
        return reader.load()
    reader = reader.format(fmt).schema(EVENT_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def publish_page_events(messages: DataFrame, target: str, topic: str = PAGE_TOPIC, fmt: str = "kafka", options: dict | None = None) -> None:
    """Sends keyless messages (a ``value`` column of JSON text) to the page topic.

    ``fmt='kafka'`` writes to ``topic`` on the brokers ``target`` (needs Spark's Kafka connector);
    any other format writes the messages as files of that format to the folder ``target``.
    """
    rows = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        (
            rows.write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
            .options(**(options or {}))
            .save()
        )
    else:
        rows.withColumn("value", F.col("value").cast("string")).write.mode("append").format(fmt).options(**(options or {})).save(target)


def page_stream_rows(raw_events: DataFrame) -> DataFrame:
    """``image_name, timestamp`` (as text) for every message whose value is a JSON object."""
    parsed = parse_page_events(raw_events)
    return parsed.filter(F.col("is_object")).select("image_name", timestamp_text("event_time").alias("timestamp"))


def write_page_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends ``df`` as JSON lines to ``path``; ``trigger=None`` processes what is available, then stops."""
    writer = df.writeStream.format("json").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def attach_images(events: DataFrame, images: DataFrame, root: str) -> DataFrame:
    """Left-joins each event to the file ``root + image_name`` (``path, content``); '..' never resolves.

    ``images`` is a static table of files (a stream-static join). Its listing is fixed when the
    query starts; for folders that keep growing use
    :func:`docscan.sources.images.read_bytes_by_name` instead, which opens
    each named file on the executors.
    """
    wanted = events.withColumn(
        "_path", F.when(resolves_under("image_name"), F.concat(F.lit(root), F.col("image_name")))
    )
    files = images.select(F.col("path").alias("_path"), "content")
    return wanted.join(files, "_path", "left").drop("_path")


def ocr_stream(raw_events: DataFrame, images: DataFrame | str, engine, root: str | None = None) -> DataFrame:
    """Page records for a stream of announcements: ``image_name, timestamp, ocr_text, image_file, error``.

    ``images`` is, as a string, the scan root: each task then reads the images its announcements
    name, which scales with the stream rather than with the scan folder. It may instead be a
    static table of files (``path, content``) whose paths are ``root + image_name``; that table
    is joined to every micro-batch, so keep it to small folders. A bad message, an unresolved
    name or an engine failure becomes an error row with null text and image.
    """
    parsed = parse_page_events(raw_events).select("image_name", "event_time", "is_object")
    if isinstance(images, str):
        with_bytes = read_bytes_by_name(parsed, images)
    else:
        with_bytes = attach_images(parsed, images, root)
    recognised = recognize_pages(with_bytes, engine)
    error = (
        F.when(~F.col("is_object"), F.lit("value is not a JSON object"))
        .when(F.col("image_name").isNull(), F.lit("no image_name"))
        .when(F.col("content").isNull(), F.lit("image not found"))
        .otherwise(F.col("error"))
    )
    ok = error.isNull()
    return recognised.select(
        "image_name",
        timestamp_text("event_time").alias("timestamp"),
        F.when(ok, F.col("ocr_text")).alias("ocr_text"),
        F.when(ok, base64_unbroken("content")).alias("image_file"),
        error.alias("error"),
    )


ONCE_STATE = "announcements long, last_announced long, ocr_text string, error string"


def recognize_once(raw_events: DataFrame, root: str, engine) -> DataFrame:
    """For each page that a micro-batch announces: ``image_name, announcements, last_announced, ocr_text, error``.

    The counts are over the whole stream. Stream state remembers every page by its name, also across
    restarts, and never expires. A recognised page keeps its text, and its image isn't read again; one that
    failed, or wasn't found under ``root``, is tried again when it is next announced. A batch that is repeated
    after a fault starts from the state before it. Messages without a name are left out.
    """
    opened = []  # the engine and the folder, once in each task

    def update(key, batches, state):
        announced, last, text, error = state.get if state.exists else (0, None, None, None)
        for pdf in batches:
            announced += len(pdf)
            times = pdf["micros"].dropna()
            last = max([*([] if last is None else [last]), *([int(times.max())] if len(times) else [])], default=None)
        if text is None:
            if not opened:
                opened.extend([engine_of(engine), open_folder(root)])
            recognise, read = opened
            content = read(key[0])
            text, error = (None, "image not found") if content is None else page_text(recognise, content)
        state.update((announced, last, text, error))
        yield pd.DataFrame({"image_name": [key[0]], "announcements": [announced], "last_announced": pd.array([last], "Int64"), "ocr_text": [text], "error": [error]})

    events = parse_page_events(raw_events).where("image_name is not null").select("image_name", F.unix_micros("event_time").alias("micros"))
    pages = events.groupBy("image_name").applyInPandasWithState(update, f"image_name string, {ONCE_STATE}", ONCE_STATE, "update", "NoTimeout")
    return pages.withColumn("last_announced", F.timestamp_micros("last_announced"))


def write_pages_once(pages: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> tuple[StreamingQuery, KeyedFolderSink]:
    """Writes :func:`recognize_once`'s pages to a keyed sink in ``path``, which holds the latest state of each page."""
    schema = "image_name string, announcements long, last_announced timestamp, ocr_text string, error string"
    sink = KeyedFolderSink(path, order=("announcements",), schema=schema)
    writer = pages.writeStream.outputMode("update").foreachBatch(sink.write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(), sink


def read_page_record_stream(spark: SparkSession, source: str, fmt: str = "text") -> DataFrame:
    """The recognition output folder as a stream of ``file, line`` rows."""
    return spark.readStream.format(fmt).load(source).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )


def load_page_record_stream(
    lines: DataFrame,
    index: KeyedFolderSink,
    store: KeyedFolderSink,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upserts each micro-batch of ``file, line`` rows into both sinks; unreadable lines go to ``quarantine``.

    Each batch keeps its best row per image (latest time, then file, then line) and writes it to
    both sinks under its batch id; the quarantine is written the same way, so a replayed batch
    overwrites its own earlier output.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_page_records(batch).persist()
        try:
            best = current_page_records(parsed)
            for sink in (index, store):
                sink.write(best, batch_id)
            (
                quarantined_lines(parsed)
                .withColumn("batch", F.lit(int(batch_id)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(quarantine)
            )
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def keep_page_index(lines: DataFrame, index: PageIndex, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Adds each micro-batch of ``file, line`` rows to the index; searches may go on meanwhile."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: index.add(batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
