"""Page announcements: one JSON message per page image on the page topic.

A raw message has the broker's columns ``key, value, topic, partition, offset, timestamp``; the
value is UTF-8 JSON ``{"image_name": "data/image/<file>"}``. Parsing never fails: a message
without a usable name keeps a null name and ``valid`` false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docscan.functions.names import resolves_under
from docscan.operators.page_records import accept_repeated_members, json_object, string_member

# Offsets per chunk when finding late messages: each chunk is scanned by one task.
OFFSETS_PER_CHUNK = 1 << 20


def parse_page_events(raw: DataFrame) -> DataFrame:
    """Adds ``image_name`` (string member of a JSON-object value, else null), ``event_time`` and ``valid``."""
    accept_repeated_members(raw)
    obj = json_object(F.col("value").cast("string"))
    name = string_member(obj, "image_name")
    return raw.withColumn("is_object", obj.isNotNull()).withColumn("image_name", name).withColumn(
        "event_time", F.col("timestamp")
    ).withColumn("valid", F.coalesce(resolves_under("image_name"), F.lit(False)))


def publish_page_events(listing: DataFrame, image_prefix: str = "data/image/") -> DataFrame:
    """Keyless messages for page files (``name``): ``image_name`` and its JSON ``value``."""
    named = listing.select(F.concat(F.lit(image_prefix), F.col("name")).alias("image_name"))
    return named.select("image_name", F.to_json(F.struct("image_name")).alias("value"))


def repeated_events(parsed: DataFrame) -> DataFrame:
    """Names announced two or more times: ``image_name, events, first_time, last_time, spread_seconds``."""
    agg = (
        parsed.filter(F.col("image_name").isNotNull())
        .groupBy("image_name")
        .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
        .filter(F.col("events") >= 2)
    )
    return agg.withColumn("spread_seconds", _seconds_between("first_time", "last_time"))


def _seconds_between(earlier: str, later: str):
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return micros.cast("double") / F.lit(1e6)


def orphan_events(parsed: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Distinct names that do not resolve to a file ``root + name``: ``image_name, events, first_time, last_time``.

    A name with '..' never resolves. The anti-join runs on path strings only, never on file bytes.
    """
    named = parsed.filter(F.col("image_name").isNotNull()).withColumn("path", F.concat(F.lit(root), F.col("image_name")))
    found = files.select("path", F.lit(True).alias("_found"))
    unresolved = named.join(found, "path", "left").filter(F.col("_found").isNull() | F.col("image_name").contains(".."))
    return unresolved.groupBy("image_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def pages_without_text(listing: DataFrame, texts: DataFrame, parsed: DataFrame) -> DataFrame:
    """``image_name, announcements``: listed pages that have no recognised text yet.

    ``texts`` holds the current records' ``image_name, ocr_text`` (an empty text counts: a page may
    be blank), ``parsed`` the announcements, which are counted per name before they are joined.
    """
    done = texts.filter(F.col("ocr_text").isNotNull()).select("image_name")
    announced = parsed.groupBy("image_name").agg(F.count(F.lit(1)).alias("announcements"))
    open_pages = listing.select("image_name").join(done, "image_name", "left_anti")
    return open_pages.join(announced, "image_name", "left").select(
        "image_name", F.coalesce("announcements", F.lit(0)).cast("long").alias("announcements")
    )


def late_events(parsed: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Messages whose time is earlier than that of some message before them in the same partition.

    ``partition, offset, event_time, lag_seconds, image_name``; the lag is measured from the
    greatest earlier time. A topic partition can hold a large share of all messages, so offsets
    are cut into chunks: each chunk computes its running maximum in its own task, and the maxima
    of all earlier chunks (one row per chunk) are carried in through a join that adaptive
    execution turns into a broadcast once it has measured the chunk table.
    """
    chunked = parsed.select("partition", "offset", "event_time", "image_name").withColumn(
        "chunk", F.floor(F.col("offset") / F.lit(offsets_per_chunk))
    )
    chunk_max = chunked.groupBy("partition", "chunk").agg(F.max("event_time").alias("chunk_max"))
    carried = chunk_max.withColumn(
        "carry",
        F.max("chunk_max").over(
            Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("partition", "chunk", "carry")
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = chunked.withColumn("_prior", F.max("event_time").over(within))
    prior = running.join(carried, ["partition", "chunk"]).withColumn("prior_max", F.greatest("_prior", "carry"))
    return prior.filter(F.col("event_time") < F.col("prior_max")).select(
        "partition",
        "offset",
        "event_time",
        _seconds_between("event_time", "prior_max").alias("lag_seconds"),
        "image_name",
    )
