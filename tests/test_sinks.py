"""Writers: Spark-format sinks, keyed folder sinks, bulk-load lines and page-message publishing."""

import json
import tempfile

from pyspark.sql import functions as F

from docscan.sources.sinks import KeyedFolderSink, SinkSpec, export_search_documents, load_to_sinks
from docscan.streaming.pages import publish_page_events

PAGES = "image_name string, timestamp timestamp, ocr_text string, image_file string, file string, line string"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "image_name string, secs long, ocr_text string, file string, line string").select(
        "image_name", F.timestamp_seconds("secs").alias("timestamp"), "ocr_text", F.lit(None).cast("string").alias("image_file"), "file", "line"
    )


def test_load_to_sinks_writes_every_sink(spark):
    work = tempfile.mkdtemp(prefix="docscan-sinks-")
    rows = [("a", 1, "x", "f1", "l1"), ("b", 2, "y", "f1", "l2")]
    spec, keyed = SinkSpec("parquet", f"{work}/spec"), KeyedFolderSink(f"{work}/keyed")
    load_to_sinks(_pages(spark, rows), [spec, keyed], batch_id=0)
    assert sorted(r.image_name for r in spark.read.parquet(f"{work}/spec").collect()) == ["a", "b"]
    # A later batch with an older time for "a" does not replace it; a newer one for "b" does.
    keyed.write(_pages(spark, [("a", 0, "older", "f2", "l1"), ("b", 5, "newer", "f2", "l1")]), 1)
    current = {r.image_name: r.ocr_text for r in keyed.read(spark).collect()}
    assert current == {"a": "x", "b": "newer"}


def test_bulk_lines_carry_ids(spark):
    work = tempfile.mkdtemp(prefix="docscan-bulk-")
    docs = spark.createDataFrame([("p1", '{"image_name":"p1"}'), ("p2", '{"image_name":"p2","ocr_text":"t"}')], "doc_id string, document string")
    obs = export_search_documents(docs, f"{work}/out", "pages")
    lines = [r.value for r in spark.read.text(f"{work}/out").collect()]
    actions = [json.loads(x) for x in lines if x.startswith('{"index"')]
    assert sorted(a["index"]["_id"] for a in actions) == ["p1", "p2"] and {a["index"]["_index"] for a in actions} == {"pages"}
    assert len(lines) == 4 and obs.get["documents"] == 2


def test_publish_page_events_to_a_folder(spark):
    work = tempfile.mkdtemp(prefix="docscan-topic-")
    messages = spark.createDataFrame([("data/image/a.jpg", '{"image_name":"data/image/a.jpg"}')], "image_name string, value string")
    publish_page_events(messages, f"{work}/topic", fmt="json")
    rows = spark.read.schema("key string, value string").json(f"{work}/topic").collect()
    # The message is keyless: the JSON writer leaves the null key out, so it reads back as null.
    assert [(r.key, json.loads(r.value)) for r in rows] == [(None, {"image_name": "data/image/a.jpg"})]


def test_a_sink_of_empty_batches_reads_as_empty(spark):
    keyed = KeyedFolderSink(tempfile.mkdtemp(prefix="docscan-sinks-") + "/keyed")
    keyed.write(_pages(spark, []), 0)
    assert keyed.read(spark).count() == 0


def test_a_compacted_sink_keeps_current_rows_and_takes_later_batches(spark):
    work = tempfile.mkdtemp(prefix="docscan-sinks-")
    keyed = KeyedFolderSink(f"{work}/keyed")
    for batch, text in enumerate(("old", "new")):
        keyed.write(_pages(spark, [("a", batch, text, "f", "l"), ("b", 0, "same", "f", "l")]), batch)
    new = keyed.compact(spark, f"{work}/compact")
    assert spark.read.parquet(new.path).count() == 2
    new.write(_pages(spark, [("b", 3, "later", "f", "l")]), 0)
    assert {r.image_name: r.ocr_text for r in new.read(spark).collect()} == {"a": "new", "b": "later"}
