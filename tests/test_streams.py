"""Streams: restarts neither repeat nor lose rows, late files are found, replays are harmless."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from docscan.operators.page_records import current_page_records, parse_page_records
from docscan.sources.sinks import KeyedFolderSink
from docscan.streaming import pages as S
from tests.test_pages_and_engines import make_png

EVENT_COLUMNS = "value binary, topic string, partition int, offset long, timestamp timestamp"


def _write_events(spark, folder, rows, name):
    df = spark.createDataFrame(rows, EVENT_COLUMNS).withColumn("key", F.lit(None).cast("binary")).withColumn(
        "timestampType", F.lit(0)
    )
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _event(name, offset, secs):
    import datetime as dt

    value = None if name is None else f'{{"image_name": "{name}"}}'.encode()
    return (value, "scan-pages", 0, offset, dt.datetime(2026, 2, 1) + dt.timedelta(seconds=secs))


def test_page_stream_restart_adds_no_duplicates(spark):
    work = tempfile.mkdtemp(prefix="docscan-stream-")
    source, sink, checkpoint = f"{work}/topic", f"{work}/sink", f"{work}/checkpoint"
    _write_events(spark, source, [_event("data/image/a.jpg", 0, 0.25), _event("data/image/a.jpg", 1, 1)], "b1")

    def run():
        raw = S.read_page_events(spark, f"{source}/*", fmt="parquet")
        S.write_page_stream(S.page_stream_rows(raw), sink, checkpoint, trigger=None).awaitTermination()
        return sorted(map(tuple, spark.read.schema("image_name string, timestamp string").json(sink).collect()))

    first = run()
    assert first == [("data/image/a.jpg", "2026-02-01 00:00:00.25"), ("data/image/a.jpg", "2026-02-01 00:00:01")]
    assert run() == first
    # Made-up malformed message (not JSON) and a message without a name arrive later.
    _write_events(spark, source, [_event("data/image/b.jpg", 2, 2), (b"oops", "scan-pages", 0, 3, None), _event(None, 4, 4)], "b2")
    second = run()
    assert len(second) == 3 and ("data/image/b.jpg", "2026-02-01 00:00:02") in second


def test_ocr_stream_reads_files_written_after_start(spark):
    work = tempfile.mkdtemp(prefix="docscan-ocr-")
    root = f"file:{work}/scans/"
    os.makedirs(f"{work}/scans/data/image")
    source, sink, checkpoint = f"{work}/topic", f"{work}/sink", f"{work}/checkpoint"
    png = make_png(np.full((4, 6, 1), 9, dtype=np.uint8))

    def engine(content):
        from docscan.sources.images import png_pixels

        return "pixels %d" % png_pixels(content).size

    def run():
        raw = S.read_page_events(spark, f"{source}/*", fmt="parquet")
        S.write_page_stream(S.ocr_stream(raw, root, engine), sink, checkpoint, trigger=None).awaitTermination()
        schema = "image_name string, timestamp string, ocr_text string, image_file string, error string"
        return {r.image_name: r for r in spark.read.schema(schema).json(sink).collect()}

    with open(f"{work}/scans/data/image/a.jpg", "wb") as f:
        f.write(png)
    _write_events(spark, source, [_event("data/image/a.jpg", 0, 0), _event("data/image/../a.jpg", 1, 1), _event("data/image/z.jpg", 2, 2)], "b1")
    out = run()
    assert out["data/image/a.jpg"].ocr_text == "pixels 24" and out["data/image/a.jpg"].error is None
    assert out["data/image/../a.jpg"].error and out["data/image/z.jpg"].error
    with open(f"{work}/scans/data/image/late.jpg", "wb") as f:
        f.write(png)
    _write_events(spark, source, [_event("data/image/late.jpg", 3, 3)], "b2")
    out = run()
    assert out["data/image/late.jpg"].ocr_text == "pixels 24" and len(out) == 4


LINES = [
    ("f1", '{"image_name":"a","timestamp":"2026-02-02 00:00:02","image_text":"new"}'),
    ("f2", '{"image_name":"a","timestamp":"2026-02-02 00:00:01","image_text":"old"}'),
    ("f2", '{"image_name":"b","timestamp":"2026-02-02 00:00:01","image_text":"b","image_file":"b\'QQ==\'"}'),
    ("f3", '{"image_name":"b","timestamp":"2026-02-0'),
    ("f3", '{"image_name":"c"}'),
]


def test_stream_load_equals_batch_load_across_replays(spark):
    work = tempfile.mkdtemp(prefix="docscan-load-")
    # One file per line so the stream sees them in several micro-batches.
    for i, row in enumerate(LINES):
        spark.createDataFrame([row], "file string, line string").coalesce(1).write.parquet(f"{work}/lines/{i}")
    index, store = KeyedFolderSink(f"{work}/index"), KeyedFolderSink(f"{work}/store")

    def run():
        lines = spark.readStream.schema("file string, line string").option("maxFilesPerTrigger", 1).parquet(f"{work}/lines/*")
        S.load_page_record_stream(lines, index, store, f"{work}/quarantine", f"{work}/checkpoint", trigger=None).awaitTermination()
        cols = ["image_name", "timestamp", "ocr_text", "image_file"]
        return sorted(map(tuple, index.read(spark).select(*cols).collect())), sorted(map(tuple, store.read(spark).select(*cols).collect()))

    batch = sorted(
        map(tuple, current_page_records(parse_page_records(spark.createDataFrame(LINES, "file string, line string")))
            .select("image_name", "timestamp", "ocr_text", "image_file").collect())
    )
    got_index, got_store = run()
    assert got_index == batch and got_store == batch
    assert {r[0]: r[2] for r in batch} == {"a": "new", "b": "b", "c": None}
    # A restart with the same checkpoint, and a replay of batch 0, change nothing.
    assert run() == (batch, batch)
    first = current_page_records(parse_page_records(spark.createDataFrame(LINES[:1], "file string, line string")))
    index.write(first, 0)
    assert sorted(map(tuple, index.read(spark).select("image_name", "timestamp", "ocr_text", "image_file").collect())) == batch
    assert spark.read.parquet(f"{work}/quarantine").count() == 1
