"""Each announced page is recognised once, across batches and restarts, and failed ones are tried again."""

import datetime as dt

from docscan.streaming.pages import EVENT_SCHEMA, read_page_events, recognize_once, write_pages_once


def test_pages_are_recognised_once(spark, tmp_path):
    scans, events, calls = tmp_path / "scans", tmp_path / "events", tmp_path / "calls"
    for folder in (scans, events, calls):
        folder.mkdir()

    def engine(content):  # made up: notes each call in a file
        (calls / f"{content.decode()}-{dt.datetime.now().timestamp()}").touch()
        if content == b"bad":
            raise ValueError("unreadable")
        return f"text of {content.decode()}"

    def announce(names, minute):
        time = dt.datetime(2024, 5, 1, 10, minute, tzinfo=dt.timezone.utc)
        rows = [(None, v if v is None else bytearray(v.encode()), "scan-pages", 0, minute * 100 + i, time, 0) for i, v in enumerate(names)]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(events))

    def run():
        pages = recognize_once(read_page_events(spark, str(events), "parquet", max_files_per_trigger=1), f"file:{scans}/", engine)
        query, sink = write_pages_once(pages, str(tmp_path / "pages"), str(tmp_path / "checkpoint"), trigger=None)
        query.awaitTermination()
        return {r.image_name: (r.announcements, r.last_announced.astimezone(dt.timezone.utc).minute, r.ocr_text, r.error) for r in sink.read(spark).collect()}

    name = '{"image_name": "%s"}'
    (scans / "a.jpg").write_bytes(b"A")
    (scans / "b.jpg").write_bytes(b"bad")
    announce([name % "a.jpg", name % "a.jpg", name % "b.jpg", name % "late.jpg", name % "../a.jpg", "{}", "x", None], 9)
    found = run()
    assert found["a.jpg"] == (2, 9, "text of A", None)
    assert found["b.jpg"] == (1, 9, None, "ValueError: unreadable")
    assert found["late.jpg"][2:] == found["../a.jpg"][2:] == (None, "image not found") and len(found) == 4

    (scans / "a.jpg").write_bytes(b"changed")
    (scans / "b.jpg").write_bytes(b"B")
    (scans / "late.jpg").write_bytes(b"L")
    announce([name % "a.jpg", name % "b.jpg"], 5)
    announce([name % "late.jpg", name % "a.jpg"], 20)
    found = run()
    assert found["a.jpg"] == (4, 20, "text of A", None)
    assert found["b.jpg"] == (2, 9, "text of B", None)
    assert found["late.jpg"] == (2, 20, "text of L", None)
    assert sorted(f.name.split("-")[0] for f in calls.iterdir()) == ["A", "B", "L", "bad"]
    assert run() == found
