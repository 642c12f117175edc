"""PNG decoding, engine jobs with error rows, layout text and boxes, page events, readers."""

import base64
import os
import struct
import tempfile
import zlib

import numpy as np
from pyspark.sql import functions as F

from docscan.operators import events as E
from docscan.operators import page_records as PR
from docscan.operators import recognition as U
from docscan.sources import readers
from docscan.sources.images import image_size, png_pixels


def make_png(pixels: np.ndarray, colour: int = 0, filters=(0,)) -> bytes:
    """A PNG of 8-bit pixels (h, w, c), each row filtered with the given filter types in turn."""
    h, w = pixels.shape[:2]
    bpp = pixels.shape[2]
    raw = bytearray()
    prev = np.zeros(w * bpp, dtype=np.int32)
    for y in range(h):
        row = pixels[y].reshape(-1).astype(np.int32)
        kind = filters[y % len(filters)]
        if kind == 0:
            out = row
        elif kind == 1:
            left = np.concatenate([np.zeros(bpp, np.int32), row[:-bpp]])
            out = row - left
        elif kind == 2:
            out = row - prev
        elif kind == 3:
            left = np.concatenate([np.zeros(bpp, np.int32), row[:-bpp]])
            out = row - ((left + prev) >> 1)
        else:
            left = np.concatenate([np.zeros(bpp, np.int32), row[:-bpp]])
            ul = np.concatenate([np.zeros(bpp, np.int32), prev[:-bpp]])
            p = left + prev - ul
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - ul)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
            out = row - pred
        raw += bytes([kind]) + bytes((out & 0xFF).astype(np.uint8))
        prev = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_png_decoding_all_filters():
    rng = np.random.default_rng(3)
    grey = rng.integers(0, 256, size=(9, 7, 1), dtype=np.uint8)
    rgb = rng.integers(0, 256, size=(5, 6, 3), dtype=np.uint8)
    for px, colour in ((grey, 0), (rgb, 2)):
        data = make_png(px, colour, filters=(0, 1, 2, 3, 4))
        assert np.array_equal(png_pixels(data), px)
        assert image_size(data) == (px.shape[1], px.shape[0], px.shape[2], None)
    good = make_png(grey)
    # Made-up damaged files: cut short, empty, and not an image at all.
    for bad in (good[:-20], b"", b"[.ShellClassInfo]\r\n"):
        w, h, c, err = image_size(bad)
        assert (w, h, c) == (None, None, None) and err


def _page_table(spark):
    px = np.full((8, 12, 1), 200, dtype=np.uint8)
    px[2:5, 3:9] = 10
    good = make_png(px)
    rows = [("ok.jpg", good), ("cut.jpg", good[:30]), ("empty.jpg", b"")]
    return spark.createDataFrame(rows, "image_name string, content binary"), good


def describe(content: bytes) -> str:
    px = png_pixels(content)
    return f"{px.shape[1]}x{px.shape[0]}"


def test_recognize_pages_gives_error_rows(spark):
    pages, _ = _page_table(spark)
    out = {r.image_name: (r.ocr_text, r.error) for r in U.recognize_pages(pages, describe).collect()}
    assert out["ok.jpg"] == ("12x8", None)
    assert out["cut.jpg"][0] is None and out["cut.jpg"][1]
    assert out["empty.jpg"][0] is None and out["empty.jpg"][1]


def layout_tsv(content: bytes) -> str:
    px = png_pixels(content)
    return (
        U.LAYOUT_HEADER + "\n"
        f"1\t1\t0\t0\t0\t0\t0\t0\t{px.shape[1]}\t{px.shape[0]}\t-1\t\n"
        "5\t1\t1\t1\t1\t1\t3\t2\t6\t3\t91.5\t\"quoted\n"
        "5\t1\t1\t1\t1\t2\t9\t2\t2\t3\t12\t\n"
    )


def test_recognize_layout_types_rows(spark):
    pages, _ = _page_table(spark)
    rows = U.recognize_layout(pages, layout_tsv).collect()
    ok = sorted((r.level, r.word_num, r.conf, r.text) for r in rows if r.image_name == "ok.jpg")
    assert ok == [(1, 0, -1.0, None), (5, 1, 91.5, '"quoted'), (5, 2, 12.0, None)]
    bad = [r for r in rows if r.image_name == "cut.jpg"]
    assert len(bad) == 1 and bad[0].error and bad[0].level is None


def test_recognize_regions_crops_each_image_once(spark):
    pages, good = _page_table(spark)
    regions = spark.createDataFrame(
        [("ok.jpg", 1, 3, 2, 9, 5), ("ok.jpg", 2, 4, 4, 4, 6), ("cut.jpg", 1, 0, 0, 2, 2)],
        "image_name string, region int, x1 int, y1 int, x2 int, y2 int",
    )
    out = {(r.image_name, r.region): (r.text, r.error) for r in U.recognize_regions(regions, pages, lambda c: f"é {c.shape[1]}x{c.shape[0]} \n").collect()}
    assert out[("ok.jpg", 1)] == ("6x3", None)
    assert out[("ok.jpg", 2)][0] is None and out[("ok.jpg", 2)][1] == "empty crop"
    assert out[("cut.jpg", 1)][0] is None and out[("cut.jpg", 1)][1]


def test_explode_pages_names_and_errors(spark):
    docs = spark.createDataFrame([("d1", b"p0\fp1\fp2"), ("d2", b"only"), ("d3", b"")], "doc_name string, content binary")

    def split(doc, dpi, quality):
        if not doc:
            raise ValueError("empty document")
        return doc.split(b"\f")

    rows = U.explode_pages(docs, split).collect()
    got = sorted((r.doc_name, r.page_index, r.page_count, r.content, r.error is None) for r in rows)
    assert got[:4] == [("d1", 0, 3, b"p0", True), ("d1", 1, 3, b"p1", True), ("d1", 2, 3, b"p2", True), ("d2", 0, 1, b"only", True)]
    assert got[4][0] == "d3" and got[4][4] is False


LAYOUT_SCHEMA = "image_name string, level int, page_num int, block_num int, par_num int, line_num int, word_num int, left int, top int, width int, height int, conf double, text string"


def _layout_rows(spark):
    rows = [("p.jpg", 1, 1, 0, 0, 0, 0, 0, 0, 100, 100, -1.0, None)]
    # Block 1: paragraph 1 has lines 1..11 (numeric order matters), paragraph 2 one line.
    for line in range(1, 12):
        for w in range(1, 3):
            rows.append(("p.jpg", 5, 1, 1, 1, line, w, 10 * w, 5 * line, 8, 4, 50.0 + w, f"w{line}.{w}"))
    rows.append(("p.jpg", 5, 1, 1, 2, 1, 1, 1, 90, 3, 3, 20.0, "$x."))
    rows.append(("p.jpg", 5, 1, 2, 1, 1, 1, 40, 95, 5, 2, 70.0, "end"))
    rows.append(("blank.jpg", 1, 1, 0, 0, 0, 0, 0, 0, 10, 10, -1.0, None))
    return spark.createDataFrame(rows + rows[:3], LAYOUT_SCHEMA)


def test_page_events_parse_and_late(spark):
    # Made-up broker messages, including malformed values.
    values = [b'{"image_name": "data/image/a.jpg"}', b"{}", b"not json", None, b'{"image_name": null}',
              b'{"image_name": "data/image/b.jpg", "retry": 2}', b'{"image_name": 5}', b'{"image_name": "../x.jpg"}']
    rows = [(v, 0, i, 1000 + i * 10) for i, v in enumerate(values)]
    # Late messages: offset 8 and 11 go back in time.
    rows += [(b'{"image_name": "c.jpg"}', 0, 8, 1005), (b'{"image_name": "d.jpg"}', 0, 9, 2000),
             (b'{"image_name": "e.jpg"}', 0, 10, 2001), (b'{"image_name": "f.jpg"}', 0, 11, 1999),
             (b'{"image_name": "g.jpg"}', 1, 0, 500), (b'{"image_name": "h.jpg"}', 1, 5, 400)]
    raw = spark.createDataFrame(rows, "value binary, partition int, offset long, secs long").withColumn(
        "timestamp", F.timestamp_seconds("secs")
    )
    parsed = {r.offset + 100 * r.partition: (r.image_name, r.valid) for r in E.parse_page_events(raw).collect()}
    assert parsed[0] == ("data/image/a.jpg", True)
    assert parsed[1] == (None, False) and parsed[2] == (None, False) and parsed[3] == (None, False)
    assert parsed[4] == (None, False) and parsed[5] == ("data/image/b.jpg", True)
    assert parsed[6] == (None, False) and parsed[7] == ("../x.jpg", False)
    for chunk in (2, 1 << 20):
        late = {(r.partition, r.offset): r.lag_seconds for r in E.late_events(E.parse_page_events(raw), offsets_per_chunk=chunk).collect()}
        assert late == {(0, 8): 65.0, (0, 11): 2.0, (1, 5): 100.0}


def test_page_record_lines(spark):
    # Made-up recognition output lines: good, replayed, torn, missing name, wrapped image.
    lines = [
        ("f1", '{"image_name":"data/image/a.jpg","timestamp":"2026-02-02 00:00:01.5","image_text":"old","image_file":"b\'QUJD\'"}'),
        ("f2", '{"image_name":"data/image/a.jpg","timestamp":"2026-02-02 00:00:02","image_text":"new","image_file":"QUJD"}'),
        ("f3", '{"image_name":"data/image/a.jpg","timestamp":"2026-02-02 00:00:02","image_text":"newer file"}'),
        ("f1", '{"image_name":"data/image/b.jpg","timestamp":"bad time","image_text":"b"}'),
        ("f1", '{"image_name":"data/image/b.jpg","image_text":"b2"}'),
        ("f1", '{"image_name":"data/image/c.jpg","timestamp":"2026-02'),
        ("f1", '{"timestamp":"2026-02-02 00:00:03"}'),
        ("f1", "[1, 2]"),
    ]
    parsed = PR.parse_page_records(spark.createDataFrame(lines, "file string, line string"))
    rows = parsed.collect()
    assert [r.corrupt for r in rows] == [False, False, False, False, False, True, False, True]
    assert rows[0].image_file == "QUJD" and rows[1].image_file == "QUJD"
    current = {r.image_name: r.ocr_text for r in PR.current_page_records(parsed).collect()}
    # Both b lines have no readable time and the same file: the greater line text wins.
    assert current == {"data/image/a.jpg": "newer file", "data/image/b.jpg": "b"}
    counts = PR.load_counts(parsed).first()
    assert (counts.files_seen, counts.lines, counts.bad_lines, counts.loaded) == (3, 8, 3, 2)


def test_readers_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="docscan-readers-")
    rows = [(1, ' lead, "quoted" ', 3, " Surgery ", None, "line one\nline two, ünïcode", "a, b"), (2, "", 4, " X", "s", None, None)]
    df = spark.createDataFrame(rows, readers.RECORD_SCHEMA)
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/csv"))
    back = sorted(map(tuple, readers.read_records(spark, f"{folder}/csv").collect()))
    assert back[0] == rows[0]
    assert back[1][0] == 2 and back[1][1] in ("", None)
    with open(f"{folder}/lines.tsv", "w", encoding="utf-8") as f:
        f.write('"1"\t"say ""hi"""\t\t"x\ty"\n')
    arrays = readers.read_field_arrays(spark, f"{folder}/lines.tsv").first().fields
    assert arrays == ["1", 'say "hi"', None, "x\ty"]
    os.makedirs(f"{folder}/layout")
    with open(f"{folder}/layout/Page_1-0.txt", "w", encoding="utf-8") as f:
        f.write("\t".join(readers.LAYOUT_SCHEMA.fieldNames()) + "\n")
        f.write("5\t1\t1\t1\t1\t1\t3\t4\t5\t6\t88.25\t\"word\n5\t1\t1\t1\t1\t2\t3\t4\t5\t6\t0.0\t\n")
    layout = sorted(map(tuple, readers.read_layout(spark, f"{folder}/layout").collect()))
    assert layout[0][0] == "Page_1-0.jpg" and layout[0][-1] == '"word' and layout[1][-1] is None


def test_base64_is_unbroken(spark):
    from docscan.functions.encoding import base64_unbroken

    blob = bytes(range(256)) * 3
    got = spark.createDataFrame([(blob,), (b"",)], "content binary").select(base64_unbroken("content").alias("b")).collect()
    assert got[0].b == base64.b64encode(blob).decode() and "\n" not in got[0].b and got[1].b == ""


def test_read_page_records_and_ascii_text(spark):
    import tempfile as _tf

    from docscan.operators.regions import ascii_text
    from docscan.sources.readers import read_page_records

    folder = _tf.mkdtemp(prefix="docscan-lines-")
    # Made-up output lines, one of them torn.
    with open(f"{folder}/part-0.json", "w", encoding="utf-8") as f:
        f.write('{"image_name":"data/image/a.jpg","timestamp":"2026-02-02 00:00:01","image_text":"x"}\n{"image_na\n')
    rows = read_page_records(spark, folder).collect()
    assert [(r.file, r.image_name, r.corrupt) for r in rows] == [("part-0.json", "data/image/a.jpg", False), ("part-0.json", None, True)]
    df = spark.createDataFrame([(" \tnaïve text\x1c ",), (None,)], "text string")
    assert [r.text for r in ascii_text(df).collect()] == ["nave text", None]


def test_times_are_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from docscan.functions.encoding import timestamp_text, utc_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-02-02 00:36:38.6011",)], "t string").select(utc_timestamp("t").alias("ts"))
        text = df.select(timestamp_text("ts").alias("x")).first().x
        epoch = df.select(F.unix_micros("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2026-02-02 00:36:38.6011"
    want = dt.datetime(2026, 2, 2, 0, 36, 38, 601100, tzinfo=dt.timezone.utc)
    assert epoch == int(want.timestamp() * 1_000_000)


class _Input:
    def __init__(self, shape):
        self.name, self.shape = "input", shape


class _ChannelsLastSession:
    """An in-memory stand-in for an ONNX Runtime session of a channels-last detector."""

    def get_inputs(self):
        return [_Input([1, None, None, 3])]

    def run(self, outputs, feeds):
        x = feeds["input"]
        n, h, w, _ = x.shape
        scores = np.full((n, h // 4, w // 4, 1), 0.75, dtype=np.float32)
        geometry = np.ones((n, h // 4, w // 4, 5), dtype=np.float32)
        return [geometry, scores]


def test_onnx_detector_adapter_and_detect_text(spark):
    from docscan.operators.recognition import EngineFactory, OnnxDetector, detect_text, detector_input

    det = OnnxDetector(None, session=_ChannelsLastSession())
    scores, geometry = det(detector_input(np.zeros((8, 12, 1), dtype=np.uint8), 64, 32))
    assert scores.shape == (1, 1, 8, 16) and geometry.shape == (1, 5, 8, 16)
    pages, _ = _page_table(spark)
    out = {r.image_name: r for r in detect_text(pages, EngineFactory(lambda: OnnxDetector(None, session=_ChannelsLastSession())), 64, 32).collect()}
    ok = out["ok.jpg"]
    assert (ok.rows, ok.cols, len(ok.scores), len(ok.geometry), ok.error) == (8, 16, 128, 5, None)
    assert ok.scores[0] == 0.75 and out["cut.jpg"].error and out["cut.jpg"].scores is None


def make_jpeg_structure(width: int, height: int, components: int = 1) -> bytes:
    """A structurally complete JPEG stream (made up for the test; its scan data is arbitrary)."""
    def segment(marker, body):
        return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body

    app0 = segment(0xE0, b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00")
    sof = segment(0xC0, struct.pack(">BHHB", 8, height, width, components) + b"\x01\x11\x00" * components)
    sos = segment(0xDA, bytes([components]) + b"\x01\x00" * components + b"\x00\x3f\x00")
    scan = b"\x12\x34\xff\x00\x56\xff\xd0\x78"
    return b"\xff\xd8" + app0 + sof + sos + scan + b"\xff\xd9"


def test_jpeg_sizes_and_truncation():
    data = make_jpeg_structure(2480, 3508, 3)
    assert image_size(data) == (2480, 3508, 3, None)
    for bad in (data[:-2], data[:40], b"\xff\xd8\xff\xd9"):
        w, h, c, err = image_size(bad)
        assert (w, h, c) == (None, None, None) and err


def make_interlaced_png(pixels: np.ndarray) -> bytes:
    """An Adam7-interlaced 8-bit grey PNG of ``pixels`` (h, w, 1), every row unfiltered."""
    passes = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))
    raw = bytearray()
    for x0, y0, dx, dy in passes:
        sub = pixels[y0::dy, x0::dx, 0]
        if sub.size:
            for row in sub:
                raw += b"\x00" + bytes(row)
    h, w = pixels.shape[:2]

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 1)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_interlaced_png():
    rng = np.random.default_rng(5)
    for shape in ((11, 13, 1), (1, 1, 1), (3, 9, 1)):
        px = rng.integers(0, 256, size=shape, dtype=np.uint8)
        data = make_interlaced_png(px)
        assert np.array_equal(png_pixels(data), px)
        assert image_size(data) == (shape[1], shape[0], 1, None)


def test_a_palette_image_gives_its_colours():
    colours = bytes([255, 0, 0, 0, 0, 255])
    data = make_png(np.array([[[0], [1]]], dtype=np.uint8), colour=3)
    end = data.index(b"IDAT") - 4
    plte = b"PLTE" + colours
    data = data[:end] + struct.pack(">I", len(colours)) + plte + struct.pack(">I", zlib.crc32(plte)) + data[end:]
    assert png_pixels(data).tolist() == [[[255, 0, 0], [0, 0, 255]]]


def test_regions_of_other_formats_are_read_with_the_given_decoder(spark):
    # A made-up format: width, then one byte per pixel.
    def decode(content):
        return np.frombuffer(content[1:], dtype=np.uint8).reshape(-1, content[0], 1)

    pages = spark.createDataFrame([("a.jpg", bytes([2, 1, 2, 3, 4]))], "image_name string, content binary")
    boxes = spark.createDataFrame([("a.jpg", 0, 1, 0, 2, 2)], "image_name string, region int, x1 int, y1 int, x2 int, y2 int")
    found = U.recognize_regions(boxes, pages, lambda crop: str(crop.ravel().tolist()), decode=decode).first()
    assert (found.text, found.error) == ("[2, 4]", None)
