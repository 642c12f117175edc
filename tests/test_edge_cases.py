"""Inputs at the edge of what the readers and parsers take. All lines and texts are made up."""

import json

from pyspark.sql import functions as F

from docscan.functions.text import tokens
from docscan.operators.page_records import accept_repeated_members, json_object, parse_page_records
from docscan.operators.pages import paginate_text, text_lines
from docscan.sources.images import PNG_SIGNATURE, image_size, read_bytes_by_name
from docscan.sources.readers import read_field_arrays


def test_a_line_is_one_json_object(spark):
    lines = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', "[1]", "1", "", "{", None, '{"a":1},', '{"a":1},"x":1', '{"a":1},"#end#"', '{"a":1}],[', "{'a':1}", '{"a":1,"a":2}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "n int, line string")
    accept_repeated_members(rows)
    found = rows.select("n", json_object("line").isNotNull().alias("ok")).collect()
    assert [r.n for r in found if r.ok] == [0, 1, len(lines) - 1]


def test_large_images_are_not_broken_lines(spark):
    row = spark.range(1).select(F.lit("f").alias("file"), F.concat(F.lit('{"image_name":"a.jpg","image_file":"'), F.repeat(F.lit("A"), 25_000_000), F.lit('"}')).alias("line"))
    found = parse_page_records(row).select("corrupt", "image_name", F.length("image_file").alias("size")).first()
    assert tuple(found) == (False, "a.jpg", 25_000_000)


def test_an_empty_first_field_keeps_the_second(spark, tmp_path):
    (tmp_path / "lines.tsv").write_text('\tb\tc\n\t\t\na\t"x\ty"\t\n')
    found = sorted((r.fields for r in read_field_arrays(spark, str(tmp_path)).collect()), key=json.dumps)
    assert found == sorted([[None, "b", "c"], [None, None, None], ["a", "x\ty", None]], key=json.dumps)


def test_tokens_are_cut_before_they_are_lower_cased(spark):
    found = spark.createDataFrame([("İstanbul X",)], "t string").select(tokens("t").alias("t")).first().t
    assert len(found) == 2 and found[0].endswith("stanbul")


def test_unusual_line_ends_do_not_break_lines(spark):
    text = "ab\x85cd ef gh ij "
    rows = spark.createDataFrame([(1, "d", text)], "record_id int, doc_name string, transcription string")
    assert [r.line for r in text_lines(rows, line_chars=11).collect()] == [text[:11], text[12:]]
    assert [r.page_text for r in paginate_text(rows, line_chars=11, page_lines=1).collect()] == [text[:11], text[12:]]


def test_a_short_png_header_is_an_error_row():
    chunk = (4).to_bytes(4, "big") + b"IHDR" + b"\0\0\0\1" + b"\0\0\0\0"
    assert image_size(PNG_SIGNATURE + chunk)[3]


def test_only_a_missing_file_is_a_missing_page(spark, tmp_path):
    (tmp_path / "a.png").write_bytes(b"x")
    (tmp_path / "folder").mkdir()
    names = spark.createDataFrame([("a.png",), ("b.png",), ("folder",)], "image_name string")
    found = {r.image_name: r.content for r in read_bytes_by_name(names, str(tmp_path)).collect()}
    assert found == {"a.png": bytearray(b"x"), "b.png": None, "folder": None}


def test_loading_twice_gives_the_same_rows(spark, odd, tmp_path):
    from docscan.plans.page_records import page_record_loading

    first = sorted(map(str, page_record_loading(spark, odd, str(tmp_path / "load")).drop("image_file").collect()))
    assert first == sorted(map(str, page_record_loading(spark, odd, str(tmp_path / "load")).drop("image_file").collect()))
