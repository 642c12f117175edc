"""Plan shape: no single-partition windows, no row-at-a-time Python, Python only where an engine or
an image decoder runs, filters and column pruning reaching the Parquet scans."""

import inspect
import json

import pytest

from docscan.operators.page_records import current_page_records, current_page_texts, parse_page_records
from docscan.plans import approx, keywords
from docscan.session import store
# Jobs that decode images in Python (Arrow batches); every other job stays in the JVM.
PYTHON_JOBS = {"image_dimensions", "page_image_sizes", "region_boxes", "region_box_rescale", "region_box_padding", "text_region_boxes"}
# Jobs that stream or write; what they return, if anything, reads the output.
SKIP = {"page_stream_sink", "page_record_stream_load", "page_record_loading", "build_record_index"}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_stored_table_is_broadcast_only_below_the_threshold(spark):
    small = store(spark.range(1000).withColumnRenamed("id", "k"), "small")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = []
    try:
        for threshold in ("1m", "1k"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            large = spark.range(1_000_000).withColumnRenamed("id", "k")
            plans.append(large.join(small, "k")._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]


def test_page_texts_move_no_lines_but_those_of_ties(spark):
    # Made-up lines: "a" has two texts at its latest time and file, "b" an older record, "c" one line twice.
    def line(name, second, text):
        return json.dumps({"image_name": name, "timestamp": f"2024-01-01 00:00:0{second}", "image_text": text, "image_file": "QQ=="})

    lines = [line("a", 1, "x"), line("a", 1, "y"), line("b", 1, "old"), line("b", 2, None), line("c", 1, "z"), line("c", 1, "z")]
    parsed = parse_page_records(spark.createDataFrame([("f", t) for t in lines], "file string, line string"))
    texts = current_page_texts(parsed)
    assert sorted(map(tuple, texts.select("image_name", "ocr_text").collect())) == [("a", "y"), ("b", None), ("c", "z")]
    want = current_page_records(parsed).select("image_name", "timestamp", "ocr_text")
    assert sorted(map(str, texts.collect())) == sorted(map(str, want.collect()))
    # Lines are ranked only below the join that keeps the tied names.
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")
