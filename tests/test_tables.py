"""Jobs without reference SQL, checked on the tables against plain Python implementations."""

import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from docscan.plans import approx, page_records, regions
from docscan.sources.images import image_size
from tests.test_regions import decode, greedy


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def expected_regions(tables_dir):
    sizes = {}
    for f in table(tables_dir, "page_files"):
        prefix = "file:/srv/scans/data/image/"
        if f["path"].startswith(prefix) and "/" not in f["path"][len(prefix):]:
            w, h, _, err = image_size(f["content"])
            if err is None:
                sizes[f["path"][len(prefix):]] = (w, h)
    out = {}
    for d in table(tables_dir, "detections"):
        if d["image_name"] not in sizes:
            continue
        rows, cols, scores, geo = d["rows"], d["cols"], d["scores"], d["geometry"]
        boxes = []
        for i in range(rows * cols):
            s = scores[i]
            if s is None or math.isnan(s) or s < 0.5:
                continue
            boxes.append((i, s, *decode(i % cols, i // cols, *(geo[k][i] for k in range(5)))))
        w, h = sizes[d["image_name"]]
        rw, rh = w / (4 * cols), h / (4 * rows)
        kept = []
        for cell, s, x1, y1, x2, y2 in greedy(boxes):
            x1, y1, x2, y2 = math.trunc(x1 * rw), math.trunc(y1 * rh), math.trunc(x2 * rw), math.trunc(y2 * rh)
            kept.append((cell, s, max(0, x1), max(0, y1), min(w, x2), min(h, y2)))
        kept.sort(key=lambda b: (b[3], -b[1], b[0]))
        for region, b in enumerate(kept, 1):
            out[(d["image_name"], region)] = (b[0], round(b[1], 6), b[2], b[3], b[4], b[5])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_region_boxes_match_plain_chain(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {
        (r.image_name, r.region): (r.cell, round(r.score, 6), r.x1, r.y1, r.x2, r.y2)
        for r in regions.text_region_boxes(spark, tables_dir).collect()
    }
    assert got == expected_regions(tables_dir)


def test_page_batches_cover_every_page_once(spark, sf001):
    rows = page_records.page_record_batches(spark, sf001).collect()
    assert len({r.image_name for r in rows}) == len(rows)
    docs = defaultdict(set)
    for r in rows:
        docs[r.batch].add(r.doc_name)
    batches = sorted(docs)
    assert batches == list(range(len(batches)))
    assert all(len(docs[b]) == 5 for b in batches[:-1]) and 1 <= len(docs[batches[-1]]) <= 5
    order = sorted({r.doc_name for r in rows}, key=lambda s: s.encode())
    assert all(r.batch == order.index(r.doc_name) // 5 for r in rows)


def test_search_documents_omit_null_members(spark, sf001):
    docs = {r.doc_id: json.loads(r.document) for r in page_records.search_document_export(spark, sf001).collect()}
    pages = {r.image_name: r for r in page_records.page_record_loading(spark, sf001).collect()}
    assert docs.keys() == pages.keys()
    for name, doc in docs.items():
        want = {k: v for k, v in (("image_name", name), ("image_file", pages[name].image_file), ("ocr_text", pages[name].ocr_text)) if v is not None}
        assert doc == want
