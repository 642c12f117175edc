"""Region chain: decode, greedy suppression against a plain loop, rescale, pad, reading order."""

import math
import random

from pyspark.sql import functions as F

from docscan.operators import regions as R


def _detections(spark, rows):
    """rows: (image_name, rows, cols, scores, geometry planes)."""
    return spark.createDataFrame(
        rows, "image_name string, rows int, cols int, scores array<float>, geometry array<array<float>>"
    )


def greedy(boxes, threshold=0.3):
    """Plain greedy suppression: boxes are (cell, score, x1, y1, x2, y2)."""
    kept = []
    for b in sorted(boxes, key=lambda b: (-b[1], b[0])):
        area = (b[4] - b[2] + 1) * (b[5] - b[3] + 1)
        drop = False
        for k in kept:
            w = max(0, min(k[4], b[4]) - max(k[2], b[2]) + 1)
            h = max(0, min(k[5], b[5]) - max(k[3], b[3]) + 1)
            if area > 0 and (w * h) / area > threshold:
                drop = True
                break
        if not drop:
            kept.append(b)
    return kept


def decode(x, y, t, r, b, l, a):
    x2 = math.trunc(4 * x + math.cos(a) * r + math.sin(a) * b)
    y2 = math.trunc(4 * y - math.sin(a) * r + math.cos(a) * b)
    return math.trunc(x2 - (r + l)), math.trunc(y2 - (t + b)), x2, y2


def _random_grid(rng, rows, cols):
    n = rows * cols
    scores = [rng.choice([0.25, 0.5, 0.5, 0.75, 0.875, 1.0, float("nan")]) for _ in range(n)]
    geo = [[float(rng.randint(0, 6)) for _ in range(n)] for _ in range(4)] + [[rng.choice([0.0, 0.0, 0.125, -0.0625]) for _ in range(n)]]
    return scores, geo


def test_suppression_matches_plain_loop_and_is_idempotent(spark):
    rng = random.Random(7)
    grids = [("img%d" % i, 6, 5, *_random_grid(rng, 6, 5)) for i in range(30)]
    det = _detections(spark, grids)
    got = {(r.image_name, r.cell, r.x1, r.y1, r.x2, r.y2) for r in R.explode_boxes(R.suppress_overlaps(R.detection_boxes(det))).collect()}
    want = set()
    for name, rows, cols, scores, geo in grids:
        boxes = []
        for i in range(rows * cols):
            s = scores[i]
            if math.isnan(s) or s < 0.5:
                continue
            x1, y1, x2, y2 = decode(i % cols, i // cols, *(geo[k][i] for k in range(5)))
            boxes.append((i, s, x1, y1, x2, y2))
        want |= {(name, b[0], b[2], b[3], b[4], b[5]) for b in greedy(boxes)}
    assert got == want
    # Suppressing the kept boxes again keeps them all.
    once = R.suppress_overlaps(R.detection_boxes(det))
    twice = R.suppress_overlaps(once)
    assert sorted(map(tuple, once.select("image_name", "boxes").collect())) == sorted(map(tuple, twice.select("image_name", "boxes").collect()))


def _boxes_df(spark, boxes):
    schema = "image_name string, rows int, cols int, boxes array<struct<cell:int,score:double,x1:int,y1:int,x2:int,y2:int>>"
    return spark.createDataFrame([("p", 8, 8, [dict(cell=c, score=s, x1=a, y1=b, x2=x, y2=y) for c, s, a, b, x, y in boxes])], schema)


def _kept_cells(df):
    return sorted(b.cell for b in R.suppress_overlaps(df).first().boxes)


def test_suppression_edge_cases(spark):
    # A covers B, B covers C, A misses C: B is dropped and so cannot drop C.
    chain = [(0, 0.9, 0, 0, 9, 9), (1, 0.8, 5, 0, 14, 9), (2, 0.7, 11, 0, 20, 9)]
    assert _kept_cells(_boxes_df(spark, chain)) == [0, 2]
    # A small box inside a large one, in both score orders.
    assert _kept_cells(_boxes_df(spark, [(0, 0.9, 0, 0, 19, 19), (1, 0.8, 2, 2, 5, 5)])) == [0]
    assert _kept_cells(_boxes_df(spark, [(0, 0.8, 0, 0, 19, 19), (1, 0.9, 2, 2, 5, 5)])) == [0, 1]
    # Tied scores: the lower cell is visited first.
    assert _kept_cells(_boxes_df(spark, [(4, 0.5, 0, 0, 9, 9), (3, 0.5, 0, 0, 9, 9)])) == [3]
    # Overlap of exactly 0.3 of the visited box's area keeps it; just above drops it.
    assert _kept_cells(_boxes_df(spark, [(0, 0.9, 0, 0, 2, 9), (1, 0.8, 2, 0, 11, 0)])) == [0, 1]
    assert _kept_cells(_boxes_df(spark, [(0, 0.9, 0, 0, 4, 9), (1, 0.8, 1, 0, 10, 0)])) == [0]


def test_confidence_threshold_and_nan(spark):
    det = _detections(spark, [("p", 1, 4, [0.5, float("nan"), 0.49, 1.0], [[1.0] * 4] * 4 + [[0.0] * 4])])
    cells = R.confident_cells(R.unnest_cells(det)).select("cell").collect()
    assert sorted(c.cell for c in cells) == [0, 3]


def test_rescale_pad_and_order(spark):
    df = _boxes_df(spark, [(0, 0.9, -3, 4, 10, 12), (1, 0.95, 20, 4, 30, 9), (2, 0.6, 5, 0, 31, 2)])
    sizes = spark.createDataFrame([("p", 100, 50)], "image_name string, image_width int, image_height int")
    rescaled = R.rescale_boxes(df, sizes)
    padded = R.pad_boxes(rescaled, 0.1)
    rows = R.order_regions(padded).select("region", "cell", "x1", "y1", "x2", "y2").collect()
    rw, rh = 100 / 32, 50 / 32

    def expect(x1, y1, x2, y2):
        x1, y1, x2, y2 = (math.trunc(x1 * rw), math.trunc(y1 * rh), math.trunc(x2 * rw), math.trunc(y2 * rh))
        dx, dy = math.trunc((x2 - x1) * 0.1), math.trunc((y2 - y1) * 0.1)
        return max(0, x1 - dx), max(0, y1 - dy), min(100, x2 + 2 * dx), min(50, y2 + 2 * dy)

    want = {0: expect(-3, 4, 10, 12), 1: expect(20, 4, 30, 9), 2: expect(5, 0, 31, 2)}
    # Reading order: by y1, then score descending, then cell.
    order = sorted(want, key=lambda c: (want[c][1], -{0: 0.9, 1: 0.95, 2: 0.6}[c], c))
    assert [r.cell for r in rows] == order
    assert [r.region for r in rows] == [1, 2, 3]
    assert {r.cell: (r.x1, r.y1, r.x2, r.y2) for r in rows} == want


def test_empty_grid_gives_no_cells(spark):
    det = _detections(spark, [("p", 0, 0, [], [[], [], [], [], []])])
    assert R.unnest_cells(det).count() == 0
    assert R.detection_boxes(det).select(F.size("boxes")).first()[0] == 0
