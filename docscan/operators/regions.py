"""Text-detector output → ordered text regions.

The detector (EAST-style) gives, per image, a ``rows x cols`` grid at a quarter of the input size:
one text score per cell and five geometry planes (distances to top, right, bottom, left, then an
angle in radians), all row-major. The chain is

    cells → confident cells → boxes → greedy overlap suppression → rescale → pad and clamp → order

Every step up to suppression works on the cells of one detections row, so it needs no shuffle;
suppression is a fold over that row's own boxes (visited by score), and a dropped box never drops
another. The only join is with the image sizes, keyed by image name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


MIN_CONFIDENCE = 0.5
STRIDE = 4
OVERLAP_THRESHOLD = 0.3
GEOMETRY = ("top", "right", "bottom", "left", "angle")

BOX_TYPE = T.StructType(
    [
        T.StructField("cell", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("x1", T.IntegerType()),
        T.StructField("y1", T.IntegerType()),
        T.StructField("x2", T.IntegerType()),
        T.StructField("y2", T.IntegerType()),
    ]
)


def _cell_struct(i: Column) -> Column:
    cols = F.col("cols")
    fields = [
        i.alias("cell"),
        (i % cols).alias("x"),
        F.floor(i / cols).cast("int").alias("y"),
        F.get(F.col("scores"), i).cast("double").alias("score"),
    ]
    fields += [F.get(F.get(F.col("geometry"), F.lit(k)), i).cast("double").alias(name) for k, name in enumerate(GEOMETRY)]
    return F.struct(*fields)


def cell_array(rows="rows", cols="cols") -> Column:
    """All cells of a detections row as an array of structs (``cell, x, y, score`` and geometry)."""
    n = F.col(rows) * F.col(cols)
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), _cell_struct)).otherwise(F.array())


def is_confident(score: Column, min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Kept when the score is a number at or above the threshold (NaN is never kept)."""
    return ~F.isnan(score) & (score >= F.lit(min_confidence))


def box_of(c, stride: int = STRIDE) -> dict[str, Column]:
    """Axis-aligned box of one cell (``c`` gives field columns by name), truncated toward zero."""
    a, r, b = c("angle"), c("right"), c("bottom")
    x2f = F.lit(stride) * c("x") + F.cos(a) * r + F.sin(a) * b
    y2f = F.lit(stride) * c("y") - F.sin(a) * r + F.cos(a) * b
    x2 = x2f.try_cast("int")
    y2 = y2f.try_cast("int")
    x1 = (x2 - (r + c("left"))).try_cast("int")
    y1 = (y2 - (c("top") + b)).try_cast("int")
    return {"x1": x1, "y1": y1, "x2": x2, "y2": y2}


# ---- one row per cell -------------------------------------------------------------------


def unnest_cells(detections: DataFrame) -> DataFrame:
    """One row per grid cell: ``image_name, cell, x, y, score, top, right, bottom, left, angle``."""
    return detections.select("image_name", F.inline(cell_array()))


def confident_cells(cells: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Cells whose score is not NaN and at least ``min_confidence``."""
    return cells.filter(is_confident(F.col("score"), min_confidence))


def decode_boxes(cells: DataFrame, stride: int = STRIDE) -> DataFrame:
    """``image_name, cell, score, x1, y1, x2, y2`` in detector-input pixels."""
    box = box_of(F.col, stride)
    return cells.select("image_name", "cell", "score", *[box[k].alias(k) for k in ("x1", "y1", "x2", "y2")])


# ---- one row per image, boxes in an array -----------------------------------------------


def detection_boxes(detections: DataFrame, min_confidence: float = MIN_CONFIDENCE, stride: int = STRIDE) -> DataFrame:
    """Adds ``boxes``: the decoded boxes of the confident cells of each detections row."""
    confident = F.filter(cell_array(), lambda c: is_confident(c["score"], min_confidence))

    def to_box(c):
        box = box_of(lambda name: c[name], stride)
        return F.struct(c["cell"].alias("cell"), c["score"].alias("score"), *[box[k].alias(k) for k in ("x1", "y1", "x2", "y2")])

    return detections.withColumn("boxes", F.transform(confident, to_box))


def _covers(kept: Column, box: Column, threshold: float) -> Column:
    """True when ``kept`` covers more than ``threshold`` of ``box``'s own area (sides are x2 - x1 + 1).

    Boxes that do not intersect are rejected by two integer comparisons before the exact ratio
    is computed; ``box`` carries its area precomputed.
    """
    w = F.least(kept["x2"], box["x2"]) - F.greatest(kept["x1"], box["x1"]) + 1
    h = F.least(kept["y2"], box["y2"]) - F.greatest(kept["y1"], box["y1"]) + 1
    ratio = (w.cast("double") * h.cast("double")) / box["area"]
    return F.when((w > 0) & (h > 0) & (box["area"] > 0), ratio > F.lit(threshold)).otherwise(F.lit(False))


def suppress_boxes(boxes: Column, threshold: float = OVERLAP_THRESHOLD) -> Column:
    """Greedy suppression of an array of boxes: visit by score descending, then cell ascending;
    drop a box when an already kept box covers more than ``threshold`` of its area."""
    def with_area(b):
        area = (b["x2"] - b["x1"] + 1).cast("double") * (b["y2"] - b["y1"] + 1).cast("double")
        return F.struct((-b["score"]).alias("k"), b["cell"].alias("c"), b.alias("b"), area.alias("area"))

    ordered = F.sort_array(F.transform(boxes, with_area))
    empty = F.array().cast(T.ArrayType(BOX_TYPE))

    def visit(kept, s):
        box = F.struct(*[s["b"][f].alias(f) for f in BOX_TYPE.fieldNames()], s["area"].alias("area"))
        return F.when(F.exists(kept, lambda k: _covers(k, box, threshold)), kept).otherwise(F.concat(kept, F.array(s["b"])))

    return F.aggregate(ordered, empty, visit)


def suppress_overlaps(df: DataFrame, col: str = "boxes", threshold: float = OVERLAP_THRESHOLD) -> DataFrame:
    """Replaces the box array ``col`` by the boxes kept by greedy suppression."""
    return df.withColumn(col, suppress_boxes(F.col(col), threshold))


def rescale_boxes(df: DataFrame, sizes: DataFrame, col: str = "boxes") -> DataFrame:
    """Maps boxes from detector-input pixels (``4*cols`` by ``4*rows``) to each image's own size.

    ``sizes`` holds ``image_name, image_width, image_height``; images without a size drop out.
    Ratios are computed first in double, then each coordinate is truncated toward zero. Both
    sides have one row per image; adaptive execution broadcasts whichever proves small.
    """
    joined = df.join(sizes, "image_name")
    rw = F.col("image_width").cast("double") / (F.lit(STRIDE) * F.col("cols"))
    rh = F.col("image_height").cast("double") / (F.lit(STRIDE) * F.col("rows"))

    def scale(b):
        return F.struct(
            b["cell"].alias("cell"),
            b["score"].alias("score"),
            (b["x1"] * rw).try_cast("int").alias("x1"),
            (b["y1"] * rh).try_cast("int").alias("y1"),
            (b["x2"] * rw).try_cast("int").alias("x2"),
            (b["y2"] * rh).try_cast("int").alias("y2"),
        )

    return joined.withColumn(col, F.transform(col, scale))


def pad_boxes(df: DataFrame, padding: float = 0.0, col: str = "boxes") -> DataFrame:
    """Grows boxes by ``padding`` of their size (the far side twice as much) and clamps them to the image."""
    w, h = F.col("image_width"), F.col("image_height")

    def pad(b):
        dx = ((b["x2"] - b["x1"]) * F.lit(float(padding))).try_cast("int")
        dy = ((b["y2"] - b["y1"]) * F.lit(float(padding))).try_cast("int")
        return F.struct(
            b["cell"].alias("cell"),
            b["score"].alias("score"),
            F.greatest(F.lit(0), b["x1"] - dx).alias("x1"),
            F.greatest(F.lit(0), b["y1"] - dy).alias("y1"),
            F.least(w, b["x2"] + 2 * dx).alias("x2"),
            F.least(h, b["y2"] + 2 * dy).alias("y2"),
        )

    return df.withColumn(col, F.transform(col, pad))


def number_regions(df: DataFrame, col: str = "boxes") -> DataFrame:
    """Sorts each image's boxes in reading order and numbers them: ``region`` from 1, top to bottom
    by ``y1``, then score descending, then cell."""
    keyed = F.sort_array(
        F.transform(col, lambda b: F.struct(b["y1"].alias("y"), (-b["score"]).alias("k"), b["cell"].alias("c"), b.alias("b")))
    )
    numbered = F.transform(
        keyed,
        lambda s, i: F.struct(
            (i + 1).alias("region"), *[s["b"][f].alias(f) for f in ("cell", "score", "x1", "y1", "x2", "y2")]
        ),
    )
    return df.withColumn(col, numbered)


def order_regions(df: DataFrame, col: str = "boxes") -> DataFrame:
    """One row per box in reading order with its ``region`` number (see :func:`number_regions`)."""
    return explode_boxes(number_regions(df, col), col)


def explode_boxes(df: DataFrame, col: str = "boxes", keep=("image_name",)) -> DataFrame:
    """One row per box: ``image_name, cell, score, x1, y1, x2, y2`` plus ``keep`` columns."""
    return df.select(*keep, F.inline(col))


def ascii_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Cleans recognised region text: non-ASCII characters removed, outer white space stripped."""
    from docscan.functions.text import ascii_clean

    return df.withColumn(col, ascii_clean(col))
