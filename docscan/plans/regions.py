"""Region jobs over the text detector's output (``detections``) and the page images (``page_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.functions.names import file_name, in_image_folder
from docscan.operators import regions as R
from docscan.session import read_table
from docscan.sources.images import image_sizes

SCAN_ROOT = "file:/srv/scans/"


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def page_image_sizes(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """``image_name, image_width, image_height`` of readable images in the image folder.

    Every file is decoded where it is read, so image bytes never cross a shuffle.
    """
    files = read_table(spark, tables_dir, "page_files").select("path", "content").filter(in_image_folder("path", root, None))
    files = files.withColumn("image_name", file_name("path"))
    sizes = image_sizes(files.select("image_name", "content"))
    return sizes.filter(F.col("error").isNull()).select(
        "image_name", F.col("width").alias("image_width"), F.col("height").alias("image_height")
    )


def detection_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per detector grid cell with its score and geometry."""
    return R.unnest_cells(_detections(spark, tables_dir))


def confident_detection_cells(spark: SparkSession, tables_dir: str, min_confidence: float = R.MIN_CONFIDENCE) -> DataFrame:
    """Grid cells whose score reaches the threshold."""
    return R.confident_cells(R.unnest_cells(_detections(spark, tables_dir)), min_confidence)


def cell_box_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each confident cell's box in detector-input pixels."""
    return R.decode_boxes(R.confident_cells(R.unnest_cells(_detections(spark, tables_dir))))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    det = _detections(spark, tables_dir)
    return R.suppress_overlaps(R.detection_boxes(det)).select("image_name", "rows", "cols", "boxes")


def region_overlap_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes kept by greedy overlap suppression, per image."""
    return R.explode_boxes(_kept(spark, tables_dir))


def _rescaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept(spark, tables_dir)
    return R.rescale_boxes(kept, page_image_sizes(spark, tables_dir))


def region_box_rescale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept boxes mapped to each page image's own size."""
    return R.explode_boxes(_rescaled(spark, tables_dir), keep=("image_name", "image_width", "image_height")).select(
        "image_name", "cell", "score", "x1", "y1", "x2", "y2", "image_width", "image_height"
    )


def region_box_padding(spark: SparkSession, tables_dir: str, padding: float = 0.0) -> DataFrame:
    """Rescaled boxes grown by ``padding`` and clamped to the image."""
    return R.explode_boxes(R.pad_boxes(_rescaled(spark, tables_dir), padding))


def region_boxes(spark: SparkSession, tables_dir: str, padding: float = 0.0) -> DataFrame:
    """Per image, its padded, clamped boxes in an array (one row per detections row with a size)."""
    return R.pad_boxes(_rescaled(spark, tables_dir), padding)


def text_region_boxes(spark: SparkSession, tables_dir: str, padding: float = 0.0) -> DataFrame:
    """Suppressed, rescaled, clamped text boxes per image, numbered in reading order."""
    ordered = R.order_regions(region_boxes(spark, tables_dir, padding))
    return ordered.select("image_name", "region", "cell", "score", "x1", "y1", "x2", "y2")
