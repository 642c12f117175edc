"""Scan-folder jobs over ``page_files``: listing, page counts, base64 and image sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.functions.encoding import base64_unbroken
from docscan.functions.names import IMAGE_FOLDER, IMAGE_SUFFIX, file_name
from docscan.operators import pages as P
from docscan.session import read_table, small_files, store
from docscan.sources.images import JPEG_SIGNATURE, image_sizes, picture_digests, read_images
from docscan.sources.readers import scan_files

SCAN_ROOT = "file:/srv/scans/"


def _under_image_folder(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    files = read_table(spark, tables_dir, "page_files").select("path", "content")
    return files.filter(F.col("path").startswith(root + IMAGE_FOLDER))


def page_file_listing(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """Page images of the scan folder (``.jpg``, case-sensitive) with size and modification time."""
    files = read_table(spark, tables_dir, "page_files").select("path", "length", "modificationTime")
    return P.list_page_files(files, root, IMAGE_SUFFIX).select(
        F.col("name").alias("image_name"), "length", F.col("modificationTime").alias("modified")
    )


def document_page_counts(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """Pages per document in the scan folder and whether its page sequence is complete."""
    files = read_table(spark, tables_dir, "page_files").select("path")
    return P.document_page_counts(P.list_page_files(files, root, IMAGE_SUFFIX))


def page_image_base64(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """Every file under the image folder as one unbroken base64 string."""
    files = _under_image_folder(spark, tables_dir, root)
    return files.select(file_name("path").alias("image_name"), base64_unbroken("content").alias("image_file"))


def image_dimensions(spark: SparkSession, tables_dir: str, root: str = SCAN_ROOT) -> DataFrame:
    """Decoded width, height and channels of every file under the image folder; unreadable files flagged."""
    files = _under_image_folder(spark, tables_dir, root)
    return image_sizes(files.select(file_name("path").alias("image_name"), "content"))


def duplicate_page_images(spark: SparkSession, scan_root: str) -> DataFrame:
    """Files of ``<scan_root>data/image/`` that show the same picture, pixel for pixel: ``image_name, first_image, copies``.

    Spark's image source decodes the files, which leaves out names that start with ``_`` or ``.``. Only
    digests are compared. They are counted before they are shuffled, since a blank page may be most files.
    """
    folder = scan_root + IMAGE_FOLDER
    # A cut-off JPEG still decodes, with grey in place of what is missing.
    jpegs = scan_files(spark, folder).where(F.startswith("content", F.lit(JPEG_SIGNATURE)))
    with small_files(spark):
        broken = store(image_sizes(jpegs, "path").where("error is not null").select(file_name("image_name").alias("image_name")), "broken-images")
        found = picture_digests(read_images(spark, folder)).select(file_name("origin").alias("image_name"), "picture")
        pictures = store(found.join(broken, "image_name", "left_anti"), "pictures")
    groups = pictures.groupBy("picture").agg(F.min("image_name").alias("first_image"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return pictures.join(store(groups, "picture-groups"), "picture").select("image_name", "first_image", "copies")
