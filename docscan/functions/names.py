"""Naming rules for documents, page images and scan-folder paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the page images live below the scan root, and the suffix a page image carries.
IMAGE_FOLDER = "data/image/"
IMAGE_SUFFIX = ".jpg"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_name(specialty, record_id, code) -> Column:
    """``<specialty with only ASCII letters and digits>_<record_id>_<code>``, case kept."""
    clean = F.regexp_replace(_col(specialty), "[^A-Za-z0-9]", "")
    return F.concat_ws("_", clean, _col(record_id).cast("string"), _col(code).cast("string"))


def page_image_name(doc_name, page_index, page_count) -> Column:
    """``name.jpg`` for a one-page document, else ``name-<page>.jpg`` with pages from 0."""
    return F.when(_col(page_count) == 1, F.concat(_col(doc_name), F.lit(IMAGE_SUFFIX))).otherwise(
        F.concat(_col(doc_name), F.lit("-"), _col(page_index).cast("string"), F.lit(IMAGE_SUFFIX))
    )


def file_name(path) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def page_doc_name(name) -> Column:
    """Document of a page file name: without '.jpg' and without a final '-<digits>'."""
    return F.regexp_replace(F.regexp_replace(_col(name), r"\.jpg$", ""), r"-[0-9]+$", "")


def page_number(name) -> Column:
    """The page number of ``D-<digits>.jpg``; null for an unsuffixed name."""
    digits = F.regexp_extract(_col(name), r"-([0-9]+)\.jpg$", 1)
    return F.when(digits != "", digits.cast("long"))


def in_image_folder(path, root: str, suffix: str | None = IMAGE_SUFFIX) -> Column:
    """True for a path directly inside ``<root>data/image/`` whose name ends in ``suffix``.

    The suffix test is case-sensitive; ``None`` accepts any name.
    """
    prefix = root + IMAGE_FOLDER
    p = _col(path)
    cond = p.startswith(prefix) & ~F.substring(p, len(prefix) + 1, 1 << 30).contains("/")
    if suffix is not None:
        cond = cond & p.endswith(suffix)
    return cond


def resolves_under(name) -> Column:
    """False for a null or empty name, or one that climbs out of its folder with '..'."""
    n = _col(name)
    return n.isNotNull() & (n != "") & ~n.contains("..")
