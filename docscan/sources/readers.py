"""Readers for the inputs of the pipeline, each with an explicit schema (nothing is inferred)."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docscan.sources.images import read_bytes_by_name

LISTED_AT_ONCE = 10_000

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("specialty_code", T.IntegerType()),
        T.StructField("medical_specialty", T.StringType()),
        T.StructField("sample_name", T.StringType()),
        T.StructField("transcription", T.StringType()),
        T.StructField("keywords", T.StringType()),
    ]
)

LAYOUT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("level", "page_num", "block_num", "par_num", "line_num", "word_num", "left", "top", "width", "height")]
    + [T.StructField("conf", T.DoubleType()), T.StructField("text", T.StringType())]
)

PAGE_RECORD_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_records(spark: SparkSession, path: str, header: bool = True, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Quoted UTF-8 CSV of records; commas, doubled quotes and newlines inside quoted fields are kept.

    ``multiLine`` lets a quoted field span lines; a file is then read by one task, so write
    records as many files of moderate size.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


# A field of a delimited line: a quoted field with doubled inner quotes, or unquoted text.
def _field_pattern(sep: str) -> str:
    s = "\\t" if sep == "\t" else "\\" + sep if sep in ".^$*+?()[]{}|\\" else sep
    # Possessive runs keep Java's matcher from recursing once per character of a long field.
    return f'{s}("(?:[^"]++|"")*+"|[^{s}]*+)'


def unquote_field(field) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; an empty unquoted field is null."""
    f = F.col(field) if isinstance(field, str) else field
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).when(f == "", F.lit(None)).otherwise(f)


def read_field_arrays(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headerless delimited lines → ``fields``: one array of unquoted values per line."""
    lines = spark.read.text(path)
    # With a separator before the first field too, no match is empty and none is skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(sep), F.col("value")), F.lit(_field_pattern(sep)), 1)
    return lines.select(F.transform(raw, unquote_field).alias("fields"))


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """The OCR engine's layout TSV files (with header, no quoting) → typed layout rows.

    A page's identity is its file name (``<page>.txt`` → ``<page>.jpg``), because ``page_num`` is 1
    on every page. Empty text reads as null; quotes in words are kept.
    """
    rows = (
        spark.read.schema(LAYOUT_SCHEMA)
        .option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", ".jpg")
    return rows.select(name.alias("image_name"), *LAYOUT_SCHEMA.fieldNames())


def read_page_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """The recognition stream's JSON-lines output as raw ``file, line`` rows (parse with
    :func:`docscan.operators.page_records.parse_page_records`)."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """``name, length, modificationTime`` of the files directly in ``folder`` that end in ``suffix``.

    Spark's own file sources never list names that start with ``_`` or ``.``; this does. The listing
    streams out of one task, and no file is opened.
    """

    def names(batches):
        for _ in batches:
            source, base = fs.FileSystem.from_uri(folder)
            found = [f for f in source.get_file_info(fs.FileSelector(base)) if f.is_file and f.base_name.endswith(suffix)]
            for i in range(0, len(found), LISTED_AT_ONCE):
                part = found[i : i + LISTED_AT_ONCE]
                times = pa.array([f.mtime_ns // 1000 for f in part], pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_pydict({"name": [f.base_name for f in part], "length": pa.array([f.size for f in part], pa.int64()), "modificationTime": times})

    return spark.range(1, numPartitions=1).mapInArrow(names, "name string, length long, modificationTime timestamp")


def scan_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """The files of :func:`list_files` with their bytes: ``path, modificationTime, length, content``.

    Names are spread over all tasks before any file is read, so no bytes are shuffled.
    """
    root = folder.rstrip("/") + "/"
    listed = list_files(spark, folder, suffix).repartition(spark.sparkContext.defaultParallelism)
    return read_bytes_by_name(listed, root, "name").select(F.concat(F.lit(root), "name").alias("path"), "modificationTime", "length", "content")


def read_page_records(spark: SparkSession, path: str) -> DataFrame:
    """The recognition stream's JSON-lines output as typed page records, unreadable lines marked."""
    from docscan.operators.page_records import parse_page_records

    return parse_page_records(read_page_record_lines(spark, path))
