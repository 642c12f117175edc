"""A stored term index of recognised pages that stays current while pages arrive.

The index is a list of segments. Each batch of lines adds one with its pages' postings, and marks the
pages that it replaces as dead in the segments that hold them; no other page's entries are touched.
Segments are merged once later ones hold as many pages, so there are few of them however many batches
come. A small catalogue row names the files that make up the index. It is written last, so a
search or a restart sees a batch wholly or not at all. A batch that comes again changes nothing. Files that
no row names any more stay in the folder, for searches that still read them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from docscan.functions.text import tokens
from docscan.operators.page_records import current_page_records, parse_page_records
from docscan.operators.search import corpus_words, count_terms, score_postings
from docscan.session import store

CATALOGUE = "version long, segments array<struct<name: string, pages: long>>, dead array<string>"
POSTINGS = "term string, image_name string, tf long, page_length long"
PAGES = "image_name string, timestamp timestamp, file string, line string"
DEAD = "segment string, image_name string"
# Search terms that are sent to the scan as a filter; more are only joined.
PUSHED_TERMS = 200


@dataclass
class PageIndex:
    """The index in the folder ``path``, which one writer and any number of searches may use at a time."""

    path: str

    def _catalogue(self, spark: SparkSession):
        """The newest catalogue row: a version is one row, so it is there in full or not at all."""
        try:
            rows = spark.read.schema(CATALOGUE).parquet(f"{self.path}/catalogue")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows.orderBy(F.desc("version")).first()

    def _publish(self, spark: SparkSession, version: int, segments: list, dead: list[str]) -> None:
        row = spark.createDataFrame([(version, segments, dead)], CATALOGUE)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/catalogue")

    def _read(self, spark: SparkSession, kind: str, names: list[str], schema: str) -> DataFrame:
        """The ``kind`` files of the named parts, with the part's name as ``segment`` where they don't have it."""
        if not names:
            return spark.createDataFrame([], schema if kind == "dead" else f"{schema}, segment string")
        rows = spark.read.schema(schema).parquet(*(f"{self.path}/{kind}/{n}" for n in names))
        return rows if kind == "dead" else rows.withColumn("segment", F.element_at(F.split("_metadata.file_path", "/"), -2))

    def _live(self, spark: SparkSession, kind: str, schema: str, catalogue, names: list[str] | None = None) -> DataFrame:
        names = [s["name"] for s in catalogue["segments"]] if names is None else names
        rows = self._read(spark, kind, names, schema)
        return rows.join(self._read(spark, "dead", catalogue["dead"], DEAD), ["segment", "image_name"], "left_anti")

    def add(self, lines: DataFrame) -> None:
        """Brings the pages of a batch of ``file, line`` rows into the index, in whatever order batches come.

        A page is replaced by a later line only: by time (none comes first), then file, then the line's
        text. Lines that can't be read are left out. The work is that of the batch, plus a look at
        the names and times of the indexed pages; their texts and postings aren't read.
        """
        spark = lines.sparkSession
        catalogue = self._catalogue(spark)
        new = store(current_page_records(parse_page_records(lines)).drop("image_file"), "new-pages")
        segments, dead, version = [], [], 0
        if catalogue:
            segments, dead, version = [tuple(s) for s in catalogue["segments"]], list(catalogue["dead"]), catalogue["version"] + 1
            known = self._live(spark, "pages", PAGES, catalogue)
            met = known.select("segment", "image_name", F.struct("timestamp", "file").alias("old")).join(
                new.select("image_name", F.struct("timestamp", "file").alias("new")), "image_name"
            )
            met = store(met, "known-pages")
            # Whole lines are only compared for pages whose times and files are equal.
            tied = met.where("old <=> new").select("image_name")
            old_lines = known.join(tied, "image_name", "left_semi").select("image_name", F.col("line").alias("old_line"))
            new_lines = new.join(tied, "image_name", "left_semi").select("image_name", F.col("line").alias("new_line"))
            later = old_lines.join(new_lines, "image_name").where("new_line > old_line").select("image_name")
            replaced = met.where("new > old").select("image_name").union(later)
            replaced = store(met.join(replaced, "image_name", "left_semi").select("segment", "image_name"), "replaced-pages")
            kept = met.join(replaced, "image_name", "left_anti")
            new = store(new.join(kept, "image_name", "left_anti"), "fresh-pages")
            if not replaced.isEmpty():
                dead.append(self._write(replaced, "dead"))
        pages = new.count()
        if not pages:
            return  # what replaces a page is a page itself, so nothing is dead either
        words = new.select(F.col("image_name").alias("doc_id"), tokens("ocr_text").alias("tokens")).withColumn("doc_length", F.size("tokens").cast("long"))
        postings = count_terms(corpus_words(words)).select("term", F.col("doc_id").alias("image_name"), "tf", F.col("doc_length").alias("page_length"))
        segments.append((self._write_segment(postings, new), pages))
        self._publish(spark, version, segments, dead)
        self.merge(spark)

    def _write(self, df: DataFrame, kind: str, name: str | None = None) -> str:
        # A new name for each attempt: what a lost attempt left is in no catalogue row.
        name = name or uuid.uuid4().hex
        df.write.parquet(f"{self.path}/{kind}/{name}")
        return name

    def _write_segment(self, postings: DataFrame, pages: DataFrame) -> str:
        # In the order of terms, so that a search reads only the parts of files that hold its terms.
        name = self._write(postings.repartitionByRange("term", "image_name").sortWithinPartitions("term", "image_name"), "postings")
        return self._write(pages.select("image_name", "timestamp", "file", "line"), "pages", name)

    def merge(self, spark: SparkSession) -> None:
        """Merges the first segment that later ones hold as many pages as, and all of those, without their dead pages.

        A page is thus rewritten only when its segment at least doubles.
        """
        catalogue = self._catalogue(spark)
        segments = [tuple(s) for s in catalogue["segments"]]
        later = lambda i: sum(pages for _, pages in segments[i + 1 :])
        first = next((i for i, (_, pages) in enumerate(segments[:-1]) if later(i) >= pages), None)
        if first is None:
            return
        names = [name for name, _ in segments[first:]]
        pages = self._live(spark, "pages", PAGES, catalogue, names)
        merged = self._write_segment(self._live(spark, "postings", POSTINGS, catalogue, names).drop("segment"), pages)
        others = self._read(spark, "dead", catalogue["dead"], DEAD).where(~F.col("segment").isin(names))
        dead = [self._write(others.coalesce(1), "dead")] if first and catalogue["dead"] else []
        count = spark.read.schema(PAGES).parquet(f"{self.path}/pages/{merged}").count()
        self._publish(spark, catalogue["version"] + 1, [*segments[:first], (merged, count)], dead)

    def postings(self, spark: SparkSession) -> DataFrame:
        """``term, image_name, tf, page_length`` for each term of each current page."""
        catalogue = self._catalogue(spark)
        if catalogue is None:
            return spark.createDataFrame([], POSTINGS)
        return self._live(spark, "postings", POSTINGS, catalogue).select("term", "image_name", "tf", "page_length")

    def search(self, spark: SparkSession, qterms: DataFrame) -> DataFrame:
        """``query_id, doc_id, score`` of each page that holds a term of a query (``query_id, term``), without reading page texts."""
        catalogue = self._catalogue(spark)
        if catalogue is None:
            return qterms.select("query_id", F.lit("").alias("doc_id"), F.lit(0.0).alias("score")).limit(0)
        qterms = store(qterms, "query-terms")
        wanted = qterms.select("term").distinct()
        few = [r.term for r in wanted.limit(PUSHED_TERMS + 1).collect()]
        found = self._live(spark, "postings", POSTINGS, catalogue)
        found = found.where(F.col("term").isin(few)) if len(few) <= PUSHED_TERMS else found.join(wanted, "term", "left_semi")
        hits = store(found.select("term", F.col("image_name").alias("doc_id"), F.col("page_length").alias("doc_length"), "tf"), "matching-postings")
        return score_postings(hits, qterms, self._live(spark, "pages", PAGES, catalogue).count())
