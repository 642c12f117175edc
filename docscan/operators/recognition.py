"""Running a caller-supplied engine over page images as Spark jobs.

The engines themselves (an OCR engine, a text-detection network, a PDF renderer) are external and
supplied by the caller as plain Python callables. This module is the job around them: Arrow
batches through ``mapInPandas``, one engine per Python worker (an :class:`EngineFactory` is
built once per task), typed output, and a per-row ``error`` column so that one bad file never
fails the job. Select only the columns an engine needs before calling these: Spark cannot push
filters or projections through the Python stage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docscan.operators.regions import ascii_text
from docscan.sources.images import png_pixels, read_bytes_by_name

# Header line of the OCR engine's layout output (tab-separated).
LAYOUT_HEADER = "level\tpage_num\tblock_num\tpar_num\tline_num\tword_num\tleft\ttop\twidth\theight\tconf\ttext"
LAYOUT_INT_COLUMNS = ("level", "page_num", "block_num", "par_num", "line_num", "word_num", "left", "top", "width", "height")
# Per-channel means subtracted from the detector's RGB input.
DETECTOR_MEANS = (123.68, 116.78, 103.94)


class EngineFactory:
    """Wraps a zero-argument constructor so that a heavy engine is built once per task, not per row."""

    def __init__(self, build: Callable[[], Callable]):
        self.build = build


def engine_of(engine):
    return engine.build() if isinstance(engine, EngineFactory) else engine


def _error(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def page_text(engine: Callable, content: bytes | None) -> tuple[str | None, str | None]:
    """The engine's text of a page and null, or null and an error."""
    try:
        if content is None or len(content) == 0:
            raise ValueError("no content")
        return engine(bytes(content)), None
    except Exception as exc:
        return None, _error(exc)


# ---- page text --------------------------------------------------------------------------


def recognize_pages(pages: DataFrame, engine, content_col: str = "content") -> DataFrame:
    """Adds ``ocr_text`` and ``error``: the engine's text for each page, applied once per page.

    All input columns pass through, so the call fits in a stream as well as a batch. Missing or
    empty content and engine failures give a null text and a non-null error.
    """

    def run(batches):
        fn = engine_of(engine)
        for pdf in batches:
            found = [page_text(fn, content) for content in pdf[content_col]]
            texts, errors = [t for t, _ in found], [e for _, e in found]
            yield pdf.assign(ocr_text=pd.Series(texts, dtype=object), error=pd.Series(errors, dtype=object))

    schema = T.StructType(
        pages.schema.fields + [T.StructField("ocr_text", T.StringType()), T.StructField("error", T.StringType())]
    )
    return pages.mapInPandas(run, schema)


# ---- page layout ------------------------------------------------------------------------


def recognize_layout(pages: DataFrame, engine, name_col: str = "image_name", content_col: str = "content") -> DataFrame:
    """Layout rows from an engine that returns layout TSV: one row per data line, typed.

    Empty text reads as null and quotes are kept. A page on which the engine fails gives one row
    with only the name and a non-null ``error``.
    """

    def run(batches):
        fn = engine_of(engine)
        for pdf in batches:
            tsv, errors = [], []
            for content in pdf["content"]:
                try:
                    if content is None or len(content) == 0:
                        raise ValueError("empty file")
                    tsv.append(fn(bytes(content)))
                    errors.append(None)
                except Exception as exc:
                    tsv.append(None)
                    errors.append(_error(exc))
            yield pd.DataFrame({"name": pdf["name"], "tsv": tsv, "error": errors})

    raw = pages.select(F.col(name_col).alias("name"), F.col(content_col).alias("content")).mapInPandas(
        run, "name string, tsv string, error string"
    )
    lines = raw.select(
        "name",
        "error",
        F.explode_outer(F.when(F.col("error").isNull(), F.slice(F.split("tsv", r"\r?\n"), 2, 1 << 30))).alias("line"),
    ).filter(F.col("error").isNotNull() | (F.col("line") != ""))
    f = F.split("line", "\t", 12)
    typed = [F.get(f, F.lit(i)).cast("int").alias(c) for i, c in enumerate(LAYOUT_INT_COLUMNS)]
    text = F.get(f, F.lit(11))
    return lines.select(
        F.col("name").alias(name_col),
        *typed,
        F.get(f, F.lit(10)).cast("double").alias("conf"),
        F.when(text != "", text).alias("text"),
        "error",
    )


# ---- text detection ---------------------------------------------------------------------


def _resize_nearest(img: np.ndarray, height: int, width: int) -> np.ndarray:
    ys = (np.arange(height) * img.shape[0] // height).clip(0, img.shape[0] - 1)
    xs = (np.arange(width) * img.shape[1] // width).clip(0, img.shape[1] - 1)
    return img[ys][:, xs]


def detector_input(pixels: np.ndarray, width: int = 320, height: int = 320) -> np.ndarray:
    """Pixels → the network's ``1 x 3 x height x width`` float blob: resized (aspect not kept), RGB, means subtracted."""
    img = pixels.astype(np.float32)
    if img.shape[2] == 1:
        img = np.repeat(img, 3, axis=2)
    elif img.shape[2] in (2, 4):
        img = img[:, :, :3] if img.shape[2] == 4 else np.repeat(img[:, :, :1], 3, axis=2)
    img = _resize_nearest(img, height, width) - np.array(DETECTOR_MEANS, dtype=np.float32)
    return img.transpose(2, 0, 1)[None, ...]


DETECTION_SCHEMA = "image_name string, rows int, cols int, scores array<float>, geometry array<array<float>>, error string"


def _planes_batch(names, results):
    """Arrow record batch of detector planes; list arrays are built from NumPy buffers directly."""
    import pyarrow as pa

    ok = [r for r in results if not isinstance(r, str)]
    rows = [None if isinstance(r, str) else r[0].shape[0] for r in results]
    cols = [None if isinstance(r, str) else r[0].shape[1] for r in results]
    sizes = [0 if isinstance(r, str) else r[0].size for r in results]
    mask = pa.array([isinstance(r, str) for r in results])
    flat_scores = np.concatenate([r[0].reshape(-1) for r in ok]) if ok else np.zeros(0, np.float32)
    score_offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    scores = pa.ListArray.from_arrays(score_offsets, pa.array(flat_scores, pa.float32()), mask=mask)
    flat_geo = np.concatenate([r[1].reshape(-1) for r in ok]) if ok else np.zeros(0, np.float32)
    plane_sizes = np.concatenate([[0]] + [[r[0].size] * 5 for r in ok]).astype(np.int64)
    inner = pa.ListArray.from_arrays(pa.array(np.cumsum(plane_sizes).astype(np.int32)), pa.array(flat_geo, pa.float32()))
    outer_offsets = pa.array(np.concatenate([[0], np.cumsum([0 if isinstance(r, str) else 5 for r in results])]).astype(np.int32))
    geometry = pa.ListArray.from_arrays(outer_offsets, inner, mask=mask)
    errors = pa.array([r if isinstance(r, str) else None for r in results], pa.string())
    return pa.RecordBatch.from_arrays(
        [names, pa.array(rows, pa.int32()), pa.array(cols, pa.int32()), scores, geometry, errors],
        ["image_name", "rows", "cols", "scores", "geometry", "error"],
    )


def detect_text(images: DataFrame, model, width: int = 320, height: int = 320, name_col: str = "image_name", content_col: str = "content") -> DataFrame:
    """``image_name, rows, cols, scores, geometry, error``: score and geometry planes per image.

    ``model`` maps the input blob to ``(scores[1,1,R,C], geometry[1,5,R,C])``; width and height must
    be multiples of 32 and the planes come back at a quarter of that size. The planes leave
    Python as Arrow buffers, never as per-value Python objects.
    """

    def run(batches):
        net = engine_of(model)
        for rb in batches:
            results = []
            for content in rb.column("content").to_pylist():
                try:
                    scores, geometry = net(detector_input(png_pixels(bytes(content)), width, height))
                    results.append(
                        (np.asarray(scores, dtype=np.float32)[0, 0], np.asarray(geometry, dtype=np.float32)[0])
                    )
                except Exception as exc:
                    results.append(_error(exc))
            yield _planes_batch(rb.column("name"), results)

    return images.select(F.col(name_col).alias("name"), F.col(content_col).alias("content")).mapInArrow(run, DETECTION_SCHEMA)


# ---- text in regions --------------------------------------------------------------------


def recognize_regions(
    regions: DataFrame,
    images: DataFrame | str,
    engine,
    name_col: str = "image_name",
    content_col: str = "content",
    image_folder: str = "data/image/",
    decode=png_pixels,
) -> DataFrame:
    """Text inside each region, read from the original image: ``image_name, region, x1, y1, x2, y2, text, error``.

    ``regions`` has one row per region (``image_name, region, x1, y1, x2, y2``), or one row per
    image with those regions in a ``boxes`` array. Regions are gathered per image (an image's
    regions are bounded by its detector grid) and joined once to
    the image bytes, so each image is decoded once however many regions it has. The crop is
    columns ``x1 <= c < x2`` and rows ``y1 <= r < y2``; an empty crop or an engine failure gives a
    null text and an error. Text is cleaned to ASCII and stripped of outer white space.

    ``images`` is a table of image bytes (joined by name) or, as a string, the scan root: each
    image is then read from ``root + image_folder + image_name`` inside the task that crops it,
    so no pixels are shuffled. ``decode`` turns an image's bytes into pixels of shape
    ``(height, width, channels)``; the default reads PNG, so pass a decoder for pages in other formats.
    """
    if "boxes" in regions.columns:
        boxes = regions.select("image_name", "boxes")
    else:
        boxes = regions.groupBy("image_name").agg(F.collect_list(F.struct("region", "x1", "y1", "x2", "y2")).alias("boxes"))
    if isinstance(images, str):
        joined = read_bytes_by_name(
            boxes.withColumn("_file", F.concat(F.lit(image_folder), "image_name")), images, name_col="_file"
        ).drop("_file")
    else:
        joined = boxes.join(
            images.select(F.col(name_col).alias("image_name"), F.col(content_col).alias("content")), "image_name"
        )

    def run(batches):
        fn = engine_of(engine)
        for pdf in batches:
            rows = []
            for name, content, bxs in zip(pdf["image_name"], pdf["content"], pdf["boxes"]):
                try:
                    pixels, image_error = decode(bytes(content)), None
                except Exception as exc:
                    pixels, image_error = None, _error(exc)
                for b in bxs:
                    region, x1, y1, x2, y2 = int(b["region"]), int(b["x1"]), int(b["y1"]), int(b["x2"]), int(b["y2"])
                    text, error = None, image_error
                    if pixels is not None:
                        crop = pixels[max(y1, 0) : max(y2, 0), max(x1, 0) : max(x2, 0)]
                        if crop.size == 0:
                            error = "empty crop"
                        else:
                            try:
                                text = fn(crop)
                            except Exception as exc:
                                error = _error(exc)
                    rows.append((name, region, x1, y1, x2, y2, text, error))
            yield pd.DataFrame(rows, columns=["image_name", "region", "x1", "y1", "x2", "y2", "text", "error"]).astype(
                {"region": "int32", "x1": "int32", "y1": "int32", "x2": "int32", "y2": "int32"}
            )

    out = joined.mapInPandas(
        run, "image_name string, region int, x1 int, y1 int, x2 int, y2 int, text string, error string"
    )
    return ascii_text(out, "text")


# ---- documents to pages -----------------------------------------------------------------


def explode_pages(docs: DataFrame, renderer, dpi: int = 300, quality: int = 99, name_col: str = "doc_name", content_col: str = "content") -> DataFrame:
    """One row per rendered page: ``doc_name, page_index, page_count, content, error``.

    ``renderer(document_bytes, dpi, quality)`` returns the list of page images. A document that
    fails to render gives one row with a null page and an error.
    """

    def run(batches):
        fn = engine_of(renderer)
        for pdf in batches:
            rows = []
            for name, content in zip(pdf["name"], pdf["content"]):
                try:
                    pages = list(fn(bytes(content), dpi, quality))
                    rows += [(name, i, len(pages), bytes(p), None) for i, p in enumerate(pages)]
                except Exception as exc:
                    rows.append((name, None, None, None, _error(exc)))
            df = pd.DataFrame(rows, columns=["doc_name", "page_index", "page_count", "content", "error"])
            yield df.astype({"page_index": "Int32", "page_count": "Int32"})

    return docs.select(F.col(name_col).alias("name"), F.col(content_col).alias("content")).mapInPandas(
        run, "doc_name string, page_index int, page_count int, content binary, error string"
    )


# ---- a detector network through ONNX Runtime ---------------------------------------------


class OnnxDetector:
    """A text-detection network (EAST-style: one score map and five geometry maps at a quarter of
    the input size) run with ONNX Runtime.

    Called with the ``1 x 3 x H x W`` blob from :func:`detector_input`, it returns
    ``(scores[1,1,H/4,W/4], geometry[1,5,H/4,W/4])``; models that emit channels last are
    transposed. ``session`` may be given directly (anything with ``get_inputs`` and ``run``).
    """

    def __init__(self, model, scores_output: str | None = None, geometry_output: str | None = None, session=None):
        if session is None:
            import onnxruntime

            session = onnxruntime.InferenceSession(model, providers=["CPUExecutionProvider"])
        self.session = session
        self.input_name = session.get_inputs()[0].name
        self.outputs = [scores_output, geometry_output] if scores_output and geometry_output else None

    def __call__(self, blob: np.ndarray):
        input_shape = self.session.get_inputs()[0].shape
        channels_last = len(input_shape) == 4 and input_shape[-1] == 3
        feed = blob.transpose(0, 2, 3, 1) if channels_last else blob
        first, second = self.session.run(self.outputs, {self.input_name: feed.astype(np.float32)})[:2]
        maps = [np.asarray(m) for m in (first, second)]
        if maps[0].shape[-1] in (1, 5) and maps[0].shape[1] not in (1, 5):
            maps = [m.transpose(0, 3, 1, 2) for m in maps]
        scores, geometry = sorted(maps, key=lambda m: m.shape[1])
        return scores, geometry


def onnx_detector(model, scores_output: str | None = None, geometry_output: str | None = None) -> EngineFactory:
    """An :class:`EngineFactory` that loads the ONNX model (a path every executor can read, or the
    model's bytes) once per task, for :func:`detect_text`."""
    return EngineFactory(lambda: OnnxDetector(model, scores_output, geometry_output))
