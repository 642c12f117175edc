"""Page-image decoding inside Spark tasks.

Page images arrive as bytes (a ``binaryFile`` listing or a table of files). Decoding runs in
Arrow batches on the executors (``mapInPandas``); a file that is not a readable image becomes an
error row, never a failed job. PNG is decoded here with ``zlib`` and NumPy (all colour types, bit
depths and Adam7 interlacing); JPEG files are checked to their end marker and sized from their
frame header. For JPEG pixels use :func:`read_images`, Spark's own image source.
"""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

SIZE_SCHEMA = "image_name string, width int, height int, channels int, error string"


class ImageError(ValueError):
    """Bytes that are not a complete, readable image."""


def _png_chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG image" if data else "empty file")
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise ImageError("truncated PNG: missing IEND")
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        crc = data[pos + 8 + length : pos + 12 + length]
        if len(body) < length or len(crc) < 4:
            raise ImageError(f"truncated PNG chunk {kind!r}")
        if zlib.crc32(kind + body) != struct.unpack(">I", crc)[0]:
            raise ImageError(f"bad CRC in PNG chunk {kind!r}")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length


# Adam7 interlace passes of the PNG specification: (first column, first row, column step, row step).
ADAM7_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _pass_shapes(width: int, height: int, interlace: int):
    if not interlace:
        return [(0, 0, 1, 1, width, height)]
    shapes = []
    for x0, y0, dx, dy in ADAM7_PASSES:
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        shapes.append((x0, y0, dx, dy, w, h))
    return shapes


def _png_raw(data: bytes):
    header, idat = None, []
    for kind, body in _png_chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ImageError("PNG without IHDR")
    width, height, depth, colour, _, _, interlace = header
    if colour not in PNG_CHANNELS or width == 0 or height == 0 or interlace not in (0, 1):
        raise ImageError("invalid PNG header")
    channels = PNG_CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageError(f"corrupt PNG data: {exc}") from exc
    passes, pos = [], 0
    for x0, y0, dx, dy, w, h in _pass_shapes(width, height, interlace):
        if w == 0 or h == 0:
            continue
        stride = (w * channels * depth + 7) // 8
        size = h * (stride + 1)
        if pos + size > len(raw):
            raise ImageError("PNG data size does not match its header")
        rows = np.frombuffer(raw, dtype=np.uint8, count=size, offset=pos).reshape(h, stride + 1)
        if rows[:, 0].max() > 4:
            raise ImageError("invalid PNG filter type")
        passes.append((x0, y0, dx, dy, w, h, rows))
        pos += size
    if pos != len(raw):
        raise ImageError("PNG data size does not match its header")
    return width, height, depth, colour, channels, passes


def png_size(data: bytes) -> tuple[int, int, int]:
    """``(width, height, channels)`` after checking the whole file decodes."""
    width, height, _, colour, channels, _ = _png_raw(data)
    return width, height, (3 if colour == 3 else channels)


def _unfilter_line(kind: int, line: np.ndarray, above: np.ndarray, bpp: int) -> np.ndarray:
    """One row of bytes from its filtered form and the row above it, by the PNG filter ``kind``."""
    if kind == 0:
        return line
    if kind == 1:
        return np.cumsum(np.pad(line, (0, -len(line) % bpp)).reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)[: len(line)]
    if kind == 2:
        return line + above
    # The other two need the byte to the left first. Plain integers are much faster here than NumPy's.
    done, up = [0] * bpp + line.tolist(), [0] * bpp + above.tolist()
    for x in range(bpp, len(done)):
        a, b = done[x - bpp], up[x]
        if kind == 3:
            guess = (a + b) >> 1
        else:
            c = up[x - bpp]
            guess = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
        done[x] = (done[x] + guess) & 0xFF
    return np.array(done[bpp:], dtype=np.uint8)


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    out = np.zeros((rows.shape[0], rows.shape[1] - 1), dtype=np.uint8)
    above = np.zeros(rows.shape[1] - 1, dtype=np.uint8)
    for y, row in enumerate(rows):
        out[y] = above = _unfilter_line(int(row[0]), row[1:], above, bpp)
    return out


def _samples(out: np.ndarray, width: int, height: int, depth: int, channels: int) -> np.ndarray:
    if depth == 16:
        return out.view(">u2").astype(np.uint16).reshape(height, width, channels)
    if depth < 8:
        bits = np.unpackbits(out, axis=1)[:, : width * depth].reshape(height, width, depth)
        weights = 1 << np.arange(depth - 1, -1, -1)
        return (bits * weights).sum(axis=2).astype(np.uint8).reshape(height, width, 1)
    return out.reshape(height, width, channels)


def png_pixels(data: bytes) -> np.ndarray:
    """Decoded pixels as ``uint8`` (``uint16`` for 16-bit) of shape ``(height, width, channels)``;
    interlaced images are reassembled from their seven passes, and a palette image gives its colours."""
    width, height, depth, colour, channels, passes = _png_raw(data)
    bpp = max(1, channels * depth // 8)
    dtype = np.uint16 if depth == 16 else np.uint8
    image = np.zeros((height, width, channels), dtype=dtype)
    for x0, y0, dx, dy, w, h, rows in passes:
        image[y0::dy, x0::dx] = _samples(_unfilter(rows, bpp), w, h, depth, channels)
    if colour != 3:
        return image
    palette = np.frombuffer(b"".join(body for kind, body in _png_chunks(data) if kind == b"PLTE"), dtype=np.uint8)
    if len(palette) % 3 or image.max() >= len(palette) // 3:
        raise ImageError("PNG palette lacks a colour")
    return palette.reshape(-1, 3)[image[:, :, 0]]


JPEG_SIGNATURE = b"\xff\xd8"
# Start-of-frame markers (baseline, extended, progressive, lossless; Huffman and arithmetic).
JPEG_FRAME_MARKERS = frozenset({0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF})


def jpeg_size(data: bytes) -> tuple[int, int, int]:
    """``(width, height, channels)`` of a JPEG after checking its structure to the end marker:
    every segment complete, a frame header present, scan data terminated by a marker."""
    if not data.startswith(JPEG_SIGNATURE):
        raise ImageError("not a JPEG image")
    pos, size = 2, None
    while True:
        while pos < len(data) and data[pos] == 0xFF and pos + 1 < len(data) and data[pos + 1] == 0xFF:
            pos += 1
        if pos + 2 > len(data) or data[pos] != 0xFF:
            raise ImageError("truncated JPEG: missing end marker")
        marker = data[pos + 1]
        pos += 2
        if marker == 0xD9:
            if size is None:
                raise ImageError("JPEG without a frame header")
            return size
        if 0xD0 <= marker <= 0xD7 or marker == 0x01:
            continue
        if pos + 2 > len(data):
            raise ImageError("truncated JPEG segment")
        length = struct.unpack(">H", data[pos : pos + 2])[0]
        if length < 2 or pos + length > len(data):
            raise ImageError("truncated JPEG segment")
        if marker in JPEG_FRAME_MARKERS:
            if length < 8:
                raise ImageError("invalid JPEG frame header")
            height, width, components = struct.unpack(">HHB", data[pos + 3 : pos + 8])
            if width == 0 or height == 0 or components == 0:
                raise ImageError("invalid JPEG frame header")
            size = (width, height, components)
        pos += length
        if marker == 0xDA:
            # Entropy-coded data runs to the next marker that is neither a stuffed 0xFF00 nor a restart.
            while True:
                nxt = data.find(b"\xff", pos)
                if nxt < 0 or nxt + 1 >= len(data):
                    raise ImageError("truncated JPEG scan data")
                follower = data[nxt + 1]
                if follower == 0x00 or 0xD0 <= follower <= 0xD7 or follower == 0xFF:
                    pos = nxt + (2 if follower != 0xFF else 1)
                    continue
                pos = nxt
                break


def image_size(data: bytes | None) -> tuple[int | None, int | None, int | None, str | None]:
    """``(width, height, channels, error)`` of PNG or JPEG bytes, whatever the file is named;
    a file that is not a complete image gives sizes null and an error."""
    try:
        if data is None or len(data) == 0:
            raise ImageError("empty file")
        data = bytes(data)
        w, h, c = jpeg_size(data) if data.startswith(JPEG_SIGNATURE) else png_size(data)
        return w, h, c, None
    except (ImageError, struct.error) as exc:
        return None, None, None, str(exc)


def _sizes_batches(batches):
    for pdf in batches:
        sizes = [image_size(b) for b in pdf["content"]]
        yield pd.DataFrame(
            {
                "image_name": pdf["image_name"],
                "width": pd.array([s[0] for s in sizes], dtype="Int32"),
                "height": pd.array([s[1] for s in sizes], dtype="Int32"),
                "channels": pd.array([s[2] for s in sizes], dtype="Int32"),
                "error": [s[3] for s in sizes],
            }
        )


def image_sizes(files: DataFrame, name_col: str = "image_name", content_col: str = "content") -> DataFrame:
    """``image_name, width, height, channels, error`` for each file, decoding every file completely."""
    return files.select(F.col(name_col).alias("image_name"), F.col(content_col).alias("content")).mapInPandas(
        _sizes_batches, SIZE_SCHEMA
    )


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """A folder of images through Spark's image source: ``origin, height, width, nChannels, mode, data``.

    Unreadable files get ``width`` -1 from the source; they are kept with an ``error``.
    """
    img = spark.read.format("image").option("dropInvalid", False).load(path).select("image.*")
    # The source escapes names as in a URL, where a plus sign stands for itself.
    img = img.withColumn("origin", F.url_decode(F.replace("origin", F.lit("+"), F.lit("%2B"))))
    return img.withColumn("error", F.when(F.col("width") < 0, F.lit("not a readable image")))


def picture_digests(images: DataFrame) -> DataFrame:
    """``origin, picture``: a digest of the size and the colours of each image that :func:`read_images` read.

    Images with equal pixels have equal digests, whatever their file formats are and whether grey
    pixels are stored as one value or as three equal ones. Transparency doesn't count.
    """

    def digest(batches):
        for batch in batches:
            found = []
            for width, height, channels, data in zip(*(batch[c].to_pylist() for c in ("width", "height", "nChannels", "data"))):
                pixels = np.frombuffer(data, np.uint8).reshape(-1, channels)[:, :3]
                colours = np.repeat(pixels, 3, axis=1) if channels == 1 else np.ascontiguousarray(pixels)
                found.append(hashlib.sha256(struct.pack("<II", width, height) + colours.tobytes()).digest())
            yield pa.RecordBatch.from_pydict({"origin": batch["origin"], "picture": pa.array(found, pa.binary())})

    readable = images.where("error is null").select("origin", "width", "height", "nChannels", "data")
    return readable.mapInArrow(digest, "origin string, picture binary")


def _canonical(name) -> bool:
    """A relative name that names one file exactly: no '..', no empty or '.' segments."""
    if not isinstance(name, str) or not name or ".." in name:
        return False
    return all(seg not in ("", ".") for seg in name.split("/"))


def open_folder(root: str):
    """A function from a name to the bytes of the file ``root + name``, null when it is missing.

    A name resolves only when it names the file exactly (no '..', no empty or '.' segments).
    """
    from pyarrow import fs

    source, base = fs.FileSystem.from_uri(root)

    def read(name) -> bytes | None:
        if not _canonical(name):
            return None
        path = base.rstrip("/") + "/" + name
        try:
            with source.open_input_stream(path) as file:
                return file.read()
        except (OSError, ValueError):
            # Only a missing file is a missing page; after any other fault the task is tried again.
            if "\0" not in name and source.get_file_info(path).is_file:
                raise
            return None

    return read


def read_bytes_by_name(df: DataFrame, root: str, name_col: str = "image_name") -> DataFrame:
    """Adds ``content``: the bytes of ``root + <name>`` read on the executors, null when missing.

    Only names travel through the plan; each task opens its own files, so bytes never cross a
    shuffle. Works on streams and sees files written after the query started.
    """

    def run(batches):
        read = open_folder(root)
        for pdf in batches:
            yield pdf.assign(content=pd.Series([read(name) for name in pdf[name_col]], dtype=object))

    schema = T.StructType(df.schema.fields + [T.StructField("content", T.BinaryType())])
    return df.mapInPandas(run, schema)
