"""Copies of pictures are found by their pixels, whatever format they are stored in."""

import os

from docscan.plans.files import duplicate_page_images
from docscan.session import small_files
from docscan.sources.readers import list_files, scan_files


def draw(spark, path, kind, grey, shift=0, size=(40, 30)):
    """A picture made up for the test, written by the JVM's own encoders."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(*size, 10 if grey else 5)
    for x in range(size[0]):
        for y in range(size[1]):
            value = (x * 5 + y * 3 + shift) % 256
            for band in range(1 if grey else 3):
                image.getRaster().setSample(x, y, band, value)
    assert jvm.javax.imageio.ImageIO.write(image, kind, jvm.java.io.File(path))


def convert(spark, source, target, kind):
    io, file = spark._jvm.javax.imageio.ImageIO, spark._jvm.java.io.File
    assert io.write(io.read(file(source)), kind, file(target))


def test_pictures_meet_across_formats(spark, tmp_path):
    folder = tmp_path / "data" / "image"
    folder.mkdir(parents=True)
    at = lambda name: str(folder / name)
    draw(spark, at("b grey.jpg"), "png", grey=True)
    draw(spark, at("a-colour.jpg"), "png", grey=False)
    draw(spark, at("50%+1 other.jpg"), "png", grey=True, shift=9)
    draw(spark, at("same bytes, other shape.jpg"), "png", grey=True, size=(30, 40))
    draw(spark, at("é.jpg"), "jpg", grey=False)
    convert(spark, at("é.jpg"), at("é copy.JPG"), "png")
    convert(spark, at("é.jpg"), at("é.bmp"), "bmp")
    whole = (folder / "é.jpg").read_bytes()
    (folder / "cut.jpg").write_bytes(whole[: len(whole) // 2])
    (folder / "cut too.jpg").write_bytes(whole[: len(whole) // 2])
    (folder / "empty.jpg").write_bytes(b"")
    found = {tuple(r) for r in duplicate_page_images(spark, f"file:{tmp_path}/").collect()}
    grey = {(n, "a-colour.jpg", 2) for n in ("a-colour.jpg", "b grey.jpg")}
    assert found == grey | {(n, "é copy.JPG", 3) for n in ("é.jpg", "é copy.JPG", "é.bmp")}


def test_listing_has_every_name(spark, tmp_path):
    for name in ("_12_3.jpg", ".hidden.jpg", "a.jpg", "a.JPG", "b.pdf"):
        (tmp_path / name).write_bytes(name.encode())
    (tmp_path / "folder.jpg").mkdir()
    folder = f"file:{tmp_path}"
    assert sorted(r["name"] for r in list_files(spark, folder, ".jpg").collect()) == [".hidden.jpg", "_12_3.jpg", "a.jpg"]
    read = {r.path: (r.length, bytes(r.content)) for r in scan_files(spark, folder).collect()}
    assert read == {f"{folder}/{n}": (len(n), n.encode()) for n in os.listdir(tmp_path) if n != "folder.jpg"}


def test_many_small_files_take_few_tasks(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"{i}.jpg").write_bytes(b"x")
    tasks = lambda: spark.read.format("binaryFile").load(f"file:{tmp_path}").rdd.getNumPartitions()
    with small_files(spark):
        few = tasks()
    assert few <= spark.sparkContext.defaultParallelism + 1 and tasks() > 2 * few
