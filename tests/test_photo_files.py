"""A folder of label files and photographs, some of them damaged, to examples."""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.plans import imaging
from fathom.session import job_path, subfolders


def bitmap(red: int, size: int = 4) -> bytes:
    """A made-up photograph of one colour, as an uncompressed bitmap."""
    data = bytes([0, 0, red]) * size * size
    return b"BM" + struct.pack("<IHHI", 54 + len(data), 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, size, size, 1, 24, 0, len(data), 0, 0, 0, 0) + data


def cut_png() -> bytes:
    head = struct.pack(">IIBBBBB", 40, 40, 8, 2, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + head + struct.pack(">I", zlib.crc32(b"IHDR" + head))
            + struct.pack(">I", 4000) + b"IDAT" + zlib.compress(bytes(500)))


@pytest.fixture()
def folder(scratch):
    for split, files in {"train": {"a": bitmap(255), " b+ä%20": bitmap(51), "cut": cut_png(), "text": b"no image"}, "test": {"a": bitmap(102), "c": bitmap(0)}}.items():
        path = Path(scratch, "images", split)
        path.mkdir(parents=True)
        for name, content in files.items():
            (path / f"{name}.jpg").write_bytes(content)
    Path(scratch, "train.csv").write_text('Image name,Retinopathy grade\na,3\n" b+ä%20",1\ncut,2\ntext,2\na,0\nlost,4\na,\n')
    Path(scratch, "test.csv").write_bytes(b'Retinopathy grade,other,Image name\r\n4,x,a\r\n1,"y,z",c \r\n1,,c\r\n')
    return scratch


def test_delivery_to_examples(spark, folder):
    before = set(subfolders(spark, job_path(spark, "prepare_delivery")))
    got = imaging.prepare_delivery(spark, folder, size=8).collect()
    assert {(r.csv_name, r.line_no, r.image_name, r.split, r.label) for r in got} == {
        ("train.csv", 0, "a", "train", 1), ("train.csv", 1, " b+ä%20", "train", 0), ("train.csv", 4, "a", "train", 0),
        ("test.csv", 0, "a", "test", 1), ("test.csv", 2, "c", "test", 0)}
    red = {(r.csv_name, r.line_no): np.asarray(r.pixels).reshape(8, 8, 3)[..., 0].max() for r in got}
    assert red == pytest.approx({("train.csv", 0): 1, ("train.csv", 1): 0.2, ("train.csv", 4): 1, ("test.csv", 0): 0.4, ("test.csv", 2): 0})
    run, = set(subfolders(spark, job_path(spark, "prepare_delivery"))) - before
    rejects = spark.read.parquet(job_path(spark, "prepare_delivery", run, "rejects"))
    assert {(r.csv_name, r.line_no, r.reason) for r in rejects.collect()} == {
        ("train.csv", 2, "unreadable photograph"), ("train.csv", 3, "unreadable photograph"), ("train.csv", 5, "no photograph"),
        ("train.csv", 6, "null grade"), ("test.csv", 1, "no photograph")}


def test_tasks_that_store_delivered_examples_have_a_bounded_share(spark, scratch):
    """However few partitions are set, no task sorts much more than 128 MB of prepared pixels."""
    n = 300
    for split in ("train", "test"):
        Path(scratch, "images", split).mkdir(parents=True)
    for i in range(n):
        Path(scratch, "images", "train", f"{i}.jpg").write_bytes(bitmap(i % 256))
    Path(scratch, "images", "test", "a.jpg").write_bytes(bitmap(9))
    Path(scratch, "train.csv").write_text("Image name,Retinopathy grade\n" + "".join(f"{i},{i % 5}\n" for i in range(n)))
    Path(scratch, "test.csv").write_text("Image name,Retinopathy grade\na,1\n")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        examples = imaging.prepare_delivery(spark, scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    shares = [r["count"] for r in examples.groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count().collect()]
    assert sum(shares) == n + 1 and max(shares) < 200
