"""Intermediate tables on the storage that all executors share, and rows grouped within a task."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.  Only a session without a cluster may do
    without one; it then gets a new temporary folder."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fathom-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder on shared storage and read it back, so that its lineage ends
    there: lost executors cost no recomputation, and later steps do not repeat the work."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/fathom-llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def groups(frames: Iterator[pa.RecordBatch], n_keys: int = 1) -> Iterator[tuple[tuple, list[tuple]]]:
    """Neighbouring rows with equal values in the first ``n_keys`` columns, as (key, rest of each row)."""
    now, held = None, []
    for frame in frames:
        for row in zip(*(c.to_pylist() for c in frame.columns)):
            if row[:n_keys] != now and held:
                yield now, held
                held = []
            now = row[:n_keys]
            held.append(row[n_keys:])
    if held:
        yield now, held
