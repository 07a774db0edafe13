"""Ready-made streaming jobs: the tables are read as streams and processed to completion.

The stream's checkpoint and output tables live below the shared folder, in a sub-folder named
after the source, so a restarted job resumes where it stopped.  Files that were added meanwhile are
taken in; if one was replaced or removed, what was made from it is void and the job starts anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fathom.session import input_files, input_fingerprint, job_path, path_exists, path_is_dir, run_path, subfolders
from fathom.streaming import sensor_ingest, training_monitor
from fathom.tables import read_table, table_path

FILES_PER_BATCH = 1


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a file stream: a folder-backed table streams its files, a single-file table
    streams from its folder with a file-name filter."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = table_path(data_dir, name)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _job_dir(spark: SparkSession, job: str, data_dir: str, arriving: str, fixed: tuple[str, ...] = ()) -> str:
    """The folder to go on in, or a new one.  Table ``arriving`` may gain files; ``fixed`` tables may not change at all."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    state = input_fingerprint(spark, [read_table(spark, data_dir, name) for name in fixed], {})
    base = job_path(spark, job, f"{source}-{state}")
    files = set(input_files(spark, read_table(spark, data_dir, arriving)))
    known, schema = set(), "name string, size bigint, modified bigint"
    runs = subfolders(spark, base)
    if runs and path_exists(spark, f"{base}/{runs[-1]}/files"):
        known = {tuple(r) for r in spark.read.schema(schema).parquet(f"{base}/{runs[-1]}/files").collect()}
    path = f"{base}/{runs[-1]}" if known and known <= files else run_path(spark, job, f"{source}-{state}")
    if new := files - known if known <= files else files:
        spark.createDataFrame(sorted(new), schema).coalesce(1).write.mode("append").parquet(f"{path}/files")
    return path


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings ingested as a stream into a curated table, one row per sample."""
    base = _job_dir(spark, "stream_sensor_ingest", data_dir, "sensor_readings")
    query = sensor_ingest.start_sensor_ingest(_stream(spark, data_dir, "sensor_readings"),
                                              f"{base}/curated", f"{base}/checkpoint")
    query.awaitTermination()
    return sensor_ingest.read_curated(spark, f"{base}/curated")


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interval training metrics maintained while the training log streams in."""
    base = _job_dir(spark, "stream_training_monitor", data_dir, "train_steps", ("train_runs",))
    runs = read_table(spark, data_dir, "train_runs")
    query = training_monitor.start_training_monitor(
        _stream(spark, data_dir, "train_steps"), runs, f"{base}/log", f"{base}/metrics",
        f"{base}/checkpoint")
    query.awaitTermination()
    return training_monitor.read_metrics(spark, f"{base}/metrics")
