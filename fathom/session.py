"""Session construction and the shared folder that jobs write their stored tables into."""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Session settings that suit every job in this library: adaptive execution (runtime broadcast
# decisions, partition coalescing and skew-join splitting), UTC timestamps and Arrow transfer
# for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "fathom.output.dir"


def build_session(master: str = "local[*]", app_name: str = "fathom",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables.

    ``fathom.output.dir`` wins when set; otherwise the folder named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``).  Both must be on storage every executor
    can reach; a job never falls back to a machine-local folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or fathom.output.dir) to a "
        "location that every executor can read and write")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for one job's stored tables."""
    return "/".join([shared_dir(spark), "fathom", *[p.strip("/") for p in parts]])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new folder below ``job_path`` for what one run stores.  Its name starts with the UTC time, so the
    latest run sorts last; nothing that an earlier or concurrent run stored is touched."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    return f"{job_path(spark, *parts)}/{run}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, in order; none if it doesn't exist."""
    fs, hpath = _hadoop_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def input_files(spark: SparkSession, frame: DataFrame) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file that ``frame`` reads."""
    out = []
    for name in sorted(frame.inputFiles()):
        fs, hpath = _hadoop_fs(spark, name)
        status = fs.getFileStatus(hpath)
        out.append((name, int(status.getLen()), int(status.getModificationTime())))
    return out


def input_fingerprint(spark: SparkSession, frames: list[DataFrame], params: dict) -> str:
    """A short digest of the parameters and of every input file's name, size and modification
    time, so stored outputs are reused only for the same inputs and the same parameters."""
    entries = [entry for frame in frames for entry in input_files(spark, frame)]
    blob = json.dumps({"params": params, "inputs": entries}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]
