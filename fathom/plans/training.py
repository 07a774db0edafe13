"""Ready-made training-log jobs over ``train_steps`` and ``train_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import training_log as tl
from fathom.session import run_path
from fathom.sources.store import write_and_read
from fathom.tables import read_table


def _compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.compact_training_log(read_table(spark, data_dir, "train_steps"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")


def compact_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log resolved to one row per run and step (latest attempt), stored as a table."""
    return write_and_read(_compact(spark, data_dir), run_path(spark, "compact_training_log", "log"))


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation figures per logging interval of each run."""
    return tl.interval_metrics(_compact(spark, data_dir), _runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of each run: last step, re-logged and diverged steps, finished or not."""
    return tl.run_summary(_runs(spark, data_dir), _compact(spark, data_dir))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sweep, the run with the best final validation accuracy."""
    return tl.best_trial(_compact(spark, data_dir), _runs(spark, data_dir))
