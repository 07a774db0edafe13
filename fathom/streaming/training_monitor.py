"""Continuously maintained per-interval training metrics from a stream of training-log rows.

The state is a table with the latest attempt of every step, in a folder for each run and block of steps.  A batch reads and replaces only the blocks that its
rows belong to, and the figures of just these blocks are worked out again: a batch costs as much as the blocks it touches, however long the log
has become.  A re-logged step corrects a block that was already reported.  A replayed batch changes nothing, and batch boundaries do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fathom.operators.training_log import LOG_VALUES, block_metrics, compact_training_log, reported_blocks, with_block_end
from fathom.streaming.pruning import read_touched

STATE_SCHEMA = ("step bigint, loss double, n_examples int, n_correct int, val_loss double, val_acc double, logged_at timestamp, "
                "run_id bigint, block_end bigint")
BLOCK_SCHEMA = ("train_loss double, train_acc double, val_loss double, val_acc double, last_step bigint, run_id bigint, step bigint")


def _replace(rows: DataFrame, path: str, *keys: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def update_metrics(batch: DataFrame, runs: DataFrame, log_path: str, metrics_path: str) -> None:
    """Merge one batch into the log of the blocks it touches and refresh their metrics."""
    block = ["run_id", "block_end"]
    new = with_block_end(batch.select("run_id", "step", *LOG_VALUES), runs)
    known = read_touched(new, log_path, STATE_SCHEMA, *block)
    if known is not None:
        new = new.unionByName(known)
    # the blocks are read from the folders that they replace, so the merged rows are stored first
    merged = with_block_end(compact_training_log(new), runs).drop("attempts").checkpoint()
    _replace(merged, log_path, *block)
    _replace(block_metrics(merged), metrics_path, "run_id", "step")


def start_training_monitor(stream: DataFrame, runs: DataFrame, log_path: str, metrics_path: str,
                           checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: update_metrics(df, runs, log_path, metrics_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The blocks that are complete by now."""
    return reported_blocks(spark.read.schema(BLOCK_SCHEMA).parquet(metrics_path))
