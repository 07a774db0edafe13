"""Training logs: resolve restarts, report per-interval metrics, summarise and pick runs.

A log row is ``(run_id, step, loss, n_examples, n_correct, val_loss, val_acc, logged_at)``.  A
resumed run logs some steps again; the latest ``logged_at`` wins.  Every operation is a keyed
aggregation on ``(run_id, step)`` or ``(run_id, block)`` joined to the small run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_VALUES = ["loss", "n_examples", "n_correct", "val_loss", "val_acc", "logged_at"]
INTERVALS_PER_RUN = 10


def compact_training_log(steps: DataFrame) -> DataFrame:
    """One row per ``(run_id, step)``: the latest attempt's values and the number of distinct
    attempts.  Identical repeated rows count once."""
    latest = F.max_by(F.struct(*LOG_VALUES), F.col("logged_at"))
    return (steps.groupBy("run_id", "step")
            .agg(latest.alias("_r"), F.count_distinct("logged_at").cast("int").alias("attempts"))
            .select("run_id", "step", *[F.col(f"_r.{c}").alias(c) for c in LOG_VALUES],
                    "attempts"))


def with_block_end(log: DataFrame, runs: DataFrame, intervals: int = INTERVALS_PER_RUN) -> DataFrame:
    """Add ``block_end``, the last step of the block of ``total_steps / intervals`` steps that a row belongs to."""
    interval = F.floor(F.col("total_steps") / F.lit(intervals)).cast("bigint")
    return (log.join(runs.select("run_id", interval.alias("_interval")).where("_interval > 0"), "run_id")
            .withColumn("block_end", F.ceil(F.col("step") / F.col("_interval")) * F.col("_interval")).drop("_interval"))


def block_metrics(compact: DataFrame) -> DataFrame:
    """Per run and block (``step``, its last one): mean batch loss, example-weighted accuracy (%), the validation figures logged at the block's last step,
    and ``last_step``, the largest step logged so far."""
    at_end = F.col("step") == F.col("block_end")
    return compact.groupBy("run_id", "block_end").agg(
        F.avg("loss").alias("train_loss"),
        (F.lit(100.0) * F.sum("n_correct") / F.sum("n_examples")).alias("train_acc"),
        F.first(F.when(at_end, F.col("val_loss")), ignorenulls=True).alias("val_loss"),
        F.first(F.when(at_end, F.col("val_acc")), ignorenulls=True).alias("val_acc"),
        F.max("step").alias("last_step")).withColumnRenamed("block_end", "step")


def reported_blocks(blocks: DataFrame) -> DataFrame:
    """The blocks of ``block_metrics`` whose end the run's last step has reached."""
    last = blocks.groupBy("run_id").agg(F.max("last_step").alias("_last"))
    return (blocks.join(last, "run_id").where(F.col("_last") >= F.col("step"))
            .select("run_id", "step", "train_loss", "train_acc", "val_loss", "val_acc"))


def interval_metrics(compact: DataFrame, runs: DataFrame, intervals: int = INTERVALS_PER_RUN) -> DataFrame:
    """``block_metrics`` of every block that is complete."""
    return reported_blocks(block_metrics(with_block_end(compact, runs, intervals)))


def run_summary(runs: DataFrame, compact: DataFrame) -> DataFrame:
    """Per run: last step, distinct steps, re-logged steps, NaN losses and whether it finished."""
    per_run = compact.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("n_relogged"),
        F.count(F.when(F.isnan("loss"), F.lit(1))).alias("n_nan_loss"))
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "sweep_name", "status", "total_steps", "last_step",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_steps", "n_relogged", "n_nan_loss")],
        F.coalesce(F.col("last_step") == F.col("total_steps"), F.lit(False)).alias("reached_total"))


def best_trial(compact: DataFrame, runs: DataFrame) -> DataFrame:
    """Per sweep, the run with the highest final validation accuracy (the value at its last
    step that has one); the smallest run id wins a tie."""
    final = (compact.where(F.col("val_acc").isNotNull()).groupBy("run_id")
             .agg(F.max_by(F.struct("step", "val_acc"), F.col("step")).alias("_f"))
             .select("run_id", F.col("_f.step").alias("step"), F.col("_f.val_acc").alias("val_acc")))
    config = ["total_steps", "dense_units", "lstm_units", "dropout_rate", "l2_factor"]
    candidates = final.join(runs.select("run_id", "sweep_name", *config), "run_id")
    best = F.max_by(F.struct("run_id", "step", "val_acc", *config),
                    F.struct(F.col("val_acc"), -F.col("run_id")))
    return (candidates.groupBy("sweep_name").agg(best.alias("_b"))
            .select("sweep_name", *[F.col(f"_b.{c}").alias(c)
                                    for c in ("run_id", "step", "val_acc", *config)]))
