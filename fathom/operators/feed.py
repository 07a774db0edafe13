"""The training feed of any step, without laying out the steps before it.

Each epoch shows all examples in an order of its own.  The order is a keyed one-to-one mapping of the numbers below ``n`` (the swap-or-not shuffle of
Hoang, Morris and Rogaway), so that the example at any place is computed, and found again, without sorting an epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 48


def shuffled(place: Column, n: Column, *keys: Column, inverse: bool = False) -> Column:
    """The number below ``n`` that the order named by ``keys`` has at ``place``; with ``inverse``, the place of a number."""
    def turn(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*keys, r), n) - x, n)
        # both of a pair draw the same bit, so that they swap or stay together
        return F.when(F.xxhash64(*keys, r, F.greatest(x, partner)) > 0, partner).otherwise(x)

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if inverse else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(turns, place.cast("bigint"), turn)


def resume_points(runs: DataFrame, log: DataFrame, checkpoints: int = 10) -> DataFrame:
    """``runs`` with ``done``: the last checkpoint that a run's log reaches, from which it can go on; 0 without any."""
    every = F.greatest(F.floor(F.col("total_steps") / checkpoints), F.lit(1))
    last = log.groupBy("run_id").agg(F.max("step").alias("_last"))
    reached = F.least(F.coalesce("_last", F.lit(0)), "total_steps")
    return runs.join(last, "run_id", "left").withColumn("done", (F.floor(reached / every) * every).cast("bigint")).drop("_last")


def remaining_batches(runs: DataFrame, n: int, seed: int) -> DataFrame:
    """Per run of ``runs`` (``total_steps``, ``batch_size``, ``done``), remaining ``step`` and ``batch_pos``: its ``epoch`` and the number ``example_no`` of
    one of ``n`` examples.  Steps count from 1 across epochs; an epoch's last batch may be short."""
    if not n:
        return runs.select("run_id", *[F.lit(None).cast(t).alias(c) for c, t in (("step", "bigint"), ("batch_pos", "int"), ("epoch", "bigint"), ("example_no", "bigint"))]).where("false")
    size, total = F.col("batch_size"), F.lit(n).cast("bigint")
    per_epoch = F.ceil(total / size)
    steps = (runs.where("done < total_steps").withColumn("step", F.explode(F.sequence(F.col("done") + 1, F.col("total_steps").cast("bigint"))))
             .withColumns({"epoch": F.floor((F.col("step") - 1) / per_epoch), "first": (F.col("step") - 1) % per_epoch * size}))
    in_batch = F.sequence(F.lit(0), (F.least(size.cast("bigint"), total - F.col("first")) - 1).cast("int"))
    return (steps.withColumn("batch_pos", F.explode(in_batch))
            .select("run_id", "step", "batch_pos", "epoch", shuffled(F.col("first") + F.col("batch_pos"), total, F.lit(seed), F.col("epoch")).alias("example_no")))
