"""Data-quality reports that run before preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sensor_quality_report(readings: DataFrame) -> DataFrame:
    """One row per experiment: distinct samples per sensor, repeated rows, samples with a null
    axis, the last position per sensor and whether gyroscope data is missing or shorter.

    Two keyed aggregations: per sample (exp_id, sensor, pos), then per experiment on the much
    smaller per-sample result.
    """
    per_sample = (readings
                  .groupBy("exp_id", "sensor", "pos")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.max("user_id").alias("user_id"),
                       F.max((F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull())
                             .cast("int")).alias("has_null")))
    is_acc, is_gyro = F.col("sensor") == "acc", F.col("sensor") == "gyro"
    report = per_sample.groupBy("exp_id").agg(
        F.max("user_id").alias("user_id"),
        F.count(F.when(is_acc, F.lit(1))).alias("acc_samples"),
        F.count(F.when(is_gyro, F.lit(1))).alias("gyro_samples"),
        F.sum(F.col("n_rows") - 1).alias("repeated_rows"),
        F.sum("has_null").alias("null_axis_samples"),
        F.max(F.when(is_acc, F.col("pos"))).alias("acc_max_pos"),
        F.max(F.when(is_gyro, F.col("pos"))).alias("gyro_max_pos"))
    return report.select(
        "exp_id", "user_id", "acc_samples", "gyro_samples",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.col("null_axis_samples").cast("bigint").alias("null_axis_samples"),
        "acc_max_pos", "gyro_max_pos",
        (F.col("gyro_samples") == 0).alias("gyro_missing"),
        (F.col("acc_samples") - F.col("gyro_samples")).alias("length_gap"))
