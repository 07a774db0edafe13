"""Streaming ingest of sensor samples into a curated table with one row per sample.

Each micro-batch is reduced to one row per ``(exp_id, sensor, pos)`` (the earliest arrival) and
merged into a curated Parquet table partitioned by ``(exp_id, pos_bin)``: the partitions the
batch touches are read, merged and rewritten with dynamic partition overwrite.  The merge keeps
the earliest copy, so replaying a batch after a failure changes nothing, late rows (hours behind
their neighbours) simply rewrite an older partition, and the result does not depend on how the
stream is cut into batches.  Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fathom.operators.sequences import POS_BIN_WIDTH, pos_bin
from fathom.streaming.pruning import read_touched

KEY = ["exp_id", "sensor", "pos"]
VALUES = ["user_id", "x", "y", "z"]
CURATED_COLUMNS = ["exp_id", "user_id", "sensor", "pos", "x", "y", "z", "received_at"]
CURATED_SCHEMA = ("user_id bigint, sensor string, pos bigint, x double, y double, z double, "
                  "received_at timestamp, exp_id bigint, pos_bin bigint")


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per sample key: the values and arrival time of its earliest copy."""
    first = F.min_by(F.struct(*VALUES, "received_at"), F.col("received_at"))
    return (rows.groupBy(*KEY).agg(first.alias("_f"))
            .select(*KEY, *[F.col(f"_f.{c}").alias(c) for c in VALUES],
                    F.col("_f.received_at").alias("received_at")))


def merge_batch(batch: DataFrame, curated_path: str, width: int = POS_BIN_WIDTH) -> None:
    """Merge one batch of readings into the curated table."""
    incoming = earliest_copies(batch).withColumn("pos_bin", pos_bin("pos", width))
    existing = read_touched(batch.select("exp_id", pos_bin("pos", width).alias("pos_bin")), curated_path, CURATED_SCHEMA, "exp_id", "pos_bin")
    if existing is not None:
        merged = earliest_copies(existing.drop("pos_bin").unionByName(incoming.drop("pos_bin"))) \
            .withColumn("pos_bin", pos_bin("pos", width))
        # The merged partitions are read from the table they replace, so the result is written
        # to the checkpoint folder first, which also cuts the lineage.
        merged = merged.checkpoint()
    else:
        merged = incoming
    (merged.select(*CURATED_COLUMNS, "pos_bin").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("exp_id", "pos_bin")
     .parquet(curated_path))


def start_sensor_ingest(stream: DataFrame, curated_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of readings into ``curated_path``."""
    writer = (stream.writeStream.foreachBatch(lambda df, _: merge_batch(df, curated_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    return spark.read.schema(CURATED_SCHEMA).parquet(curated_path).select(*CURATED_COLUMNS)
