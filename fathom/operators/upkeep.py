"""Nightly upkeep of prepared windows: only recordings for which labelled readings arrived are prepared again.

The windows are stored with a folder for each recording, and a run replaces the folders of the recordings that it changes.  What a run did is
logged last.  An interrupted run is therefore simply repeated: it replaces the same folders with the same windows.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators import sequences as seq
from fathom.session import path_exists
from fathom.sources.store import read_stored, write_and_read

LOG_SCHEMA = "run_date date, exp_id bigint, n_new bigint, n_steps bigint, n_windows bigint"


def arrival_date(arrived: str = "received_at") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(arrived) / 86_400_000_000).cast("int"))


def changes(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per ``run_date`` and ``exp_id`` with labelled arrivals: ``n_new`` readings, and the labelled steps (``n_steps``) and full windows of all that has arrived
    by then.  A reading counts when its first copy arrives."""
    place = ["exp_id", "pos_bin", "pos"]
    first = readings.groupBy("exp_id", "pos", "sensor").agg(F.min(arrival_date()).alias("run_date")).withColumn("pos_bin", seq.pos_bin("pos"))
    places = first.groupBy(*place).agg(F.array_sort(F.collect_list("run_date")).alias("dates"))
    blank = places.select(*place, *[F.lit(None).cast("double").alias(c) for c in seq.CHANNELS])
    steps = seq.label_by_interval(blank, segments, keep_bin=True).groupBy(*place).agg(F.count("*").alias("n"))
    each = places.join(steps, place).select("exp_id", "n", F.posexplode("dates").alias("k", "run_date"))
    # the first sensor's reading makes the steps of a place; the other one's only completes them
    daily = each.groupBy("exp_id", "run_date").agg(F.count("*").alias("n_new"), F.sum(F.when(F.col("k") == 0, F.col("n")).otherwise(0)).alias("added"))
    so_far = F.sum("added").over(Window.partitionBy("exp_id").orderBy("run_date"))
    return (daily.withColumn("n_steps", so_far).withColumn("n_windows", seq.n_full_windows())
            .select("run_date", "exp_id", "n_new", "n_steps", "n_windows"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """What all runs below ``path`` changed: one row for each night and recording."""
    rows = spark.createDataFrame([], LOG_SCHEMA)
    return read_stored(spark, f"{path}/log", rows.schema) if path_exists(spark, f"{path}/log") else rows


def refresh(readings: DataFrame, segments: DataFrame, prepare: Callable[[DataFrame, DataFrame], DataFrame], path: str,
            until: datetime.date | None = None) -> DataFrame:
    """Bring the windows stored in ``<path>/windows`` up to all readings that arrived by ``until`` (all, if not given), and return the whole log.

    ``prepare`` makes windows (``exp_id``, ``win_no``, ``split`` and more) from readings and intervals.  Nights that were missed are caught up on together:
    their changes are logged as if each had run, and each changed recording is written once.  Run a night after its day has ended: later arrivals of
    a day that is already logged are not looked for.
    """
    spark = readings.sparkSession
    arrived = readings if until is None else readings.where(arrival_date() <= F.lit(until))
    done = read_log(spark, path).agg(F.max("run_date")).first()[0]
    if done is not None:
        # only recordings with new rows can change; their earlier readings tell which of these are copies
        arrived = arrived.join(arrived.where(arrival_date() > F.lit(done)).select("exp_id").distinct(), "exp_id", "left_semi")
    found = changes(arrived, segments)
    new = write_and_read(found if done is None else found.where(F.col("run_date") > F.lit(done)), f"{path}/changes/{uuid.uuid4().hex}")
    if not new.isEmpty():
        windows = prepare(arrived.join(new.select("exp_id").distinct(), "exp_id", "left_semi"), segments)
        (windows.repartition("exp_id", F.floor(F.col("win_no") / 4096)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("split", "exp_id").parquet(f"{path}/windows"))
        new.coalesce(1).write.mode("append").parquet(f"{path}/log")  # one file appears whole or not at all
    return read_log(spark, path)
