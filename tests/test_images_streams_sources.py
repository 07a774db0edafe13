"""Pixel jobs, heat maps, streaming jobs and raw sources, on rows and files built here."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators import explain as ex
from fathom.sources.store import materialize_once

IMAGE_SCHEMA = ("image_id bigint, image struct<origin string, height int, width int, "
                "nChannels int, mode int, data binary>")


def image_rows(spark, images):
    rows = [(i, (f"file:/store/train/img_{i}.jpg", h, w, c, 16, data))
            for i, (h, w, c, data) in enumerate(images)]
    return spark.createDataFrame(rows, IMAGE_SCHEMA)


def brute_force_resize(img, out_h, out_w):
    h, w, c = img.shape
    out = np.zeros((out_h, out_w, c))
    for i in range(out_h):
        sy = min(max((i + 0.5) * h / out_h - 0.5, 0), h - 1)
        y0 = int(np.floor(sy))
        y1, fy = min(y0 + 1, h - 1), sy - y0
        for j in range(out_w):
            sx = min(max((j + 0.5) * w / out_w - 0.5, 0), w - 1)
            x0 = int(np.floor(sx))
            x1, fx = min(x0 + 1, w - 1), sx - x0
            top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
            bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
            out[i, j] = top * (1 - fy) + bottom * fy
    return out


def test_class_activation_map_hand_case(spark):
    acts = spark.createDataFrame([(7, "pool", 0, 0, 0, 1.0, 2.0), (7, "pool", 0, 1, 0, 3.0, -1.0),
                                  (7, "pool", 0, 1, 0, 3.0, -1.0)],
                                 "image_id bigint, layer string, y int, x int, channel int, "
                                 "activation float, gradient float")
    rows = sorted((r.x, r.cam, r.heat) for r in ex.class_activation_map(acts).collect())
    assert rows == [(0, 2.0, 0.0), (1, 4.0, 1.0)]


# ---------------------------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------------------------

READING_SCHEMA = ("exp_id bigint, user_id bigint, sensor string, pos bigint, x double, "
                  "y double, z double, received_at timestamp")


def test_sensor_ingest_keeps_the_earliest_copy_across_batches_and_restarts(spark, scratch):
    from fathom.streaming import sensor_ingest
    t = datetime.datetime(2026, 2, 1)
    batches = [
        [(1, 5, "acc", 0, 1.0, 1.0, 1.0, t), (1, 5, "acc", 1, 2.0, None, 2.0, t)],
        [(1, 5, "acc", 0, 1.0, 1.0, 1.0, t + datetime.timedelta(hours=30)),
         (1, 5, "gyro", 0, 3.0, 3.0, 3.0, t + datetime.timedelta(hours=30))],
        [(2, 6, "acc", 70000, 4.0, 4.0, 4.0, t + datetime.timedelta(hours=31))],
    ]
    source = os.path.join(scratch, "source")
    curated, checkpoint = os.path.join(scratch, "curated"), os.path.join(scratch, "ckpt")
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"part_{k}"))
        stream = (spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(source))
        sensor_ingest.start_sensor_ingest(stream, curated, checkpoint).awaitTermination()
    out = {(r.exp_id, r.sensor, r.pos): r for r in sensor_ingest.read_curated(spark, curated)
           .collect()}
    assert len(out) == 4
    assert out[(1, "acc", 0)].received_at == t
    assert out[(1, "acc", 1)].y is None


def test_a_batch_lists_only_the_partitions_it_touches(spark, scratch):
    from fathom.streaming.pruning import read_touched
    schema, path = "v int, a bigint, b bigint", os.path.join(scratch, "stored")
    assert read_touched(spark.range(1).selectExpr("id a", "id b"), path, schema, "a", "b") is None
    spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 1, None)], schema).write.partitionBy("a", "b").parquet(path)
    batch = spark.createDataFrame([(1, 2), (1, None), (1, 2), (3, 1)], "a bigint, b bigint")
    found = read_touched(batch, path, schema, "a", "b")
    assert sorted(tuple(r) for r in found.select("v", "a").collect()) == [(2, 1), (4, 1)]
    assert {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()} == {"b=2", "b=__HIVE_DEFAULT_PARTITION__"}


def test_training_monitor_updates_a_reported_block(spark, scratch):
    from fathom.operators.training_log import compact_training_log, interval_metrics
    from fathom.streaming import training_monitor
    t = datetime.datetime(2026, 3, 1)
    schema = ("run_id bigint, step bigint, loss double, n_examples int, n_correct int, "
              "val_loss double, val_acc double, logged_at timestamp")
    runs = spark.createDataFrame([(1, 20)], "run_id bigint, total_steps bigint")
    first = [(1, s, 1.0, 32, 16, 0.5 if s % 2 == 0 else None, 50.0 if s % 2 == 0 else None,
              t + datetime.timedelta(seconds=s)) for s in range(1, 7)]
    resumed = [(1, s, 2.0, 32, 32, 0.4 if s % 2 == 0 else None, 60.0 if s % 2 == 0 else None,
                t + datetime.timedelta(hours=1, seconds=s)) for s in range(3, 7)]
    source = os.path.join(scratch, "log_source")
    paths = [os.path.join(scratch, p) for p in ("log", "metrics", "ckpt")]
    for k, rows in enumerate([first, resumed, resumed]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, f"p{k}"))
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .parquet(source))
        training_monitor.start_training_monitor(stream, runs, *paths).awaitTermination()
    got = sorted(training_monitor.read_metrics(spark, paths[1]).collect())
    whole = spark.createDataFrame(first + resumed + resumed, schema)
    expected = sorted(interval_metrics(compact_training_log(whole), runs).collect())
    assert got == expected
    assert [r.step for r in got] == [2, 4, 6]
    assert got[0].train_acc == pytest.approx(50.0) and got[1].train_acc == pytest.approx(100.0)


# ---------------------------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------------------------


def test_stored_output_is_reused_only_for_the_same_parameters(spark, scratch):
    source = os.path.join(scratch, "in")
    spark.range(5).write.parquet(source)
    frame = spark.read.parquet(source)
    calls = []

    def build(path):
        calls.append(path)
        frame.write.parquet(f"{path}/out")

    base = os.path.join(scratch, "stored")
    first = materialize_once(spark, base, [frame], {"n": 1}, build)
    again = materialize_once(spark, base, [frame], {"n": 1}, build)
    other = materialize_once(spark, base, [frame], {"n": 2}, build)
    assert first == again and other != first and len(calls) == 2


def test_grading_batches_hold_every_example_once_an_epoch(spark, sf0001):
    from fathom.plans import imaging
    feed = imaging.prepare_grading_batches(spark, sf0001)
    rows = feed.selectExpr("split", "epoch", "batch_no", "batch_pos", "row_no", "size(pixels) AS n",
                           "forall(pixels, x -> x IS NOT NULL AND NOT isnan(x)) AS finite").collect()
    assert all(r.n == 224 * 224 * 3 and r.finite for r in rows)
    epochs = {}
    for r in sorted(rows, key=lambda r: (r.split, r.epoch, r.batch_no, r.batch_pos)):
        epochs.setdefault((r.split, r.epoch), []).append(r)
    for part in epochs.values():
        assert [(r.batch_no, r.batch_pos) for r in part] == [divmod(i, 32) for i in range(len(part))]
    order = [[r.row_no for r in epochs["train", e]] for e in range(3)]
    assert sorted(order[0]) == sorted(order[1]) == sorted(order[2]) and order[0] != order[1] != order[2]
    assert all(e == 0 for split, e in epochs if split != "train")
    held = [r.row_no for r in epochs["test", 0]]
    assert held == sorted(held)


def test_tasks_that_store_grading_examples_have_a_bounded_share(spark, tmp_path):
    """However few partitions are set, no task sorts much more than 128 MB of prepared pixels."""
    from fathom.plans import imaging
    from fathom.session import job_path, subfolders
    n = 300
    noise = np.random.default_rng(5).integers(0, 256, (n, 27), dtype=np.uint8)
    image_rows(spark, [(3, 3, 3, row.tobytes()) for row in noise]).write.parquet(f"{tmp_path}/fundus_images.parquet")
    spark.range(n).selectExpr("id AS row_no", "'train.csv' AS csv_name", "'img_' || id AS image_name", "CAST(id % 5 AS int) AS grade") \
        .write.parquet(f"{tmp_path}/grade_manifest.parquet")
    before, partitions = set(subfolders(spark, job_path(spark, "prepare_grading_examples", "binary_224"))), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        examples = imaging.prepare_grading_examples(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    run, = set(subfolders(spark, job_path(spark, "prepare_grading_examples", "binary_224"))) - before
    shares = spark.read.parquet(job_path(spark, "prepare_grading_examples", "binary_224", run, "examples")) \
        .groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count().collect()
    assert examples.select("row_no").distinct().count() == sum(r["count"] for r in shares) == n
    assert max(r["count"] for r in shares) < 200
