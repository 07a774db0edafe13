"""Stored results survive later runs; odd inputs; and hand-worked rows for the checks of splits and models."""

from __future__ import annotations

import math
import os
import shutil

import numpy as np

from fathom.operators import leakage, metrics, models, sequences, trust
from fathom.plans import activity, imaging, streams, training
from fathom.session import job_path




def test_a_later_run_leaves_earlier_results_readable(spark, sf0001):
    first, second = (activity.prepare_show_windows(spark, sf0001) for _ in range(2))
    logs = [training.compact_training_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf)) for sf in ("sf0.001", "sf0.01")]
    assert first.count() == second.count()
    assert logs[0].count() < logs[1].count()


def test_unmatched_manifest_rows_are_stored(spark, sf001):
    from fathom.plans import grading
    matched = grading.attach_images(spark, sf001).count()
    rejects = spark.read.parquet(job_path(spark, "attach_images", "rejects") + "/*")
    assert rejects.select("row_no").distinct().count() + matched >= grading.scan_manifest(spark, sf001).count()
    assert rejects.count() > 0


def test_an_interval_may_end_far_beyond_its_recording(spark):
    channels = ", ".join(f"{c} double" for c in sequences.CHANNELS)
    samples = spark.createDataFrame([(1, 9, p, *[0.0] * 6) for p in range(10)], f"exp_id long, user_id long, pos long, {channels}")
    segments = spark.createDataFrame([(1, 1, 9, 2, 4, 10 ** 16)], "seg_no long, exp_id long, user_id long, act_id int, seg_start long, seg_end long")
    assert sorted(r.pos for r in sequences.label_by_interval(samples, segments).collect()) == list(range(4, 10))
    assert sum(r.label >= 0 for r in sequences.label_timeline(samples, segments).collect()) == 6


def test_explained_gradings_are_not_empty(spark, sf001):
    rows = imaging.explain_gradings(spark, sf001).select("label", "threshold").collect()
    assert rows and {r.threshold for r in rows} == {0.5, 0.2}


def test_users_in_several_splits(spark):
    rows = [(1, 43, 7), (2, 44, 7), (3, 44, 7), (4, 1, 8), (5, 2, 8), (6, 50, None), (7, 60, 9), (8, 1, 9)]
    found = leakage.users_across_splits(spark.createDataFrame(rows, "reg_no long, exp_id long, user_id long"))
    assert {tuple(r) for r in found.collect()} == {(7, 1, 1, 0), (9, 1, 0, 1)}


def test_window_purity(spark):
    windows = spark.createDataFrame([(1, 0, [3, 3, 5, 3]), (1, 1, [4, 2, 4, 2]), (1, 2, [6, 6])], "exp_id long, win_no long, labels array<int>")
    assert {tuple(r)[1:] for r in leakage.window_purity(windows).collect()} == {(0, 3, 0.75, 2), (1, 2, 0.5, 3), (2, 6, 1.0, 0)}


def predictions(spark, rows):
    """Made-up rows (model, split, example, truth, scores) of a binary task."""
    return (spark.createDataFrame(
        [(i, m, "binary", s, e, y, scores, None) for i, (m, s, e, y, scores) in enumerate(rows)],
        "pred_id long, model_name string, task string, split string, example_id long, y_true int, scores array<double>, value double"))


def test_calibration_bins(spark):
    got = trust.calibration_bins(predictions(spark, [("a", "val", 1, 1, [0.0, 0.0]), ("a", "val", 2, None, [0.0, 1.0])])).collect()
    assert {tuple(r) for r in got} == {("a", "val", 0, 5, 1, 0.5, 0.0), ("a", "val", 1, 5, 1, 0.5, 1.0)}


def test_screening_threshold(spark):
    rows = [("a", "val", i, y, [0.0, m]) for i, (m, y) in enumerate([(3.0, 1), (1.0, 1), (2.0, 0), (0.0, 0)])]
    assert [tuple(r) for r in trust.screening_threshold(predictions(spark, rows)).collect()] == [("a", 1.0, 1.0, 0.5, None, None)]


def test_broken_and_infinite_scores_do_not_count(spark):
    """A good second copy counts when the first one is broken."""
    inf, nan = float("inf"), float("nan")
    rows = [("a", "val", 1, 1, [0.0, nan]), ("a", "val", 1, 1, [0.0, 2.0]), ("a", "val", 2, 1, [0.0, inf]), ("a", "val", 3, 0, [0.0]),
            ("a", "val", 4, 7, [0.0, 1.0]), ("a", "val", 5, 0, [0.0, 0.0]), ("a", "val", 5, 1, [0.0, 9.0]), ("a", "val", 6, 0, [None, 0.0])]
    made = predictions(spark, rows)
    assert [tuple(r) for r in trust.screening_threshold(made).collect()] == [("a", 2.0, 1.0, 1.0, None, None)]
    assert {(r.class_id, r.bin, r.n) for r in trust.calibration_bins(made).collect()} == {(0, 1, 1), (1, 8, 1), (0, 5, 1), (1, 5, 1)}


def test_thresholds_of_many_margins(spark):
    rows = [("a", "val", i, int(i % 3 > 0), [0.0, (i * 7919 % 3001) / 10]) for i in range(3001)]
    margins = sorted((r[4][1] for r in rows if r[3]), reverse=True)
    assert trust.screening_threshold(predictions(spark, rows)).first().threshold == margins[math.ceil(0.9 * len(margins)) - 1]


def test_entropy_leaves_out_classes_without_a_score(spark):
    rows = [("a", "val", 1, 1, [0.0, 0.0]), ("a", "val", 2, 2, [0.0, 0.0]), ("a", "val", 3, -1, [0.0, 0.0])]
    row, = metrics.cross_entropy(metrics.scored_rows(predictions(spark, rows))).collect()
    assert row.n == 1 and math.isclose(row.loss, math.log(2))


def test_streams_start_anew_when_a_table_was_replaced(spark, sf0001, sf001, tmp_path):
    """Files that are added are taken in; after one was replaced, nothing made from the old one is left."""
    tables = ("sensor_readings", "train_steps", "train_runs")
    for name in tables:
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = [job(spark, str(tmp_path)).count() for job in (streams.stream_sensor_ingest, streams.stream_training_monitor)]
    assert before == [job(spark, str(tmp_path)).count() for job in (streams.stream_sensor_ingest, streams.stream_training_monitor)]
    for name in tables:
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    after = [job(spark, str(tmp_path)).count() for job in (streams.stream_sensor_ingest, streams.stream_training_monitor)]
    assert after == [spark.read.parquet(f"{sf001}/sensor_readings.parquet").select("exp_id", "sensor", "pos").distinct().count(),
                     training.interval_metrics(spark, sf001).count()] and after > before


def test_models_compare_on_shared_examples(spark):
    right, wrong = [0.0, 1.0], [1.0, 0.0]
    rows = [("a", "test", i, 1, right if i < 9 else wrong) for i in range(26)] + [("b", "test", i, 1, wrong if i < 9 else right) for i in range(25)]
    row, = trust.compare_models(metrics.scored_rows(predictions(spark, rows))).collect()
    assert (row.model_a, row.n, row.n_both_right, row.n_only_a, row.n_only_b) == ("a", 25, 0, 9, 16) and math.isclose(row.z, -1.4)


def test_trials_cover_the_search_space_and_repeat(spark):
    sweeps = spark.createDataFrame([("s",), ("t",), ("s",)], "sweep_name string")
    rows = models.draw_trials(sweeps, 400).collect()
    assert len(rows) == 800 and sorted(rows) == sorted(models.draw_trials(sweeps.repartition(3), 400).collect())
    assert {r.total_steps for r in rows} == {40000, 45000, 50000, 55000}
    assert all(16 <= r.dense_units <= 256 and 0.2 <= r.dropout_rate < 0.8 and 0.001 <= r.regularization_factor < 0.01 for r in rows)
    assert 0.4 < sum(r.lstm_units < 64 for r in rows) / len(rows) < 0.6
