"""Hand-worked cases and properties of splits, sampling and metrics, on rows built here."""

from __future__ import annotations

import math
import random

import pytest
from fathom.operators import manifest as mf
from fathom.operators import metrics as m


def manifest(spark, n_train, n_test=0, grades=None):
    rows = [(i, "train.csv", f"img_{i}", (grades or [0])[i % len(grades or [0])], 0)
            for i in range(n_train)]
    rows += [(n_train + i, "test.csv", f"t_{i}", 0, 0) for i in range(n_test)]
    return spark.createDataFrame(rows, "row_no bigint, csv_name string, image_name string, "
                                       "grade int, edema_risk int")


def test_tail_split_sizes(spark):
    out = mf.tail_split(manifest(spark, 413, 7)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 354, "val": 59, "test": 7}
    small = mf.tail_split(manifest(spark, 5), frac=0.5).collect()
    assert sorted((r.row_no, r.split) for r in small) == [
        (0, "train"), (1, "train"), (2, "train"), (3, "val"), (4, "val")]


def test_percent_split_takes_the_first_rows(spark):
    out = mf.percent_split(manifest(spark, 10)).collect()
    assert sorted(r.row_no for r in out if r.split == "val") == [0, 1]


def test_binarize(spark):
    df = spark.createDataFrame([(g,) for g in (0, 1, 2, 3, 4, None)], "grade int")
    assert [r.label for r in mf.binarize_label(df).collect()] == [0, 0, 1, 1, 1, None]


def scored_frame(spark, y_true, y_pred, task="binary", scores=None):
    rows = []
    for i, (t, p) in enumerate(zip(y_true, y_pred)):
        s = scores[i] if scores else None
        rows.append(("m", "test", task, 2 if task == "binary" else 5, i, t, p, s, None))
    return spark.createDataFrame(rows, "model_name string, split string, task string, "
                                       "n_classes int, example_id bigint, y_true int, y_pred int, "
                                       "scores array<double>, value double")


def test_classification_metrics_hand_case(spark):
    scored = scored_frame(spark, [1, 1, 1, 0, 0], [1, 1, 0, 1, 1])
    cm = {(r.y_true, r.y_pred): r.n for r in m.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 0, (0, 1): 2, (1, 0): 1, (1, 1): 2}
    assert m.accuracy(scored).collect()[0].accuracy == pytest.approx(0.4)
    assert m.balanced_accuracy(scored).collect()[0].balanced_accuracy == pytest.approx(1 / 3)
    recall = {r.class_id: r.recall for r in m.class_recall(scored).collect()}
    assert recall == pytest.approx({0: 0.0, 1: 2 / 3})
    f1 = {r.class_id: (r.f1, r.f1_legacy) for r in m.f1_score(scored).collect()}
    assert f1[1] == pytest.approx((4 / 7, 2 / 3))
    rates = {(r.y_true, r.y_pred): r.rate for r in m.confusion_rates(m.confusion_matrix(scored))
             .collect()}
    assert rates[(1, 1)] == pytest.approx(2 / 3)


def test_auc_hand_cases(spark):
    scored = scored_frame(spark, [1, 1, 0, 0], [1, 1, 1, 1],
                          scores=[[0.0, 0.8], [0.0, 0.5], [0.0, 0.5], [0.0, 0.2]])
    assert m.roc_auc(scored).collect()[0].auc == pytest.approx(0.875)
    one_class = scored_frame(spark, [1, 1], [1, 1], scores=[[0.0, 0.8], [0.0, 0.5]])
    assert m.roc_auc(one_class).collect()[0].auc == 0.0


def brute_force_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_and_approximate_auc_against_brute_force(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        y = rng.random() < 0.3
        score = round(rng.gauss(0.6 if y else 0.0, 1.0), 2 if rng.random() < 0.5 else 6)
        pairs.append((int(y), score))
    pairs += [(1, 0.25)] * 40 + [(0, 0.25)] * 60
    scored = scored_frame(spark, [y for y, _ in pairs], [0] * len(pairs),
                          scores=[[0.0, s] for _, s in pairs])
    expected = brute_force_auc(pairs)
    assert m.roc_auc(scored, n_blocks=8).collect()[0].auc == pytest.approx(expected, abs=1e-12)
    approx = m.approx_roc_auc(scored).collect()[0]
    assert abs(approx.auc - expected) <= 0.005
    assert approx.n_pos == sum(y for y, _ in pairs)


def test_mae_and_legacy_value(spark):
    rows = [(i, "reg", "ordinal", "test", i, t, None, float(v))
            for i, (t, v) in enumerate(zip([0, 1, 2], [0, 1, 2]))]
    preds = spark.createDataFrame(rows, "pred_id bigint, model_name string, task string, "
                                        "split string, example_id bigint, y_true int, "
                                        "scores array<double>, value double")
    row = m.mean_absolute_error(preds).collect()[0]
    assert row.mae == 0.0 and row.mae_legacy == pytest.approx(8 / 9)


def test_cross_entropy_of_equal_logits(spark):
    scored = scored_frame(spark, [0, 1], [0, 0], scores=[[0.0, 0.0], [0.0, 0.0]])
    assert m.cross_entropy(scored).collect()[0].loss == pytest.approx(math.log(2))
