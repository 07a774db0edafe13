"""Hand-worked cases and properties of the sensor-sequence operators, on rows built here."""

from __future__ import annotations

import datetime

import pytest

from fathom.operators import sequences as seq

T0 = datetime.datetime(2026, 2, 1)


def readings(spark, rows):
    """rows: (exp_id, sensor, pos, x) -> full reading rows with y = z = x."""
    data = [(e, e + 100, s, p, x, x, x, T0) for e, s, p, x in rows]
    return spark.createDataFrame(
        data, "exp_id bigint, user_id bigint, sensor string, pos bigint, x double, y double, "
              "z double, received_at timestamp")


def segments(spark, rows):
    """rows: (seg_no, exp_id, act_id, start, end)."""
    return spark.createDataFrame([(n, e, e + 100, a, s, t) for n, e, a, s, t in rows],
                                 "seg_no bigint, exp_id bigint, user_id bigint, act_id int, "
                                 "seg_start bigint, seg_end bigint")


def steps_frame(spark, values_by_exp, labels=None):
    rows = []
    for exp, values in values_by_exp.items():
        for i, v in enumerate(values):
            label = labels[i] if labels else 0
            rows.append((exp, i, label, v, v, v, v, v, v))
    return spark.createDataFrame(rows, "exp_id bigint, step bigint, label int, acc_x double, "
                                       "acc_y double, acc_z double, gyro_x double, gyro_y double, "
                                       "gyro_z double")


def test_align_counts_copies_once_and_keeps_missing_sensor(spark):
    df = readings(spark, [(1, "acc", 0, 1.0), (1, "acc", 0, 1.0), (1, "gyro", 0, 2.0),
                          (1, "acc", 1, 3.0), (2, "acc", 0, 4.0)])
    rows = {(r.exp_id, r.pos): r for r in seq.align_sensors(df).collect()}
    assert len(rows) == 3
    assert rows[(1, 0)].acc_x == 1.0 and rows[(1, 0)].gyro_x == 2.0
    assert rows[(1, 1)].gyro_x is None and rows[(2, 0)].gyro_z is None


def test_label_by_interval_excludes_end_and_timeline_includes_it(spark):
    df = readings(spark, [(1, "acc", p, float(p)) for p in range(7)])
    seg = segments(spark, [(0, 1, 3, 2, 5)])
    aligned = seq.align_sensors(df)
    labelled = sorted(r.pos for r in seq.label_by_interval(aligned, seg).collect())
    assert labelled == [2, 3, 4]
    timeline = {r.pos: r.label for r in seq.label_timeline(aligned, seg).collect()}
    assert timeline == {0: -1, 1: -1, 2: 2, 3: 2, 4: 2, 5: 2, 6: -1}


def test_bad_and_repeated_intervals(spark):
    df = readings(spark, [(1, "acc", p, float(p)) for p in range(10)])
    seg = segments(spark, [(0, 1, 1, 0, 3), (1, 1, 1, 0, 3), (2, 1, 13, 3, 5), (3, 1, 2, 6, 4),
                           (4, 1, 2, 5, 8), (5, 1, 3, 6, 9)])
    rows = seq.label_by_interval(seq.align_sensors(df), seg).collect()
    pairs = sorted((r.seg_no, r.pos) for r in rows)
    # the repeat counts once under seg_no 0; act 13 and the reversed interval are ignored;
    # positions 6 and 7 lie in two intervals and appear twice
    assert pairs == [(0, 0), (0, 1), (0, 2), (4, 5), (4, 6), (4, 7), (5, 6), (5, 7), (5, 8)]
    steps = seq.concat_segments(seq.label_by_interval(seq.align_sensors(df), seg))
    order = [(r.step, r.seg_no, r.pos) for r in steps.orderBy("step").collect()]
    assert [s for s, _, _ in order] == list(range(9))
    assert [(n, p) for _, n, p in order] == pairs


def test_timeline_later_interval_wins(spark):
    df = readings(spark, [(1, "acc", p, 0.0) for p in range(6)])
    seg = segments(spark, [(0, 1, 1, 0, 3), (1, 1, 2, 2, 5)])
    timeline = {r.pos: r.label for r in seq.label_timeline(seq.align_sensors(df), seg).collect()}
    assert timeline == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1}


def test_zscore_hand_cases(spark):
    df = steps_frame(spark, {1: [1.0, 2.0, 3.0], 2: [5.0, 5.0, 5.0], 3: [7.0]})
    out = {(r.exp_id, r.step): r.acc_x for r in seq.zscore(df).collect()}
    assert [out[(1, i)] for i in range(3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert [out[(2, i)] for i in range(3)] == [None, None, None]
    assert out[(3, 0)] is None


def test_sliding_and_tumbling_window_starts(spark):
    df = steps_frame(spark, {1: [float(i) for i in range(10)], 2: [0.0, 1.0, 2.0]})
    sliding = seq.sliding_windows(df, length=4, shift=2).collect()
    assert sorted((r.exp_id, r.win_no) for r in sliding) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    starts = {r.win_no: r.features[0][0] for r in sliding}
    assert starts == {0: 0.0, 1: 2.0, 2: 4.0, 3: 6.0}
    assert all(len(r.features) == 4 and len(r.labels) == 4 for r in sliding)
    tumbling = seq.tumbling_windows(df, length=4).collect()
    assert sorted((r.win_no, r.features[0][0]) for r in tumbling) == [(0, 0.0), (1, 4.0)]


def test_shift_longer_than_window_leaves_gaps(spark):
    df = steps_frame(spark, {1: [float(i) for i in range(10)]})
    rows = seq.sliding_windows(df, length=2, shift=3).collect()
    assert sorted(r.features[0][0] for r in rows) == [0.0, 3.0, 6.0]


def test_label_runs_hand_case(spark):
    timeline = spark.createDataFrame([(1, p, lab) for p, lab in enumerate([0, 0, -1, 0, 1, 1])],
                                     "exp_id bigint, pos bigint, label int")
    runs = sorted((r.label, r.run_start, r.run_end) for r in seq.label_runs(timeline).collect())
    assert runs == [(0, 0, 2), (0, 3, 4), (1, 4, 6)]


def test_label_runs_cross_bins_and_read_the_samples_once(spark, capsys):
    """Bins of four positions: a run over three bins, one that ends at an edge, one that begins there, and one inside a bin."""
    labels = [5, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 2, 3, 3, -1, 3, 1, 1, 3, 1]
    timeline = spark.createDataFrame([(e, p, v) for e in (1, 2) for p, v in enumerate(labels)], "exp_id bigint, pos bigint, label int")
    found = seq.label_runs(timeline, width=4)
    runs = [(5, 0, 1), (1, 1, 9), (2, 9, 12), (3, 12, 14), (3, 15, 16), (1, 16, 18), (3, 18, 19), (1, 19, 20)]
    found.explain()
    assert capsys.readouterr().out.count("ExistingRDD") == 1
    assert sorted(tuple(r) for r in found.collect()) == sorted((e, *r) for e in (1, 2) for r in runs)


def test_label_runs_missing_position_ends_a_run(spark):
    timeline = spark.createDataFrame([(1, 0, 2), (1, 1, 2), (1, 3, 2)],
                                     "exp_id bigint, pos bigint, label int")
    runs = sorted((r.run_start, r.run_end) for r in seq.label_runs(timeline).collect())
    assert runs == [(0, 2), (3, 4)]


def test_split_ranges(spark):
    df = spark.createDataFrame([(e,) for e in (43, 44, 55, 56, 1000056)], "exp_id bigint")
    out = {r.exp_id: r.split for r in seq.split_by_key_range(df).collect()}
    assert out == {43: "train", 44: "test", 55: "test", 56: "val", 1000056: "val"}


def test_step_numbering_does_not_depend_on_partitioning(spark):
    rows = [(e, s, p, float(p % 7)) for e in (1, 2) for s in ("acc", "gyro") for p in range(300)]
    df = readings(spark, rows)
    seg = segments(spark, [(0, 1, 1, 10, 120), (1, 1, 2, 100, 290), (2, 2, 3, 0, 250)])

    def run(frame):
        steps = seq.concat_segments(seq.label_by_interval(seq.align_sensors(frame), seg))
        return sorted((r.exp_id, r.step, r.seg_no, r.pos) for r in steps.collect())

    assert run(df.repartition(1)) == run(df.repartition(16))


def test_small_position_bins_give_the_same_labels(spark):
    df = readings(spark, [(1, "acc", p, float(p)) for p in range(50)])
    seg = segments(spark, [(0, 1, 1, 3, 40), (1, 1, 2, 30, 45)])
    aligned = seq.align_sensors(df)
    narrow = seq.label_by_interval(aligned, seg, width=4)
    wide = seq.label_by_interval(aligned, seg)
    assert sorted(narrow.collect()) == sorted(wide.collect())
    narrow_t = seq.label_timeline(aligned, seg, width=4)
    assert sorted(narrow_t.collect()) == sorted(seq.label_timeline(aligned, seg).collect())


def test_window_profile_counts_overlapping_steps_twice(spark):
    df = steps_frame(spark, {1: [float(i) for i in range(6)]}, labels=[0, 0, 1, 1, 2, 2])
    windows = seq.split_by_key_range(seq.sliding_windows(df, length=4, shift=2))
    row = seq.window_profile(windows, length=4).collect()[0]
    assert row.n_windows == 2 and row.n_steps == 8 and row.n_classes == 3
    assert dict(row.step_counts) == {0: 2, 1: 4, 2: 2}
    assert list(row.window_shape) == [4, 6]


def test_concat_datasets_numbers_windows_per_split(spark):
    windows = spark.createDataFrame([("train", 3, 0), ("train", 3, 1), ("train", 1, 0),
                                     ("test", 50, 0)], "split string, exp_id bigint, win_no bigint")
    out = {(r.exp_id, r.win_no): (r.source_no, r.seq_no)
           for r in seq.concat_datasets(windows).collect()}
    assert out == {(1, 0): (0, 0), (3, 0): (1, 1), (3, 1): (1, 2), (50, 0): (0, 0)}


def test_channel_summary_ignores_nulls(spark):
    df = steps_frame(spark, {1: [1.0, None, 3.0, 5.0]})
    row = seq.window_channel_summary(df, length=4, shift=2).collect()[0]
    assert row.mean_acc_x == pytest.approx(3.0) and row.max_acc_x == 5.0
    assert row.n_labels == 1


def test_select_recording_pushes_the_filter_to_every_scan(spark, sf001):
    import re

    from fathom.plans import activity
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = activity.select_recording(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("EqualTo(exp_id,50)" in p for p in pushed)
