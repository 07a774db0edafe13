"""Nightly upkeep against preparing everything anew, the resumed feed against a whole schedule, and episodes against plain Python."""

from __future__ import annotations

import collections
import datetime
import os

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fathom.operators import feed, training_log, upkeep
from fathom.plans import activity
from fathom.streaming import training_monitor


def files(folder: str) -> dict[str, int]:
    return {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(folder) for name in names if name[0] != "_"}


def test_each_night_leaves_what_a_whole_preparation_gives(spark, tmp_path):
    """Made-up readings: recording 1 gets its second sensor a day late, 2 comes in two halves, 3 gets only copies and unlabelled readings later, 50 arrives last."""
    day = [datetime.datetime(2026, 2, d, 12, tzinfo=datetime.timezone.utc) for d in range(1, 6)]
    rows = [(1, 1, s, p, float(p % 7), 1.0, p / 3, day[s == "gyro"]) for p in range(300) for s in ("acc", "gyro")]
    rows += [(2, 2, "acc", p, float(p % 5), 1.0, -p / 3, day[2 * (p >= 260)]) for p in range(520)]
    rows += [(3, 3, "acc", p, float(p % 3), 1.0, 0.0, day[0]) for p in range(400)] + [(3, 3, "acc", p, float(p % 3), 1.0, 0.0, day[1]) for p in range(400)]
    rows += [(3, 3, "acc", p, 1.0, 1.0, 0.0, day[2]) for p in range(400, 450)] + [(50, 4, "gyro", p, 1.0, float(p), 0.0, day[4]) for p in range(251)]
    readings = spark.createDataFrame(rows, "exp_id long, user_id long, sensor string, pos long, x double, y double, z double, received_at timestamp")
    segments = spark.createDataFrame([(1, 1, 1, 4, 0, 300), (2, 2, 2, 5, 0, 600), (3, 3, 3, 1, 0, 400), (4, 50, 4, 12, 0, 200), (5, 50, 4, 2, 150, 251)],
                                     "seg_no long, exp_id long, user_id long, act_id int, seg_start long, seg_end long")
    path, before = f"{tmp_path}/nightly", {}
    changed = {0: {1, 2, 3}, 1: {1}, 2: {2}, 3: set(), 4: {50}}
    for k, arrival in enumerate(day):
        log = upkeep.refresh(readings, segments, activity.windows_with_split, path, arrival.date())
        stored = spark.read.schema(activity.WINDOW_SCHEMA).parquet(f"{path}/windows").select(*activity.WINDOW_COLUMNS)
        whole = activity.windows_with_split(readings.where(F.col("received_at") <= F.lit(arrival)), segments)
        assert_same_rows(spark_rows(stored), spark_rows(whole), str(arrival))
        now = files(f"{path}/windows")
        assert all(f"exp_id={e}/" not in f for f in set(now.items()) ^ set(before.items()) for e in {1, 2, 3, 50} - changed[k])
        before = now
    got = sorted((r.run_date.day, r.exp_id, r.n_new, r.n_steps, r.n_windows) for r in log.collect())
    assert got == [(1, 1, 300, 300, 1), (1, 2, 260, 260, 1), (1, 3, 400, 400, 2), (2, 1, 300, 300, 1), (3, 2, 260, 520, 3), (5, 50, 251, 301, 1)]
    # catching up on all nights at once gives the same log and windows
    again = upkeep.refresh(readings, segments, activity.windows_with_split, f"{tmp_path}/at_once")
    assert sorted(again.collect()) == sorted(log.collect())
    assert_same_rows(spark_rows(spark.read.schema(activity.WINDOW_SCHEMA).parquet(f"{tmp_path}/at_once/windows").select(*activity.WINDOW_COLUMNS)), spark_rows(stored))
    # a night that broke off before it was logged is repeated
    rest = [f for f in files(f"{tmp_path}/at_once/log")]
    assert len([f for f in rest if f.endswith(".parquet")]) == 1
    upkeep.refresh(readings, segments, activity.windows_with_split, f"{tmp_path}/at_once")
    assert [f for f in files(f"{tmp_path}/at_once/log")] == rest


def test_orders_are_one_to_one_and_can_be_inverted(spark):
    for n in (1, 2, 7, 1000):
        rows = spark.range(n).crossJoin(spark.range(5).withColumnRenamed("id", "epoch"))
        there = rows.withColumn("x", feed.shuffled(F.col("id"), F.lit(n), F.lit(1), F.col("epoch")))
        back = there.withColumn("back", feed.shuffled(F.col("x"), F.lit(n), F.lit(1), F.col("epoch"), inverse=True)).collect()
        assert all(r.back == r.id for r in back) and {(r.epoch, r.x) for r in back} == {(e, i) for e in range(5) for i in range(n)}
    orders = collections.defaultdict(list)
    for r in sorted(back, key=lambda r: r.id):
        orders[r.epoch].append(r.x)
    assert len({tuple(o) for o in orders.values()}) == 5
    # neighbours end up far apart: about a third of n on average
    assert all(280 < sum(abs(a - b) for a, b in zip(o, o[1:])) / 999 < 390 for o in orders.values())


def test_a_resumed_run_sees_what_it_would_have_seen(spark):
    runs = spark.createDataFrame([(1, 10, 2, 4), (2, 10, 2, None), (3, 47, 3, 11), (4, 10, 2, 10), (5, 5, 9, 3)], "run_id long, total_steps long, batch_size int, last long")
    log = runs.where("last is not null").select("run_id", F.explode(F.sequence(F.lit(1).cast("long"), "last")).alias("step"))
    got = collections.defaultdict(list)
    for r in sorted(feed.remaining_batches(feed.resume_points(runs, log), 5, 1).collect(), key=lambda r: (r.run_id, r.step, r.batch_pos)):
        got[r.run_id, r.step].append(r.example_no)
        assert r.batch_pos == len(got[r.run_id, r.step]) - 1
    assert [len(got[1, s]) for s in range(5, 11)] == [2, 1, 2, 2, 1, 2] and (1, 4) not in got
    assert min(s for r, s in got if r == 3) == 9 and not [s for r, s in got if r == 4] and [s for r, s in got if r == 5] == [4, 5]
    assert all(got[1, s] == got[2, s] for s in range(5, 11))
    for epoch in range(3):
        assert sorted(x for s in range(3 * epoch + 1, 3 * epoch + 4) for x in got[2, s]) == [0, 1, 2, 3, 4]
    assert feed.remaining_batches(feed.resume_points(runs, log), 0, 1).count() == 0


def test_a_batch_rewrites_only_its_own_blocks(spark, tmp_path):
    """Made-up logs: run 1 logs steps 1-60, then logs 15-20 again; run 2 stays as it is."""
    runs = spark.createDataFrame([(1, 100), (2, 100)], "run_id long, total_steps long")

    def log(run, steps, hour, loss):
        at = datetime.datetime(2026, 2, 1, hour, tzinfo=datetime.timezone.utc)
        return [(run, s, loss, 32, 16, 0.5 if s % 10 == 0 else None, 50.0 if s % 10 == 0 else None, at) for s in steps]

    schema = "run_id long, step long, loss double, n_examples int, n_correct int, val_loss double, val_acc double, logged_at timestamp"
    batches = [log(1, range(1, 36), 1, 1.0) + log(2, range(1, 12), 1, 1.0), log(1, range(36, 61), 2, 1.0), log(1, range(15, 21), 3, 4.0), log(1, range(15, 17), 2, 9.0)]
    seen, paths = [], (f"{tmp_path}/log", f"{tmp_path}/metrics")
    for k, rows in enumerate(batches):
        before = files(paths[0])
        for _ in range(2 if k == 1 else 1):  # one batch is replayed
            training_monitor.update_metrics(spark.createDataFrame(rows, schema), runs, *paths)
        seen += rows
        whole = training_log.interval_metrics(training_log.compact_training_log(spark.createDataFrame(seen, schema)), runs)
        assert_same_rows(spark_rows(training_monitor.read_metrics(spark, paths[1])), spark_rows(whole), f"batch {k}")
        changed = {name.split("/run_id=")[1].rsplit("/", 1)[0] for name, _ in set(files(paths[0]).items()) ^ set(before.items())}
        assert changed == {f"{r[0]}/block_end={-(-r[1] // 10) * 10}" for r in rows}
