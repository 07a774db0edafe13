"""Networks that are fitted side by side, and the searches and checks built on them, on made-up rows with known answers."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators import search_spaces
from fathom.operators import networks as nn
from fathom.operators import sequences as seq


@pytest.mark.parametrize("hidden", [0, 5])
@pytest.mark.parametrize("n_out", [1, 3])
def test_gradients_equal_finite_differences(hidden, n_out):
    draw = np.random.default_rng(4)
    x, weight = draw.normal(size=(20, 4)), draw.random(20)
    y = draw.normal(size=20) if n_out == 1 else draw.integers(0, n_out, 20)
    mask = (draw.random((20, hidden)) > 0.3) / 0.7 if hidden else None
    params = [p + 0.1 * draw.normal(size=p.shape) for p in nn.initial(nn.Trial(hidden), 4, n_out, 1)]
    _, gradient = nn.loss_and_gradient(params, x, y, weight, 0.1, mask)
    for p, g in zip(params, gradient):
        for at in np.ndindex(p.shape):
            value, sides = p[at], []
            for step in (1e-6, -1e-6):
                p[at] = value + step
                sides.append(nn.loss_and_gradient(params, x, y, weight, 0.1, mask)[0])
            p[at] = value
            assert abs((sides[0] - sides[1]) / 2e-6 - g[at]) < 1e-5


@pytest.fixture(scope="module")
def ring(spark):
    """Made-up points of class 1 inside a ring of class 0: no linear model can tell them apart."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(600, 2)) * 3 + 10
    rows = [(i, [float(v) for v in p], int(((p - 10) ** 2).sum() < 12), i % 3, 1.0) for i, p in enumerate(x)]
    return spark.createDataFrame(rows, "id long, x array<double>, y int, fold int, weight double").repartition(5)


def accuracy(fitted: nn.Fitted, rows) -> list[float]:
    got = nn.with_outputs(rows, fitted, 2, 2).select("y", "outputs").collect()
    return [float(np.mean([np.argmax(r.outputs[k]) == r.y for r in got])) for k in range(len(fitted.networks))]


def test_trials_fitted_together_equal_single_fits(spark, ring, monkeypatch, tmp_path):
    monkeypatch.setattr(nn, "BLOCK_ROWS", 150)  # several blocks, whose parameters are averaged
    monkeypatch.setattr(nn, "_FAN_IN", 2)
    trials = [nn.Trial(), nn.Trial(32, 0.1), nn.Trial(16, held_out=1)]
    together = nn.fit(ring, trials, 2, 2, passes=6, epochs=60)
    linear, deep, held_out = accuracy(together, ring)
    assert linear < 0.75 and deep > 0.93 and held_out > 0.9
    alone = nn.fit(ring.repartition(2), trials[:1], 2, 2, passes=6, epochs=60)
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(alone.networks[0], together.networks[0]))
    # what held-out rows say has no influence
    lies = ring.withColumn("y", F.when(F.col("fold") == 1, 0).otherwise(F.col("y")))
    again = nn.fit(lies, trials, 2, 2, passes=6, epochs=60)
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(again.networks[2], together.networks[2]))
    together.save(spark, f"{tmp_path}/networks")
    assert accuracy(nn.load(spark, f"{tmp_path}/networks"), ring) == [linear, deep, held_out]


def test_the_driver_gets_few_sums(spark):
    sums = spark.range(300, numPartitions=40).selectExpr("array(double(id), 1d) total")
    assert nn._added(sums).count() <= nn._TO_DRIVER
    assert nn._totals(sums).tolist() == [44850, 300]


def test_networks_of_one_shape_take_their_steps_together():
    trials = [nn.Trial(l2=0.1), nn.Trial(8), nn.Trial(), nn.Trial(8, 0.2), nn.Trial(held_out=1)]
    assert sorted(nn._stacks(trials)) == [[0, 2], [1, 3], [4]]
    draw = np.random.default_rng(6)
    x, y, weight = draw.normal(size=(300, 4)).astype("f4"), draw.integers(0, 3, 300).astype("f4"), draw.random(300).astype("f4")
    for ks in ([0, 2], [1, 3]):
        some, own = [trials[k] for k in ks], [[p.astype("f4") for p in nn.initial(trials[k], 4, 3, k)] for k in ks]
        together = nn._steps(own, some, x, y, weight, 2, 0.01, [np.random.default_rng(k) for k in ks])
        for k, trial, params, found in zip(ks, some, own, together):
            alone, = nn._steps([params], [trial], x, y, weight, 2, 0.01, [np.random.default_rng(k)])
            assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(alone, found))


def test_networks_are_dealt_to_several_tasks(ring, monkeypatch):
    trials = [nn.Trial(4 + k) for k in range(3)]
    dealt = nn.fit(ring, trials, 2, 2, passes=2, epochs=2)
    monkeypatch.setattr(nn, "_TASKS", 1)
    whole = nn.fit(ring, trials, 2, 2, passes=2, epochs=2)
    assert all(np.allclose(a, b, atol=1e-5) for p, q in zip(dealt.networks, whole.networks) for a, b in zip(p, q))


def test_no_rows_can_be_fitted(ring):
    fitted = nn.fit(ring.where("false"), [nn.Trial(4)], 2, 2)
    assert len(fitted.networks) == 1 and np.isfinite(fitted.networks[0][0]).all()


def test_absolute_error_ignores_outliers(spark):
    """A line with a tenth of made-up outliers: least squares would be off by about 5."""
    rows = [(i, [i / 100], 3 * i / 100 + (50 if i % 10 == 0 else 0), 0, 1.0) for i in range(400)]
    fitted = nn.fit(spark.createDataFrame(rows, "id long, x array<double>, y double, fold int, weight double"), [nn.Trial(32)], 1, 1, passes=10, epochs=40)
    x = np.array([[0.5], [2.0], [3.5]])
    assert np.abs(nn.outputs(fitted.networks[0], (x - fitted.mean) / fitted.deviation)[0][:, 0] - 3 * x[:, 0]).max() < 0.7


def test_search_spaces_draw_every_kind_of_range(spark):
    space = {"a": search_spaces.grid(1, 2), "b": search_spaces.grid(5, 6, 7), "c": search_spaces.choice(10, 20), "u": search_spaces.uniform(2, 4, step=1),
             "q": search_spaces.uniform(0, 1, step=0.25), "l": search_spaces.log_uniform(1, 100)}
    sweeps = spark.createDataFrame([("s",), ("t",), ("s",)], "sweep_name string")
    rows = search_spaces.draw(sweeps, "x", space, 200, 1).collect()
    assert sorted(rows) == sorted(search_spaces.draw(sweeps.repartition(3), "x", space, 200, 1).collect()) and len(rows) == 2 * 6 * 200
    assert set(collections.Counter((r.a, r.b) for r in rows).values()) == {400}
    share = {k: n / len(rows) for k, n in collections.Counter(r.u for r in rows).items()}
    assert share.keys() == {2.0, 3.0, 4.0} and abs(share[3.0] - 0.5) < 0.05 and {r.q for r in rows} == {0, 0.25, 0.5, 0.75, 1}
    assert abs(np.mean([r.l < 10 for r in rows]) - 0.5) < 0.05 and abs(np.mean([r.c == 10 for r in rows]) - 0.5) < 0.05
    assert [r.l for r in rows] != [r.l for r in search_spaces.draw(sweeps, "y", space, 200, 1).collect()]
    with pytest.raises(ValueError):
        search_spaces.log_uniform(0, 1)


def made_up_photographs(spark, n: int = 500):
    draw = np.random.default_rng(6)
    centres = draw.random((5, 32)) * 3
    grades = draw.integers(0, 5, n)
    return spark.createDataFrame([(i, f"photo {i // 2}", "test" if i % 5 == 0 else "train", int(g), [float(v) for v in centres[g] + draw.random(32)])
                                  for i, g in enumerate(grades)], "feature_id long, image_name string, split string, grade int, features array<double>")


def test_steps_are_counted_by_the_windows_that_hold_them(spark):
    steps = spark.createDataFrame([(e, t, n, 1, *[float(t)] * 6) for e, n in enumerate((249, 250, 374, 375, 1000)) for t in range(n)],
                                  ["exp_id", "step", "n_steps", "label", *seq.CHANNELS])
    held = {(r.exp_id, r.step): r["count"] for r in seq.window_steps(steps).where("win_no * 125 + 250 <= n_steps").groupBy("exp_id", "step").count().collect()}
    got = {(r.exp_id, r.step): r.n for r in steps.withColumn("n", seq.windows_holding()).collect()}
    assert {k: n for k, n in got.items() if n} == held and len(got) == 2248
