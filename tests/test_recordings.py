"""Reading a sequence model's output: its arithmetic, windows that cover a whole recording, and episodes."""

from __future__ import annotations

import math

import numpy as np

from fathom.operators import models, sequences
from fathom.plans import modeling
from fathom.session import job_path


def _scalar_lstm(x, layers, side):
    """One window, one number at a time."""
    units = len(layers[f"{side}_state"])
    h, c, out = [0.0] * units, [0.0] * units, {}
    for t in range(len(x)) if side == "fwd" else range(len(x) - 1, -1, -1):
        z = [sum(x[t][i] * layers[f"{side}_input"][i][j] for i in range(len(x[t]))) + layers[f"{side}_bias"][0][j]
             + sum(h[i] * layers[f"{side}_state"][i][j] for i in range(units)) for j in range(4 * units)]
        def sigmoid(v):
            return 1 / (1 + math.exp(-v))
        c = [sigmoid(z[units + j]) * c[j] + sigmoid(z[j]) * math.tanh(z[2 * units + j]) for j in range(units)]
        h = [sigmoid(z[3 * units + j]) * math.tanh(c[j]) for j in range(units)]
        out[t] = h
    return [out[t] for t in range(len(x))]


def test_sequence_model_equals_scalar_arithmetic():
    rng = np.random.default_rng(5)
    shapes = {"dense": (4, 3), "dense_bias": (1, 3), "output": (3, 2), "output_bias": (1, 2)}
    for side in ("fwd", "bwd"):
        shapes |= {f"{side}_input": (2, 8), f"{side}_state": (2, 8), f"{side}_bias": (1, 8)}
    layers = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    x = rng.normal(size=(3, 5, 2))
    got = models.bidirectional_lstm(layers, length=5)()(x.reshape(3, -1)).reshape(3, 5, 2)
    for window, probs in zip(x, got):
        for f, b, p in zip(_scalar_lstm(window, layers, "fwd"), _scalar_lstm(window, layers, "bwd"), probs):
            d = np.maximum(np.array(f + b) @ layers["dense"] + layers["dense_bias"][0], 0)
            e = np.exp(d @ layers["output"] + layers["output_bias"][0])
            np.testing.assert_allclose(p, e / e.sum(), rtol=1e-12)


def _samples(spark, sizes):
    rows = [(exp, pos * 3, *[math.sin(pos * (k + 1)) for k in range(5)], 5.1) for exp, n in sizes.items() for pos in range(n)]
    return spark.createDataFrame(rows, "exp_id long, pos long, " + ", ".join(f"{c} double" for c in sequences.CHANNELS))


def test_windows_cover_the_last_step(spark):
    samples = _samples(spark, {1: 600, 2: 249, 3: 250})
    steps = sequences.normalised_steps(samples, ["pos"], ["pos_bin"], width=100)
    windows = sequences.covering_windows(steps).collect()
    assert sorted((w.exp_id, w.win_start) for w in windows) == [(1, 0), (1, 125), (1, 250), (1, 350), (3, 0)]
    assert all(w.positions == [3 * (w.win_start + t) for t in range(250)] for w in windows)


def test_small_blocks_give_the_same_statistics(spark):
    samples = _samples(spark, {1: 600})
    got = {r.pos: r for r in sequences.normalised_steps(samples, ["pos"], ["pos_bin"], width=70).collect()}
    x = np.array([math.sin(p) for p in range(600)])
    np.testing.assert_allclose([got[3 * p].acc_x for p in range(600)], (x - x.mean()) / x.std(ddof=1), rtol=1e-9, atol=1e-12)
    assert all(r.gyro_z is None for r in got.values())  # a constant channel


def test_every_sample_of_a_long_enough_recording_is_classified(spark, sf0001):
    got = modeling.classify_recordings(spark, sf0001).groupBy("exp_id").count().collect()
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    sizes = {r[0]: r[1] for r in readings.select("exp_id", "pos").distinct().groupBy("exp_id").count().collect()}
    assert {r[0]: r[1] for r in got} == {e: n for e, n in sizes.items() if n >= 250}
    short = spark.read.parquet(job_path(spark, "classify_recordings", "too_short") + "/*")
    assert {r.exp_id for r in short.collect()} >= {e for e, n in sizes.items() if n < 250}
