"""Many small networks fitted side by side in few passes over a distributed table.

A network is linear or has one hidden ReLU layer.  All networks of a search, or of all folds of a cross-validation, are fitted at once: the rows are
dealt into blocks once, each pass reads every block once, and the number of Spark jobs depends on the number of passes alone.

In a pass, every block starts from the shared parameters and takes gradient steps on its own rows; the parameters that the blocks arrive at are then
averaged, weighted by rows (local SGD with parameter averaging).  That takes far fewer passes than exchanging each gradient.  Blocks follow from the
rows' ids and all random draws from the pass and the block, so the fit does not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fathom.session import run_path
from fathom.sources.store import write_and_read

BLOCK_ROWS = 8192
BATCH = 128
_RATE = 0.003
STACK = 64
_FAN_IN = 32
_TO_DRIVER = 4
# Where there are fewer blocks than this, the networks are dealt to several tasks as well.
_TASKS = 64


@dataclass(frozen=True)
class Trial:
    """How one network is fitted.  Rows whose fold is ``held_out`` are not seen."""
    hidden: int = 0
    dropout: float = 0.0
    l2: float = 0.0
    held_out: int | None = None


Parameters = list[np.ndarray]  # weights and bias of each layer


def initial(trial: Trial, n_in: int, n_out: int, seed: int) -> Parameters:
    draw, sizes = np.random.default_rng(seed), [n_in, *([trial.hidden] if trial.hidden else []), n_out]
    return [p for a, b in zip(sizes, sizes[1:]) for p in (draw.normal(size=(a, b)) * np.sqrt((2 if trial.hidden else 0.01) / a), np.zeros(b))]


def outputs(params: Parameters, x: np.ndarray, mask: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The last layer's outputs and its inputs.  ``mask`` scales hidden units: 0 for dropped ones.  Several networks of one shape may come at once, stacked
    along a first axis of all arrays."""
    for weights, bias in zip(params[:-2:2], params[1:-2:2]):
        x = np.maximum(x @ weights + bias[..., None, :], 0)
        x = x if mask is None else x * mask
    return x @ params[-2] + params[-1][..., None, :], x


def loss_and_gradient(params: Parameters, x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float | np.ndarray, mask: np.ndarray | None = None,
                      with_loss: bool = True) -> tuple[float | np.ndarray | None, Parameters]:
    """Weighted mean loss of a batch, with the penalty ``l2 / 2`` times the squared weights, and its gradient.  A network with one output is
    fitted to numbers by absolute error, one with more to classes by cross-entropy.  Networks may be stacked as in ``outputs``."""
    out, last = outputs(params, x, mask)
    share, loss, penalty = weight / weight.sum(axis=-1, keepdims=True), None, np.asarray(l2, x.dtype)[..., None, None]
    if out.shape[-1] == 1:
        error = out[..., 0] - y
        losses, slope = np.abs(error), (share * np.sign(error))[..., None]
    else:
        # class by class, as NumPy is slow at reducing a short last axis
        out = out - reduce(np.maximum, np.moveaxis(out, -1, 0))[..., None]
        slope = np.exp(out)
        total, own = reduce(np.add, np.moveaxis(slope, -1, 0))[..., None], y[..., None] == np.arange(out.shape[-1])
        losses = np.log(total[..., 0]) - (out * own).sum(axis=-1) if with_loss else None
        slope = (slope / total - own) * share[..., None]
    if with_loss:
        loss = (share * losses).sum(axis=-1) + l2 / 2 * sum((w * w).sum(axis=(-2, -1)) for w in params[::2])
    gradient = [last.swapaxes(-1, -2) @ slope + penalty * params[-2], np.einsum("...rc->...c", slope)]
    if len(params) == 4:
        slope = (slope @ params[2].swapaxes(-1, -2)) * (last > 0)
        slope = slope if mask is None else slope * mask
        gradient = [x.swapaxes(-1, -2) @ slope + penalty * params[0], np.einsum("...rc->...c", slope), *gradient]
    return loss, gradient


def _steps(stack: Sequence[Parameters], trials: Sequence[Trial], x: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int, rate: float,
           draws: Sequence[np.random.Generator]) -> list[Parameters]:
    """The parameters of networks of one shape after some epochs of small batches, with step sizes by Adam.  Each network has its own order of the rows; all
    take their steps together, as a step of a small network is mostly overhead."""
    params = [np.stack(p) for p in zip(*stack)]
    l2, hidden = np.array([t.l2 for t in trials], x.dtype), trials[0].hidden
    mean, square, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = np.stack([draw.permutation(len(x)) for draw in draws])
        for i in range(0, len(x), BATCH):
            rows, t = order[:, i:i + BATCH], t + 1
            mask = None
            if hidden and any(trial.dropout for trial in trials):
                mask = np.stack([(draw.random((rows.shape[1], hidden), dtype=np.float32) >= trial.dropout) * x.dtype.type(1 / (1 - trial.dropout)) if trial.dropout
                                 else np.ones((rows.shape[1], hidden), x.dtype) for draw, trial in zip(draws, trials)])
            _, gradient = loss_and_gradient(params, x.take(rows, axis=0), y.take(rows), weight.take(rows), l2, mask, with_loss=False)
            for p, g, m, s in zip(params, gradient, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-7)
    return [[p[k] for p in params] for k in range(len(trials))]


def _stacks(trials: Sequence[Trial]) -> list[list[int]]:
    """The numbers of the trials whose networks can take their steps together, the largest stacks of parameters first."""
    alike: dict[tuple, list[int]] = {}
    for k, trial in enumerate(trials):
        alike.setdefault((trial.hidden, trial.held_out), []).append(k)
    stacks = [ks[i:i + STACK] for ks in alike.values() for i in range(0, len(ks), STACK)]
    return sorted(stacks, key=lambda ks: -len(ks) * (trials[ks[0]].hidden or 1))


def _flat(networks: Sequence[Parameters]) -> np.ndarray:
    return np.concatenate([p.ravel() for params in networks for p in params])


def _shaped(flat: np.ndarray, like: Sequence[Parameters]) -> list[Parameters]:
    cuts = np.cumsum([0, *(p.size for params in like for p in params)])
    parts = iter(flat[a:b] for a, b in zip(cuts, cuts[1:]))
    return [[next(parts).reshape(p.shape) for p in params] for params in like]


def _added(sums: DataFrame) -> DataFrame:
    """Arrays ``total`` added up in the tasks until at most ``_TO_DRIVER`` are left."""
    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for frame in frames:
            for row in frame.column(0):
                own = row.values.to_numpy()
                total = own.copy() if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    parts, sums = sums.rdd.getNumPartitions(), sums.mapInArrow(add, "total array<double>")
    while parts > _TO_DRIVER:
        parts = -(-parts // _FAN_IN)
        sums = sums.repartition(parts).mapInArrow(add, "total array<double>")
    return sums


def _totals(sums: DataFrame) -> np.ndarray:
    """The sum of the arrays ``total`` of all rows."""
    return np.sum([np.array(r.total) for r in _added(sums).collect()], axis=0)


def blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows (``id``, ``x`` array, ``y``, ``fold``, ``weight``) packed into blocks in the order of their ids, and stored."""
    count = max(1, -(-rows.count() // BLOCK_ROWS))
    row = F.struct("id", F.col("x").cast("array<float>").alias("x"), F.col("y").cast("float").alias("y"), F.col("fold").cast("int").alias("fold"),
                   F.col("weight").cast("float").alias("weight"))
    packed = (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(F.array_sort(F.collect_list(row)).alias("r"))
              .select("block", F.flatten("r.x").alias("x"), F.col("r.y").alias("y"), F.col("r.fold").alias("fold"), F.col("r.weight").alias("weight")))
    return write_and_read(packed.repartition(min(count, 4096), "block"), run_path(rows.sparkSession, name, "blocks"))


@dataclass(frozen=True)
class Fitted:
    """Fitted networks that share the scaling of their inputs: ``(x - mean) / deviation``."""
    mean: np.ndarray
    deviation: np.ndarray
    networks: list[Parameters]

    def save(self, spark: SparkSession, path: str) -> None:
        """One row for each matrix row, so that the table can be read anywhere."""
        rows = [("scale", -1, i, [float(v) for v in r]) for i, r in enumerate((self.mean, self.deviation))]
        for k, params in enumerate(self.networks):
            rows += [(f"{'bias' if i % 2 else 'weights'}_{i // 2}", k, j, [float(v) for v in r]) for i, p in enumerate(params) for j, r in enumerate(np.atleast_2d(p))]
        spark.createDataFrame(rows, "layer string, network int, row_no int, weights array<double>").coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> Fitted:
    stored: dict[tuple, list] = {}
    for r in sorted(spark.read.parquet(path).collect(), key=lambda r: (r.network, r.layer[-1:], r.layer[0] == "b", r.row_no)):
        stored.setdefault((r.network, r.layer), []).append(r.weights)
    scale = np.array(stored.pop((-1, "scale")))
    networks: dict[int, Parameters] = {}
    for (k, layer), rows in stored.items():
        networks.setdefault(k, []).append(np.array(rows[0] if layer.startswith("bias") else rows))
    return Fitted(scale[0], scale[1], list(networks.values()))


def fit(rows: DataFrame, trials: Sequence[Trial], n_in: int, n_out: int, passes: int = 8, epochs: int = 10, scale: bool = True,
        seed: int = 2024, name: str = "networks") -> Fitted:
    """Fit one network for each trial to rows (``id``, ``x``, ``y``, ``fold``, ``weight``).

    With ``n_out`` of 1, ``y`` is a number and the mean absolute error is minimised; otherwise it is a class from 0.  ``scale`` brings the inputs to mean 0
    and deviation 1 over all rows.  Without rows, the networks stay as they were drawn.
    """
    spark = rows.sparkSession
    packed = blocks(rows, name)
    networks = [initial(t, n_in, n_out, seed + k) for k, t in enumerate(trials)]
    mean, deviation = np.zeros(n_in), np.ones(n_in)
    moments = _totals(packed.mapInArrow(lambda frames: _moments(frames, n_in), "total array<double>"))
    if not moments.ndim:
        return Fitted(mean, deviation, networks)
    if scale:
        mean = moments[1:n_in + 1] / moments[0]
        deviation = np.sqrt(np.maximum(moments[n_in + 1:] / moments[0] - mean ** 2, 0))
        deviation[deviation < 1e-6] = 1.0
    stacks, count = _stacks(trials), packed.count()
    lots = min(len(stacks), max(1, _TASKS // count))
    work = packed.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    if lots > 1:
        work = work.repartitionById(count * lots, F.col("block") * lots + F.col("lot"))
    sizes = [sum(p.size for p in params) + 1 for params in networks]
    starts = np.cumsum([0, *sizes])
    for turn in range(passes):
        shared = spark.sparkContext.broadcast([[p.astype(np.float32) for p in params] for params in networks])
        rate = _RATE * (1 - turn / passes)

        def walk(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for frame in frames:
                for block, x, y, fold, weight, lot in zip(*(frame.column(c) for c in ("block", "x", "y", "fold", "weight", "lot"))):
                    y, fold, weight = (c.values.to_numpy(zero_copy_only=False) for c in (y, fold, weight))
                    x = ((x.values.to_numpy().reshape(len(y), n_in) - mean) / deviation).astype(np.float32)
                    out = np.zeros(starts[-1])
                    for ks in stacks[lot.as_py()::lots]:
                        held_out = trials[ks[0]].held_out
                        seen = slice(None) if held_out is None else fold != held_out
                        n = float(weight[seen].sum())
                        if n:
                            draws = [np.random.default_rng([seed, turn, block.as_py(), k]) for k in ks]
                            moved = _steps([shared.value[k] for k in ks], [trials[k] for k in ks], x[seen], y[seen], weight[seen], epochs, rate, draws)
                            for k, params in zip(ks, moved):
                                out[starts[k]], out[starts[k] + 1:starts[k + 1]] = n, n * _flat([params]).astype(np.float64)
                    yield pa.RecordBatch.from_arrays([pa.array([out], pa.list_(pa.float64()))], ["total"])

        sums = _totals(work.mapInArrow(walk, "total array<double>"))
        for k, params in enumerate(networks):
            if sums[starts[k]]:
                networks[k] = _shaped(sums[starts[k] + 1:starts[k + 1]] / sums[starts[k]], [params])[0]
        shared.destroy()
    return Fitted(mean, deviation, networks)


def _moments(frames: Iterator[pa.RecordBatch], n_in: int) -> Iterator[pa.RecordBatch]:
    for frame in frames:
        for values in frame.column("x"):
            x = values.values.to_numpy().astype(np.float64).reshape(-1, n_in)
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])], pa.list_(pa.float64()))], ["total"])


def predictor(fitted: Fitted, n_in: int, softmax: bool = False, batch_size: int = 1024) -> Callable[[Column | str], Column]:
    """A column function from an array of inputs to the outputs of all networks, one after the other."""
    def make() -> Callable[[np.ndarray], np.ndarray]:
        def predict(x: np.ndarray) -> np.ndarray:
            x = (x.astype(np.float64).reshape(len(x), n_in) - fitted.mean) / fitted.deviation
            outs = [outputs(params, x)[0] for params in fitted.networks]
            if softmax:
                outs = [np.exp(o - o.max(axis=1, keepdims=True)) for o in outs]
                outs = [o / o.sum(axis=1, keepdims=True) for o in outs]
            return np.concatenate(outs, axis=1)
        return predict

    return predict_batch_udf(make, return_type=ArrayType(DoubleType()), batch_size=batch_size, input_tensor_shapes=[[n_in]])


def with_outputs(rows: DataFrame, fitted: Fitted, n_in: int, n_out: int, softmax: bool = False, x: str = "x") -> DataFrame:
    """The rows with ``outputs``: an array with one array of outputs for each network."""
    each = F.sequence(F.lit(0), F.lit(len(fitted.networks) - 1))
    return (rows.withColumn("_all", predictor(fitted, n_in, softmax)(F.col(x)))
            .withColumn("outputs", F.transform(each, lambda k: F.slice("_all", k * n_out + 1, n_out))).drop("_all"))
