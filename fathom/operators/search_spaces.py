"""Hyper-parameter search spaces as data.

A space maps each parameter's name to a range made by one of the functions here.  ``draw`` turns a space into columns, so that trials are drawn
where the table of sweeps lies.  Every draw depends only on the seed, the sweep, the trial and the parameter's name: it is the same on any
cluster, and adding a parameter or a trial changes no other value.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.hashing import unit_uniform


@dataclass(frozen=True)
class Range:
    kind: str  # "grid", "choice", "uniform" or "log"
    values: tuple[float, ...]
    step: float | None = None


def grid(*values: float) -> Range:
    """Every value in turn; several grids are combined with each other."""
    return Range("grid", values)


def choice(*values: float) -> Range:
    """One of the values, all equally likely."""
    return Range("choice", values)


def uniform(low: float, high: float, step: float | None = None) -> Range:
    """Evenly from ``low`` up to ``high``, rounded to multiples of ``step`` if given.  The outermost multiples then stand for half as much of the range."""
    return Range("uniform", (low, high), step)


def log_uniform(low: float, high: float, step: float | None = None) -> Range:
    """Evenly on a logarithmic scale."""
    if low <= 0:
        raise ValueError("a logarithmic range must be positive")
    return Range("log", (low, high), step)


def n_trials(space: dict[str, Range], n: int) -> int:
    """``n`` trials for every combination of grid values."""
    return n * prod(len(r.values) for r in space.values() if r.kind == "grid")


def drawn(name: str, r: Range, keys: list[Column]) -> Column:
    """A value of one range for each row, as a double."""
    u = unit_uniform(*keys, F.lit(name))
    if r.kind == "choice":
        return F.element_at(F.array(*map(F.lit, map(float, r.values))), (F.floor(u * len(r.values)) + 1).cast("int"))
    low, high = map(log if r.kind == "log" else float, r.values)
    value = F.lit(low) + u * (high - low)
    value = F.exp(value) if r.kind == "log" else value
    return F.round(value / r.step) * r.step if r.step else value


def draw(sweeps: DataFrame, name: str, space: dict[str, Range], n: int, seed: int, by: str = "sweep_name") -> DataFrame:
    """Trials of every distinct value of ``by``: ``trial_no`` from 0 and a double for each parameter of the space.  Spaces of different names are drawn
    independently, even where their parameters have the same name."""
    grids = [name for name, r in space.items() if r.kind == "grid"]
    points = list(product(*(space[name].values for name in grids)))
    rows = sweeps.select(by).distinct().withColumn("trial_no", F.explode(F.sequence(F.lit(0), F.lit(n_trials(space, n) - 1))))
    point = F.floor(F.col("trial_no") / n)

    def column(parameter: str, r: Range) -> Column:
        if r.kind == "grid":
            values = [float(p[grids.index(parameter)]) for p in points]
            return F.element_at(F.array(*map(F.lit, values)), (point + 1).cast("int"))
        return drawn(parameter, r, [F.lit(seed), F.col(by), F.lit(name), F.col("trial_no")])

    return rows.select(by, "trial_no", *[column(parameter, r).alias(parameter) for parameter, r in space.items()])


CNN_SPACE = {
    "total_steps": choice(25_000, 30_000, 35_000, 40_000, 45_000),
    "batch_size": choice(16, 32, 64),
    "filters": log_uniform(8, 128, step=1),
    "dense_units": log_uniform(16, 256, step=1),
    "num_blocks": uniform(2, 4, step=1),
    "dropout_rate": uniform(0.2, 0.8),
    "l2_lambda": uniform(0.001, 0.01),
}
VGG_SPACE = {
    "total_steps": grid(10_000),
    "base_filters": choice(8, 16),
    "n_blocks": choice(2, 3, 4, 5),
    "dense_units": choice(32, 64),
    "dropout_rate": uniform(0, 0.9),
}
STEP_MODEL_SPACE = {
    "dense_units": log_uniform(16, 256, step=1),
    "dropout_rate": uniform(0.2, 0.8),
    "l2_lambda": log_uniform(1e-5, 1e-3),
}
TRANSFER_HEAD_SPACE = {
    "dense_units": log_uniform(16, 256, step=1),
    "dropout_rate": uniform(0.2, 0.8),
    "l2_lambda": uniform(0.001, 0.01),
}
