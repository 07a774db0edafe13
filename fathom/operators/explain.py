"""Explanations: class-activation heat maps from activations and gradients, and overlays.

The heat-map reduction is pure DataFrame work.  Rows are partitioned once by
``(image_id, layer)``; every later aggregation is keyed by a superset of that key, so the whole
reduction runs with that single shuffle and each task only ever holds whole images.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators import pixels as px

THRESHOLDS = (0.5, 0.2)
ALPHA = 0.6
OVERLAID = pa.schema({"image_id": pa.int64(), "layer": pa.string(), "threshold": pa.float64(), "height": pa.int32(), "width": pa.int32(),
                      "n_hot": pa.int32(), "rgb": pa.binary()})


def class_activation_map(activations: DataFrame) -> DataFrame:
    """Guided class-activation heat map per image and layer.

    Copies of a cell count once and a null gradient counts as 0.  ``weight_c`` is the mean over
    cells of the gradient where both activation and gradient are positive (else 0); ``cam`` is
    ``max(0, 1 + sum_c weight_c * activation)``; ``heat`` is ``cam`` min-max scaled over the
    image, null when flat.
    """
    cells = (activations.repartition("image_id", "layer")
             .groupBy("image_id", "layer", "y", "x", "channel")
             .agg(F.max("activation").cast("double").alias("a"),
                  F.coalesce(F.max("gradient"), F.lit(0.0)).cast("double").alias("g")))
    guided = F.when((F.col("a") > 0) & (F.col("g") > 0), F.col("g")).otherwise(F.lit(0.0))
    weights = cells.groupBy("image_id", "layer", "channel").agg(F.avg(guided).alias("w"))
    cam = (cells.join(weights, ["image_id", "layer", "channel"])
           .groupBy("image_id", "layer", "y", "x")
           .agg(F.greatest(F.lit(0.0), F.lit(1.0) + F.sum(F.col("w") * F.col("a"))).alias("cam")))
    image = Window.partitionBy("image_id", "layer")
    lo, hi = F.min("cam").over(image), F.max("cam").over(image)
    heat = F.when(hi > lo, (F.col("cam") - lo) / (hi - lo))
    return cam.select("image_id", "layer", F.col("y").cast("int"), F.col("x").cast("int"),
                      "cam", heat.alias("heat"))


def heat_grids(cam: DataFrame) -> DataFrame:
    """One row per image and layer with its heat map as a row-major grid (null heat as 0)."""
    return (cam.groupBy("image_id", "layer")
            .agg(F.array_sort(F.collect_list(F.struct("y", "x", F.coalesce("heat", F.lit(0.0))
                                                      .alias("h")))).alias("_cells"),
                 (F.max("y") + 1).alias("grid_h"), (F.max("x") + 1).alias("grid_w"))
            .select("image_id", "layer", "grid_h", "grid_w",
                    F.transform("_cells", lambda c: c["h"]).alias("heat")))


def blended(batches: Iterator[pa.RecordBatch], thresholds: Sequence[float], alpha: float) -> Iterator[pa.RecordBatch]:
    """The overlays of one photograph and layer at a time, as a batch may hold thousands."""
    for r in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
        img = np.frombuffer(r["rgb"], dtype=np.uint8).reshape(r["height"], r["width"], 3)
        heat = np.asarray(r["heat"], dtype=np.float64).reshape(r["grid_h"], r["grid_w"])
        rows = []
        for t in thresholds:
            out, n_hot = px.overlay(img, heat, float(t), alpha)
            rows.append({"image_id": r["image_id"], "layer": r["layer"], "threshold": float(t), "height": r["height"], "width": r["width"],
                         "n_hot": n_hot, "rgb": out.tobytes()})
        yield pa.RecordBatch.from_pylist(rows, OVERLAID)


def overlay_heatmaps(decoded: DataFrame, cam: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                     alpha: float = ALPHA) -> DataFrame:
    """Blend the JET-coloured heat map into each RGB photograph wherever the heat, resized to
    the photograph, passes each threshold.  One row per image, layer and threshold, with the
    blended RGB bytes and the number of pixels blended."""
    grids = heat_grids(cam)
    joined = decoded.select("image_id", "height", "width", "rgb").join(grids, "image_id")
    return joined.mapInArrow(lambda batches: blended(batches, thresholds, alpha),
                             "image_id bigint, layer string, threshold double, height int, width int, n_hot int, rgb binary")
