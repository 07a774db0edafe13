"""Model jobs: batch inference with a caller-supplied model, and MLlib heads on feature tables.

Inference uses ``predict_batch_udf``: the model is built once per Python worker and called on
Arrow batches, so results never depend on how rows are grouped.  Fitting uses MLlib estimators,
which train with distributed aggregation; only the fitted coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fathom.functions.hashing import unit_uniform
from fathom.functions.rounding import round_half_even_clipped

HEAD_L2 = 0.0010277395172481724
N_FEATURES = 32


# ---------------------------------------------------------------------------------------------
# Inference
# ---------------------------------------------------------------------------------------------

def linear_logit_model(n_features: int = N_FEATURES) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A fixed stand-in binary model: logits ``[0, -0.5 + sum_i w_i x_i]`` with
    ``w_i = (i - (n - 1) / 2) / (n / 2)``, in double precision."""
    def make() -> Callable[[np.ndarray], np.ndarray]:
        weights = (np.arange(n_features, dtype=np.float64) - (n_features - 1) / 2) / (n_features / 2)

        def predict(x: np.ndarray) -> np.ndarray:
            logit = -0.5 + x.astype(np.float64) @ weights
            return np.stack([np.zeros_like(logit), logit], axis=1)
        return predict
    return make


def score_examples(features: DataFrame, make_model=None, batch_size: int = 256,
                   n_features: int = N_FEATURES) -> DataFrame:
    """Scores per feature row from ``make_model`` (a factory returning ``f(batch) -> logits``),
    plus the argmax class (the first index wins a tie)."""
    make_model = make_model or linear_logit_model(n_features)
    scorer = predict_batch_udf(make_model, return_type=ArrayType(DoubleType()),
                               batch_size=batch_size, input_tensor_shapes=[[n_features]])
    scored = features.withColumn("scores", scorer(F.col("features")))
    pred = (F.array_position("scores", F.array_max("scores")) - 1).cast("int")
    return scored.select("feature_id", "split", "scores", pred.alias("pred"))


def sequence_layers(weights: DataFrame) -> dict[str, np.ndarray]:
    """The matrices of one stored sequence model, by layer.  A model fits in memory, as every task holds it."""
    rows: dict[str, dict[int, list[float]]] = {}
    for r in weights.select("layer", "row_no", "weights").collect():
        rows.setdefault(r["layer"], {})[r["row_no"]] = r["weights"]
    return {layer: np.array([by_row[i] for i in sorted(by_row)]) for layer, by_row in rows.items()}


def bidirectional_lstm(layers: dict[str, np.ndarray], length: int = 250) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A sequence model giving class probabilities for each step: an LSTM in both directions, a dense ReLU layer and a softmax,
    in double precision.  The columns of a direction's matrices are four equal blocks: input gate, forget gate, candidate, output gate."""
    def run(x: np.ndarray, side: str) -> np.ndarray:
        state = layers[f"{side}_state"]
        units = state.shape[0]
        inputs = x @ layers[f"{side}_input"] + layers[f"{side}_bias"]
        h = c = np.zeros((x.shape[0], units))
        out = np.empty((x.shape[0], length, units))
        for t in range(length) if side == "fwd" else reversed(range(length)):
            z = inputs[:, t] + h @ state
            gate_in, forget, gate_out = (0.5 + 0.5 * np.tanh(z[:, k * units:(k + 1) * units] / 2) for k in (0, 1, 3))
            c = forget * c + gate_in * np.tanh(z[:, 2 * units:3 * units])
            h = gate_out * np.tanh(c)
            out[:, t] = h
        return out

    def predict(x: np.ndarray) -> np.ndarray:
        steps = x.astype(np.float64).reshape(x.shape[0], length, -1)
        both = np.concatenate([run(steps, "fwd"), run(steps, "bwd")], axis=2)
        logits = np.maximum(both @ layers["dense"] + layers["dense_bias"], 0) @ layers["output"] + layers["output_bias"]
        probs = np.exp(logits - logits.max(axis=2, keepdims=True))
        return (probs / probs.sum(axis=2, keepdims=True)).reshape(x.shape[0], -1)
    return lambda: predict


def score_windows(windows: DataFrame, make_model, batch_size: int = 256, length: int = 250,
                  n_channels: int = 6, n_classes: int = 12) -> DataFrame:
    """The windows with ``probs``, each step's class probabilities, instead of ``features``.  ``make_model`` returns a function from
    a ``(batch, length * channels)`` array to ``(batch, length * classes)`` probabilities; null channels count as 0."""
    scorer = predict_batch_udf(make_model, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                               input_tensor_shapes=[[length * n_channels]])
    flat = F.transform(F.flatten("features"), lambda v: F.coalesce(v, F.lit(0.0)))
    probs = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda t: F.slice("_p", t * n_classes + 1, n_classes))
    return windows.withColumn("_p", scorer(flat)).select(*[c for c in windows.columns if c != "features"], probs.alias("probs"))


# ---------------------------------------------------------------------------------------------
# Fitting heads on frozen-backbone features
# ---------------------------------------------------------------------------------------------

HEADS = ("binary", "multiclass", "ordinal")


def head_labels(features: DataFrame, head: str) -> DataFrame:
    """Rows with a grade, their vector features and the head's label."""
    rows = features.where(F.col("grade").isNotNull())
    label = (F.col("grade") > 1).cast("double") if head == "binary" else F.col("grade").cast("double")
    return rows.select("feature_id", "split", array_to_vector("features").alias("vec"),
                       label.alias("label"))


def head_estimator(head: str, l2: float = HEAD_L2):
    if head == "ordinal":
        return LinearRegression(featuresCol="vec", labelCol="label", regParam=l2,
                                elasticNetParam=0.0, maxIter=200)
    family = "binomial" if head == "binary" else "multinomial"
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=l2,
                              elasticNetParam=0.0, maxIter=200, family=family)


def head_predictions(model, rows: DataFrame, head: str) -> DataFrame:
    out = model.transform(rows)
    if head == "ordinal":
        return out.withColumn("pred", round_half_even_clipped(F.col("prediction")).cast("double"))
    return out.withColumn("pred", F.col("prediction"))


def fit_head(features: DataFrame, head: str, l2: float = HEAD_L2):
    """Fit one head on the ``train`` split; returns ``(model, summary_row_df)`` with row counts
    and test accuracy (the share of ``test`` rows predicted exactly)."""
    rows = head_labels(features, head).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model = head_estimator(head, l2).fit(train)
    scored = head_predictions(model, test, head)
    counts = (train.agg(F.count(F.lit(1)).alias("n_train"))
              .join(scored.agg(F.count(F.lit(1)).alias("n_test"),
                               F.avg((F.col("pred") == F.col("label")).cast("double"))
                               .alias("test_accuracy"))))
    return model, counts.select(F.lit(head).alias("head"), "n_train", "n_test",
                                F.coalesce("test_accuracy", F.lit(0.0)).alias("test_accuracy"))


# ---------------------------------------------------------------------------------------------
# Random search
# ---------------------------------------------------------------------------------------------

def draw_trials(sweeps: DataFrame, n: int = 40, seed: int = 2024) -> DataFrame:
    """``n`` repeatable draws for every ``sweep_name`` from the whole search space of the sequence model: a choice of training steps, layer
    sizes log-uniform in whole numbers, and uniform rates."""
    trials = sweeps.select("sweep_name").distinct().withColumn("trial_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def draw(name: str):
        return unit_uniform(F.lit(seed), F.col("sweep_name"), F.col("trial_no"), F.lit(name))

    def units(name: str):
        return F.round(F.exp(np.log(16.0) + draw(name) * float(np.log(256 / 16)))).cast("int").alias(name)

    return trials.select(
        "sweep_name", "trial_no", (40_000 + 5_000 * F.floor(draw("total_steps") * 4)).cast("bigint").alias("total_steps"),
        units("dense_units"), units("lstm_units"), (0.2 + draw("dropout_rate") * 0.6).alias("dropout_rate"),
        (0.001 + draw("regularization_factor") * 0.009).alias("regularization_factor"))
