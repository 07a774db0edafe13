"""Evaluation metrics over prediction tables, per model and split.

Every metric is a keyed aggregation (partial aggregation map-side, one small shuffle) over the
scored rows, or a calculation on the small confusion matrix derived from them.  Rank-based
metrics (AUC) aggregate to one row per distinct score first and use blocked running sums, so no
task ever sorts a whole model's predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.arrays import argmax_index
from fathom.functions.rounding import round_half_even_clipped, round_half_up_clipped
from fathom.operators.ranking import exclusive_running_sum, quantile_block

GROUP = ["model_name", "split"]
TASK_CLASSES = {"binary": 2, "multiclass": 5, "ordinal": 5}


def _n_classes(task: Column) -> Column:
    return F.when(task == F.lit("binary"), F.lit(2)).otherwise(F.lit(5))


def argmax_label(predictions: DataFrame) -> DataFrame:
    """Index of the largest score for binary (2 scores) and multi-class (5 scores) rows."""
    rows = predictions.where(F.col("task").isin("binary", "multiclass"))
    return rows.select("pred_id", "model_name", "example_id",
                       argmax_index(F.col("scores"), _n_classes(F.col("task"))).alias("pred"))


def ordinal_label(predictions: DataFrame) -> DataFrame:
    """Regression outputs rounded half to even and half up, both clipped to grades 0-4."""
    rows = predictions.where((F.col("task") == "ordinal") & F.col("value").isNotNull())
    return rows.select("pred_id", "model_name", "example_id",
                       round_half_even_clipped(F.col("value")).alias("pred_even"),
                       round_half_up_clipped(F.col("value")).alias("pred_up"))


def dedupe_predictions(predictions: DataFrame) -> DataFrame:
    """One row per ``(model_name, example_id)``: the one with the smallest ``pred_id``."""
    return (predictions.groupBy("model_name", "example_id")
            .agg(F.min_by(F.struct(*predictions.columns), F.col("pred_id")).alias("_r"))
            .select("_r.*"))


def scored_rows(predictions: DataFrame) -> DataFrame:
    """Rows that take part in the metrics: a true class, one row per model and example, and a
    predicted class (argmax of the scores, or the half-even rounded regression output)."""
    rows = dedupe_predictions(predictions.where(F.col("y_true").isNotNull()))
    task = F.col("task")
    y_pred = (F.when(task == "ordinal", round_half_even_clipped(F.col("value")))
              .otherwise(argmax_index(F.col("scores"), _n_classes(task))))
    return (rows.withColumn("y_pred", y_pred).where(F.col("y_pred").isNotNull())
            .withColumn("n_classes", _n_classes(task))
            .select("model_name", "split", "task", "n_classes", "example_id",
                    F.col("y_true").cast("int").alias("y_true"), "y_pred", "scores", "value"))


def _class_grid(scored: DataFrame, name: str = "class_id") -> DataFrame:
    groups = scored.select(*GROUP, "n_classes").distinct()
    return groups.withColumn(name, F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Dense counts of true by predicted class, zero cells included, per model and split."""
    counts = scored.groupBy(*GROUP, "y_true", "y_pred").agg(F.count(F.lit(1)).alias("_n"))
    grid = (_class_grid(scored, "y_true")
            .withColumn("y_pred", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1))))
    return (grid.join(counts, [*GROUP, "y_true", "y_pred"], "left")
            .select(*GROUP, "y_true", "y_pred", F.coalesce("_n", F.lit(0)).alias("n")))


def confusion_rates(matrix: DataFrame) -> DataFrame:
    """Each cell divided by its true-class total; null for a class without true rows."""
    totals = matrix.groupBy(*GROUP, "y_true").agg(F.sum("n").alias("_total"))
    return (matrix.join(totals, [*GROUP, "y_true"])
            .select(*GROUP, "y_true", "y_pred",
                    F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).alias("rate")))


def accuracy(scored: DataFrame) -> DataFrame:
    """Rows, correct rows and their share per model and split."""
    correct = (F.col("y_true") == F.col("y_pred")).cast("int")
    return (scored.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(correct).cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def _per_class(scored: DataFrame) -> DataFrame:
    """Per model, split and class of the class list: support, true positives and predictions."""
    by_true = scored.groupBy(*GROUP, F.col("y_true").alias("class_id")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("y_pred") == F.col("y_true"), F.lit(1))).alias("tp"))
    by_pred = scored.groupBy(*GROUP, F.col("y_pred").alias("class_id")).agg(
        F.count(F.lit(1)).alias("predicted"))
    keys = [*GROUP, "class_id"]
    return (_class_grid(scored).join(by_true, keys, "left").join(by_pred, keys, "left")
            .select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("support", "tp", "predicted")]))


def balanced_accuracy(scored: DataFrame) -> DataFrame:
    """Unweighted mean recall over the classes that occur among the true labels."""
    per_true = scored.groupBy(*GROUP, "y_true").agg(
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("_recall"))
    return per_true.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("int").alias("n_classes"),
                                        F.avg("_recall").alias("balanced_accuracy"))


def class_recall(scored: DataFrame) -> DataFrame:
    """Recall per class of the class list; 0 for a class without true rows."""
    per = _per_class(scored)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    return per.select(*GROUP, "class_id", "support", "tp", recall.alias("recall"))


def f1_score(scored: DataFrame) -> DataFrame:
    """F1 per class, and the older recall-in-place-of-precision value beside it."""
    per = _per_class(scored)
    tp, fp, fn = F.col("tp"), F.col("predicted") - F.col("tp"), F.col("support") - F.col("tp")
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    legacy = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    return per.select(*GROUP, "class_id", "tp", fp.alias("fp"), fn.alias("fn"),
                      f1.alias("f1"), legacy.alias("f1_legacy"))


def _binary_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("task") == "binary") \
        .select(*GROUP, "y_true", F.element_at("scores", 2).alias("score"))


def _auc_from_bins(bins: DataFrame, order: str, blocks: list[str]) -> DataFrame:
    """AUC from rows of ``(model, split, order..., pos, neg)`` whose order is the score order:
    each bin's positives beat every negative of lower bins and tie with its own negatives."""
    below = exclusive_running_sum(bins, GROUP, [order], blocks, "neg", "_neg_below")
    wins = F.col("pos") * (F.col("_neg_below") + F.col("neg") / F.lit(2.0))
    totals = below.groupBy(*GROUP).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                       F.sum(wins).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return totals.select(*GROUP, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                         F.coalesce(auc, F.lit(0.0)).alias("auc"))


def _pos_neg(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*GROUP, *keys).agg(
        F.count(F.when(F.col("y_true") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("y_true") == 0, F.lit(1))).alias("neg"))


def roc_auc(scored: DataFrame, n_blocks: int = 64) -> DataFrame:
    """Exact pairwise AUC of binary models ranked by the raw class-1 logit, ties counting 1/2;
    0 when a class is absent.  One row per distinct score, then a blocked running sum of
    negatives below each score."""
    distinct = _pos_neg(_binary_scores(scored), ["score"])
    blocked = quantile_block(distinct, GROUP, "score", "_blk", n_blocks=n_blocks)
    return _auc_from_bins(blocked, "score", ["_blk"])


def approx_roc_auc(scored: DataFrame, n_bins: int = 200, accuracy: int = 10000) -> DataFrame:
    """AUC within 0.005 of the exact value for tables of any size.

    Scores are binned by approximate quantiles of the positives' scores; a score equal to a
    bound gets a bin of its own.  Pairs in different bins or with equal scores are counted
    exactly, and pairs with distinct scores inside one open bin count 1/2, so the error is at
    most half the largest share of positives in one open bin: about ``1 / (2 * n_bins)`` plus the
    quantile sketch's rank error ``1 / accuracy``.
    """
    scores = _binary_scores(scored)
    distinct = _pos_neg(scores, ["score"])
    probs = [i / n_bins for i in range(1, n_bins)]
    bounds = (scores.where(F.col("y_true") == 1).groupBy(*GROUP)
              .agg(F.percentile_approx("score", probs, accuracy).alias("_bounds")))
    s = F.col("score")
    below = F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")),
                            lambda b: b < s))
    equal = F.exists(F.coalesce("_bounds", F.array().cast("array<double>")), lambda b: b == s)
    binned = (distinct.join(bounds, GROUP, "left")
              .withColumn("_bin", F.lit(2) * below + F.when(equal, F.lit(1)).otherwise(F.lit(0)))
              .groupBy(*GROUP, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    return _auc_from_bins(binned.withColumn("_g", F.lit(0)), "_bin", ["_g"])


def mean_absolute_error(predictions: DataFrame) -> DataFrame:
    """Row-wise MAE of regression outputs, and the older all-pairs value beside it.

    The all-pairs mean of ``|y_i - v_j|`` is computed without forming pairs: each output is
    compared with the small histogram of true labels of its model and split.
    """
    rows = dedupe_predictions(predictions.where(
        (F.col("task") == "ordinal") & F.col("y_true").isNotNull() & F.col("value").isNotNull()))
    hist = (rows.groupBy(*GROUP, "y_true").agg(F.count(F.lit(1)).alias("_c"))
            .groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct("y_true", "_c")))
                                 .alias("_hist")))
    v = F.col("value")
    against_all = F.aggregate(F.map_entries("_hist"), F.lit(0.0),
                              lambda acc, e: acc + e["value"] * F.abs(e["key"] - v))
    per = (rows.join(hist, GROUP)
           .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"),
                                F.avg(F.abs(F.col("y_true") - v)).alias("mae"),
                                F.sum(against_all).alias("_pairs")))
    return per.select(*GROUP, "n", "mae",
                      (F.col("_pairs") / (F.col("n").cast("double") * F.col("n")))
                      .alias("mae_legacy"))


def cross_entropy(scored: DataFrame) -> DataFrame:
    """Mean of ``logsumexp(s) - s[y]`` over binary and multi-class rows whose true class has a score."""
    rows = scored.where(F.col("task").isin("binary", "multiclass") & F.col("y_true").between(0, F.col("n_classes") - 1))
    s = F.col("scores")
    top = F.array_max(s)
    lse = top + F.log(F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    loss = lse - F.try_element_at(s, F.col("y_true") + 1)
    return rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def grading_report(scored: DataFrame, predictions: DataFrame) -> DataFrame:
    """One long table of ``(model_name, split, metric, value)``: accuracy for every model;
    sensitivity, specificity, F1 and AUC for binary models; MAE for regression models."""
    tasks = scored.select(*GROUP, "task").distinct()
    acc = accuracy(scored).select(*GROUP, F.lit("accuracy").alias("metric"),
                                  F.col("accuracy").alias("value"))
    binary = tasks.where(F.col("task") == "binary").select(*GROUP)
    recall = class_recall(scored).join(binary, GROUP)
    sens = recall.where(F.col("class_id") == 1).select(*GROUP, F.lit("sensitivity").alias("metric"),
                                                       F.col("recall").alias("value"))
    spec = recall.where(F.col("class_id") == 0).select(*GROUP, F.lit("specificity").alias("metric"),
                                                       F.col("recall").alias("value"))
    f1 = (f1_score(scored).join(binary, GROUP).where(F.col("class_id") == 1)
          .select(*GROUP, F.lit("f1").alias("metric"), F.col("f1").alias("value")))
    auc = roc_auc(scored).select(*GROUP, F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    ordinal = tasks.where(F.col("task") == "ordinal").select(*GROUP)
    mae = (mean_absolute_error(predictions).join(ordinal, GROUP)
           .select(*GROUP, F.lit("mae").alias("metric"), F.col("mae").alias("value")))
    return acc.unionByName(sens).unionByName(spec).unionByName(f1).unionByName(auc) \
        .unionByName(mae)
