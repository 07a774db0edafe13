"""How far a model's scores can be trusted: calibration, referral thresholds, and differences between models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.metrics import TASK_CLASSES, dedupe_predictions
from fathom.operators.ranking import exclusive_running_sum, quantile_block


def usable_scores(predictions: DataFrame, *tasks: str) -> DataFrame:
    """Rows of these tasks with one finite score for each of the task's classes (``n_classes``) and a true class among them.  Of several
    such rows for a model and example, the one with the smallest ``pred_id`` counts; a broken copy never hides a good one."""
    n_classes = F.element_at(F.create_map(*[F.lit(x) for task in tasks for x in (task, TASK_CLASSES[task])]), F.col("task"))
    finite = F.forall("scores", lambda s: s.isNotNull() & ~F.isnan(s) & (F.abs(s) != float("inf")))
    rows = predictions.where(F.col("task").isin(*tasks)).withColumn("n_classes", n_classes)
    return dedupe_predictions(rows.where((F.size("scores") == F.col("n_classes")) & finite & F.col("y_true").between(0, F.col("n_classes") - 1)))


def calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Per model, split, class and probability bin: rows, mean predicted probability and observed rate.  Probabilities are the softmax of the
    scores; every row counts once for each class."""
    rows = usable_scores(predictions, "binary", "multiclass")
    top = F.array_max("scores")
    weights = F.transform("scores", lambda s: F.exp(s - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    each = (rows.select("model_name", "split", "y_true", F.posexplode(F.transform(weights, lambda w: w / total)).alias("class_id", "p"))
            .withColumn("bin", F.least(F.floor(F.col("p") * n_bins), F.lit(n_bins - 1)).cast("int")))
    return each.groupBy("model_name", "split", "class_id", "bin").agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_probability"),
        F.avg((F.col("y_true") == F.col("class_id")).cast("double")).alias("observed_rate"))


def screening_threshold(predictions: DataFrame, found: float = 0.9) -> DataFrame:
    """Per binary model, the largest margin (class-1 score less class-0 score) that refers a share of ``found`` of the positive validation
    rows, and sensitivity and specificity with it.  Margins are counted before they are ranked, in blocks of neighbouring ones."""
    rows = usable_scores(predictions, "binary").select(
        "model_name", "split", "y_true", F.round(F.col("scores")[1] - F.col("scores")[0], 6).alias("margin"))
    val = (rows.where("split = 'val'").groupBy("model_name", "margin").agg(F.count_if(F.col("y_true") == 1).alias("n")))
    ranked = quantile_block(val.withColumn("less", -F.col("margin")), ["model_name"], "less", "block", n_blocks=64)
    above = exclusive_running_sum(ranked, ["model_name"], ["less"], ["block"], "n", "above")
    total = val.groupBy("model_name").agg(F.sum("n").alias("total")).where("total > 0")
    reached = F.col("above") + F.col("n") >= F.ceil(F.col("total") * F.lit(found).cast("decimal(4,3)"))
    chosen = above.join(total, "model_name").where(reached).groupBy("model_name").agg(F.max("margin").alias("threshold"))
    rates = []
    for split in ("val", "test"):
        for name, truth, hit in (("sensitivity", 1, F.col("margin") >= F.col("threshold")),
                                 ("specificity", 0, F.col("margin") < F.col("threshold"))):
            rates.append(F.avg(F.when((F.col("split") == split) & (F.col("y_true") == truth), hit.cast("double"))).alias(f"{split}_{name}"))
    return rows.join(chosen, "model_name").groupBy("model_name", "threshold").agg(*rates)


def compare_models(scored: DataFrame) -> DataFrame:
    """Every two comparable models of a split on the examples that both scored: how many each has right alone, and the
    sign test's z.  Binary models compare with each other, and graded ones (five classes or ordinal) with each other."""
    rows = scored.select("split", "example_id", "y_true", (F.col("task") == "binary").alias("binary"), "model_name",
                         (F.col("y_pred") == F.col("y_true")).alias("right"))
    key = ["split", "example_id", "y_true", "binary"]
    a, b = (rows.withColumnsRenamed({"model_name": f"model_{x}", "right": x}) for x in "ab")
    pairs = a.join(b, key).where("model_a < model_b")
    n_a, n_b = F.col("n_only_a"), F.col("n_only_b")
    return (pairs.groupBy("split", "model_a", "model_b").agg(
        F.count("*").alias("n"), F.count_if(F.col("a") & F.col("b")).alias("n_both_right"),
        F.count_if(F.col("a") & ~F.col("b")).alias("n_only_a"), F.count_if(~F.col("a") & F.col("b")).alias("n_only_b"),
        F.avg(F.col("a").cast("double")).alias("accuracy_a"), F.avg(F.col("b").cast("double")).alias("accuracy_b"))
        .withColumn("z", F.when(n_a + n_b > 0, (n_a - n_b) / F.sqrt(n_a + n_b))))
