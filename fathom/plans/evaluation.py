"""Ready-made evaluation jobs: image-model metrics over ``predictions`` and per-step sequence
metrics over ``window_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import metrics as m
from fathom.operators import sequence_eval as se
from fathom.operators import sequences as seq
from fathom.operators import trust
from fathom.session import run_path
from fathom.sources.store import write_and_read, write_table
from fathom.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.scored_rows(_predictions(spark, data_dir))


def _valid_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = se.read_examples(read_table(spark, data_dir, "window_scores"))
    return valid


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every binary and multi-class row."""
    return m.argmax_label(_predictions(spark, data_dir))


def ordinal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression outputs rounded to grades, half-even and half-up."""
    return m.ordinal_label(_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion counts per model and split."""
    return m.confusion_matrix(_scored(spark, data_dir))


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells over their true-class totals."""
    return m.confusion_rates(m.confusion_matrix(_scored(spark, data_dir)))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share predicted correctly per model and split."""
    return m.accuracy(_scored(spark, data_dir))


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recall over the true classes per model and split."""
    return m.balanced_accuracy(_scored(spark, data_dir))


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per class (sensitivity and specificity for binary models)."""
    return m.class_recall(_scored(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 per class with the older recall-based value."""
    return m.f1_score(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of binary models by the class-1 logit."""
    return m.roc_auc(_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC within 0.005 of exact, in one pass, for very large tables."""
    return m.approx_roc_auc(_scored(spark, data_dir))


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise and all-pairs MAE of regression outputs."""
    return m.mean_absolute_error(_predictions(spark, data_dir))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean softmax cross-entropy of logits per model and split."""
    return m.cross_entropy(_scored(spark, data_dir))


def evaluate_grading_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long metric report per model and split; the report and the confusion matrices are
    stored as tables."""
    predictions = _predictions(spark, data_dir)
    scored = m.scored_rows(predictions)
    report = m.grading_report(scored, predictions)
    write_table(m.confusion_matrix(scored), run_path(spark, "evaluate_grading_model", "confusion"))
    return write_and_read(report, run_path(spark, "evaluate_grading_model", "report"))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scored windows with valid tensor shapes; invalid ones are quarantined."""
    valid, rejects = se.read_examples(read_table(spark, data_dir, "window_scores"))
    write_table(rejects, run_path(spark, "read_examples", "rejects"))
    return valid


def flatten_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored windows as one row per step with true and predicted class."""
    return se.flatten_windows(_valid_windows(spark, data_dir))


def evaluate_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run accuracy and balanced accuracy over steps; confusion counts and rates, with
    class names, are stored as tables."""
    flat = se.flatten_windows(_valid_windows(spark, data_dir))
    names = read_table(spark, data_dir, "activity_names")
    confusion = se.activity_confusion(flat)
    named = se.attach_class_names(se.observed_classes(flat), names)
    true_named = named.withColumnRenamed("class_id", "y_true") \
        .withColumnRenamed("class_name", "true_name")
    pred_named = named.withColumnRenamed("class_id", "y_pred") \
        .withColumnRenamed("class_name", "pred_name")
    cells = confusion.join(true_named, "y_true", "left").join(pred_named, "y_pred", "left")
    base = run_path(spark, "evaluate_activity_model")
    write_table(cells, f"{base}/confusion")
    write_table(se.activity_rates(cells), f"{base}/rates")
    return se.activity_accuracy(flat)


def attach_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the class ids seen in the sequence results."""
    flat = se.flatten_windows(_valid_windows(spark, data_dir))
    return se.attach_class_names(se.observed_classes(flat),
                                 read_table(spark, data_dir, "activity_names"))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored step: sensor channels with true and predicted activity."""
    flat = se.flatten_windows(_valid_windows(spark, data_dir), keep_probs=True)
    aligned = seq.align_sensors(read_table(spark, data_dir, "sensor_readings"))
    return se.prediction_timeline(flat, aligned)


def sequence_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped per-step cross-entropy per run."""
    flat = se.flatten_windows(_valid_windows(spark, data_dir), keep_probs=True)
    return se.sequence_cross_entropy(flat)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed rate, in bins of a tenth."""
    return trust.calibration_bins(_predictions(spark, data_dir))


def screening_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each binary model's referral threshold for 90% of positive validation rows, and its rates on both splits."""
    return trust.screening_threshold(_predictions(spark, data_dir))


def compare_grading_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two image models on the examples that both scored."""
    return trust.compare_models(_scored(spark, data_dir))


def activity_diary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording's activity episodes by a sequence model's overlapping scored windows."""
    episodes = se.activity_episodes(_valid_windows(spark, data_dir))
    return se.with_activity(episodes, read_table(spark, data_dir, "activity_names")).select(
        "run_name", "exp_id", "label", "activity", "start_pos", "end_pos", "seconds", "confidence")


def evaluate_activity_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the sequence models by split, subject, recording and kind of activity, all from one set of counts."""
    flat = se.flatten_windows(_valid_windows(spark, data_dir))
    counts = flat.groupBy("run_name", "exp_id", "y_true").agg(F.count("*").alias("n"), F.count_if(F.col("y_pred") == F.col("y_true")).alias("right"))
    users = read_table(spark, data_dir, "recordings").groupBy("exp_id").agg(F.min("user_id").alias("user_id"))
    kind = F.when(F.col("y_true") < 6, "basic").otherwise("transition")
    return se.accuracy_by_slice(seq.split_by_key_range(counts.join(users, "exp_id", "left")), {
        "all": F.lit("all"), "split": F.col("split"), "recording": F.col("exp_id"), "subject": F.col("user_id"), "kind": kind})


def evaluate_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many whole activity episodes the sequence models find, and how many they report falsely."""
    positions = write_and_read(se.episode_positions(_valid_windows(spark, data_dir)), run_path(spark, "evaluate_activity_events", "positions"))
    return se.with_activity(se.episode_scores(positions), read_table(spark, data_dir, "activity_names")).select(
        "run_name", "label", "activity", "n_true", "n_predicted", "n_matched", "recall", "precision")
