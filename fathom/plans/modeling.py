"""Ready-made model jobs: batch scoring, fitting heads on backbone features, and drawing trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import models as md
from fathom.operators import sequence_eval as se
from fathom.operators import sequences as seq
from fathom.plans.activity import STEP_COLUMNS
from fathom.session import run_path
from fathom.sources.store import write_and_read, write_table
from fathom.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backbone_features")


def _split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings")
    segments = read_table(spark, data_dir, "activity_segments")
    labelled = seq.label_by_interval(seq.align_sensors(readings, keep_bin=True), segments,
                                     keep_bin=True)
    steps = seq.normalised_steps(labelled).select(*STEP_COLUMNS)
    return seq.split_by_key_range(seq.sliding_windows(steps))


def _sequence_model(spark: SparkSession, data_dir: str):
    return md.bidirectional_lstm(md.sequence_layers(read_table(spark, data_dir, "sequence_weights")))


def scan_presplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """An already split feature table projected to split, features and label."""
    return _features(spark, data_dir).select("split", "feature_id", "features",
                                             F.col("grade").cast("int").alias("label"))


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows scored in Arrow batches by a model factory (a fixed linear stand-in here)."""
    return md.score_examples(_features(spark, data_dir))


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities for every step of the prepared windows, from the stored sequence model."""
    return md.score_windows(_split_windows(spark, data_dir), _sequence_model(spark, data_dir)) \
        .select("exp_id", "win_no", "split", "probs")


def classify_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """An activity for every sample of recordings that nobody has labelled, from the stored sequence model; experiments too short for
    one window are stored in a side table."""
    aligned = seq.align_sensors(read_table(spark, data_dir, "sensor_readings"), keep_bin=True)
    short = aligned.groupBy("exp_id").agg(F.count(F.lit(1)).alias("n_steps")).where(F.col("n_steps") < seq.WINDOW_LENGTH)
    write_table(short, run_path(spark, "classify_recordings", "too_short"))
    windows = seq.covering_windows(seq.normalised_steps(aligned, ["pos"], ["pos_bin"]))
    scored = md.score_windows(windows, _sequence_model(spark, data_dir))
    steps = scored.select("exp_id", F.explode(F.arrays_zip("positions", "probs")).alias("_s")) \
        .select("exp_id", F.col("_s.positions").alias("pos"), F.col("_s.probs").alias("p"))
    best = se.most_likely_class(steps, ["exp_id", "pos"])
    return se.with_activity(best, read_table(spark, data_dir, "activity_names")) \
        .select("exp_id", "pos", "label", "activity", "confidence")


def fit_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary, multi-class and ordinal heads fitted with an L2 penalty on the training split,
    each stored for later scoring, with their test accuracy."""
    features = _features(spark, data_dir)
    summaries = []
    for head in md.HEADS:
        model, summary = md.fit_head(features, head)
        model.write().save(run_path(spark, "fit_head", head))
        summaries.append(summary)
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return write_and_read(out, run_path(spark, "fit_head", "summary"))


def sample_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 40 random trials of every recorded sweep."""
    return md.draw_trials(read_table(spark, data_dir, "train_runs"))
