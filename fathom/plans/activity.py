"""Ready-made sensor-sequence jobs over the tables in a data folder.

Each function takes ``(spark, data_dir)``, reads ``sensor_readings`` and ``activity_segments``
(plus other tables where named) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from fathom.operators import feed, leakage, upkeep
from fathom.operators import sequences as seq
from fathom.session import job_path, run_path
from fathom.sources import raw_text as raw
from fathom.sources.store import materialize_once, read_stored, write_and_read, write_table
from fathom.tables import read_table

STEP_COLUMNS = ["exp_id", "step", "label", *seq.CHANNELS]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_segments")


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.align_sensors(_readings(spark, data_dir), keep_bin=True)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.label_by_interval(_aligned(spark, data_dir), _segments(spark, data_dir),
                                 keep_bin=True)


def _normalised_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.normalised_steps(_labelled(spark, data_dir)).select(*STEP_COLUMNS)


def _split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = seq.sliding_windows(_normalised_steps(spark, data_dir))
    return seq.split_by_key_range(windows)


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-channel samples: accelerometer and gyroscope paired by experiment and position."""
    return seq.align_sensors(_readings(spark, data_dir))


def label_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples inside labelled intervals (end excluded), one row per interval and sample."""
    return seq.label_by_interval(_aligned(spark, data_dir), _segments(spark, data_dir))


def label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its label (end included, later interval wins) or -1."""
    return seq.label_timeline(_aligned(spark, data_dir), _segments(spark, data_dir))


def concat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples of each experiment renumbered as consecutive steps."""
    return seq.concat_segments(_labelled(spark, data_dir))


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps normalised per experiment and channel."""
    return _normalised_steps(spark, data_dir)


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full overlapping windows of 250 steps every 125 steps."""
    return seq.sliding_windows(_normalised_steps(spark, data_dir))


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping windows of 250 steps."""
    return seq.tumbling_windows(_normalised_steps(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples as a feature vector and a zero-based label."""
    return seq.assemble_features(_labelled(spark, data_dir))


def split_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, test or val for each sliding window by experiment id."""
    return seq.split_by_key_range(seq.listed_windows(_labelled(spark, data_dir)))


def select_recording(spark: SparkSession, data_dir: str, exp_id: int = 50) -> DataFrame:
    """One experiment's normalised steps (default 50).  Statistics are per experiment, so the
    experiment is selected at the scans of both inputs and nothing else is read."""
    readings = _readings(spark, data_dir).where(F.col("exp_id") == F.lit(exp_id))
    segments = _segments(spark, data_dir).where(F.col("exp_id") == F.lit(exp_id))
    aligned = seq.align_sensors(readings, keep_bin=True)
    steps = seq.normalised_steps(seq.label_by_interval(aligned, segments, keep_bin=True))
    return seq.select_recording(steps.select(*STEP_COLUMNS), exp_id)


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal single-label runs along each recording's timeline."""
    readings = _readings(spark, data_dir)
    aligned = seq.align_sensors(readings, keep_bin=True, tasks=seq.tasks_for(readings))
    return seq.label_runs(seq.label_timeline(aligned, _segments(spark, data_dir), keep_bin=True))


def concat_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of all experiments numbered per split in experiment order."""
    return seq.concat_datasets(split_by_key_range(spark, data_dir))


def window_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum of each channel per sliding window, and its distinct labels."""
    return seq.window_channel_summary(_normalised_steps(spark, data_dir))


def window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, steps and per-class step counts per split."""
    return seq.profile_steps(seq.normalised_steps(_labelled(spark, data_dir)))


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: samples per sensor, repeats, null axes and gyroscope gaps."""
    from fathom.operators.quality import sensor_quality_report as report
    return report(_readings(spark, data_dir))



# ---------------------------------------------------------------------------------------------
# Raw delivery folders
# ---------------------------------------------------------------------------------------------

def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def scan_sensor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed samples parsed from raw sensor log lines; invalid lines are quarantined."""
    samples, rejects = raw.scan_sensor_logs(_raw_lines(spark, data_dir))
    write_table(rejects, run_path(spark, "scan_sensor_logs", "rejects"))
    return samples


def scan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled intervals parsed from raw labels-file lines; bad lines are quarantined."""
    intervals, rejects = raw.scan_segments(_raw_lines(spark, data_dir))
    write_table(rejects, run_path(spark, "scan_segments", "rejects"))
    return intervals


def scan_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids and names parsed from raw dictionary lines."""
    return raw.scan_class_names(_raw_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Whole preparation jobs with stored, reusable outputs
# ---------------------------------------------------------------------------------------------

WINDOW_COLUMNS = ["exp_id", "win_no", "split", "features", "labels"]
WINDOW_SCHEMA = StructType([
    StructField("exp_id", LongType()), StructField("win_no", LongType()),
    StructField("split", StringType()),
    StructField("features", ArrayType(ArrayType(DoubleType()))),
    StructField("labels", ArrayType(IntegerType()))])


def _prepare_windows(readings: DataFrame, segments: DataFrame, length: int, shift: int,
                     ranges, show_exp: int | None):
    """Windows with their split, and (optionally) the show set, from readings and intervals."""
    aligned = seq.align_sensors(readings, keep_bin=True)
    labelled = seq.label_by_interval(aligned, segments, keep_bin=True)
    steps = seq.normalised_steps(labelled).select(*STEP_COLUMNS) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    windows = seq.split_by_key_range(seq.sliding_windows(steps, length, shift), ranges=ranges) \
        .select(*WINDOW_COLUMNS)
    show = None
    if show_exp is not None:
        show = seq.tumbling_windows(seq.select_recording(steps, show_exp), length)
    return steps, windows, show


def prepare_activity_windows(spark: SparkSession, data_dir: str, length: int = seq.WINDOW_LENGTH,
                             shift: int = seq.WINDOW_SHIFT, show_exp: int = 50) -> DataFrame:
    """Sensor samples and intervals to z-scored, per-step-labelled windows with their split.

    Stores the windows partitioned by split and the show set beside them, below a folder named by
    the parameters and input files; a later run with the same parameters and inputs reuses them.
    """
    readings, segments = _readings(spark, data_dir), _segments(spark, data_dir)
    params = {"length": length, "shift": shift, "show_exp": show_exp,
              "ranges": seq.SPLIT_RANGES, "default": seq.SPLIT_DEFAULT}

    def build(path: str) -> None:
        steps, windows, show = _prepare_windows(readings, segments, length, shift,
                                                seq.SPLIT_RANGES, show_exp)
        write_table(windows, f"{path}/windows", partition_by=["split"])
        write_table(show, f"{path}/show")
        steps.unpersist()

    path = materialize_once(spark, job_path(spark, "prepare_activity_windows"),
                            [readings, segments], params, build)
    return read_stored(spark, f"{path}/windows", WINDOW_SCHEMA)


def prepare_show_windows(spark: SparkSession, data_dir: str, show_exp: int = 50,
                         length: int = seq.WINDOW_LENGTH) -> DataFrame:
    """Experiment ``show_exp`` cut into non-overlapping windows for inspection, stored as its own
    table.  Normalisation uses the whole experiment; only its rows are read from the scan."""
    readings = _readings(spark, data_dir).where(F.col("exp_id") == F.lit(show_exp))
    segments = _segments(spark, data_dir).where(F.col("exp_id") == F.lit(show_exp))
    aligned = seq.align_sensors(readings, keep_bin=True)
    steps = seq.normalised_steps(seq.label_by_interval(aligned, segments, keep_bin=True))
    show = seq.tumbling_windows(steps.select(*STEP_COLUMNS), length)
    path = run_path(spark, "prepare_show_windows", f"exp_{show_exp}_len_{length}")
    return write_and_read(show, path)


def prepare_windows_from_raw(spark: SparkSession, data_dir: str,
                             length: int = seq.WINDOW_LENGTH,
                             shift: int = seq.WINDOW_SHIFT) -> DataFrame:
    """A raw delivery folder (sensor logs, labels file, dictionary) to stored windows.

    Unparseable lines go to a quarantine table, experiments missing a sensor file are reported
    (never filled in from other data), and the windows are stored partitioned by split.
    """
    lines = _raw_lines(spark, data_dir)
    samples, sample_rejects = raw.scan_sensor_logs(lines)
    intervals, interval_rejects = raw.scan_segments(lines)
    base = run_path(spark, "prepare_windows_from_raw")
    write_table(sample_rejects.unionByName(interval_rejects).unionByName(raw.unparsed_class_names(lines)), f"{base}/quarantine")
    write_table(raw.missing_sensor_files(lines), f"{base}/missing_sensor_files")
    write_table(raw.scan_class_names(lines), f"{base}/class_names")
    steps, windows, _ = _prepare_windows(raw.samples_as_readings(samples),
                                         intervals.drop("folder"), length, shift,
                                         seq.SPLIT_RANGES, None)
    stored = write_and_read(windows, f"{base}/windows", partition_by=["split"])
    steps.unpersist()
    return stored


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose experiments fall into more than one split."""
    return leakage.users_across_splits(read_table(spark, data_dir, "recordings"))


def window_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, its main label, that label's share and the number of label changes."""
    return leakage.window_purity(sliding_windows(spark, data_dir))


def windows_with_split(readings: DataFrame, segments: DataFrame) -> DataFrame:
    """Normalised sliding windows and their split, from readings and intervals."""
    labelled = seq.label_by_interval(seq.align_sensors(readings, keep_bin=True), segments, keep_bin=True)
    return seq.split_by_key_range(seq.sliding_windows(seq.normalised_steps(labelled))).select(*WINDOW_COLUMNS)


def refresh_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly upkeep of the stored windows: what each night with arrivals changed.  Each call keeps its own windows, starting from none."""
    return upkeep.refresh(_readings(spark, data_dir), _segments(spark, data_dir), windows_with_split, run_path(spark, "refresh_activity_windows"))


def resume_training_feed(spark: SparkSession, data_dir: str, seed: int = 2024) -> DataFrame:
    """The batches of training windows that crashed runs still have to see, as if they had never stopped."""
    runs = read_table(spark, data_dir, "train_runs").where("status = 'crashed'")
    numbered = write_and_read(concat_datasets(spark, data_dir).where("split = 'train'").select(F.col("seq_no").alias("example_no"), "exp_id", "win_no"),
                              run_path(spark, "resume_training_feed", "windows"))
    left = feed.remaining_batches(feed.resume_points(runs, read_table(spark, data_dir, "train_steps")), numbered.count(), seed)
    return left.join(numbered, "example_no").select("run_id", "step", "batch_pos", "epoch", "exp_id", "win_no")
