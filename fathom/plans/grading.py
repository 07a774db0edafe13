"""Ready-made image-manifest jobs over the tables in a data folder.

Each function takes ``(spark, data_dir)`` and reads ``grade_manifest`` (and ``fundus_images``
where it matches names to the image store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import leakage
from fathom.operators import manifest as mf
from fathom.operators import sampling
from fathom.session import run_path
from fathom.sources.store import write_table
from fathom.tables import read_table

SPLIT_FRACTION = 0.142857


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grade_manifest")


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fundus_images")


def _split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.binarize_label(mf.tail_split(_manifest(spark, data_dir), SPLIT_FRACTION))


def _split_rows(spark: SparkSession, data_dir: str, split: str, labelled: bool) -> DataFrame:
    rows = _split_labelled(spark, data_dir).where(F.col("split") == F.lit(split))
    return rows.where(F.col("label").isNotNull()) if labelled else rows


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-file rows with name and grade, in file order."""
    return mf.scan_manifest(_manifest(spark, data_dir))


def dedupe_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-file rows without repeats, first occurrence kept."""
    return mf.dedupe_manifest(_manifest(spark, data_dir))


def tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 14.2857% of the training file as validation; the test file stays test."""
    return mf.tail_split(_manifest(spark, data_dir), SPLIT_FRACTION) \
        .select("row_no", "image_name", F.col("grade").cast("int"), "split")


def percent_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20% of the training file as validation."""
    return mf.percent_split(_manifest(spark, data_dir), 20.0) \
        .select("row_no", "image_name", F.col("grade").cast("int"), "split")


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referable label: grade above 1."""
    return mf.binarize_label(_manifest(spark, data_dir)) \
        .select("row_no", "image_name", F.col("grade").cast("int"), "label")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per grade in each label file."""
    return mf.class_distribution(_manifest(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and class counts of the split, binarised dataset."""
    return mf.dataset_profile(_split_labelled(spark, data_dir))


def class_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(n0 / n1) over the training split, the initial output bias."""
    return mf.class_log_ratio(_split_rows(spark, data_dir, "train", labelled=True))


def manifest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed with more than one grade in a file."""
    return mf.manifest_conflicts(_manifest(spark, data_dir))


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training set: every class drawn up to the largest class's count."""
    return sampling.oversample(_split_rows(spark, data_dir, "train", labelled=True))


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable permutation of the training rows for epochs 0, 1 and 2."""
    return sampling.seeded_shuffle(_split_rows(spark, data_dir, "train", labelled=False))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive batches of 32 training rows in file order."""
    return sampling.assign_batches(_split_rows(spark, data_dir, "train", labelled=False))


def training_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled batches of 32 repeated over epochs up to 25,000 steps."""
    return sampling.training_schedule(_split_rows(spark, data_dir, "train", labelled=False))


def nth_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3rd test example of class 0 and the 22nd of class 1."""
    return sampling.nth_per_class(_split_rows(spark, data_dir, "test", labelled=True))


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows with the id of their image; rows without one go to a stored rejects table."""
    matched, rejects = mf.attach_images(_manifest(spark, data_dir), _images(spark, data_dir))
    write_table(rejects, run_path(spark, "attach_images", "rejects"))
    return matched


def image_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names matched, missing, stored twice, unreadable and unlisted per label file."""
    return mf.image_inventory_check(_manifest(spark, data_dir), _images(spark, data_dir))


def photo_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photographs that reach more than one of train, val and test, through repeated rows or copied files."""
    split = mf.tail_split(_manifest(spark, data_dir), SPLIT_FRACTION)
    return leakage.photographs_across_splits(split, _images(spark, data_dir))
