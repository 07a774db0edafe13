"""Image label files (manifests): cleaning, labelling, profiling and matching to the image store.

A manifest row is ``(csv_name, row_no, image_name, grade)``; ``row_no`` gives the file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.ranking import row_index, width_block

TRAIN_FILE = "train.csv"
REFERABLE_ABOVE = 1


def scan_manifest(manifest: DataFrame) -> DataFrame:
    """Keep file, row order, image name and grade; names and nulls are copied unchanged."""
    return manifest.select("csv_name", "row_no", "image_name", F.col("grade").cast("int"))


def dedupe_manifest(manifest: DataFrame) -> DataFrame:
    """Drop repeated rows (equal file, name and grade; two null grades are equal), keeping the
    first in file order.  A keyed aggregation, combined map-side."""
    return (manifest.groupBy("csv_name", "image_name", "grade")
            .agg(F.min("row_no").alias("row_no"))
            .select("csv_name", "row_no", "image_name", F.col("grade").cast("int")))


def binarize_label(df: DataFrame, col: str = "grade", threshold: int = REFERABLE_ABOVE,
                   out: str = "label") -> DataFrame:
    """1 when the grade is above ``threshold``, else 0; a null grade gives a null label."""
    return df.withColumn(out, (F.col(col) > F.lit(threshold)).cast("int"))


def class_distribution(manifest: DataFrame) -> DataFrame:
    """Rows and percentage per grade in each file; null grades are left out."""
    counts = (manifest.where(F.col("grade").isNotNull())
              .groupBy("csv_name", "grade").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("csv_name").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "csv_name")
            .select("csv_name", F.col("grade").cast("int"), "n",
                    (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")))


def _split_by_rank(manifest: DataFrame, val_rows, train_file: str) -> DataFrame:
    """Shared body of the contiguous splits: rank train-file rows by ``row_no`` (blocked, so one
    large file is not sorted by one task) and let ``val_rows(rank, n)`` pick validation."""
    train = manifest.where(F.col("csv_name") == F.lit(train_file))
    other = manifest.where(F.col("csv_name") != F.lit(train_file))
    ranked = row_index(train.withColumn("_blk", width_block("row_no")), ["csv_name"],
                       ["row_no"], ["_blk"], "_rank")
    sizes = train.groupBy("csv_name").agg(F.count(F.lit(1)).alias("_n"))
    split = F.when(val_rows(F.col("_rank"), F.col("_n")), F.lit("val")).otherwise(F.lit("train"))
    train_split = ranked.join(sizes, "csv_name").withColumn("split", split) \
        .drop("_blk", "_rank", "_n")
    return train_split.unionByName(other.withColumn("split", F.lit("test")))


def tail_split(manifest: DataFrame, frac: float = 0.142857, train_file: str = TRAIN_FILE) -> DataFrame:
    """The last ``bround(frac * n)`` rows of the training file go to validation; the rest of it
    is train and every other file is test.  Nothing is shuffled or stratified."""
    def last_rows(rank: Column, n: Column) -> Column:
        return rank >= n - F.bround(F.lit(frac) * n, 0)
    return _split_by_rank(manifest, last_rows, train_file)


def percent_split(manifest: DataFrame, val_percent: float = 20.0,
                  train_file: str = TRAIN_FILE) -> DataFrame:
    """The first ``bround(val_percent * n / 100)`` rows of the training file go to validation."""
    def first_rows(rank: Column, n: Column) -> Column:
        return rank < F.bround(F.lit(val_percent) * n / F.lit(100.0), 0)
    return _split_by_rank(manifest, first_rows, train_file)


def dataset_profile(labelled: DataFrame, balance_split: str = "train") -> DataFrame:
    """Per split: labelled and unlabelled rows, per-label counts (keyed by label), the number of
    classes, and for ``balance_split`` the size after balancing every class up to the largest."""
    counts = labelled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    has_label = F.col("label").isNotNull()
    per_split = counts.groupBy("split").agg(
        F.sum(F.when(has_label, F.col("n")).otherwise(0)).cast("bigint").alias("n_examples"),
        F.sum(F.when(~has_label, F.col("n")).otherwise(0)).cast("bigint").alias("n_unlabelled"),
        F.count("label").cast("int").alias("n_classes"),
        F.map_from_entries(F.collect_list(F.when(has_label, F.struct("label", "n"))))
        .alias("class_counts"),
        F.max(F.when(has_label, F.col("n"))).alias("_largest"))
    balanced = F.when(F.col("split") == F.lit(balance_split),
                      F.col("n_classes").cast("bigint") * F.col("_largest"))
    return per_split.select("split", "n_examples", "n_unlabelled", "n_classes", "class_counts",
                            balanced.alias("balanced_examples"))


def class_log_ratio(labelled: DataFrame) -> DataFrame:
    """``ln(n0 / n1)`` over labels 0 and 1, the initial output bias of a binary model."""
    counts = labelled.agg(F.count(F.when(F.col("label") == 0, F.lit(1))).alias("n0"),
                          F.count(F.when(F.col("label") == 1, F.lit(1))).alias("n1"))
    ratio = F.when((F.col("n0") > 0) & (F.col("n1") > 0),
                   F.log(F.col("n0").cast("double") / F.col("n1")))
    return counts.select("n0", "n1", ratio.alias("log_ratio"))


def manifest_conflicts(manifest: DataFrame) -> DataFrame:
    """Names that one file lists with two or more distinct non-null grades."""
    return (manifest.groupBy("csv_name", "image_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set(F.col("grade").cast("int"))).alias("grades"),
                 F.min("row_no").alias("first_row_no"))
            .where(F.size("grades") >= 2))


# ---------------------------------------------------------------------------------------------
# Matching to the image store
# ---------------------------------------------------------------------------------------------

def image_name_from_origin(origin: str | Column = "image.origin") -> Column:
    """The file name after the last '/' with a final '.jpg' removed."""
    col = F.col(origin) if isinstance(origin, str) else origin
    return F.regexp_replace(F.regexp_extract(col, r"([^/]*)$", 1), r"\.jpg$", "")


def image_is_unreadable(image: str = "image") -> Column:
    data = F.col(f"{image}.data")
    return ((F.col(f"{image}.height") == -1) | data.isNull() | (F.length(data) == 0))


def image_names(images: DataFrame) -> DataFrame:
    """One row per stored image: ``(image_id, image_name, unreadable)``."""
    return images.select("image_id", image_name_from_origin().alias("image_name"),
                         image_is_unreadable().alias("unreadable"))


def image_ids_by_name(images: DataFrame) -> DataFrame:
    """``(image_name, image_id)``: the smallest id of each stored name."""
    return image_names(images).groupBy("image_name").agg(F.min("image_id").alias("image_id"))


def attach_images(manifest: DataFrame, images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match manifest rows to images by exact name; a name stored twice uses its smallest
    ``image_id``.  Returns ``(matched, rejects)``, rejects being rows with no image."""
    by_name = image_ids_by_name(images)
    rows = manifest.select("row_no", "csv_name", "image_name", F.col("grade").cast("int"))
    matched = rows.join(by_name, "image_name").select("row_no", "csv_name", "image_name",
                                                      "grade", "image_id")
    rejects = rows.join(by_name, "image_name", "left_anti") \
        .withColumn("reason", F.lit("no image"))
    return matched, rejects


def image_inventory_check(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Per label file, distinct names matched, missing, stored twice and unreadable; a last row
    (``csv_name`` null) counts stored names that no file lists."""
    per_name = image_names(images).groupBy("image_name").agg(
        F.count(F.lit(1)).alias("_n_images"),
        F.bool_and("unreadable").alias("_all_unreadable"))
    listed = manifest.select("csv_name", "image_name").distinct()
    joined = listed.join(per_name, "image_name", "left")
    n_img = F.col("_n_images")
    per_file = joined.groupBy("csv_name").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.count(F.when(n_img >= 1, F.lit(1))).alias("n_matched"),
        F.count(F.when(n_img.isNull(), F.lit(1))).alias("n_missing"),
        F.count(F.when(n_img >= 2, F.lit(1))).alias("n_stored_twice"),
        F.count(F.when(F.col("_all_unreadable"), F.lit(1))).alias("n_unreadable"),
    ).withColumn("n_unlisted", F.lit(None).cast("bigint"))
    unlisted = (per_name.join(manifest.select("image_name").distinct(), "image_name", "left_anti")
                .agg(F.count(F.lit(1)).alias("n_unlisted")))
    nulls = [F.lit(None).cast("bigint").alias(c)
             for c in ("n_names", "n_matched", "n_missing", "n_stored_twice", "n_unreadable")]
    last = unlisted.select(F.lit(None).cast("string").alias("csv_name"), *nulls, "n_unlisted")
    return per_file.unionByName(last)
