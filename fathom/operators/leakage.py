"""Checks of how far splits and windows mix what should be apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.manifest import image_ids_by_name
from fathom.operators.sequences import split_by_key_range


def users_across_splits(recordings: DataFrame) -> DataFrame:
    """Users with experiments in more than one split, and how many distinct ones in each.  Splits follow the experiment id, so a
    user who comes back later can be in training and test data at once."""
    entries = split_by_key_range(recordings.where(F.col("user_id").isNotNull()).select("user_id", "exp_id").distinct())
    counts = [F.count_if(F.col("split") == name).alias(f"n_{name}") for name in ("train", "test", "val")]
    several = sum((F.col(f"n_{name}") > 0).cast("int") for name in ("train", "test", "val")) > 1
    return entries.groupBy("user_id").agg(*counts).where(several)


def window_purity(windows: DataFrame) -> DataFrame:
    """Per window its most frequent label (the smallest of equals), that label's share of the steps, and how often the label changes."""
    labels = F.col("labels")
    counts = F.transform(F.array_distinct(labels), lambda v: F.struct(
        F.size(F.filter(labels, lambda x: x == v)).alias("n"), (-v).alias("minus")))
    changes = F.size(F.filter(F.arrays_zip(F.slice(labels, 1, F.size(labels) - 1).alias("a"), F.slice(labels, 2, F.size(labels)).alias("b")),
                              lambda p: p["a"] != p["b"]))
    return (windows.withColumn("_top", F.array_max(counts))
            .select("exp_id", "win_no", (-F.col("_top.minus")).cast("int").alias("main_label"),
                    (F.col("_top.n") / F.size(labels)).alias("purity"), changes.cast("int").alias("n_changes")))


def photographs_across_splits(split_manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Photographs whose label rows fall into more than one split, with the rows per split and their grades.  Images with the same
    shape and pixels are one photograph under any name; pixels are compared by their SHA-256, so none are shuffled."""
    image = F.col("image")
    photo = F.struct(image["height"], image["width"], image["nChannels"], F.sha2(image["data"], 256))
    prints = images.where((image["height"] > 0) & (F.length(image["data"]) > 0)).select("image_id", photo.alias("_photo"))
    rows = split_manifest.join(image_ids_by_name(images), "image_name").join(prints, "image_id")
    names = ("train", "val", "test")
    return (rows.groupBy("_photo").agg(F.min("image_id").alias("image_id"), *[F.count_if(F.col("split") == n).alias(f"n_{n}") for n in names],
                                       F.array_sort(F.collect_set(F.col("grade").cast("int"))).alias("grades"))
            .where(sum((F.col(f"n_{n}") > 0).cast("int") for n in names) > 1).drop("_photo"))
