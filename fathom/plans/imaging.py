"""Ready-made image jobs over ``fundus_images`` (the image store), ``grade_manifest`` and
``activations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import explain as ex
from fathom.operators import images as im
from fathom.operators import manifest as mf
from fathom.operators import sampling
from fathom.operators.ranking import row_index, width_block
from fathom.session import run_path
from fathom.sources import image_files, label_files
from fathom.sources.store import write_and_read, write_table
from fathom.tables import read_table

SPLIT_FRACTION = 0.142857


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fundus_images")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded, _ = im.decode_images(_images(spark, data_dir))
    return decoded


def _training_image_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image ids of the training split (matched by name as in ``attach_images``)."""
    manifest = read_table(spark, data_dir, "grade_manifest")
    train = mf.tail_split(manifest, SPLIT_FRACTION).where(F.col("split") == "train")
    matched, _ = mf.attach_images(train, _images(spark, data_dir))
    return matched.select("image_id").distinct()


def _training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return _images(spark, data_dir).join(_training_image_ids(spark, data_dir), "image_id", "left_semi")


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image store as files: path, size in bytes and raw content."""
    return image_files.image_store_files(_images(spark, data_dir))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-channel RGB pixel tables; unreadable images are reported in a side table."""
    decoded, rejects = im.decode_images(_images(spark, data_dir))
    write_table(rejects, run_path(spark, "decode_images", "unreadable"))
    return decoded


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs: scaled to [0, 1] and resized with padding to 224 x 224."""
    return im.preprocess_images(_decoded(spark, data_dir))


def augmentation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random augmentation parameters per readable image and epoch (seed 2023, epochs 0-2)."""
    images = _images(spark, data_dir).where(F.col("image.height") > 0)
    return im.augmentation_plan(images)


def augment_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training images with the planned rotation, flips, crop and shear, per epoch.  The pixels are packed: ``im.unpack_pixels`` gives the floats."""
    return im.augment(_training_images(spark, data_dir), im.GEOMETRY, packed=True)


def augment_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training images with the planned brightness, saturation, hue and contrast, per epoch.  The pixels are packed: ``im.unpack_pixels`` gives the floats."""
    return im.augment(_training_images(spark, data_dir), im.COLOR, packed=True)


def augmentation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six review variants of every readable image.  The pixels are packed: ``im.unpack_pixels`` gives the floats."""
    return im.augmentation_variants(_images(spark, data_dir), packed=True)


def class_activation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guided class-activation heat maps per image and layer."""
    return ex.class_activation_map(read_table(spark, data_dir, "activations"))


def overlay_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat maps blended into the photographs at thresholds 0.5 and 0.2, weight 0.6."""
    cam = ex.class_activation_map(read_table(spark, data_dir, "activations"))
    return ex.overlay_heatmaps(_decoded(spark, data_dir), cam)


def explain_gradings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick test examples per class among those with activations, reduce these to heat maps and overlay
    them: by default the first two of each class."""
    manifest = read_table(spark, data_dir, "grade_manifest")
    test = mf.binarize_label(mf.tail_split(manifest, SPLIT_FRACTION)) \
        .where((F.col("split") == "test") & F.col("label").isNotNull())
    names = mf.image_ids_by_name(_images(spark, data_dir)).join(
        read_table(spark, data_dir, "activations").select("image_id").distinct(), "image_id", "left_semi")
    picks = sampling.nth_per_class(test.join(names, "image_name", "left_semi"), ((0, 1), (0, 2), (1, 1), (1, 2)))
    chosen = picks.join(names, "image_name")
    ids = chosen.select("image_id").distinct()
    activations = read_table(spark, data_dir, "activations").join(ids, "image_id", "left_semi")
    decoded = _decoded(spark, data_dir).join(ids, "image_id", "left_semi")
    overlays = ex.overlay_heatmaps(decoded, ex.class_activation_map(activations))
    return chosen.join(overlays, "image_id").select(
        "label", "nth", "row_no", "image_name", "image_id", "layer", "threshold", "n_hot",
        "height", "width", "rgb")


def prepare_grading_examples(spark: SparkSession, data_dir: str, task: str = "binary",
                             size: int = im.TARGET_SIZE) -> DataFrame:
    """Label files and photographs to split, labelled, decoded and resized examples, stored per
    split, with rejects (no image, null grade, unreadable image) and the dataset profile.

    The manifest rows of a photograph come to it before its pixels are prepared, so prepared arrays are never shuffled.
    """
    manifest = read_table(spark, data_dir, "grade_manifest")
    images = _images(spark, data_dir)
    split = mf.tail_split(manifest, SPLIT_FRACTION)
    labelled = (mf.binarize_label(split) if task == "binary"
                else split.withColumn("label", F.col("grade").cast("int")))
    null_grade = labelled.where(F.col("label").isNull()).select(
        "row_no", "csv_name", "image_name", "grade", F.lit("null grade").alias("reason"))
    matched, missing = mf.attach_images(labelled.where(F.col("label").isNotNull()), images)
    rows = matched.join(labelled.select("row_no", "split", "label"), "row_no")
    _, unreadable = im.decode_images(images.join(rows.select("image_id").distinct(), "image_id", "left_semi"))
    bad_image = rows.join(unreadable.select("image_id"), "image_id").select(
        "row_no", "csv_name", "image_name", "grade", F.lit("unreadable image").alias("reason"))
    keys, same = {"row_no": "bigint", "split": "string", "label": "int"}, im.drawn_parameters(F.lit(0), drawn=())
    plans = rows.groupBy("image_id").agg(F.collect_list(F.struct(*[F.col(k).cast(t).alias(k) for k, t in keys.items()], *same)).alias("plans"))
    examples = im.render(images.join(plans, "image_id"), keys, size, rows.count()).select("row_no", "split", "label", "image_id", "height", "width", "pixels")
    base = run_path(spark, "prepare_grading_examples", f"{task}_{size}")
    stored = write_and_read(examples, f"{base}/examples", partition_by=["split"], compression="zstd")
    write_table(null_grade.unionByName(missing.select("row_no", "csv_name", "image_name", "grade",
                                                      "reason")).unionByName(bad_image),
                f"{base}/rejects")
    write_table(mf.dataset_profile(labelled), f"{base}/profile")
    return stored


def prepare_delivery(spark: SparkSession, folder: str, size: int = im.TARGET_SIZE) -> DataFrame:
    """A delivery folder of photographs to split, binarised, decoded and resized examples, stored per split.

    ``folder`` holds ``train.csv`` and ``test.csv`` and the photographs ``images/train/NAME.jpg`` and ``images/test/NAME.jpg`` of the names listed there.
    A label row without a grade, a photograph or a readable photograph gives no example and is stored among the rejects with the reason.  Examples
    are told by label file and line, so reading a folder again gives the same rows.
    """
    folder = folder.rstrip("/")
    listed = label_files.read_label_file(spark, f"{folder}/train.csv").union(label_files.read_label_file(spark, f"{folder}/test.csv"))
    file = F.regexp_extract("path", "/images/([^/]+/[^/]+)$", 1).alias("file")
    files = image_files.scan_image_files(spark, f"{folder}/images").select(file, F.lit(True).alias("found"))
    photographs = image_files.read_image_folder(spark, f"{folder}/images").select(file, "image")
    base = run_path(spark, "prepare_delivery")
    rows = mf.binarize_label(mf.tail_split(listed, SPLIT_FRACTION)).withColumn(
        "file", F.concat(F.regexp_replace("csv_name", "[.]csv$", "/"), "image_name", F.lit(".jpg")))
    rows = write_and_read(rows.join(files, "file", "left"), f"{base}/label_rows")

    keys = {"csv_name": "string", "line_no": "bigint", "image_name": "string", "split": "string", "label": "int"}
    same = im.drawn_parameters(F.lit(0), drawn=())
    plans = (rows.where("found and label is not null").withColumnRenamed("row_no", "line_no")
             .groupBy("file").agg(F.collect_list(F.struct(*keys, *same)).alias("plans")))
    wanted = photographs.join(plans, "file").withColumn("image_id", F.xxhash64("file"))
    pictures = im.render(wanted, keys, size, rows.where("found and label is not null").count())
    examples = write_and_read(pictures.select(*keys, "height", "width", "pixels"), f"{base}/examples", partition_by=["split"], compression="zstd")

    done = examples.select("csv_name", F.col("line_no").alias("row_no"), F.lit(True).alias("done"))
    reason = (F.when(F.col("label").isNull(), "null grade").when(F.col("found").isNull(), "no photograph").otherwise("unreadable photograph"))
    write_table(rows.join(done, ["csv_name", "row_no"], "left").where("done is null")
                .select("csv_name", F.col("row_no").alias("line_no"), "image_name", "grade", reason.alias("reason")), f"{base}/rejects")
    return examples


def prepare_grading_batches(spark: SparkSession, data_dir: str, batch_size: int = sampling.BATCH_SIZE) -> DataFrame:
    """The whole feed of an image model: training examples augmented and shuffled anew in epochs 0 to 2, validation and test examples
    unchanged in file order as epoch 0, all cut into batches (only the last of an epoch may be short)."""
    examples = prepare_grading_examples(spark, data_dir)
    rows = examples.select("row_no", "split", "label", "image_id")
    training = F.col("split") == "train"
    shuffled = sampling.seeded_shuffle(rows.where(training)).join(rows, "row_no")
    in_order = row_index(rows.where(~training).withColumn("_blk", width_block("row_no")), ["split"], ["row_no"], ["_blk"], "position") \
        .withColumn("epoch", F.lit(0)).drop("_blk")
    keys = {"split": "string", "epoch": "int", "batch_no": "bigint", "batch_pos": "int", "row_no": "bigint", "label": "int"}
    schedule = shuffled.unionByName(in_order).withColumns({
        "batch_no": F.floor(F.col("position") / batch_size).cast("bigint"), "batch_pos": F.pmod("position", F.lit(batch_size)).cast("int")})
    # the places of a photograph in the feed come to it, not its pixels to them
    drawn, same = im.drawn_parameters(F.col("epoch")), im.drawn_parameters(F.col("epoch"), drawn=())
    entry = F.struct(*[F.col(k).cast(t).alias(k) for k, t in keys.items()], *[F.when(training, d).otherwise(i).alias(n) for n, d, i in zip(im.IDENTITY, drawn, same)])
    plans = schedule.groupBy("image_id").agg(F.collect_list(entry).alias("plans"))
    return im.render(_images(spark, data_dir).join(plans, "image_id"), keys).select(
        "split", "epoch", "batch_no", "batch_pos", "row_no", "image_id", "label", "pixels")
