"""Sensor-sequence preparation: align, label, concatenate, normalise, window and split.

Recordings are keyed by ``exp_id`` and sample position ``pos``.  One recording may be far longer
than the others, so nothing here partitions by the recording alone.  Samples are hash-partitioned
by ``(exp_id, pos_bin)`` with ``pos_bin = floor(pos / POS_BIN_WIDTH)``; the interval join runs on
that key, and step numbers and per-recording statistics come from one small row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators.ranking import row_index

CHANNELS = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z"]
SENSORS = {"acc": ["acc_x", "acc_y", "acc_z"], "gyro": ["gyro_x", "gyro_y", "gyro_z"]}

# Positions per bin of a recording: the unit of parallelism for a long recording.
POS_BIN_WIDTH = 1 << 16

SAMPLES_PER_TASK = 1 << 19

# Default activity classes (1-12) and the default experiment-id ranges of the three splits.
ACTIVITY_IDS = (1, 12)
SPLIT_RANGES = [(1, 43, "train"), (44, 55, "test")]
SPLIT_DEFAULT = "val"

WINDOW_LENGTH = 250
WINDOW_SHIFT = 125


def pos_bin(pos: str | Column = "pos", width: int = POS_BIN_WIDTH) -> Column:
    col = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(col / F.lit(width)).cast("bigint")


def _with_bin(df: DataFrame, width: int = POS_BIN_WIDTH) -> DataFrame:
    return df if "pos_bin" in df.columns else df.withColumn("pos_bin", pos_bin("pos", width))


# ---------------------------------------------------------------------------------------------
# Alignment and labelling
# ---------------------------------------------------------------------------------------------

def tasks_for(readings: DataFrame) -> int | None:
    """How many tasks readings should be dealt to if little more than their positions is used.  Such narrow rows are tiny when compressed, so adaptive
    execution, which goes by bytes, would leave tens of millions of them to one task.  None for a table small enough for it to decide."""
    tasks = readings.count() // SAMPLES_PER_TASK
    return max(tasks, int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if tasks > 1 else None


def align_sensors(readings: DataFrame, keep_bin: bool = False,
                  width: int = POS_BIN_WIDTH, tasks: int | None = None) -> DataFrame:
    """Pair accelerometer and gyroscope samples by ``(exp_id, pos)`` into six-channel rows.

    Copies of a sample (equal ``exp_id, sensor, pos``) count once; a position seen by either
    sensor gives a row and the missing sensor's channels are null.  One shuffle, keyed by
    ``(exp_id, pos_bin)`` so that later interval joins reuse it.
    """
    binned = readings.select("exp_id", "user_id", "sensor", "pos", "x", "y", "z",
                             pos_bin("pos", width).alias("pos_bin"))
    picks = []
    for sensor, names in SENSORS.items():
        is_sensor = F.col("sensor") == F.lit(sensor)
        for axis, name in zip(("x", "y", "z"), names):
            picks.append(F.max(F.when(is_sensor, F.col(axis))).alias(name))
    aligned = (binned.repartition(*([tasks] if tasks else []), "exp_id", "pos_bin")
               .groupBy("exp_id", "pos_bin", "pos")
               .agg(F.max("user_id").alias("user_id"), *picks))
    cols = ["exp_id", "user_id", "pos", *CHANNELS] + (["pos_bin"] if keep_bin else [])
    return aligned.select(*cols)


def clean_intervals(segments: DataFrame, act_range: tuple[int, int] = ACTIVITY_IDS) -> DataFrame:
    """Usable labelled intervals: a line repeating an earlier ``(exp_id, act_id, seg_start,
    seg_end)`` counts once under its smallest ``seg_no``; unknown activities and reversed
    intervals are dropped."""
    lo, hi = act_range
    return (segments
            .where(F.col("act_id").between(lo, hi) & (F.col("seg_start") <= F.col("seg_end")))
            .groupBy("exp_id", "act_id", "seg_start", "seg_end")
            .agg(F.min("seg_no").alias("seg_no"), F.min("user_id").alias("user_id"))
            .select("seg_no", "exp_id", "user_id", "act_id", "seg_start", "seg_end"))


def _binned_intervals(intervals: DataFrame, samples: DataFrame, inclusive_end: bool,
                      width: int) -> DataFrame:
    """One row per interval and position bin that it overlaps, within the bins that its recording has."""
    extent = samples.groupBy("exp_id").agg(F.min("pos_bin").alias("_lo"), F.max("pos_bin").alias("_hi"))
    last = F.col("seg_end") if inclusive_end else F.col("seg_end") - 1
    first_bin = F.greatest(pos_bin(F.col("seg_start"), width), "_lo")
    last_bin = F.least(pos_bin(last, width), "_hi")
    nonempty = F.col("seg_start") <= last
    return (intervals.where(nonempty).join(extent, "exp_id").where(first_bin <= last_bin)
            .select("exp_id", "seg_no", "act_id", "seg_start", "seg_end",
                    F.explode(F.sequence(first_bin, last_bin)).alias("pos_bin")))


def label_by_interval(samples: DataFrame, segments: DataFrame, keep_bin: bool = False,
                      width: int = POS_BIN_WIDTH) -> DataFrame:
    """Label samples inside intervals ``seg_start <= pos < seg_end``.

    Unlabelled samples are dropped and a sample inside two intervals appears once per interval.
    The range join is an equi-join on ``(exp_id, pos_bin)`` plus the range predicate, so a long
    recording is spread over many keys.
    """
    binned = _with_bin(samples, width)
    bins = _binned_intervals(clean_intervals(segments), binned, inclusive_end=False, width=width)
    s = binned.alias("s")
    i = bins.alias("i")
    joined = s.join(i, (F.col("s.exp_id") == F.col("i.exp_id"))
                    & (F.col("s.pos_bin") == F.col("i.pos_bin"))
                    & (F.col("s.pos") >= F.col("i.seg_start"))
                    & (F.col("s.pos") < F.col("i.seg_end")))
    cols = [F.col("s.exp_id").alias("exp_id"), F.col("i.seg_no").alias("seg_no"),
            F.col("s.pos").alias("pos"), (F.col("i.act_id") - 1).cast("int").alias("label"),
            *[F.col(f"s.{c}").alias(c) for c in CHANNELS]]
    if keep_bin:
        cols.append(F.col("s.pos_bin").alias("pos_bin"))
    return joined.select(*cols)


def label_timeline(samples: DataFrame, segments: DataFrame, fill: int = -1,
                   width: int = POS_BIN_WIDTH, keep_bin: bool = False) -> DataFrame:
    """Label every sample with the interval ``seg_start <= pos <= seg_end`` of largest
    ``seg_no`` covering it, or ``fill`` when none does.  The aggregation after the join is
    keyed by a superset of the join key, so it needs no second shuffle."""
    binned = _with_bin(samples, width)
    bins = _binned_intervals(clean_intervals(segments), binned, inclusive_end=True, width=width)
    s = binned.alias("s")
    i = bins.alias("i")
    joined = s.join(i, (F.col("s.exp_id") == F.col("i.exp_id"))
                    & (F.col("s.pos_bin") == F.col("i.pos_bin"))
                    & (F.col("s.pos") >= F.col("i.seg_start"))
                    & (F.col("s.pos") <= F.col("i.seg_end")), "left")
    labelled = (joined.groupBy(F.col("s.exp_id").alias("exp_id"),
                               F.col("s.pos_bin").alias("pos_bin"),
                               F.col("s.pos").alias("pos"))
                .agg(F.max_by(F.col("i.act_id"), F.col("i.seg_no")).alias("act_id"),
                     *[F.any_value(F.col(f"s.{c}")).alias(c) for c in CHANNELS]))
    label = F.coalesce((F.col("act_id") - 1).cast("int"), F.lit(fill)).alias("label")
    return labelled.select("exp_id", "pos", label, *CHANNELS, *(["pos_bin"] if keep_bin else []))


def assemble_features(labelled: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One ``array<double>`` of the channels beside the zero-based label."""
    return labelled.select("exp_id", "seg_no", "pos",
                           F.array(*[F.col(c).cast("double") for c in channels]).alias("features"),
                           F.col("label").cast("int").alias("label"))


# ---------------------------------------------------------------------------------------------
# Concatenation and normalisation
# ---------------------------------------------------------------------------------------------

def concat_segments(labelled: DataFrame, width: int = POS_BIN_WIDTH) -> DataFrame:
    """Number each experiment's labelled samples 0, 1, 2, ... as ``step`` in ``(seg_no, pos)``
    order, joining the intervals end to end.  Blocks of ``(seg_no, pos_bin)`` keep every window
    sort bounded, whatever the length of a recording."""
    staged = _with_bin(labelled, width)
    ranked = row_index(staged, ["exp_id"], ["seg_no", "pos"], ["seg_no", "pos_bin"], "step")
    return ranked.select("exp_id", "step", "seg_no", "pos", "label", *CHANNELS)


def _block_statistics(rows: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Per block of an experiment: its steps before the block, all its steps, and each channel's mean and sample deviation over
    the experiment (null where fewer than two values differ).  The rows are aggregated once; all else works on one row per block."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in CHANNELS:
        aggs += [F.count(c).alias(f"_n_{c}"), F.avg(c).alias(f"_a_{c}"), (F.var_pop(c) * F.count(c)).alias(f"_q_{c}"),
                 F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    experiment = Window.partitionBy("exp_id")
    before = experiment.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    means = [F.try_divide(F.sum(F.col(f"_n_{c}") * F.col(f"_a_{c}")).over(experiment), F.sum(f"_n_{c}").over(experiment)).alias(f"_m_{c}")
             for c in CHANNELS]
    centred = rows.groupBy("exp_id", *blocks).agg(*aggs).select(
        "*", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(experiment).alias("n_steps"), *means)
    deviations = []
    for c in CHANNELS:
        offset = F.col(f"_a_{c}") - F.col(f"_m_{c}")
        squares = F.sum(F.col(f"_q_{c}") + F.col(f"_n_{c}") * offset * offset).over(experiment)
        varies = F.max(f"_hi_{c}").over(experiment) > F.min(f"_lo_{c}").over(experiment)
        deviations.append(F.when(varies, F.sqrt(F.try_divide(squares, F.sum(f"_n_{c}").over(experiment) - 1))).alias(f"_s_{c}"))
    return centred.select("exp_id", *blocks, "_before", "n_steps", *[f"_m_{c}" for c in CHANNELS], *deviations)


def _normalised() -> list[Column]:
    return [F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")).cast("double").alias(c) for c in CHANNELS]


def zscore(steps: DataFrame, width: int = POS_BIN_WIDTH) -> DataFrame:
    """``(x - mean) / sample deviation`` per experiment and channel over all its steps; null where ``x`` is null, where the
    deviation is 0 or where the channel has fewer than two values."""
    binned = steps.withColumn("_bin", pos_bin("step", width))
    others = [c for c in steps.columns if c not in CHANNELS]
    return binned.join(_block_statistics(binned, ["_bin"]), ["exp_id", "_bin"]).select(*others, *_normalised())


def normalised_steps(rows: DataFrame, order: Sequence[str] = ("seg_no", "pos"), blocks: Sequence[str] = ("seg_no", "pos_bin"),
                     width: int = POS_BIN_WIDTH) -> DataFrame:
    """``concat_segments`` and ``zscore`` in one pass: samples numbered as ``step`` in ``order``, their channels normalised,
    and the experiment's number of steps.  Numbers and statistics reach the samples in one join by block, which also
    spreads a long recording over many tasks."""
    binned = _with_bin(rows, width)
    keys = ["exp_id", *blocks]
    step = F.col("_before") + F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    others = [c for c in rows.columns if c not in CHANNELS and c != "exp_id"]
    return (binned.join(_block_statistics(binned, blocks), keys)
            .select("exp_id", step.cast("bigint").alias("step"), *others, "n_steps", *_normalised()))


def select_recording(steps: DataFrame, exp_id: int = 50) -> DataFrame:
    """Keep one experiment; the predicate is pushed down to the scan."""
    return steps.where(F.col("exp_id") == F.lit(exp_id))


# ---------------------------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------------------------

def window_steps(steps: DataFrame, length: int = WINDOW_LENGTH,
                 shift: int = WINDOW_SHIFT) -> DataFrame:
    """Long form of the sliding windows: one row per (window, step), before completeness is
    checked.  Step ``t`` belongs to windows ``ceil((t - length + 1) / shift)`` to
    ``floor(t / shift)``."""
    if length <= 0 or shift <= 0:
        raise ValueError("window length and shift must be positive")
    t = F.col("step")
    first = F.greatest(F.ceil((t - F.lit(length - 1)) / F.lit(shift)), F.lit(0)).cast("bigint")
    last = F.floor(t / F.lit(shift)).cast("bigint")
    ids = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return steps.withColumn("win_no", F.explode(ids))


def _pack_windows(long_form: DataFrame, length: int) -> DataFrame:
    entry = F.struct(F.col("step"), F.array(*[F.col(c) for c in CHANNELS]).alias("f"),
                     F.col("label").alias("l"))
    grouped = (long_form.groupBy("exp_id", "win_no")
               .agg(F.array_sort(F.collect_list(entry)).alias("_w"))
               .where(F.size("_w") == F.lit(length)))
    return grouped.select("exp_id", "win_no",
                          F.transform("_w", lambda e: e["f"]).alias("features"),
                          F.transform("_w", lambda e: e["l"]).alias("labels"))


def sliding_windows(steps: DataFrame, length: int = WINDOW_LENGTH,
                    shift: int = WINDOW_SHIFT) -> DataFrame:
    """Full windows of ``length`` steps every ``shift`` steps, never across experiments, with the
    per-step features and labels in step order.  Steps are consecutive from 0, so a window is
    complete exactly when it gathered ``length`` steps."""
    return _pack_windows(window_steps(steps, length, shift), length)


def n_full_windows(n_steps: str | Column = "n_steps", length: int = WINDOW_LENGTH, shift: int = WINDOW_SHIFT) -> Column:
    """How many full sliding windows a recording of ``n_steps`` has."""
    n = F.col(n_steps) if isinstance(n_steps, str) else n_steps
    return F.when(n >= length, F.floor((n - length) / shift) + 1).otherwise(0).cast("bigint")


def windows_holding(length: int = WINDOW_LENGTH, shift: int = WINDOW_SHIFT) -> Column:
    """How many full sliding windows hold a step (``step`` of ``n_steps``), without building them."""
    t = F.col("step")
    first, last = F.greatest(F.ceil((t - (length - 1)) / shift), F.lit(0)), F.least(F.floor(t / shift), n_full_windows(length=length, shift=shift) - 1)
    return F.greatest(last - first + 1, F.lit(0)).cast("int")


def listed_windows(labelled: DataFrame, length: int = WINDOW_LENGTH, shift: int = WINDOW_SHIFT) -> DataFrame:
    """``exp_id`` and ``win_no`` of every sliding window, from the number of each experiment's labelled samples alone."""
    counts = labelled.groupBy("exp_id").agg(n_full_windows(F.count("*"), length, shift).alias("n")).where("n > 0")
    return counts.select("exp_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("win_no"))


def profile_steps(steps: DataFrame, length: int = WINDOW_LENGTH, shift: int = WINDOW_SHIFT) -> DataFrame:
    """``window_profile`` of the sliding windows over steps (``exp_id``, ``step``, ``n_steps``, ``label``), from how many windows hold each step."""
    new = F.when(F.col("step") == 0, n_full_windows(length=length, shift=shift)).otherwise(0)
    counts = (split_by_key_range(steps).groupBy("split", "label")
              .agg(F.sum(windows_holding(length, shift)).alias("n"), F.sum(new).alias("n_windows")))
    entries = F.collect_list(F.when(F.col("n") > 0, F.struct("label", "n")))
    return (counts.groupBy("split").agg(F.sum("n_windows").alias("n_windows"), F.sum("n").alias("n_steps"), F.map_from_entries(entries).alias("step_counts"))
            .where("n_windows > 0").select("split", "n_windows", "n_steps", F.size("step_counts").alias("n_classes"), "step_counts",
                                           F.array(F.lit(length), F.lit(len(CHANNELS))).alias("window_shape")))


def covering_windows(steps: DataFrame, length: int = WINDOW_LENGTH, shift: int = WINDOW_SHIFT) -> DataFrame:
    """Windows that leave no step out: one every ``shift`` steps while they fit and, if steps are left over, one that ends at the
    last step.  Takes rows of ``normalised_steps``; experiments shorter than a window give nothing."""
    t, last = F.col("step"), F.col("n_steps") - length
    first = F.greatest(F.ceil((t - (length - 1)) / shift), F.lit(0)).cast("bigint")
    final = F.least(F.floor(t / shift), F.floor(last / shift)).cast("bigint")
    none = F.array().cast("array<bigint>")
    regular = F.when(first <= final, F.transform(F.sequence(first, final), lambda k: k * shift)).otherwise(none)
    closing = F.when((last % shift != 0) & (t >= last), F.array(last)).otherwise(none)
    entry = F.struct("step", "pos", F.array(*CHANNELS).alias("f"))
    return (steps.where(last >= 0).withColumn("win_start", F.explode(F.concat(regular, closing)))
            .groupBy("exp_id", "win_start").agg(F.array_sort(F.collect_list(entry)).alias("_w"))
            .select("exp_id", "win_start", F.col("_w.pos").alias("positions"), F.col("_w.f").alias("features")))


def tumbling_windows(steps: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Non-overlapping windows of ``length`` steps; the incomplete tail is dropped."""
    long_form = steps.withColumn("win_no", F.floor(F.col("step") / F.lit(length)).cast("bigint"))
    return _pack_windows(long_form, length)


def window_channel_summary(steps: DataFrame, length: int = WINDOW_LENGTH,
                           shift: int = WINDOW_SHIFT) -> DataFrame:
    """Mean and maximum of each channel and the number of distinct labels per full sliding
    window, aggregated straight from the long form without building the arrays."""
    aggs = ([F.avg(c).alias(f"mean_{c}") for c in CHANNELS]
            + [F.max(c).cast("double").alias(f"max_{c}") for c in CHANNELS]
            + [F.count_distinct("label").cast("int").alias("n_labels"),
               F.count(F.lit(1)).alias("_n")])
    summary = (window_steps(steps, length, shift).groupBy("exp_id", "win_no").agg(*aggs)
               .where(F.col("_n") == F.lit(length)))
    return summary.drop("_n")


def split_by_key_range(df: DataFrame, key: str = "exp_id",
                       ranges: Sequence[tuple[int, int, str]] = SPLIT_RANGES,
                       default: str = SPLIT_DEFAULT, out: str = "split") -> DataFrame:
    """Assign ``out`` from inclusive ranges of ``key``; everything else gets ``default``."""
    expr = None
    for lo, hi, name in ranges:
        cond = F.col(key).between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def concat_datasets(windows: DataFrame) -> DataFrame:
    """Number the windows of each split: ``source_no`` ranks experiments by id within the split
    and ``seq_no`` is the position in ``(source_no, win_no)`` order.  Windows of an experiment are
    numbered 0..k-1, so only a per-experiment count table (one row per experiment) is ranked."""
    per_exp = windows.groupBy("split", "exp_id").agg(F.count(F.lit(1)).alias("_n"))
    in_split = Window.partitionBy("split").orderBy("exp_id")
    before = in_split.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_exp.select("split", "exp_id",
                             (F.row_number().over(in_split) - 1).cast("bigint").alias("source_no"),
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (windows.join(offsets, ["split", "exp_id"])
            .select("split", "source_no",
                    (F.col("_offset") + F.col("win_no")).cast("bigint").alias("seq_no"),
                    "exp_id", "win_no"))


def window_profile(windows: DataFrame, length: int = WINDOW_LENGTH,
                   n_channels: int = len(CHANNELS)) -> DataFrame:
    """Per split: windows, steps, classes and per-label step counts (overlapping windows count a
    step twice), with the window tensor shape."""
    counts = (windows.select("split", F.explode("labels").alias("label"))
              .groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")))
    per_split = counts.groupBy("split").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("step_counts"),
        F.count(F.lit(1)).cast("int").alias("n_classes"))
    sizes = windows.groupBy("split").agg(F.count(F.lit(1)).alias("n_windows"))
    return (sizes.join(per_split, "split", "left")
            .select("split", "n_windows",
                    (F.col("n_windows") * F.lit(length)).cast("bigint").alias("n_steps"),
                    F.coalesce("n_classes", F.lit(0)).alias("n_classes"),
                    "step_counts",
                    F.array(F.lit(length), F.lit(n_channels)).alias("window_shape")))


# ---------------------------------------------------------------------------------------------
# Timeline runs
# ---------------------------------------------------------------------------------------------

def label_runs(timeline: DataFrame, unlabelled: int = -1,
               width: int = POS_BIN_WIDTH) -> DataFrame:
    """Maximal runs of one label along consecutive positions, as ``[run_start, run_end)``.

    Runs are first found within each bin of positions, where a window over the samples is bounded.  A run that touches its bin's edge may go on in the next
    bin; only these, at most two per bin, are then joined along the recording.
    """
    rows = _with_bin(timeline, width).select("exp_id", "pos_bin", "pos", "label").where(
        (F.col("label") != unlabelled) & F.col("exp_id").isNotNull() & F.col("pos").isNotNull())
    # the position and the rank among the label's positions rise together as long as a run lasts
    island = F.col("pos") - F.dense_rank().over(Window.partitionBy("exp_id", "pos_bin", "label").orderBy("pos"))
    parts = (rows.withColumn("_island", island).groupBy("exp_id", "pos_bin", "label", "_island")
             .agg(F.min("pos").alias("first"), (F.max("pos") + 1).alias("end")))
    at_edge = (F.pmod("first", F.lit(width)) == 0) | (F.pmod("end", F.lit(width)) == 0)
    near = Window.partitionBy("exp_id", "label", "_among").orderBy("first")
    begins = F.coalesce(F.lag("end").over(near) != F.col("first"), F.lit(True)).cast("int")
    return (parts.withColumn("_among", F.when(~at_edge, F.col("pos_bin"))).withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(near))
            .groupBy("exp_id", "label", "_among", "_run").agg(F.min("first").alias("run_start"), F.max("end").alias("run_end"))
            .select("exp_id", "label", "run_start", "run_end"))
