"""Ranks and running sums that never put a whole group into one task.

A window with ``partitionBy(group)`` sorts the whole group in one task.  When one group may hold
a third of all rows (one very long recording, one of two classes, one label file) that task is
the whole job.  These helpers split each group into *blocks*, chosen by the caller so that block
order agrees with row order (every row of a lower block sorts before every row of a higher one):

1. total per ``(group, block)``: a small table, aggregated map-side;
2. exclusive prefix sum of those totals over the blocks of a group: a window over the small
   table only;
3. the same window within ``(group, block)``, a bounded slice, plus the block's offset.

Good blocks are ``floor(key / width)`` for a unique integer key, the top bits of a uniform hash,
or approximate quantiles of any numeric key (``quantile_block``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block width for unique integer keys such as a position or a line number.
BLOCK_WIDTH = 1 << 16


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def exclusive_running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                          blocks: Sequence[str], value: str | Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that sort before this
    one by ``order`` (zero for the first).  ``blocks`` are columns of ``df`` that agree with
    ``order``."""
    value_col = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_rs_value", value_col)
    keys = [*group, *blocks]
    totals = staged.groupBy(*keys).agg(F.sum("_rs_value").alias("_rs_total"))
    before_block = (Window.partitionBy(*group).orderBy(*blocks)
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, F.coalesce(F.sum("_rs_total").over(before_block),
                                              F.lit(0)).alias("_rs_offset"))
    within = (Window.partitionBy(*keys).orderBy(*_cols(order))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (staged.join(offsets, keys)
            .withColumn(out, F.col("_rs_offset")
                        + F.coalesce(F.sum("_rs_value").over(within), F.lit(0)))
            .drop("_rs_value", "_rs_offset"))


def row_index(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
              blocks: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the zero-based position of each row within ``group`` by ``order``, which must
    be unique within the group."""
    keys = [*group, *blocks]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ri_count"))
    before_block = (Window.partitionBy(*group).orderBy(*blocks)
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, F.coalesce(F.sum("_ri_count").over(before_block),
                                              F.lit(0)).alias("_ri_offset"))
    within = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.join(offsets, keys)
            .withColumn(out, (F.col("_ri_offset") + F.row_number().over(within) - 1)
                        .cast("bigint"))
            .drop("_ri_offset"))


def width_block(key: str | Column, width: int = BLOCK_WIDTH) -> Column:
    """``floor(key / width)``: at most ``width`` rows per block for a unique integer key."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.floor(key_col / F.lit(width)).cast("bigint")


def quantile_block(df: DataFrame, group: Sequence[str], key: str, out: str,
                   n_blocks: int = 256, accuracy: int = 10000) -> DataFrame:
    """Add ``out``: which of about ``n_blocks`` approximate-quantile ranges of ``key`` (per
    ``group``) the row falls in.  Equal keys share a block and block order follows key order;
    each range holds about ``1 / n_blocks`` of the rows apart from ties."""
    probs = [i / n_blocks for i in range(1, n_blocks)]
    bounds = df.groupBy(*group).agg(
        F.percentile_approx(F.col(key), probs, accuracy).alias("_qb_bounds"))
    k = F.col(key)
    return (df.join(bounds, list(group))
            .withColumn(out, F.size(F.filter("_qb_bounds", lambda b: b < k)).cast("int"))
            .drop("_qb_bounds"))
