"""Array column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_index(scores: Column, expected_len: Column | int | None = None) -> Column:
    """Zero-based index of the largest element, the lowest index winning a tie.

    Null when the array is null, holds a null or NaN, or (when ``expected_len`` is given) has
    another length.
    """
    valid = scores.isNotNull() & ~F.exists(scores, lambda x: x.isNull() | F.isnan(x))
    if expected_len is not None:
        length = expected_len if isinstance(expected_len, Column) else F.lit(expected_len)
        valid = valid & (F.size(scores) == length)
    else:
        valid = valid & (F.size(scores) > 0)
    index = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    return F.when(valid, index)


def channel_vector(*channels: str) -> Column:
    """Pack channel columns into one ``array<double>``; a null channel stays a null element."""
    return F.array(*[F.col(c).cast("double") for c in channels])
