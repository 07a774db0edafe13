"""Removing passages that an earlier document has too, by anchors at difference-cover positions.

A difference cover of a period holds, for every shift, two members that lie this far apart.  If each
document posts hashes only at word positions whose remainder is in the cover, two equal passages share a
posted anchor within one period, however they are aligned.  For windows of 13 words, that is 3 positions in 7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import shared_windows
from .words import Words, batches

#: Difference covers by their period.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


def cover_sampler(period: int, n_words: int) -> shared_windows.Sampler:
    """Hashes of ``n_words`` words at the cover positions of each text."""
    inside = np.isin(np.arange(period), COVERS[period])

    def sample(words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = words.windows(n_words)
        first = words.first[np.searchsorted(words.first, at, side="right") - 1]
        keep = inside[(at - first) % period]
        return hashes[keep], at[keep]

    return sample


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           n_words: int = 13) -> DataFrame:
    """Remove every word that lies in a window of ``n_words`` words which a document with a smaller id has too.

    Returns ``id_col`` (as long), the kept words joined by one space as ``text``, ``n_words`` (before) and ``n_removed``,
    one row for each input row.  Words are runs without ASCII white space, compared as they are; windows
    are judged on the input, so the first document keeps its passage.  A null text has no words.  Rows
    without an id keep all words and are compared with nothing; rows that repeat an id count as one document.
    Other columns are ignored.
    """
    period = max(p for p in COVERS if n_words - p + 1 >= n_words / 2)
    sample = cover_sampler(period, n_words - period + 1)
    rows, repeats = shared_windows.repeated_windows(docs, id_col, text_col, n_words, sample, period)

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            column, shared = frame.column("text"), frame.column("shared").to_pylist()
            left, before, removed = [], [], []
            for part in batches(column):
                texts, known = column[part].to_pylist(), shared[part]
                own = [i for i, k in enumerate(known) if k]
                words = Words([texts[i] for i in own])
                gone = shared_windows.covered(words, n_words, [known[i] for i in own])
                mark = {i: gone[a:b] for i, a, b in zip(own, words.first[:-1], words.first[1:])}
                for i, text in enumerate(texts):
                    each = (text or "").encode("utf-8", "replace").split()
                    before.append(len(each))
                    if i in mark:
                        each = [w for w, g in zip(each, mark[i].tolist()) if not g]
                    removed.append(before[-1] - len(each))
                    left.append(b" ".join(each))
            yield pa.RecordBatch.from_arrays(
                [frame.column("id"), pa.array(left, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "text", "n_words", "n_removed"])

    # the same filter as in the search, so that one shuffle of the texts serves both
    joined = rows.where("id is not null").join(repeats, "id", "left")
    nameless = rows.where("id is null").withColumn("shared", F.lit(None).cast("binary"))
    left = [part.mapInArrow(cut, "id long, text string, n_words long, n_removed long") for part in (joined, nameless)]
    return left[0].unionByName(left[1]).withColumnRenamed("id", id_col)
