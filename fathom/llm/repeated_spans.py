"""Locating long repeated passages by sampled suffixes.

Of all suffixes of the texts, only those are kept that start at a minimiser: the word run with the smallest
hash among its neighbours.  Minimisers depend on the words around them alone, so equal passages keep suffixes at equal
places.  Hashes of the first words of these suffixes are compared; around equal ones, the hashes of all whole windows
are, and overlapping windows that occur earlier make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import shared_windows
from .words import Words, batches, window_hashes


def minimiser_sampler(spacing: int, run: int, n_words: int) -> shared_windows.Sampler:
    """Hashes of the first ``n_words`` words of the suffixes at minimisers: positions whose run of ``run`` words has
    the smallest hash among ``spacing`` neighbouring positions of the text."""
    def sample(words: Words) -> tuple[np.ndarray, np.ndarray]:
        total = len(words.hashes) - run - spacing + 2
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        runs = window_hashes(words.hashes, run)
        blocks = np.lib.stride_tricks.sliding_window_view(runs, spacing)
        # blocks that reach into the next text only add positions, never drop any
        chosen = np.unique(np.arange(total) + blocks.argmin(axis=1))
        hashes, at = words.windows(n_words)
        keep = np.zeros(len(words.hashes), dtype=bool)
        keep[chosen] = True
        return hashes[keep[at]], at[keep[at]]

    return sample


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Every passage of at least ``min_words`` words that a document with a smaller id has too.

    Returns one row for each maximal run of such words: ``id_col`` (as long), ``start`` (its first word, from 0) and ``n_words``.
    Documents without one have no row.  Words
    are runs without ASCII white space, compared as they are.  Null and empty texts and rows without an id
    have no passages; rows that repeat an id count as one document but each report theirs.  Other columns are ignored.
    """
    spacing = max(1, min_words // 3)
    n_first = min_words - spacing + 1
    sample = minimiser_sampler(spacing, min(8, n_first), n_first)
    rows, repeats = shared_windows.repeated_windows(docs, id_col, text_col, min_words, sample, spacing)

    def locate(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            texts = frame.column("text")
            ids, shared = (frame.column(c).to_pylist() for c in ("id", "shared"))
            out = []
            for part in batches(texts):
                words = Words(texts[part].to_pylist())
                inside = shared_windows.covered(words, min_words, shared[part])
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), part.start):
                    edge = np.flatnonzero(np.diff(inside[a:b].astype(np.int8), prepend=0, append=0))
                    out += [(ids[i], s, e - s) for s, e in edge.reshape(-1, 2).tolist()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["id", "start", "n_words"])

    return (rows.join(repeats, "id").select("id", "text", "shared")
            .mapInArrow(locate, "id long, start long, n_words long").withColumnRenamed("id", id_col))
