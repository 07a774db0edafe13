"""Word windows that occur in several documents, in two steps.

First only sampled positions are compared: each posts a hash of the few words after it, chosen so that
any two documents with a common window post a common hash.  Documents with such a hash then post the
hashes of their whole windows around it, which settles what they really share.

Hashes meet in buckets.  Each task first merges what it has read, so a passage of a third of the corpus
enters its bucket once for each task, not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import groups
from .words import Words, batches, mix

_FLUSH = 1_000_000
_POSTS = "settled boolean, bucket int, hashes binary, ids binary"
_FOUND = "bucket int, ids binary, hashes binary"

#: Takes the words of a batch and gives hashes to compare and the word at which each starts.
Sampler = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))
    return start, np.diff(start, append=len(sorted_values))


def _compare(hashes: np.ndarray, ids: np.ndarray, later_only: bool):
    """Sort by hash and compare neighbours.  Gives the entries (hash, id) that share their hash with
    another id, or only those whose hash a smaller id has too, and the first entry of each hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    start, length = _runs(hashes)
    first, last = np.repeat(ids[start], length), np.repeat(ids[start + length - 1], length)
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])
    hit = new & ((ids > first) if later_only else (first < last))
    return (hashes[hit], ids[hit]), (hashes[start], ids[start])


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: neighbouring ids and sorted hashes share theirs, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(parts: list[bytes], kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, dtype=np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for p in parts])


def _split(bucket: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """One tuple (bucket, bytes of each value) for every bucket."""
    if len(bucket):
        order = np.argsort(bucket, kind="stable")
        start, length = _runs(bucket[order])
        values = [v[order] for v in values]
        for a, n in zip(start.tolist(), length.tolist()):
            yield int(bucket[order[a]]), *(_packed(v[a:a + n]) for v in values)


def _bucket(values: np.ndarray, n: int) -> np.ndarray:
    return (mix(values.astype(np.uint64)) % np.uint64(n)).astype(np.int32)


def _frame(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"settled": pa.bool_(), "bucket": pa.int32(), "id": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, zip(*rows))], names)


def _find(posts: DataFrame, later_only: bool, buckets: int) -> DataFrame:
    """Per document, the hashes that it shares."""
    def judge(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            hashes, ids = (_unpacked([r[i] for r in held], t) for i, t in ((0, "<u8"), (1, "<i8")))
            (hashes, ids), _ = _compare(hashes, ids, later_only)
            if rows := list(_split(_bucket(ids, buckets), ids, hashes)):
                yield _frame(rows, ["bucket", "ids", "hashes"])

        now, held = None, []
        for frame in frames:
            for settled, bucket, hashes, ids in zip(*(c.to_pylist() for c in frame.columns)):
                if settled:
                    yield _frame([(bucket, ids, hashes)], ["bucket", "ids", "hashes"])
                    continue
                if bucket != now and held:
                    yield from settle(held)
                    held = []
                now = bucket
                held.append((hashes, ids))
        if held:
            yield from settle(held)

    def gather(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents(held: list[tuple]) -> pa.RecordBatch:
            ids, hashes = (_unpacked([r[i] for r in held], t) for i, t in ((0, "<i8"), (1, "<u8")))
            order = np.lexsort((hashes, ids))
            ids, hashes = ids[order], hashes[order]
            start, length = _runs(ids)
            return _frame([(int(ids[a]), hashes[a:a + n].tobytes())
                           for a, n in zip(start.tolist(), length.tolist())], ["id", "shared"])

        for _, rows in groups(frames):
            yield documents(rows)

    return (posts.repartition("bucket").sortWithinPartitions("settled", "bucket").mapInArrow(judge, _FOUND)
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, "id long, shared binary"))


def _post(rows: DataFrame, sample: Callable, later_only: bool, buckets: int) -> DataFrame:
    """``sample`` takes the words of some texts and, if there, what is already known of each."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            known, open_ = _compare(*(np.concatenate(c) for c in zip(*held)), later_only)
            hashes, ids = known
            out = [(True, bucket, h, i) for bucket, h, i in _split(_bucket(ids, buckets), hashes, ids)]
            hashes, ids = open_
            out += [(False, bucket, h, i) for bucket, h, i in
                    _split(_bucket(hashes, buckets), hashes, ids)]
            if out:
                yield _frame(out, ["settled", "bucket", "hashes", "ids"])

        held, size = [], 0
        for frame in frames:
            frame = frame.filter(frame.column("id").is_valid())
            ids, texts = np.asarray(frame.column("id")), frame.column("text")
            known = frame.column("shared").to_pylist() if "shared" in frame.schema.names else None
            for part in batches(texts):
                words = Words(texts[part].to_pylist())
                hashes, at = sample(words) if known is None else sample(words, known[part])
                if len(at):
                    held.append((hashes, ids[part][np.searchsorted(words.first, at, side="right") - 1]))
                    size += len(at)
                if size > _FLUSH:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return rows.mapInArrow(run, _POSTS)


def near_known(words: Words, known: list[bytes], sample: Sampler, reach: int) -> np.ndarray:
    """For each word, whether one of the text's known hashes starts at it or up to ``reach`` - 1 words later."""
    hashes, at = sample(words)
    owner = np.searchsorted(words.first, at, side="right") - 1
    bound = np.searchsorted(owner, np.arange(len(known) + 1))
    step = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    for i, shared in enumerate(known):
        own = slice(bound[i], bound[i + 1])
        hit = at[own][np.isin(hashes[own], np.frombuffer(shared or b"", dtype="<u8"))]
        np.add.at(step, np.maximum(hit - reach + 1, words.first[i]), 1)
        np.add.at(step, hit + 1, -1)
    return np.cumsum(step)[:-1] > 0


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, n: int, sample: Sampler,
                     reach: int) -> tuple[DataFrame, DataFrame]:
    """The rows (``id``, ``text``), and for each ``id`` the hashes of its windows of ``n`` words that a document
    with a smaller id has too (``shared``, packed integers in order).

    Every window of ``n`` words must have a sampled hash among its first ``reach`` words, and equal windows an
    equal one there.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def whole_windows(words: Words, known: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = words.windows(n)
        near = near_known(words, known, sample, reach)[at] if len(at) else np.empty(0, dtype=bool)
        return hashes[near], at[near]

    suspects = _find(_post(rows, sample, False, buckets), False, buckets)
    closer = rows.join(suspects, "id")
    return rows, _find(_post(closer, whole_windows, True, buckets), True, buckets)


def covered(words: Words, n: int, shared: list[bytes | None]) -> np.ndarray:
    """Which words lie in a shared window."""
    hashes, at = words.windows(n)
    step = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    owner = np.searchsorted(words.first, at, side="right") - 1
    bound = np.searchsorted(owner, np.arange(len(shared) + 1))
    for i, blob in enumerate(shared):
        if blob:
            known, own = np.frombuffer(blob, dtype="<u8"), slice(bound[i], bound[i + 1])
            place = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
            start = at[own][known[place] == hashes[own]]
            step[start] += 1
            step[start + n] -= 1
    return np.cumsum(step)[:-1] > 0
