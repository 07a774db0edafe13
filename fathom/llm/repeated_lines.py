"""Lines that many documents share, found with two Bloom filters.

The first pass fills one filter with the line keys seen in some document and a second one with
those seen again.  In the next pass only lines that the second filter knows are shuffled, to count
their documents exactly.  Lines of one document alone, nearly all of a corpus, never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART_BITS = 1 << 19  # filters travel and merge in parts of this size


def line_keys(text: str | None) -> list[bytes]:
    """Each line without white space at its ends and with A-Z in lower case; bytes methods treat
    only ASCII letters and ASCII white space."""
    return [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _digests(text: str | None, min_chars: int) -> list[bytes]:
    """The distinct digests of the lines that count."""
    return [xxhash.xxh3_128_digest(k) for k in set(line_keys(text))
            if k and (min_chars <= 1 or len(k.decode("utf-8", "replace")) >= min_chars)]


def _slots(digests: list[bytes], bits: int) -> np.ndarray:
    """Two places in the filter for each digest."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2) & np.uint64(bits - 1)


class _Filters:
    """Once-seen and twice-seen filter of what one task has read."""

    def __init__(self, bits: int):
        self.once, self.twice = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)

    def add(self, slots: np.ndarray) -> None:
        """``slots`` may hold a digest several times, once for each document."""
        unique, count = np.unique(slots, axis=0, return_counts=True)
        again = unique[(count > 1) | self.once[unique].all(axis=1)]
        self.twice[again] = True
        self.once[unique] = True


def repeat_filter(docs: DataFrame, text_col: str, min_chars: int, bits: int) -> np.ndarray:
    """Packed bits of the twice-seen filter over all documents."""
    def fill(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _Filters(bits)
        for frame in frames:
            found: list[bytes] = []
            for text in frame.column(0):
                found += _digests(text.as_py(), min_chars)
                if len(found) > 200_000:
                    filters.add(_slots(found, bits))
                    found = []
            if found:
                filters.add(_slots(found, bits))
        for part, at in enumerate(range(0, bits, _PART_BITS)):
            once = filters.once[at:at + _PART_BITS]
            if once.any():
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "once": [np.packbits(once).tobytes()],
                    "twice": [np.packbits(filters.twice[at:at + _PART_BITS]).tobytes()]})

    def merge(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for part, *pair in zip(*(c.to_pylist() for c in frame.columns)):
                once, twice = (np.frombuffer(x, dtype=np.uint8) for x in pair)
                if part in parts:
                    # a line of two tasks has its bits in both once-seen filters
                    twice = twice | parts[part][1] | (once & parts[part][0])
                    once = once | parts[part][0]
                parts[part] = once, twice
        for part, (_, twice) in parts.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "twice": [twice.tobytes()]})

    merged = (docs.select(text_col).mapInArrow(fill, "part int, once binary, twice binary")
              .repartition("part").mapInArrow(merge, "part int, twice binary"))
    whole = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        at = row.part * _PART_BITS // 8
        whole[at:at + len(row.twice)] = np.frombuffer(row.twice, dtype=np.uint8)
    return whole


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 10, min_chars: int = 1, filter_bits: int = 1 << 26,
                        keep_first: bool = False) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_docs`` documents.

    Returns ``id_col``, the remaining ``text``, ``n_lines`` (before) and ``n_dropped``, one row for
    each input row.  A line's key is the line without white space at its ends and with A-Z in lower
    case; keys under ``min_chars`` characters always stay.  With ``keep_first``, the document with the
    smallest identifier keeps its lines.  A null text is one empty line.  Identifiers are expected to be
    unique; rows that share one count as documents of their own and lose the same lines.  Rows without an identifier count
    too, but keep all lines.  Other columns are ignored.

    ``filter_bits`` (a power of two) bounds what is broadcast: an eighth as many bytes.  A fuller filter sends more
    lines to the exact count but never changes the result.
    """
    spark = docs.sparkSession
    bits = max(filter_bits, _PART_BITS)
    known = spark.sparkContext.broadcast(repeat_filter(docs, text_col, min_chars, bits))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def suspects(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = known.value
        for frame in frames:
            owner, found = [], []
            for i, text in enumerate(frame.column("text")):
                own = _digests(text.as_py(), min_chars)
                found += own
                owner += [i] * len(own)
            if found:
                slots = _slots(found, bits).astype(np.int64)
                hit = np.flatnonzero(((twice[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).all(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [frame.column("id").take(pa.array(np.array(owner)[hit])),
                     pa.array([found[i] for i in hit], pa.binary())], ["id", "line"])

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            texts, before, dropped = [], [], []
            for text, gone in zip(frame.column("text"), frame.column("gone")):
                text = text.as_py() or ""
                gone = set(gone.as_py() or ())
                lines = text.split("\n")
                left = lines if not gone else [
                    line for line, key in zip(lines, line_keys(text))
                    if not key or xxhash.xxh3_128_digest(key) not in gone]
                texts.append(text if left is lines else "\n".join(left))
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays(
                [frame.column("id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], ["id", "text", "n_lines", "n_dropped"])

    seen = rows.mapInArrow(suspects, f"id {id_type}, line binary")
    common = (seen.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("first"))
              .where(F.col("n") >= min_docs))
    lost = seen.join(common, "line")
    if keep_first:
        lost = lost.where(F.col("id") != F.col("first"))
    gone = lost.groupBy("id").agg(F.collect_set("line").alias("gone"))
    return (rows.join(gone, "id", "left")
            .mapInArrow(cut, f"id {id_type}, text string, n_lines long, n_dropped long")
            .withColumnRenamed("id", id_col))
