"""Packing tokenized documents into training windows of one length.

Full windows are cut from the start of each document.  What is left of the documents is packed in
groups by Karmarkar-Karp differencing: partial partitions are merged so that the full windows of one
meet the empty windows of the other, which leaves near-equal sums.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED_WORDS = 600_000
#: Printable ASCII and precomposed Latin letters, which lower-case one by one; and how such words are cut.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")
_PARTS = re.compile(r"[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
_SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def differencing(sizes: np.ndarray, n: int) -> np.ndarray:
    """The window (0 to ``n`` - 1) of each item, with near-equal sums of sizes."""
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(n, dtype=np.int64)
        sums[0] = size
        heap.append((-size, i, sums, i))
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, high, a = heapq.heappop(heap)
        _, _, low, b = heapq.heappop(heap)
        sums = high + low[::-1]  # the fullest windows meet the emptiest
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapq.heappush(heap, (-int(sums[0]), count, sums, (a, b, order)))
        count += 1
    window = np.zeros(len(sizes), dtype=np.int64)
    todo = [(heap[0][3], np.arange(n))]
    while todo:
        node, label = todo.pop()
        if isinstance(node, tuple):
            a, b, order = node
            before = np.empty(n, dtype=np.int64)
            before[order] = label
            todo += [(a, before), (b, before[::-1])]
        else:
            window[node] = label[0]
    return window


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item; the number of windows rises until none exceeds ``capacity``."""
    n = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, n)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        n += 1


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that never join text across white space.

    Each distinct word is tokenized once and remembered; a text is then a lookup of its words."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.model = self.tokenizer.model
        from tokenizers.pre_tokenizers import ByteLevel

        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x180)}
        self.plain = True  # whether Latin words are lower-cased and cut into letters, single digits and other runs
        self.plain = all(self._encode(w) == self.tokenizer.encode(w.decode(), add_special_tokens=False).ids
                         for w in (b"Plain", b"ab12-,C.", b"3.14%", b"(x)_y", "Éüß,Ÿ".encode()))
        self._reset()

    def _reset(self) -> None:
        self.known: dict[bytes, int] = {b"": 0}  # the empty word stands for the end of a document
        self.start, self.size = np.array([0]), np.array([1])
        self.ids = np.array([self.end_id], dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        ids = [self._encode(w) for w in words]
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype="<u4", count=size.sum())])

    def _encode(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        if self.plain and _LATIN.fullmatch(text) and "'" not in text and "<|" not in text:
            parts = _PARTS.findall(text.lower())  # without the costly preparation that such a word does not need
            if not text.isascii():
                parts = [part.translate(self.byte_letters) for part in parts]
            return [t.id for part in parts for t in self.model.tokenize(part)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the end id, and where each text starts."""
        if len(self.known) > _CACHED_WORDS:
            self._reset()
        words: list[bytes] = []
        last = np.empty(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            if text:
                raw = text.encode("utf-8", "replace")
                if self.plain and b"<|" not in raw:  # which might be a special token in capitals
                    raw = raw.lower()
                words += raw.split()  # at ASCII white space only
            words.append(b"")
            last[i] = len(words)
        if new := set(words).difference(self.known):
            self._learn(sorted(new))
        word = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        size = self.size[word]
        end = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[word] - end + size, size) + np.arange(end[-1])]
        return ids, np.concatenate([[0], end[last - 1]])


def _pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: full windows, then its rest in three uneven
    parts, since small pieces are what levels the windows."""
    full = n - n % capacity
    out = [(at, capacity) for at in range(0, full, capacity)]
    rest = n - full
    small = [rest // 5, rest // 10] if rest >= 64 else []
    for size in ([rest - sum(small), *small] if rest else []):
        out.append((full, size))
        full += size
    return out


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
         text_col: str = "text", capacity: int = 2048, end_id: int = 1, group: int = 256) -> DataFrame:
    """Pack all documents into windows of at most ``capacity`` tokens, one row for each piece.

    Returns ``id_col``, ``start`` and ``length`` of the piece in its document's ids, ``ids_crc32``,
    ``doc_tokens``, the window's ``sequence_id`` and the piece's ``offset`` there.  Every document ends in
    ``end_id``, so a null or empty text has one token.  The rests of ``group`` documents at a time are
    packed together, within the partition they are read in, so nothing is shuffled.  Rows that repeat an
    identifier are packed each for itself; other columns are ignored.

    ``tokenizer_path`` names a ``tokenizers`` file on every executor (by default ``word_bpe_49k.json`` in
    the folder ``$TOKENIZER_DIR``) that drops white space, so that words can be tokenized one by one.
    """
    from .words import batches

    id_type = docs.schema[id_col].dataType.simpleString()

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        coder = WordTokenizer(path, end_id)
        windows = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        n_docs = 0

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal windows
            size = np.array([p[2] for p in pieces])
            window = np.zeros(len(pieces), dtype=np.int64)
            rest = np.flatnonzero(size < capacity)
            if len(rest):
                window[rest] = balanced_windows(size[rest], capacity)
            full = np.flatnonzero(size == capacity)
            window[full] = (window[rest].max() + 1 if len(rest) else 0) + np.arange(len(full))
            order = np.argsort(window, kind="stable")
            size, window = size[order], window[order]
            before = np.cumsum(size) - size
            first = np.searchsorted(window, window)
            columns = list(zip(*(pieces[i] for i in order)))
            out = pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa_id), *(pa.array(c, pa.int64()) for c in columns[1:]),
                 pa.array(window + windows), pa.array(before - before[first])],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            windows += int(window[-1]) + 1
            return out

        for frame in frames:
            pa_id = frame.column("id").type
            names, texts = frame.column("id").to_pylist(), frame.column("text")
            for part in batches(texts):
                ids, bound = coder.encode(texts[part].to_pylist())
                for name, a, b in zip(names[part], bound[:-1].tolist(), bound[1:].tolist()):
                    for start, length in _pieces(b - a, capacity):
                        crc = zlib.crc32(ids[a + start:a + start + length].tobytes())
                        waiting.append((name, start, length, crc, b - a))
                    n_docs += 1
                    if n_docs % group == 0:
                        yield packed(waiting)
                        waiting = []
        if waiting:
            yield packed(waiting)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, {_SCHEMA}").withColumnRenamed("id", id_col)
