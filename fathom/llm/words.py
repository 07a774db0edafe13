"""Hashing the words of many texts at once.

A word is a run of bytes without ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return).  Hashes are 64 bits wide and the same on every machine, so they can be compared
between tasks.  All functions work on one NumPy buffer per batch of texts instead of on single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_LONG_WORD = 64  # longer words are rare and hashed one by one


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a list of texts: ``hashes`` of all words in order, and ``first``, where word
    ``first[i]`` is the first one of text ``i`` and ``first[i + 1]`` the first one after it."""

    def __init__(self, texts: list[str | None], lower: bool = False):
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        # the padding lets every word be read in steps of eight bytes
        data = b"\n".join([*raw, b"\n" * 8])
        data = data.lower() if lower else data  # on bytes, this changes A-Z alone
        size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        text_end = np.cumsum(size + 1)
        self.data = data
        buffer = np.frombuffer(data, dtype=np.uint8)
        edge = np.flatnonzero(np.diff(_SPACE[buffer], prepend=True))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_end)]).astype(np.int64)
        self.hashes = self._hash(data, self.starts, self.ends - self.starts)

    @staticmethod
    def _hash(data: bytes, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
        eight = np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,))
        out = mix(length.astype(np.uint64) * _ODD[0])
        todo = np.flatnonzero(length <= _LONG_WORD)
        at = 0
        while len(todo):
            left = length[todo] - at
            part = eight[starts[todo] + at] & _LOW_BYTES[np.minimum(left, 8)]
            out[todo] = mix((out[todo] ^ part) * _ODD[0])
            todo, at = todo[left > 8], at + 8
        for i in np.flatnonzero(length > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + length[i]])
        return out

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that lie within one text, and the word each starts at."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = window_hashes(self.hashes, n)
        room = np.repeat(self.first[1:], np.diff(self.first))[:len(total)] - np.arange(len(total))
        start = np.flatnonzero(room >= n)
        return total[start], start


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring word hashes, by doubling: two runs of a length make
    one of up to twice that length."""
    have, out = 1, hashes
    while have < n:
        step = min(have, n - have)
        out = mix((out[:len(out) - step] * _ODD[0]) ^ (out[step:] + _ODD[1]))
        have += step
    return out


def batches(texts: list[str | None] | pa.Array, max_chars: int = 1_000_000) -> Iterator[slice]:
    """Cut texts into slices of about ``max_chars`` characters (bytes in an Arrow column); a longer text is alone."""
    if isinstance(texts, pa.Array):
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    else:
        sizes = [0 if t is None else len(t) for t in texts]
    start, size = 0, 0
    for i, n in enumerate(sizes):
        if size + n > max_chars and i > start:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))
