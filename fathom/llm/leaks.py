"""Finding benchmark texts in documents, reworded ones included, by latent semantic retrieval.

1. Over all documents, words are weighted by how few passages have them, and a randomised singular value
   decomposition of the passage-by-word table gives each word a short vector.
2. A passage's vector is the sum of its words' vectors.  Passages whose direction is close to that of some part of a
   benchmark text are candidates.
3. So is every place with as many of a benchmark text's words as step 4 asks for at least, whatever its direction: short and
   reworded texts hardly turn the vector of the passage around them.  Nothing that step 4 would accept is left out.
4. A candidate counts if the longest common subsequence of words covers most of the benchmark text; if it covers only
   a good part, the answer must be there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, batches

FEATURES = 1 << 13  # words are told apart by this many numbers
_STEP = 16  # a passage is two steps of so many words
_SLICES = 32


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.uint16)


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each step, and the numbers of its words, filled up with ``FEATURES``.  Steps start anew with each text."""
    size = np.diff(words.first)
    n = -(-size // _STEP)
    before = np.cumsum(n) - n
    start = np.repeat(words.first[:-1], n) + _STEP * (np.arange(n.sum()) - np.repeat(before, n))
    at = start[:, None] + np.arange(_STEP)
    numbers = np.append(_features(words.hashes), np.uint16(FEATURES))
    inside = at < np.repeat(words.first[1:], n)[:, None]
    return start, np.where(inside, numbers[np.minimum(at, len(numbers) - 1)], np.uint16(FEATURES))


def _sums(vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each row of word numbers, the sum of their vectors; the last vector is zero."""
    total = vectors[numbers[:, 0]]
    more = np.empty_like(total)
    for i in range(1, numbers.shape[1]):
        np.take(vectors, numbers[:, i], axis=0, out=more, mode="clip")
        total += more
    return total


def _texts(frames: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for frame in frames:
        for part in batches(frame.column(0), 500_000):
            words = Words(frame.column(0)[part].to_pylist(), lower=True)
            if len(words.hashes):
                yield words


def word_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each word number occurs."""
    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for words in _texts(frames):
            total += np.bincount(_features(words.hashes), minlength=FEATURES)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "n"])

    counted = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).toPandas())  # at most FEATURES rows
    n = np.zeros(FEATURES)
    n[counted["word"]] = counted["n"]
    return n


def word_weights(n: np.ndarray) -> np.ndarray:
    """A weight for each word number, less for frequent words: the logarithm of its inverse frequency, by the root of its count.
    Without the root, the words of everyday would fill all directions that the decomposition keeps."""
    return (np.log((n.sum() + 2) / (n + 1)) / np.sqrt(n + 1)).astype(np.float32)


def word_vectors(docs: DataFrame, text_col: str, weights: np.ndarray, rank: int) -> np.ndarray:
    """Right singular vectors of the weighted table of passages by words, each divided by its singular value,
    so that no direction common to a whole language outweighs the others.

    With A for the table, every task adds its passages' part of A'A times a random matrix; the sum yields the decomposition.
    """
    spark = docs.sparkSession
    probe = np.random.default_rng(7).standard_normal((FEATURES, rank)).astype(np.float32)
    start_at = spark.sparkContext.broadcast((weights, probe))

    def multiply(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, probe = start_at.value
        weighted = np.vstack([weights[:, None] * probe, np.zeros((1, rank), np.float32)])
        total = np.zeros((FEATURES, rank))
        for words in _texts(frames):
            _, numbers = _steps(words)
            passage, word = _sums(weighted, numbers), numbers.ravel()
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order].astype(np.int32), prepend=-1))
            added = np.add.reduceat(passage[order // _STEP], first)
            known = word[order[first]] < FEATURES
            total[word[order[first[known]]]] += added[known]
        total *= weights[:, None]
        for i, part in enumerate(np.array_split(total, _SLICES)):
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "total": [part.tobytes()]})

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for i, part in zip(*(c.to_pylist() for c in frame.columns)):
                sums[i] = sums.get(i, 0) + np.frombuffer(part)
        for i, part in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "total": [part.tobytes()]})

    kinds = "slice int, total binary"
    parts = (docs.select(F.col(text_col).cast("string")).mapInArrow(multiply, kinds)
             .repartition("slice").mapInArrow(add, kinds).collect())  # FEATURES x rank numbers in all
    if not parts:
        return np.zeros((FEATURES, rank), dtype=np.float32)
    image = np.concatenate([np.frombuffer(p.total) for p in sorted(parts)]).reshape(FEATURES, rank)
    value, vector = np.linalg.eigh(probe.T @ image)  # A'A is about image (probe' image)^-1 image'
    good = value > 1e-9 * max(value.max(), 1e-300)
    left, singular, _ = np.linalg.svd(image @ (vector[:, good] / np.sqrt(value[good])), full_matrices=False)
    good = singular > 1e-6 * max(singular.max(initial=0), 1e-300)
    return (weights[:, None] * left[:, good] / singular[good]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _common(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each word of the other text as bits."""
    free = full = (1 << size) - 1
    for word in words:
        if here := free & masks.get(word, 0):
            free = ((free + here) | (free - here)) & full
    return size - free.bit_count()


def _rare_signs(words: np.ndarray, answer: np.ndarray, rates: np.ndarray, covered: float, partly: float) -> list[tuple[np.ndarray, int]]:
    """Sets of words, each with the least number of them near any place that holds the text; every such place shows one of the signs.

    If ``need`` of the text's words are there, at most as many of them as are left out of a set are not in the set.  Which
    words are left out changes the speed alone; ``rates`` are the frequencies of all word numbers.
    """
    def in_order(share: float) -> list[tuple[np.ndarray, int]]:
        need = max(1, int(np.ceil(share * len(words) - 1e-6)))
        by_rate = words[np.argsort(rates[_features(words)], kind="stable")]
        return [(by_rate[:n], n - len(words) + need) for n in range(len(words) - need + 1, len(words) + 1)]

    def cost(sign: tuple[np.ndarray, int]) -> float:
        rate = rates[_features(np.unique(sign[0]))].sum()
        more, expected = sign[1] - 1, 4 * rate * _reach(len(words))  # words of one language or subject come together
        chance = 1.0 if more <= expected else np.exp(more - expected + more * np.log(max(expected, 1e-300) / more))
        return rate * (1 + 3000 * chance)

    answer = np.unique(answer)
    answer = answer[np.argsort(rates[_features(answer)], kind="stable")]
    with_answer = [(answer[:n], n) for n in range(1, len(answer) + 1)]
    return [min(in_order(covered), key=cost), min(in_order(partly) + with_answer, key=cost)]


def _reach(size: int) -> int:
    """The number of words around a step in which a text of ``size`` words is looked for."""
    return 2 * size + 2 * _STEP


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class LeakFinder:
    """What is needed to search texts; sent to every task.  ``parts`` are the directions of pieces of the benchmark texts,
    ``owner`` the text of each.  ``rates`` are the frequencies of all word numbers."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    parts: np.ndarray
    part_words: np.ndarray
    owner: np.ndarray
    close: float
    covered: float
    partly: float
    rates: np.ndarray
    masks: list[dict[int, int]] = field(init=False)
    part_size: np.ndarray = field(init=False)

    def __post_init__(self):
        self.part_size = (self.part_words <= FEATURES).sum(axis=1)
        self.masks = []
        for words in self.words:
            places: dict[int, int] = {}
            for i, word in enumerate(words.tolist()):
                places[word] = places.get(word, 0) | 1 << i
            self.masks.append(places)
        signs = [(item, *sign) for item, (words, answer) in enumerate(zip(self.words, self.answers))
                 for sign in _rare_signs(words, answer, self.rates, self.covered, self.partly)]
        self.sign_owner = np.array([item for item, _, _ in signs], dtype=np.int64)
        self.sign_least = np.array([least for _, _, least in signs], dtype=np.int64)
        each = [np.unique(words) for _, words, _ in signs]
        words = np.concatenate([*each, np.empty(0, np.uint64)])
        order = np.argsort(words, kind="stable")
        self.signs_of_word = np.repeat(np.arange(len(each)), np.array([len(e) for e in each], dtype=np.int64))[order]
        self.sign_words, self.first_sign = np.unique(words[order], return_index=True)
        self.first_sign = np.append(self.first_sign, len(words))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.sign_words & np.uint64(0xFFFF)] = True

    def places_by_words(self, words: Words, start: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All steps with enough words of a benchmark text around them, and the number of that text."""
        at = np.flatnonzero(self.maybe[words.hashes & np.uint64(0xFFFF)])
        word = np.minimum(np.searchsorted(self.sign_words, words.hashes[at]), len(self.sign_words) - 1)
        known = self.sign_words[word] == words.hashes[at]
        at, word = at[known], word[known]
        n = self.first_sign[word + 1] - self.first_sign[word]
        at, sign = np.repeat(at, n), self.signs_of_word[_ranges(self.first_sign[word], n)]
        order = np.argsort(sign, kind="stable")
        at, sign = at[order], sign[order]
        last = np.arange(len(at)) + self.sign_least[sign] - 1
        size = np.array([len(w) for w in self.words])[self.sign_owner[sign]]
        inside = last < len(at)
        last = np.minimum(last, len(at) - 1)
        inside &= (sign[last] == sign) & (at[last] - at < _reach(size))
        a, b, size, item = at[inside], at[last[inside]], size[inside], self.sign_owner[sign[inside]]
        own = np.searchsorted(words.first, a, side="right") - 1
        # steps that have both the first and the last of these words around them
        low = np.maximum(np.searchsorted(start, b - 2 * _STEP - size, side="right"), np.searchsorted(text, own))
        high = np.minimum(np.searchsorted(start, a + size, side="right"), np.searchsorted(text, own, side="right"))
        n = np.where(b < words.first[own + 1], np.maximum(0, high - low), 0)
        pairs = np.unique(_ranges(low, n) * len(self.words) + np.repeat(item, n))
        return pairs // len(self.words), pairs % len(self.words)

    def search(self, texts: list[str | None]) -> list[list[tuple]]:
        """For each text, the benchmark texts in it and the share of their words that were found in order."""
        out: list[list[tuple]] = [[] for _ in texts]
        words = Words(texts, lower=True)
        if not len(words.hashes) or not len(self.parts):
            return out
        start, numbers = _steps(words)
        text = np.searchsorted(words.first, start, side="right") - 1
        steps = _sums(self.vectors, numbers)
        goes_on = (text[1:] == text[:-1])[:, None]
        steps[:-1] += steps[1:] * goes_on
        steps = _unit(steps)
        numbers = np.hstack([numbers, np.full_like(numbers, FEATURES)])
        numbers[:-1, _STEP:] = np.where(goes_on, numbers[1:, :_STEP], FEATURES)
        best: dict[tuple[int, int], float] = {}

        def look(step: np.ndarray, items: np.ndarray) -> None:
            for s, item in zip(step.tolist(), items.tolist()):
                key = int(text[s]), item
                if best.get(key, 0) < 1:
                    a, b = words.first[key[0]], words.first[key[0] + 1]
                    size = len(self.words[item])
                    near = words.hashes[max(a, start[s] - size):min(b, start[s] + 2 * _STEP + size)]
                    share = _common(self.masks[item], size, near.tolist()) / size
                    if share >= self.covered or share >= self.partly and np.isin(self.answers[item], near).all():
                        best[key] = max(best.get(key, 0), share)

        for at in range(0, len(steps), 4096):
            row, part = np.nonzero(steps[at:at + 4096] @ self.parts.T > self.close)
            # before the subsequence, a look at how many of the part's words are there at all
            both = np.zeros(len(row), dtype=np.int64)
            for i in range(2 * _STEP):
                both += (numbers[row + at] == self.part_words[part, i][:, None]).any(axis=1)
            near = both >= 0.3 * self.part_size[part]
            look(row[near] + at, self.owner[part[near]])
        look(*self.places_by_words(words, start, text))
        for (i, item), share in sorted(best.items()):
            out[i].append((self.ids[item], share))
        return out


def fit(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
        item_text_col: str = "text", answer_col: str | None = None, rank: int = 48, close: float = 0.45,
        covered: float = 0.7, partly: float = 0.5) -> LeakFinder:
    """Prepare a search for the texts of ``benchmark`` (a query set that fits in memory) in documents like ``docs``.

    ``close`` is the least cosine of a candidate.  It counts if ``covered`` of the benchmark text's words are found in order
    near it, or ``partly`` with all words of the answer; without ``answer_col``, the last fifth of the text is its answer.  Benchmark
    rows with a null or empty text are left out.  Upper and lower case A-Z are alike.
    """
    rows = benchmark.select(F.col(item_col), F.col(item_text_col).cast("string"),
                            F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")).collect()
    rows = [r for r in rows if r[1] and r[1].split()]
    words = Words([r[1] for r in rows], lower=True)
    each = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    given = Words([r[2] for r in rows], lower=True)
    answers = [given.hashes[a:b] if b > a else own[-max(1, len(own) // 5):]
               for a, b, own in zip(given.first[:-1], given.first[1:], each)]
    counts = word_counts(docs, text_col)
    vectors = word_vectors(docs, text_col, word_weights(counts), rank)
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
    pieces = [(i, own[at:at + 2 * _STEP]) for i, own in enumerate(each) for at in range(0, max(1, len(own) - _STEP), _STEP)]
    numbers = np.full((len(pieces), 2 * _STEP), FEATURES + 1, dtype=np.uint16)  # this number is no word's
    for row, (_, own) in zip(numbers, pieces):
        row[:len(own)] = _features(own)
    parts = _unit(_sums(vectors, np.minimum(numbers, FEATURES)))
    return LeakFinder([r[0] for r in rows], each, answers, vectors, parts, numbers, np.array([i for i, _ in pieces], dtype=np.int64),
                      close, covered, partly, (counts + 1) / (counts.sum() + FEATURES))


def leaked_items(finder: LeakFinder, text: Column, item_type: str = "long") -> Column:
    """For each text, an array of (``item_id``, ``share``) with the benchmark texts in it; empty if there is none, and for
    null and empty texts."""
    shared = SparkSession.active().sparkContext.broadcast(finder)

    @F.pandas_udf(f"array<struct<item_id: {item_type}, share: double>>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            texts = texts.tolist()
            yield pd.Series([[{"item_id": i, "share": s} for i, s in found] for part in batches(texts, 1_000_000)
                             for found in shared.value.search(texts[part])], dtype=object)

    return search(text.cast("string"))
