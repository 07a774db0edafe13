"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter is a mask with one bit for each language.  Looking up an n-gram is one gather and one AND for
all languages at once; what remains set are the languages that use it.  The language whose count of known
n-grams most exceeds what its share of set bits would give by chance is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import batches, mix

_HELD = 1 << 21  # counts that a task merges at a time
UNKNOWN = "und"


def _places(grams: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram, from the two halves of its hash; ``slots`` is a power of two."""
    return tuple(((grams >> np.uint64(shift)) & np.uint64(slots - 1)).astype(np.int64) for shift in (0, 32))


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


class Grams:
    """The letter n-grams of texts, of 1 to ``size`` characters.  Runs of other characters count as one word edge, which is no n-gram by itself."""

    def __init__(self, size: int):
        self.size, self.letter = size, _letters()

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Their 64-bit hashes, the text that each belongs to, and the number of letters of each text."""
        raw = [("\n" + (t or "").lower() + "\n").encode("utf-32-le", "replace") for t in texts]
        code = np.frombuffer(b"".join(raw), dtype="<u4")
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(r) // 4 for r in raw])
        letter = self.letter[code]
        count = np.bincount(owner[letter], minlength=len(texts))
        keep = letter | np.concatenate([[True], letter[:-1]])  # of other characters, the first after a letter
        keep[np.flatnonzero(np.diff(owner, prepend=-1))] = True
        code, owner = np.where(letter, code, 0)[keep].astype(np.uint64), owner[keep]
        grams, owners, total = [], [], np.zeros(len(code), dtype=np.uint64)
        for n in range(1, min(self.size, len(code)) + 1):
            total = total[:len(code) - n + 1] * np.uint64(0x110000) + code[n - 1:]
            fits = owner[:len(total)] == owner[n - 1:] if n > 1 else code > 0
            grams.append(mix(total[fits] + np.uint64(n)))
            owners.append(owner[:len(total)][fits])
        return np.concatenate(grams or [total]), np.concatenate(owners or [owner]), count


@dataclass
class LanguageFilter:
    """``masks`` has one row for each 64 languages and one column for each slot."""

    languages: list[str]
    masks: np.ndarray
    size: int

    def predict(self, grams: Grams, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its score, and the share of the text's n-grams that this language knows."""
        found, owner, letters = grams.of(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        first, second = _places(found, self.masks.shape[1])
        hits, chance = [], []
        for i in range(len(self.languages)):
            masks, one = self.masks[i // 64], np.uint64(1 << (i % 64))
            if i % 64 == 0:
                both = masks[first] & masks[second]
            hits.append(np.bincount(owner[(both & one) > 0], minlength=len(texts)))
            chance.append(((masks & one) > 0).mean() ** 2)
        chance = np.array(chance)[:, None]
        total = np.maximum(1, np.bincount(owner, minlength=len(texts)))
        # the share of all n-grams that are in the filter for other reasons than chance
        share = np.clip((np.array(hits) / total - chance) / np.maximum(1e-9, 1 - chance), 0, 1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(share.argmax(axis=0), letters)]
        best = np.where(letters > 0, share.max(axis=0), 0.0)
        return names, best / np.maximum(1e-9, share.sum(axis=0)), best


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        max_docs: int = 40_000, size: int = 3, max_grams: int = 1 << 16, lift: float = 1.0) -> LanguageFilter:
    """Learn the n-grams of each language from labelled documents.

    Of each language about ``max_docs`` rows are used, chosen by a hash of their id; fewer are all used, so that rare languages are
    learned beside very common ones.  An n-gram enters a language's filter if it is at least ``lift`` times as frequent there as on average over the
    languages and among the ``max_grams`` most frequent of these.  The filter has eight slots or more for each n-gram of the largest language, so
    that about one in twenty unknown n-grams, or fewer, passes by chance.
    Repeated rows count again.  Rows without text or language are left out; without any labelled row the filter knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    lang = F.col(lang_col).cast("string")
    sizes = labelled.groupBy(lang.alias("lang")).count().where(F.col("count") > max_docs).collect()
    if sizes:
        place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30))
        below = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, int(max_docs / n * (1 << 30)))])
        labelled = labelled.where(place < F.coalesce(below[lang], F.lit(1 << 30)))

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held, waiting = Grams(size), {}, 0

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            gram, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return gram, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            for name, parts in held.items():
                gram, n = merged(parts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for frame in frames:
            langs, texts = frame.column(0).to_pylist(), frame.column(1)
            for part in batches(texts):
                found, owner, _ = grams.of(texts[part].to_pylist())
                names, code = np.unique(np.array(langs[part], dtype=object), return_inverse=True)
                for i, name in enumerate(names):
                    held.setdefault(name, []).append(np.unique(found[code[owner] == i], return_counts=True))
                    waiting += len(held[name][-1][0])
                if waiting > _HELD:
                    held = {name: [merged(parts)] for name, parts in held.items()}
                    waiting = sum(len(parts[0][0]) for parts in held.values())
                    if waiting > _HELD // 2:
                        yield from flush()
                        held, waiting = {}, 0
        yield from flush()

    counted = stored(labelled.select(lang, F.col(text_col).cast("string")).mapInArrow(count, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((0, 1), dtype=np.uint64), size)
    rate = F.col("n") / F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("lang")]
    usual = F.aggregate("own", F.lit(0.0), lambda total, x: total + x["rate"]) / len(languages)
    typical = (counted.groupBy("gram").agg(F.collect_list(F.struct("lang", "n", rate.alias("rate"))).alias("own"))  # an entry for each language
               .select("gram", F.inline("own"), usual.alias("usual")).where(F.col("rate") >= lift * F.col("usual") * (1 - 1e-9)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    chosen = typical.withColumn("place", place).where(F.col("place") <= max_grams).select("lang", "gram").toPandas()  # max_grams a language at most
    slots = 1 << int(8 * chosen["lang"].value_counts().max() - 1).bit_length()
    masks = np.zeros((-(-len(languages) // 64), slots), dtype=np.uint64)
    for name, own in chosen.groupby("lang")["gram"]:
        i = languages.index(name)
        for at in _places(own.to_numpy(np.int64).view(np.uint64), slots):
            masks[i // 64, at] |= np.uint64(1 << (i % 64))
    return LanguageFilter(languages, masks, size)


def language(known: LanguageFilter, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``known`` (both 0 to 1) for each text.

    The score is the winner's share of all languages' evidence; ``known`` is the share of the text's n-grams that the winner has, which is low for text
    in none of the languages.  A text without letters, or null, is
    ``und`` with score 0, and so is every text if no language was learned.  Of equal languages the first by name wins.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(known)

    @F.pandas_udf("lang string, score double, known double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams = Grams(shared.value.size)
        for texts in parts:
            texts = texts.tolist()
            found = [shared.value.predict(grams, texts[part]) for part in batches(texts, 1_000_000)]
            yield pd.DataFrame({"lang": [x for names, _, _ in found for x in names],
                                **{name: np.concatenate([f[i] for f in found]) if found else [] for i, name in ((1, "score"), (2, "known"))}})

    return predict(text.cast("string"))
