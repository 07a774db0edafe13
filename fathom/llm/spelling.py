"""Spelling variants of words, found by sorting permuterm rotations.

A word is marked with a terminator and rotated so that each of its places comes last once.  What stands before the last character
of a rotation is the word with that character skipped.  Words that differ by one replaced character have such a prefix in common, and a
word's whole rotation equals the prefix of every word that has one character more there.  Sorting by prefix therefore brings all
words at a distance of one edit together, and no pair has to be compared.  A prefix and a character make one word, so a
group is never larger than the alphabet, however many words there are.  Rotations of a long word are replaced by hashes, which take time in
proportion to its length and not to the square of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import mix

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "$"  # no letter
_LONG = 64
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so that they have inverses
_TURNS = "rest binary, whole boolean, once boolean, number long, n long"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every ``word`` of the whole texts with its number of occurrences ``n``.  A word is a maximal run of ``LETTERS``, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")))


def rotations(words: DataFrame) -> DataFrame:
    """Per word and place, ``rest``: the rotation without the character there.  Each rotation also comes ``whole``.  ``once`` is false for a character
    that equals the one before it: skipping either leaves the same word."""
    at = F.col("at")
    before, here = F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 1, F.lit(1))

    def rest(start: Column) -> Column:
        return F.concat(F.col("word").substr(start, F.length("word")), F.lit(_END), before).cast("binary")

    whole = F.struct(rest(at + 1).alias("rest"), F.lit(True).alias("whole"), F.lit(True).alias("once"))
    less = F.struct(rest(at + 2).alias("rest"), F.lit(False).alias("whole"), (~F.endswith(before, here)).alias("once"))
    short = (words.where(F.length("word") <= _LONG).withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
             .select("number", "n", F.inline(F.when(at < F.length("word"), F.array(whole, less)).otherwise(F.array(whole)))))
    return (short.select("rest", "whole", "once", "number", "n")
            .union(words.where(F.length("word") >= _LONG).select("word", "number", "n").mapInArrow(_hashed_rotations, _TURNS)))


def _hashed_rotations(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for long words.  A rotation is told by its place and by two polynomial hashes of the word that its letters make.  The longest of the
    short words are here too, but only whole, to meet words that are one letter longer."""
    for frame in frames:
        for word, number, n in zip(*(c.to_pylist() for c in frame.columns)):
            letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            size, places = len(letters), np.arange(len(letters) + 1, dtype=np.uint64)
            keys = np.empty((2 * size + 1, 3), dtype=np.uint64)
            keys[:, 0] = np.concatenate([places, places[:-1]])
            for k, base in enumerate(_BASES, 1):
                power = np.cumprod(np.where(places[:-1] == 0, np.uint64(1), np.uint64(base)))
                upto = np.cumsum(mix(letters) * power)
                keys[:size + 1, k] = upto[-1]
                keys[size + 1:, k] = np.concatenate([[np.uint64(0)], upto[:-1]]) + (upto[-1] - upto) * np.uint64(pow(base, -1, 1 << 64))
            keys = keys[:None if size > _LONG else size + 1]
            whole = np.arange(len(keys)) <= size
            once = np.concatenate([np.ones(size + 2, dtype=bool), letters[1:] != letters[:-1]])
            rest = pa.FixedSizeBinaryArray.from_buffers(pa.binary(24), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([rest, pa.array(whole), pa.array(once[:len(keys)]), *(pa.array(np.full(len(keys), x)) for x in (number, n))],
                                             ["rest", "whole", "once", "number", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Per ``number`` of a word that has any: ``n_near``, the number of words that differ from it by one inserted, deleted or replaced character, and
    ``best``, the most frequent of them; the smallest number wins a tie."""
    groups = rotations(words).groupBy("rest").agg(F.collect_list(F.struct("number", "n", "whole", "once")).alias("all")).where("size(all) > 1")
    own = F.col("own")
    near = F.filter("all", lambda x: (x["number"] != own["number"]) & ((~x["whole"] & ~own["whole"]) | (x["once"] & own["once"])))
    found = groups.select("all", F.explode("all").alias("own")).select(own["number"].alias("number"), near.alias("near")).where("size(near) > 0")
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), x["number"].alias("number"))))
    return (found.select("number", F.size("near").alias("n_near"), best.alias("best"))
            .groupBy("number").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select("number", "n_near", F.col("best.number").alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """Per ``number``, the ``root`` that following ``form`` from word to word ends at.  Each round doubles the steps taken."""
    now = stored(forms.select("number", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("number").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(ahead, "root", "left")
                     .select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("number", "root")
        now = now.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Per ``word`` of at least ``min_length`` characters and ``min_count`` occurrences ``n``: the ``form`` that it is probably a variant
    of, the ``root`` of that chain, ``n_near`` and ``form_n``.

    Words are near if they differ by one inserted, deleted or replaced character.  The form is the near word with the most occurrences, if these are at
    least ``ratio`` times the word's own; the first in code-point order wins a tie.  ``ratio`` must exceed 1, so that chains end.  A word without a form
    is its own root.  Null, empty and letterless texts have no words; repeated rows count again; other columns are ignored.  No words give an empty table.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    counts = stored(word_counts(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    # numbers in code-point order stand for the words from here on
    words = stored(counts.orderBy("word").withColumn("number", F.monotonically_increasing_id()), "words")
    other = words.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near_words(words).join(other, "best", "left")
    marked = stored(words.join(near, "number", "left").withColumn("is_variant", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))), "near_words")
    ends = (roots(marked.where("is_variant").select("number", F.col("best").alias("form")))
            .join(words.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root").select("number", "root_word"))
    return (marked.join(ends, "number", "left")
            .select("word", F.when(F.col("is_variant"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_variant"), F.col("form_n")).alias("form_n")))
