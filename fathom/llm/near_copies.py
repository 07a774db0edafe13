"""Near duplicates by joining MinHash signatures coordinate by coordinate.

A signature has one smallest hash for each of ``COORDINATES`` hash functions.  Two texts that are just similar enough agree in
at least ``least_matches`` coordinates but for one pair in 10 ** 12.  Therefore

* values that only one text has are skipped, and texts with fewer shared values than that drop out;
* each text is posted only under its rarest shared values, as many as it has beyond that number, plus one: two
  texts that agree often enough meet under at least one of them, and values common to very many texts are rarely used;
* the texts of a posting list gather round its most typical text, and are compared there on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .exact_copies import mark_copies
from .tables import groups, stored
from .words import Words, batches, mix, window_hashes

COORDINATES = 48
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES).astype(np.uint64) | np.uint64(1)
_CROWD = 2_000_000  # shingles that are compared in one group at most
_ID_BITS = 1 << 26  # size of the filter that tells which texts are compared at all


def least_matches(percent: int, missed: float = 1e-12) -> int:
    """The number of equal coordinates that texts of this similarity reach, but for a share of ``missed``."""
    p, below = percent / 100, 0.0
    for n in range(COORDINATES):
        below += comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if below > missed:
            return n
    return COORDINATES


def shingles(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of the texts in lower case, in order, and where each text's begin.  A text with fewer
    words has all of them as its one run."""
    words = Words(texts, lower=True)
    hashes, at = words.windows(n)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < n))
    whole = [window_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(size[i]))[0] for i in short]
    at = np.concatenate([at, words.first[short]])
    order = np.argsort(at, kind="stable")
    hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])[order]
    return hashes, np.searchsorted(at[order], words.first)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per row ``id``, ``n_shingles``, ``digest`` of the set and ``signature``; null without shingles."""
    def sign(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            ids, texts = frame.column("id"), frame.column("text")
            for part in batches(texts, 500_000):
                hashes, first = shingles(texts[part].to_pylist(), n)
                size, digest, values = [], [], []
                full = np.flatnonzero(np.diff(first))
                for a, b in zip(first[:-1], first[1:]):
                    own = np.unique(hashes[a:b])
                    size.append(len(own))
                    digest.append(f"{mix(own).sum():016x}{mix(own ^ _FACTORS[0]).sum():016x}" if len(own) else None)
                least = np.stack([np.minimum.reduceat(hashes * f, first[full]) for f in _FACTORS], axis=1) if len(full) \
                    else np.zeros((0, COORDINATES), dtype=np.uint64)
                values = mix(least + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)
                bound = np.concatenate([[0], np.cumsum(np.diff(first) > 0) * COORDINATES]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.start, part.stop - part.start), pa.array(size, pa.int64()), pa.array(digest, pa.string()),
                     pa.ListArray.from_arrays(pa.array(bound), pa.array(values.ravel()))],
                    ["id", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest string, signature array<long>")


def neighbourhoods(signed: DataFrame, matches: int) -> DataFrame:
    """Pairs (``head``, ``id``): texts that may be similar have a head in common."""
    posts = signed.select("id", F.explode("signature").alias("value"))
    shared = posts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    posts = (posts.join(shared, "value")
             .withColumns({"place": F.row_number().over(own.orderBy("n", "value")), "n_shared": F.count("*").over(own),
                           "typical": F.sum(F.log("n")).over(own)})
             .where(f"place <= n_shared - {matches - 1}").select("value", "id", "typical"))
    heads = posts.groupBy("value").agg(F.max(F.struct("typical", -F.col("id"))).alias("head"), F.count("*").alias("n"))
    return (posts.join(heads.where("n > 1"), "value").select((-F.col("head.col2")).alias("head"), "id").distinct())


def _links(first: np.ndarray, hashes: np.ndarray, percent: int, asking: int) -> list[tuple[int, int]]:
    """Pairs of sets with at least ``percent`` of their union in common, from comparing the first ``asking`` sets with all.

    If all sets ask, those that are similar to set 0 are connected through it, and are compared only with the sets that are not."""
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(hashes, kind="stable")
    ordered, owners = hashes[order], owner[order]
    linked, out = np.zeros(len(size), dtype=bool), []
    for i in range(asking):
        if linked[i]:
            continue
        own = hashes[first[i]:first[i + 1]]
        a, b = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
        n = b - a
        at = np.repeat(b - np.cumsum(n), n) + np.arange(n.sum())
        both = np.bincount(owners[at], minlength=len(size))
        close = 100 * both >= percent * (size + size[i] - both)
        close[i] = False
        out += [(i, int(j)) for j in np.flatnonzero(close)]
        if i == 0 and asking == len(size):
            linked = close
    return out


def among(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` ``members`` may have, so that only their texts are shuffled.  The filter sent to the tasks has a fixed size; the
    fuller it is, the more other rows stay, which a join removes."""
    def slot() -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(_ID_BITS))

    bits = (members.select(slot().alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())  # at most _ID_BITS / 64 rows
    filled = np.zeros(_ID_BITS // 64, dtype=np.int64)
    filled[bits["word"]] = bits["bits"]
    known = rows.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def inside(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((known.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return rows.where("id is not null").where(inside(slot()))


def _compared(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) found within each (``head``, ``part``) of ``members``.  Texts with ``asks`` are compared with all of their part."""
    def compare(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(frames, 2):
            _, asks, ids, texts = zip(*rows)
            sets = []
            for part in batches(texts):
                hashes, first = shingles(texts[part], n)
                sets += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            if pairs := _links(first, np.concatenate(sets), percent, sum(asks)):
                yield pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (among(docs, members).join(members, "id").select("head", "part", F.when(F.col("id") == F.col("head"), 0).when(F.col("asks"), 1)
                                            .otherwise(2).alias("place"), "asks", "id", "text")
            .repartition("head", "part").sortWithinPartitions("head", "part", "place", "id")
            .mapInArrow(compare, "a long, b long"))


def confirmed_links(docs: DataFrame, near: DataFrame, signed: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all texts of a neighbourhood that are similar on their full sets.

    A neighbourhood with more shingles than one task should hold is dealt into parts, each with its head.  Texts of different
    parts that are similar to the head are connected through it.  Only those that are not are then compared with the other parts too.
    """
    sized = stored(near.join(signed.select("id", "n_shingles"), "id"), "neighbourhoods")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("head").agg(F.ceil(F.sum("n_shingles") / _CROWD).cast("int").alias(name))

    def part_of(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), count).cast("int")

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    dealt = sized.join(parts(sized, "parts"), "head")
    members = (dealt.withColumn("part", F.explode(F.when(F.col("id") == F.col("head"), all_of("parts"))
                                                  .otherwise(F.array(part_of("parts")))))
               .select("id", "head", "part", F.lit(True).alias("asks")))
    links = _compared(docs, members, n, percent)
    crowded = dealt.where("parts > 1 and id != head")
    if crowded.isEmpty():
        return links
    links = stored(links, "links")
    apart = crowded.join(links.select(F.col("a").alias("head"), F.col("b").alias("id")), ["head", "id"], "left_anti")
    apart = stored(apart, "apart")
    askers = apart.join(parts(apart, "asking"), "head")
    # every part of those that ask meets every part of the neighbourhood
    asked = (crowded.join(askers.select("head", "asking").distinct(), "head").withColumn("by", F.explode(all_of("asking")))
             .select("id", "head", (part_of("parts") + F.col("parts") * F.col("by")).alias("part"), F.lit(False).alias("asks")))
    askers = (askers.withColumn("other", F.explode(all_of("parts")))
              .select("id", "head", (F.col("other") + F.col("parts") * part_of("asking")).alias("part"), F.lit(True).alias("asks")))
    return links.union(_compared(docs, askers.union(asked), n, percent))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per row ``id_col`` (as long), ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle``-word runs (A-Z in lower case; words are runs without ASCII white space) have at least
    ``percent`` hundredths of their union in common, from 80 up.  ``component_id`` is the smallest id that can be reached by
    links, and only that document is ``kept``.  A document with fewer words has one run of them all.  A null or empty text, or one
    of white space, is linked with nothing.  Rows without an id are linked with nothing, have a null ``component_id`` and are kept.
    Rows that repeat an id have its component.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(signatures(rows, shingle), "signatures")
    sets = mark_copies(signed.where("id is not null and n_shingles > 0").select("id", "digest"), "id", "digest", "min")
    sets = stored(sets.select("id", F.col("keep_id").alias("same")).distinct(), "sets")
    single = signed.join(sets.where("id = same").select("id"), "id")
    near = neighbourhoods(single, least_matches(percent))
    links = confirmed_links(rows, near, single, shingle, percent)
    joined = components(links)
    found = (sets.join(joined.withColumnRenamed("node", "same"), "same", "left")
             .select("id", F.coalesce("component", "same").alias("component_id")))
    return (signed.join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
