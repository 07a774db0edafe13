"""Hard negatives for training embeddings, from exact integer scores of every anchor with all rows.

Scores are inner products of whole-number vectors.  A matrix product in single precision is fast but only exact for small numbers.
Therefore both sides are reduced modulo several small primes, the remainders are multiplied, and the exact signed score is put together from the
products by Chinese remaindering.  Anchors and rows are dealt into blocks, and one task multiplies one block with another.
Each gives the few best rows of its block for every anchor; a window over these selects the best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)  # their product exceeds every range of scores here
_DEPTH = 1024  # this many products of two remainders add up to less than 2 ** 24, below which single precision is exact
_BLOCK = 3000  # rows of a block, on average
_PLACE_BITS = 14
_SCORE_BITS = 62 - _PLACE_BITS  # a score and a place in the block fit into 64 bits together


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from ``-(prime - 1) / 2`` to ``(prime - 1) / 2``."""
    half = prime // 2
    return (x + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of whole numbers, exactly, as long as the products fit into 62 bits."""
    largest = [int(np.abs(x).max(initial=0)) for x in (left, right)]
    bound, total, known = 2 * left.shape[1] * largest[0] * largest[1] + 1, np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if known >= bound:
            break
        a, b = (_centred(x, prime).astype(np.float32) for x in (left, right))
        remainder = np.zeros_like(total)
        for i in range(0, left.shape[1], _DEPTH):
            remainder += (a[:, i:i + _DEPTH] @ b[:, i:i + _DEPTH].T).astype(np.int64)
        total += known * _centred((remainder - total) % prime * pow(known, -1, prime), prime)
        known *= prime
    return total


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of one block."""
    flat = pc.list_flatten(table["vector"]).to_numpy().astype(np.int64)
    return table["id"].to_numpy(), table["label"].to_numpy(zero_copy_only=False).astype(str), flat.reshape(len(table), len(flat) // len(table))


def _ranked(anchors: pa.Table, rows: pa.Table, same: bool) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """For each anchor, its values, and the scores and ids of the other rows with its label, or with another one, the best first."""
    if not (len(anchors) and len(rows)):
        return
    # with rows in the order of their ids, the smaller id wins a tie
    (own_ids, own_labels, own_vectors), (ids, labels, vectors) = _block(anchors), _block(rows.sort_by("id"))
    codes = np.unique(np.concatenate([own_labels, labels]), return_inverse=True)[1]
    own_codes, codes = codes[:len(own_ids)], codes[len(own_ids):]
    for i in range(0, len(own_ids), 256):
        part = slice(i, i + 256)
        fits = ((own_codes[part, None] == codes) == same) & (own_ids[part, None] != ids)
        keys = (-exact_products(own_vectors[part], vectors) << _PLACE_BITS) | np.arange(len(ids))
        keys[~fits] = np.iinfo(np.int64).max
        keys.sort(axis=1)
        for anchor, key, n in zip(anchors.slice(i, 256).drop_columns(["label", "vector"]).to_pylist(), keys, fits.sum(axis=1)):
            yield anchor, -(key[:n] >> _PLACE_BITS), ids[key[:n] & ((1 << _PLACE_BITS) - 1)]


def _by_block(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on every block of anchors with every block of rows of equally long vectors."""
    def dealt(side: DataFrame, own: int, name: str, other: int, other_name: str) -> DataFrame:
        return (side.withColumns({"length": F.size("vector"), name: F.pmod(F.xxhash64("id"), F.lit(own)),
                                  other_name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint")))})
                .groupBy("length", "anchor_block", "row_block"))

    left = dealt(anchors, blocks[0], "anchor_block", blocks[1], "row_block")
    return left.cogroup(dealt(rows, blocks[1], "row_block", blocks[0], "anchor_block")).applyInArrow(work, schema)


def whole_vectors(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``anchor``, ``label`` and ``vector`` of ``floor(scale * x)``, once for each id, of the rows that can take part."""
    most = F.floor(F.sqrt(F.lit(float(1 << _SCORE_BITS)) / F.greatest(F.size(vector_col), F.lit(1))))
    unfit = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(F.lit(scale) * x.cast("double")) >= most))
    vector = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("int"))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~unfit)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("string").alias("label"), vector.alias("vector"))).alias("row"), F.max(is_anchor).alias("anchor"))
            .select("id", "anchor", "row.*"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Per anchor and positive, ranked negatives: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product of two vectors after each component x became ``floor(scale * x)``.  Positives are the ``positives`` best-scored other rows
    with the anchor's label.  Negatives are the ``negatives`` best-scored rows of other labels with a score of ``share`` hundredths of the
    positive's; rows nearer to the anchor may be unlabelled positives.  The smaller id wins a tie.

    Rows with a null id, label, vector or component, or a component that is not finite or so large that a score could exceed 48 bits (8 thousand, for
    64 components), take no part.  Vectors of different lengths don't meet.  Of rows that repeat an id, one takes part.  An anchor without positives or
    fitting negatives has no rows in the result, as does an empty table.  Other columns are ignored.
    """
    low, high = share
    known = stored(whole_vectors(rows, is_anchor, id_col, label_col, vector_col, scale), "vectors")
    anchors, known = known.where("anchor").drop("anchor"), known.drop("anchor")
    blocks = tuple(max(1, -(-side.count() // _BLOCK)) for side in (anchors, known))

    def closest(own: pa.Table, others: pa.Table) -> pa.Table:
        out = [(anchor["id"], int(i), int(s)) for anchor, scores, ids in _ranked(own, others, True) for s, i in zip(scores[:positives], ids[:positives])]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], ["anchor_id", "positive_id", "positive_score"])

    def below(own: pa.Table, others: pa.Table) -> pa.Table:
        out = []
        for anchor, scores, ids in _ranked(own, others, False):
            for positive in anchor["positives"]:
                first = np.searchsorted(-100 * scores, -high * positive["score"])
                last = min(first + negatives, np.searchsorted(-100 * scores, -low * positive["score"], "right"))
                out += [(anchor["id"], positive["id"], int(i), positive["score"], int(s)) for s, i in zip(scores[first:last], ids[first:last])]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((),) * 5)],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (_by_block(anchors, known, blocks, closest, "anchor_id long, positive_id long, positive_score long")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")))
    found = _by_block(stored(anchors.join(chosen, "id"), "anchors"), known, blocks, below,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
