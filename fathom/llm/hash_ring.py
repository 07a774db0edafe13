"""Shards of equal size from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many nodes on a ring of ``cells``.  A document belongs to the cell that its id hashes to and goes to the next shard
clockwise.  A full shard lets what is too much continue clockwise.  All documents of a cell take the same way, so it is enough to know how
many each cell holds: the way is worked out on these counts, whose number is fixed, and a document finds its shard by its
place within its cell.  A further shard takes over the stretches before its nodes, and most other documents stay where they are.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
_PIECES = "array<struct<cell: int, start: bigint, stop: bigint, shard: int, first_slot: bigint>>"


def ring_nodes(shards: int, nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """The cells of all virtual nodes with their shards, in clockwise order.  A shard's nodes don't depend on the number of shards."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], "big") % cells

    return sorted((cell(shard, node), shard) for shard in range(shards) for node in range(nodes))


def _clockwise(ring: list[tuple[int, int]], cell: int) -> Iterator[int]:
    """Every shard once, in the order in which it is met from ``cell`` on."""
    at = bisect_left(ring, (cell, -1))
    return iter(dict.fromkeys(shard for _, shard in ring[at:] + ring[:at]))


def pieces(counts: dict[int, int], shards: int, nodes: int, slack: float, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Which places of each cell go to which shard, and the slot there of the first.  Every cell asks its nearest shard first; only then
    does what found no room ask the next one, so that a shard is filled from its own stretches before others overflow into it."""
    total, ring = sum(counts.values()), ring_nodes(shards, nodes, cells)
    if slack:
        room = [ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, out = [0] * shards, []
    waiting = [(cell, 0, counts[cell], _clockwise(ring, cell)) for cell in sorted(counts)]
    while waiting:
        over = []
        for cell, start, stop, way in waiting:
            shard = next(way)
            end = min(stop, start + room[shard] - used[shard])
            if end > start:
                out.append((cell, start, end, shard, used[shard]))
                used[shard] += end - start
            if end < stop:
                over.append((cell, end, stop, way))
        waiting = over
    return out


def assign_shards(docs: DataFrame, shards: int = 8, nodes: int = 64, slack: float = 0.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, ``size`` (bytes of the text in UTF-8, plus 1 for a separator), ``text_crc32``, ``shard`` and ``slot``, its place there from 0.

    Without ``slack``, the numbers of rows of any two shards differ by one at most; with it, a shard takes up to that share more than the mean, and
    fewer rows move when shards are added.  A null text counts as empty.  Rows without an id are placed by their text.  Rows that repeat an id
    are placed one by one and may part where a shard is full.  Other columns are ignored.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col))
    cell = F.pmod(key, F.lit(CELLS)).cast("int").alias("cell")
    counts = {r["cell"]: r["count"] for r in docs.groupBy(cell).count().collect()}  # CELLS rows at most
    # a literal instead of rows from Python, so that no Python process runs in the tasks
    names = ("cell", "start", "stop", "shard", "first_slot")
    ways = json.dumps([dict(zip(names, piece)) for piece in pieces(counts, shards, nodes, slack)])
    way = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ways), _PIECES)))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell)
    order = Window.partitionBy("cell").orderBy(id_col, "text_crc32", "size")
    placed = rows.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(way), "cell").where("place >= start and place < stop")
    return placed.select(id_col, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - F.col("start")).alias("slot"))
