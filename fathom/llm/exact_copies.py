"""Exact duplicates by merging sorted runs of text digests in a tree.

Documents are dealt into runs by a hash of their id.  A run lists each digest once, with its number
of documents and the identifier to keep.  In every round, ``fan_in`` neighbouring runs are merged
into one, until a single run is left.  A text that fills a third of the corpus therefore never
meets in one task: it enters each round as at most ``fan_in`` rows per merged run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NEW = ["text_digest", "keep_id", "group_size", "kept"]
_TEXT = ["text_digest", "_n_bytes"]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max",
                runs: int = 1024, fan_in: int = 32) -> DataFrame:
    """Add ``text_digest`` (binary SHA-256), ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows are copies if their texts have the same SHA-256 digest and the same number of bytes.  Of a
    group, the largest (``keep="max"``) or smallest (``"min"``) identifier is kept.  A null text
    counts as empty.  A null identifier is kept only if its group has no other.  Rows that repeat an
    identifier and its text are all marked alike; ``drop_copies`` leaves one of them.  Input columns
    that have the name of a new column are replaced.  An empty table gives an empty result.
    """
    best = {"max": F.max, "min": F.min}[keep]
    known = F.col(id_col).isNotNull() if keep == "max" else F.col(id_col).isNull()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = (docs.drop(*(c for c in _NEW if c not in (id_col, text_col)))
            .withColumns({"text_digest": F.unhex(F.sha2(text, 256)), "_n_bytes": F.octet_length(text),
                          "_run": F.pmod(F.xxhash64(id_col), F.lit(runs)).cast("int")}))
    leaves = (rows.groupBy(*_TEXT, "_run")
              .agg(best(F.struct(known.alias("known"), F.col(id_col).alias("id"))).alias("_best"),
                   F.count("*").alias("group_size")))
    merged, left = leaves, runs
    while left > 1:
        merged = (merged.groupBy(*_TEXT, F.floor(F.col("_run") / fan_in).cast("int").alias("_run"))
                  .agg(best("_best").alias("_best"), F.sum("group_size").alias("group_size")))
        left = -(-left // fan_in)
    # back down the tree: each run learns the outcome for its digests, then each row from its run
    outcome = (leaves.select(*_TEXT, "_run")
               .join(merged.select(*_TEXT, F.col("_best.id").alias("keep_id"), "group_size"), _TEXT))
    return (rows.join(outcome, [*_TEXT, "_run"])
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "max",
                **options) -> DataFrame:
    """The rows of ``docs`` without copies, in their own columns: one row for each text."""
    from pyspark.sql import Window

    one = Window.partitionBy(*_TEXT, "_run").orderBy(id_col)
    clash = {c: f"_own_{c}" for c in docs.columns if c in _NEW}
    marked = mark_copies(docs.withColumnsRenamed(clash), id_col, text_col, keep, **options)
    back = {own: c for c, own in clash.items()}
    return (marked.where("kept").withColumn("_copy", F.row_number().over(one)).where("_copy = 1")
            .drop(*_NEW, "_n_bytes", "_run", "_copy").withColumnsRenamed(back).select(docs.columns))
