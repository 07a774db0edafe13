"""Comparing replicas of WARC collections by Merkle trees.

The records of each replica are hashed where they are read.  Hashes of neighbouring records are hashed again over growing ranges of
offsets, up to one root.  Two equal roots settle the audit; otherwise only ranges that differ are opened, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from .tables import stored

#: Bytes of a file under one node, by level.
RANGES = [1 << 18, 1 << 23, 1 << 28]


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 date: str = "1970-01-01T00:00:00Z", per_file: int = 1000) -> DataFrame:
    """Pages as WARC 1.1 resource records of about ``per_file`` a file: ``file`` number, ``offset`` (first byte in the file), ``record_id`` and
    ``record`` (binary).  A null url or body is written as empty.  Rows that repeat an id become records of their own."""
    files = pages.count() // per_file + 1
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <"), name, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
                    F.coalesce(F.regexp_replace(F.col(url_col).cast("string"), r"[\r\n]", ""), F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select(F.pmod(F.xxhash64(id_col, url_col), F.lit(files)).alias("file"), name.alias("record_id"),
                        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("file").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record_id", "record")


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of (``file``, ``at``, ``digest``), from single records (with ``record_id`` and ``length``) to whole files and the root."""
    levels = [stored(records.select("file", F.col("offset").alias("at"), "record_id", F.octet_length("record").cast("long").alias("length"),
                                    F.sha2("record", 256).alias("digest")), "records")]
    inner = F.sort_array(F.collect_list(F.struct("file", "at", "digest")))
    digest = F.sha2(F.to_json(inner).cast("binary"), 256).alias("digest")
    for size in RANGES:
        levels.append(stored(levels[-1].groupBy("file", (F.floor(F.col("at") / size) * size).cast("long").alias("at")).agg(digest), "ranges"))
    levels.append(stored(levels[-1].groupBy("file").agg(digest).select("file", F.lit(0).cast("long").alias("at"), "digest"), "files"))
    levels.append(levels[-1].agg(digest))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas given as ``file``, ``offset``, ``record_id`` and ``record``.

    Returns ``file``, ``offset``, ``length``, ``record_id``, ``status`` (``changed``, ``missing`` from the replica, or ``extra`` in it) and both
    digests.  Equal replicas, empty ones included, give no rows.  A null record is one without a digest.  Inside a file,
    equal records match wherever they lie, so a lost record does not make all later ones differ; the rest are compared by their ids,
    then by their offsets.  ``offset`` and ``length`` are those of the original, or of the replica for extra records.  Other columns are ignored.
    """
    ours, theirs = merkle_tree(original), merkle_tree(replica)
    if ours[-1].first() == theirs[-1].first():
        return _differences(ours[0].limit(0), theirs[0].limit(0))
    open_ = None
    for level in range(len(RANGES) + 1, 0, -1):
        a, b = ours[level], theirs[level]
        if open_ is not None:
            a, b = (_below(x, open_, RANGES[level] if level < len(RANGES) else None) for x in (a, b))
        pairs = a.alias("a").join(b.alias("b"), ["file", "at"], "full")
        open_ = pairs.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select("file", "at")
    return _differences(*(_below(x[0], open_, RANGES[0]) for x in (ours, theirs)))


def _below(nodes: DataFrame, parents: DataFrame, size: int | None) -> DataFrame:
    """The nodes inside of ``parents``, which cover ``size`` bytes each, or whole files."""
    up = F.lit(0) if size is None else F.floor(F.col("at") / size) * size
    return (nodes.withColumn("up", up.cast("long"))
            .join(parents.select("file", F.col("at").alias("up")), ["file", "up"], "left_semi").drop("up"))


def _differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """What is left of the records once equal ones of the same file are paired off."""
    def nth(*keys: str):
        return F.row_number().over(Window.partitionBy("ours", "file", *keys).orderBy("at", "digest"))

    def paired(*keys: str):
        return F.count("*").over(Window.partitionBy("file", *keys, "nth")) == 2

    columns = ["file", "at", "record_id", "length", "digest"]
    rows = ours.select(*columns, F.lit(True).alias("ours")).union(theirs.select(*columns, F.lit(False).alias("ours")))
    rows = rows.withColumn("nth", nth("record_id", "digest")).withColumn("same", paired("record_id", "digest")).where("not same")
    rows = rows.withColumn("nth", nth("record_id")).withColumn("by_id", paired("record_id"))
    rows = rows.withColumns({"id": F.when(F.col("by_id"), F.col("record_id")), "place": F.when(~F.col("by_id"), F.col("at"))})
    rows = rows.withColumn("nth", F.when(F.col("by_id"), F.col("nth")).otherwise(nth("by_id", "at")))
    record = F.struct("at", "length", "record_id", "digest")
    pairs = rows.groupBy("file", "by_id", "id", "place", "nth").agg(
        F.max(F.when(F.col("ours"), record)).alias("a"), F.max(F.when(~F.col("ours"), record)).alias("b"))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    either = F.coalesce("a", "b")
    return pairs.select("file", either["at"].alias("offset"), either["length"].alias("length"), either["record_id"].alias("record_id"),
                        status.alias("status"), F.col("a.digest").alias("original_sha256"), F.col("b.digest").alias("replica_sha256"))
