"""Reading only the partitions of a stored table that a batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fathom.session import path_exists

MOST = 10_000
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def read_touched(batch: DataFrame, path: str, schema: str, *keys: str) -> DataFrame | None:
    """The stored rows in those partitions (by the integer columns ``keys``) that ``batch`` has rows for; None if there are none yet.

    Only the folders of these partitions are looked up and listed, so a batch costs the same however large the table has become.  For a batch with more
    than ``MOST`` partitions the whole table is listed.
    """
    spark, touched = batch.sparkSession, batch.select(*keys).distinct()
    reader, values = spark.read.schema(schema), touched.limit(MOST + 1).collect()
    if len(values) > MOST:
        return reader.parquet(path).join(touched, list(keys), "left_semi") if path_exists(spark, path) else None
    folders = ["/".join([path, *(f"{k}={NO_VALUE if v is None else v}" for k, v in zip(keys, row))]) for row in values]
    known = [folder for folder in folders if path_exists(spark, folder)]
    return reader.option("basePath", path).parquet(*known) if known else None
