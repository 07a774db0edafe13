"""Storing job outputs as Parquet tables, and reusing them when inputs and parameters match."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fathom.session import input_fingerprint, path_exists


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "errorifexists", compression: str | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned) and return the path.  A path that is
    already in use is an error: stored tables may still be read.  ``compression`` names a codec other than the session's."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` and return the stored table, read with ``df``'s schema so that an empty
    result (which leaves no data files) still reads back."""
    write_table(df, path, partition_by, compression=compression)
    return read_stored(df.sparkSession, path, df.schema)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with a known schema, in that schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize_once(spark: SparkSession, base: str, inputs: list[DataFrame], params: dict,
                     build: Callable[[str], None]) -> str:
    """Build stored output in ``<base>/<fingerprint>`` unless it is already complete there.

    The fingerprint covers every parameter and every input file's name, size and modification
    time, so changed parameters or inputs always rebuild instead of reusing stale output.
    ``build(path)`` writes the output to a new folder, which counts once it is listed in ``done``; a build that
    broke off is never read, and of two that ran at once every reader takes the same one.
    """
    path = f"{base.rstrip('/')}/{input_fingerprint(spark, inputs, params)}"
    marker = f"{path}/done"
    if not path_exists(spark, marker):
        attempt = f"attempt-{uuid.uuid4().hex}"
        build(f"{path}/{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(marker)
    return f"{path}/{spark.read.schema('attempt string').parquet(marker).agg({'attempt': 'min'}).first()[0]}"
