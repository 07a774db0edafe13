"""Comparing a Spark result with rows computed another way (DuckDB or plain Python)."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["sensor_readings", "activity_segments", "activity_names", "raw_lines",
          "grade_manifest", "fundus_images", "backbone_features", "activations",
          "predictions", "window_scores", "train_runs", "train_steps", "recordings"]


def normalise(value, digits: int = 6):
    """A hashable, order-free, rounding-tolerant form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        rounded = round(value, digits)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((normalise(k, digits), normalise(v, digits))
                            for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    return value


def sort_key(row):
    return repr(row)


def spark_rows(df, digits: int = 6):
    return sorted((tuple(normalise(v, digits) for v in row) for row in df.collect()), key=sort_key)


def duckdb_rows(sql: str, data_dir: str, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = sorted((tuple(normalise(v, digits) for v in row) for row in cur.fetchall()),
                  key=sort_key)
    return columns, rows


def assert_same_rows(actual, expected, label: str = ""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{label}: first difference\n  got      {a}\n  expected {e}"
