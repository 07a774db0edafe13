"""Every job that has an expected-result SQL file beside its code gives the same rows as that SQL run by
DuckDB over the same tables."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import fathom.plans
from compare import assert_same_rows, duckdb_rows, spark_rows

PLANS_DIR = Path(fathom.plans.__file__).parent


def _jobs():
    jobs = {}
    for info in pkgutil.iter_modules([str(PLANS_DIR)]):
        module = importlib.import_module(f"fathom.plans.{info.name}")
        for sql in PLANS_DIR.glob("*.sql"):
            fn = getattr(module, sql.stem, None)
            if callable(fn):
                jobs[sql.stem] = (fn, sql.read_text())
    return jobs


JOBS = _jobs()


def test_every_sql_has_a_job():
    names = {p.stem for p in PLANS_DIR.glob("*.sql")}
    assert names == set(JOBS), sorted(names - set(JOBS))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    fn, sql = JOBS[name]
    df = fn(spark, sf001)
    columns, expected = duckdb_rows(sql, sf001)
    assert df.columns == columns, (df.columns, columns)
    assert_same_rows(spark_rows(df), expected, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, name):
    """The same comparison on the small copy of the tables with nulls and repeated rows."""
    import os

    from conftest import data_root
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    fn, sql = JOBS[name]
    columns, expected = duckdb_rows(sql, odd)
    assert_same_rows(spark_rows(fn(spark, odd)), expected, name)
