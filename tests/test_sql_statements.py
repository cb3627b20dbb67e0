"""Each dataset job against the DuckDB statement kept beside it.

A job ``name`` in a plans module is checked when the module defines
``NAME_SQL``; both run over the same raw tables.
"""

import importlib
import math

import duckdb
import pytest

MODULES = ["ingest", "scores", "text", "threads", "cohorts", "activity", "graphs", "streams"]
RAW_TABLES = ["raw_questions", "raw_answers", "language_terms", "report_periods"]


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(f"forumlens.plans.{module_name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job) and job.__module__ == module.__name__:
                    yield pytest.param(job, getattr(module, attr), id=f"{module_name}.{job.__name__}")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in rows)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small}/{table}.parquet'")
    return con


def test_every_module_has_checked_jobs():
    assert len(list(_pairs())) >= 50


@pytest.mark.parametrize(("job", "sql"), list(_pairs()))
def test_job_matches_its_sql(spark, small, duck, job, sql):
    df = job(spark, small)
    got = df.collect()
    cur = duck.execute(sql)
    expected = cur.fetchall()
    assert [c[0] for c in cur.description] == df.columns
    assert len(got) > 0
    assert _rows(got) == _rows(expected)
