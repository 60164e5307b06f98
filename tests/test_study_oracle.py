"""Stage tables against independent SQL statements run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tteflow.plans import oracle
from tteflow.plans.study import Study

TABLES = ["surgery_registry", "hf_history", "vital_status", "id_crosswalk", "admissions",
          "medication_actions", "dx_code_sets"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_of(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(str(x) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def compare(spark_df, sql, con):
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_surgical_cohort(spark, folder):
    compare(Study(spark, folder).cohort(), oracle.surgical_cohort_sql(), duck(folder))


def test_composite_endpoint(spark, folder):
    compare(Study(spark, folder).composite(), oracle.composite_endpoint_sql(), duck(folder))


def test_medication_flags(spark, folder):
    compare(Study(spark, folder).medication_flags(), oracle.medication_flags_sql(), duck(folder))
