"""Each batch job against its DuckDB SQL statement on the sf0.01 tables."""

from __future__ import annotations

from importlib import resources

import pytest

from basketry.plans import jobs
from tests.conftest import assert_same_rows, duckdb_rows

SQL_DIR = resources.files("basketry.plans") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    expected = duckdb_rows(sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(df.collect(), expected)
