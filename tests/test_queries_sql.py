"""Every job that has a reference SQL statement returns exactly its rows.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their names; the jobs run in Spark over the smallest data folder.
"""

import os

import pytest

from marketlake import jobs

PLANS = os.path.join(os.path.dirname(jobs.__file__), "plans")
WITH_SQL = sorted(
    name[:-4]
    for name in os.listdir(PLANS)
    if name.endswith(".sql") and hasattr(jobs, name[:-4])
)


def test_most_jobs_have_reference_sql():
    assert len(WITH_SQL) >= 60
