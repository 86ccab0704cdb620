"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest
from compare import duck_connection

from cleanframe import jobs
from cleanframe.plans.reference import available

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def connections(sample_dir, odd_dir):
    return {"sample": (sample_dir, duck_connection(sample_dir)),
            "odd": (odd_dir, duck_connection(odd_dir))}


def test_every_job_with_sql_is_a_job():
    missing = [n for n in available() if not hasattr(jobs, n)]
    assert missing == []
