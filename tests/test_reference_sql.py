"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from bronzewing import jobs
from bronzewing.reference_sql import reference_sql

import oracle

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = oracle.duckdb_rows(folder, reference_sql()[name])
    ok, msg = oracle.compare(got, want)
    assert ok, msg
