"""Every job with reference SQL returns the same rows as the SQL (sf0.01 tables)."""

from __future__ import annotations

import pytest

from ordercast.plans import forecasting, ingestion, reports, streams, volume
from ordercast.plans.reference_sql import all_reference_sql

from .compare import assert_same_rows, duck, rows_of_python, rows_of_spark

MODULES = [volume, ingestion, reports, forecasting, streams]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    result = job(name)(spark, sf001)
    columns, expected = duck(sf001, all_reference_sql()[name])
    assert columns == result.columns
    assert_same_rows(rows_of_spark(result), rows_of_python(expected))
