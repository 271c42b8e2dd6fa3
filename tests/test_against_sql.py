"""Check every query with an exact result against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from packhouse import expected
from packhouse.queries import QUERIES
from tests.support.tables import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in expected.names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Start all selected cases in the background, because one small query leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    assert_matches_sql(
        name, request.getfixturevalue(folder), *results.pop((name, folder)).result()
    )
