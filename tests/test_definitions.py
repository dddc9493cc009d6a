"""Every report with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortkit.definitions import list_defined_results
from cohortkit.plans.catalog import reports
from tests.support import assert_matches_definition

MAX_CONCURRENCY = 6


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Submit the selected comparisons to a thread pool; their small Spark jobs parallelize well."""

    def compare_report(name: str) -> None:
        assert_matches_definition(reports()[name](spark, data_dir), name, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    report_names = sorted({item.callspec.params["name"] for item in selected_tests})
    pool = ThreadPoolExecutor(MAX_CONCURRENCY)
    yield {name: pool.submit(compare_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(reports().keys() & list_defined_results()))
def test_report_matches_sql_definition(comparisons, name):
    comparisons[name].result()
