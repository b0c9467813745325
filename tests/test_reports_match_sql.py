"""Check that every report with a SQL definition returns the same rows as that query.

Query planning dominates the runtime on tables this small, so the selected reports are checked concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens import plans
from orderlens.plans import sql, steps
from orderlens.runtime import session_settings
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, data_folder

REPORTS = {
    name: report for name, report in plans.catalog().items() if name in sql.names()
}
MAIN_REPORTS = [
    name for name, report in REPORTS.items() if report.__module__ != steps.__name__
]


def check_selected_reports(spark, request, folder):
    def check_report(name):
        assert_matches_sql(REPORTS[name](spark, folder), folder, sql.statement(name))

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_report, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_checks(spark, request):
    return check_selected_reports(spark, request, data_folder("sf0.001"))


@pytest.fixture(scope="module")
def messy_checks(spark, request, messy_folder):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return check_selected_reports(spark, request, messy_folder)


@pytest.fixture(scope="module")
def empty_checks(spark, request, empty_folder):
    return check_selected_reports(spark, request, empty_folder)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_matches_sql_on_messy_tables_with_hot_keys(messy_checks, name):
    messy_checks[name].result()


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
