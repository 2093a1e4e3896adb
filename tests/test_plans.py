"""Tests that every plan expressible in SQL exactly matches the result of its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from thermolake import settings
from thermolake.cli import all_plans
from thermolake.plans.expected import load_expected_sql, list_plans_with_sql

# Config overrides per dataset. The edge-case rows are split into tiny slices and streamed in
# three batches, with a restart after each.
SETTINGS = {
    "stored_tables": {},
    "awkward_tables": {
        settings.MIN_ROWS_PER_SLICE_KEY: 1,
        settings.MIN_DELIVERIES_KEY: 3,
    },
    "empty_tables": {},
}


def check_plan(spark, name, data_dir, overrides):
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    assert_matches_sql(
        all_plans()[name](session, data_dir), data_dir, load_expected_sql(name)
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    selected_tests = (
        test for test in request.session.items if "checks" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for tables in SETTINGS}
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            check_plan, spark, name, data_dirs[tables], SETTINGS[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", list_plans_with_sql())
def test_plan_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("name", sorted(all_plans().keys() - list_plans_with_sql()))
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_tables, name):
    has_summary_row = name == "next_temperature_model"
    assert all_plans()[name](spark, empty_tables).count() == has_summary_row
