"""Check that every report with a SQL definition returns the same result as that SQL."""

import re
from importlib.resources import files

import pytest

from tests.support import assert_matches_sql, physical_plan
from tetralens.definitions import load_sql_definition
from tetralens.reports import PACKAGES, get_package_reports

DEFINED_REPORTS = {
    f"{package}/{name}": report
    for package in PACKAGES
    for name, report in get_package_reports(package).items()
    if files(f"tetralens.{package}").joinpath("sql", f"{name}.sql").is_file()
}
SKEW_SENSITIVE_REPORTS = [
    "forum/answer_delay_by_year",
    "forum/duplicate_chain_roots",
    "forum/edit_sessions",
    "reviews/positive_term_matrix",
    "causal/did_event_study",
]

# Matches Python UDFs, Cartesian or nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"EvalPython|Cartesian|NestedLoop|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


@pytest.mark.parametrize("name", DEFINED_REPORTS)
def test_report_matches_sql_definition(spark, data_dir, name):
    result = DEFINED_REPORTS[name](spark, data_dir)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(result))
    assert_matches_sql(result, load_sql_definition(name), data_dir)


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("name", SKEW_SENSITIVE_REPORTS)
def test_splitting_hot_keys_preserves_results(spark, data_dir, name):
    assert_matches_sql(
        DEFINED_REPORTS[name](spark, data_dir), load_sql_definition(name), data_dir
    )
