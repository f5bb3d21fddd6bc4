"""Check that each report with a SQL equivalent matches DuckDB's result and has a scalable physical plan."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from creditloom import plans
from creditloom.plans.catalog import reports, sql_for
from creditloom.session import default_settings
from tests.comparison import assert_matches_sql, physical_plan
from tests.conftest import LARGE_TABLE_SETTINGS

SQL_REPORTS = {name: report for name, report in reports().items() if sql_for(report)}

# The sample data uses the default settings; the edge-case data exercises the large-table code paths.
SETTINGS_BY_FOLDER = {"data_dir": {}, "awkward_dir": LARGE_TABLE_SETTINGS}


def compare(spark, folder, report):
    result_df = report(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|collect_list|collect_set",
        physical_plan(result_df),
    )
    assert_matches_sql(result_df, sql_for(report), folder)


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def comparisons(request, spark):
    """Return a completed comparison future per selected report. Run concurrently, as one report leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with default_settings(spark, SETTINGS_BY_FOLDER[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(compare, spark, folder, SQL_REPORTS[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_sql_file_has_matching_report():
    assert {path.stem for path in Path(plans.__file__).parent.rglob("*.sql")} == set(
        SQL_REPORTS
    )
