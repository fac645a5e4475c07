"""Plan properties: no Python in the hot path, and scans read only the columns a report needs."""

import pytest

from starkit.operators import reports
from starkit.plans import checks, modelling, reporting
from starkit.plans.inputs import planned_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [modelling.fact_titles, reporting.titles_by_year, reporting.top_countries,
     reporting.reconciliation_summary, checks.landing_check],
)
def test_no_python_udf(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_report_scan_is_pruned(spark, sf0001):
    plan = _plan(reports.titles_by_year(planned_star(spark, sf0001, "pruned_scan")))
    scans = [line for line in plan.splitlines() if "raw_titles.parquet" in line]
    assert scans
    for line in scans:
        for unused in ("description", "listed_in", "cast", "director"):
            assert unused not in line.split("ReadSchema:")[-1]


def test_dimension_lookups_broadcast(spark, sf0001):
    plan = _plan(modelling.fact_titles(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
