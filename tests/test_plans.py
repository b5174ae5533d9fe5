"""Plan shape: pruned scans, no Python in the hot path, bounded windows, partial top-k."""

import os

from helpers import data_root
from quarterlens.plans import market_jobs, panel_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consolidation_stays_in_the_jvm_and_prunes_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = _plan(panel_jobs.build_panel(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "clean/num" in line]
    assert scans, plan
    # The long footnote text is never read for consolidation.
    assert all("footnote" not in s for s in scans)


def test_rankings_use_a_partial_group_limit(spark):
    folder = os.path.join(data_root(), "sf0.01")
    df = market_jobs.top_rising_companies(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_no_unpartitioned_window_over_facts_or_panel(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for df in (panel_jobs.build_panel(spark, folder), panel_jobs.analysable_companies(spark, folder)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Window [")]
        for line in windows:
            # The last bracket lists the partition columns: every window here is per company.
            assert "company_name" in line.rsplit("[", 1)[-1], line
