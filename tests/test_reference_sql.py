"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from helpers import assert_same, data_root, duck
from quarterlens.plans import company_jobs, market_jobs, model_jobs, panel_jobs, quality_jobs
from quarterlens.plans.oracle import reference_sql
from test_reported import JOBS as REPORTED_JOBS

JOBS = {
    "parent_current_facts": panel_jobs.parent_current_facts,
    "kpi_tag_map": panel_jobs.kpi_tag_map,
    "best_kpi_facts": panel_jobs.best_kpi_facts,
    "filing_kpi_rows": panel_jobs.filing_kpi_rows,
    "filing_completeness": panel_jobs.filing_completeness,
    "consolidate_kpi_panel": panel_jobs.consolidate_kpi_panel,
    "consolidation_summary": panel_jobs.consolidation_summary,
    "company_identity_conflicts": panel_jobs.company_identity_conflicts,
    "analysable_companies": panel_jobs.analysable_companies,
    "company_directory": company_jobs.company_directory,
    "derived_ratios": company_jobs.derived_ratios,
    "market_metrics": market_jobs.market_metrics,
    "top_revenue_growth": market_jobs.top_revenue_growth,
    "altman_z_score": model_jobs.altman_z_score,
}


def test_every_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS) | set(REPORTED_JOBS)


MORE_JOBS = {
    "latest_filings": company_jobs.latest_filings,
    "classify_entities": company_jobs.classify_entities,
    "dupont_analysis": company_jobs.dupont_analysis,
    "sloan_accruals": company_jobs.sloan_accruals,
    "period_growth": company_jobs.period_growth,
    "company_history": company_jobs.company_history,
    "coverage_profile": panel_jobs.coverage_profile,
    "kpi_status": panel_jobs.kpi_status,
}
JOBS.update(MORE_JOBS)


@pytest.mark.parametrize("name", sorted(MORE_JOBS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_company_queries_match_reference_sql(spark, name, folder_name):
    import os

    folder = os.path.join(data_root(), folder_name)
    assert_same(JOBS[name](spark, folder), duck(folder), reference_sql()[name])


MARKET_AND_CHECK_JOBS = {
    "quarter_calendar": market_jobs.quarter_calendar,
    "quarter_deltas": market_jobs.quarter_deltas,
    "company_snapshot": market_jobs.company_snapshot,
    "metric_consistency": market_jobs.metric_consistency,
    "top_rising_companies": market_jobs.top_rising_companies,
    "distress_features": model_jobs.distress_features,
    "filing_id_duplicates": quality_jobs.filing_id_duplicates,
    "orphan_child_rows": quality_jobs.orphan_child_rows,
}
JOBS.update(MARKET_AND_CHECK_JOBS)


@pytest.mark.parametrize("name", sorted(MARKET_AND_CHECK_JOBS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_market_and_check_queries_match_reference_sql(spark, name, folder_name):
    import os

    folder = os.path.join(data_root(), folder_name)
    assert_same(JOBS[name](spark, folder), duck(folder), reference_sql()[name])


PAGE_JOBS = {
    "explain_missing_items": company_jobs.explain_missing_items,
    "statement_series": company_jobs.statement_series,
    "peer_comparison": company_jobs.peer_comparison,
    "industry_position": market_jobs.industry_position,
}
JOBS.update(PAGE_JOBS)


@pytest.mark.parametrize("name", sorted(PAGE_JOBS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_page_queries_match_reference_sql(spark, name, folder_name):
    import os

    folder = os.path.join(data_root(), folder_name)
    assert_same(JOBS[name](spark, folder), duck(folder), reference_sql()[name])


JOBS["invalid_date_count"] = quality_jobs.invalid_date_count


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_invalid_dates_match_reference_sql(spark, folder_name):
    import os

    folder = os.path.join(data_root(), folder_name)
    assert_same(quality_jobs.invalid_date_count(spark, folder), duck(folder), reference_sql()["invalid_date_count"])
