"""Physical plans stay on the JVM, push work to the scan and avoid all-pairs joins."""

from __future__ import annotations

import pytest

from cleanframe import jobs
from cleanframe.plans import cleaning

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = [
    "remove_duplicates", "find_duplicates", "backfill_industry", "peak_values", "full_shutdowns",
    "totals_by_company", "top_industries", "daily_totals", "monthly_running_total",
    "company_year_ranks", "top_companies_per_year", "within_month_running_totals",
    "implied_headcount", "country_monthly_totals", "company_running_totals",
    "approx_distinct_companies_by_month", "approx_median_headcount_by_industry",
    "validate_clean_table", "industry_conflicts", "company_spelling_variants",
    "column_null_counts", "quarantine_uploads", "reconcile_uploads", "upload_quality_by_sender",
    "donor_candidates", "layoff_rounds", "estimate_missing_counts", "cleaning_audit",
    "yearly_changes_after_uploads", "project_incomplete_months",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_all_pairs(spark, sample_dir, name):
    text = plan(getattr(jobs, name)(spark, sample_dir))
    assert not any(op in text for op in PYTHON_OPERATORS), text
    assert not any(op in text for op in ALL_PAIRS), text


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    text = plan(jobs.rows_without_measures(spark, sample_dir))
    assert "PushedFilters: [IsNull(total_laid_off), IsNull(percentage_laid_off)]" in text
    text = plan(jobs.distinct_countries(spark, sample_dir))
    assert "ReadSchema: struct<country:string>" in text
    text = plan(jobs.reconcile_uploads(spark, sample_dir))
    assert "ReadSchema: struct<upload_id:bigint,line_no:int,received_at:timestamp>" in text


def test_cleaning_numbers_no_rows_with_a_window(spark, sample_dir):
    text = plan(jobs.clean(spark, sample_dir))
    assert "Window" not in text


def test_windows_run_over_aggregates(spark, sample_dir):
    """Every window sits above an aggregate, so it sees periods or values, not events."""
    frames = {name: getattr(jobs, name)(spark, sample_dir)
              for name in ["monthly_running_total", "company_running_totals", "country_monthly_totals",
                           "within_month_running_totals", "company_year_ranks"]}
    frames["number_copies"] = cleaning.number_copies(jobs.read_raw(spark, sample_dir))
    for name, df in frames.items():
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        for chunk in optimized.split("Window [")[1:]:
            assert "Aggregate" in chunk, f"{name}: window over raw rows"
