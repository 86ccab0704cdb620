"""The cleaning workflow and its analyses on a small hand-made table.

The rows are made up for the test; each one exercises one rule of cleaning.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cleanframe import jobs
from cleanframe.operators.cleaning import peer_values
from cleanframe.plans import analyses, cleaning
from cleanframe.plans.profiling import CHECKS, validate_clean_table
from cleanframe.sources.schemas import CLEAN_SCHEMA, RAW_SCHEMA

D = dt.date
US = "United States"

# company, industry, total_laid_off, percentage_laid_off, date, country
EDGE_ROWS = [
    ("Acme", "Retail", 100, "0.1", "1/5/2023", US),            # 1: copy of 3
    ("Acme", "Retail", 100, "0.1", "1/5/2023", US),            # 2: copy of 3
    ("ACME", "Retail", 100, "0.1", "1/5/2023", US),            # 3: kept, smallest spelling
    (" Acme", "Retail", 100, "0.1", "01/05/2023", "United States."),  # 4: kept, repaired
    ("Acme", "", 5, "0.4", "2/1/2023", US),                    # 5: industry from its company
    ("Café", "CryptoCurrency", 50, "1", "12/9/2022", "France."),
    ("Cafe", "crypto currency", None, "1.0", "3/6/2023", "France"),
    ("Airbnb", "Consumer", 30, None, "1/20/2023", "United States.."),
    ("Bally Labs", None, 205, "0", "2/2/2023", US),            # 9: no donor
    ("Duo", "Media", None, None, "1/1/2023", "India"),         # 10: dropped
    ("Duo", "Food", None, None, "1/2/2023", "India"),          # 11: donates, then dropped
    ("Duo", None, 20, "0.5", None, "India"),                   # 12: industry Food
    (None, "Energy", 10, "0.25", "12/1/2022", "India"),
    (None, None, 10, None, "12/2/2022", "India"),              # 14: NULL keys never match
]

CLEAN_ROWS = {
    ("ACME", "Retail", 100, "0.1", D(2023, 1, 5), US),
    ("Acme", "Retail", 100, "0.1", D(2023, 1, 5), US),
    ("Acme", "Retail", 5, "0.4", D(2023, 2, 1), US),
    ("Café", "Crypto", 50, "1", D(2022, 12, 9), "France."),
    ("Cafe", "Crypto", None, "1.0", D(2023, 3, 6), "France"),
    ("Airbnb", "Travel", 30, None, D(2023, 1, 20), US),
    ("Bally Labs", None, 205, "0", D(2023, 2, 2), US),
    ("Duo", "Food", 20, "0.5", None, "India"),
    (None, "Energy", 10, "0.25", D(2022, 12, 1), "India"),
    (None, None, 10, None, D(2022, 12, 2), "India"),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(c, "X", i, t, p, d, "Seed", k, None) for c, i, t, p, d, k in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_layoffs(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_rows(clean):
    got = [(r.company, r.industry, r.total_laid_off, r.percentage_laid_off, r.date, r.country)
           for r in clean.collect()]
    assert len(got) == 10
    assert set(got) == CLEAN_ROWS


def test_peak_values(clean):
    assert rows(analyses.peak_values(clean)) == [(205, "1.0")]


def test_totals_by_company(clean):
    got = rows(analyses.totals_by_company(clean))
    assert set(got) == {("ACME", 205), ("Bally Labs", 205), ("Cafe", 50), ("Airbnb", 30),
                        (None, 20), ("Duo", 20)}
    assert [t for _, t in got] == [205, 205, 50, 30, 20, 20]


def test_monthly_running_total(clean):
    assert rows(analyses.monthly_running_total(clean)) == [
        (None, 20, 20), ("2022-12", 70, 90), ("2023-01", 230, 320), ("2023-02", 210, 530),
        ("2023-03", None, 530)]


def test_monthly_variants_follow(clean):
    assert rows(analyses.monthly_running_total_known(clean)) == [
        (None, 20, 20), ("2022-12", 70, 90), ("2023-01", 230, 320), ("2023-02", 210, 530)]
    assert rows(analyses.monthly_totals_with_undated(clean)) == [
        (None, 20), ("2022-12", 70), ("2023-01", 230), ("2023-02", 210), ("2023-03", None)]
    assert rows(analyses.monthly_totals(clean)) == [
        ("2022-12", 70), ("2023-01", 230), ("2023-02", 210), ("2023-03", None)]


EXPECTED_RANKS = {("Café", 2022, 50, 1), (None, 2022, 20, 2), ("ACME", 2023, 205, 1),
                  ("Bally Labs", 2023, 205, 1), ("Airbnb", 2023, 30, 2), ("Cafe", 2023, None, 3)}


def test_company_year_ranks(clean):
    got = rows(analyses.company_year_ranks(clean))
    assert set(got) == EXPECTED_RANKS
    assert [r[3] for r in got] == sorted(r[3] for r in got)
    assert set(rows(analyses.top_companies_per_year(clean))) == EXPECTED_RANKS


def test_within_month_running_totals(clean):
    assert set(rows(analyses.within_month_running_totals(clean))) == {
        (None, 20), ("2022-12", 20), ("2022-12", 70), ("2023-01", 30), ("2023-01", 230),
        ("2023-02", 5), ("2023-02", 210)}


def test_implied_headcount(clean):
    got = {(r.company, r.total_laid_off, r.percentage_laid_off): r.employees_before_layoffs
           for r in analyses.implied_headcount(clean).collect()}
    assert got == {("ACME", 100, "0.1"): 1000.0, ("Acme", 100, "0.1"): 1000.0,
                   ("Acme", 5, "0.4"): 12.0, ("Café", 50, "1"): 50.0,
                   ("Bally Labs", 205, "0"): None, ("Duo", 20, "0.5"): 40.0,
                   (None, 10, "0.25"): 40.0}


def test_cleaning_twice_keeps_rows_that_became_copies(raw, clean):
    surplus = [tuple(r) for r in cleaning.surplus_copies(clean).collect()]
    # Rows 3 and 4 differed only by dirt before cleaning, so they are copies now.
    assert [(r[0], r[-1]) for r in surplus] == [("Acme", 2)]
    assert cleaning.deduplicate(raw).count() == 12


def test_unparseable_date_fails_the_job(spark):
    bad = spark.createDataFrame([("A", "X", "Retail", 1, "0.1", "2/30/2023", "Seed", US, None)], RAW_SCHEMA)
    with pytest.raises(Exception, match="unparseable date"):
        cleaning.clean_layoffs(bad).collect()
    with pytest.raises(Exception, match="unparseable date"):
        analyses.totals_by_company(cleaning.clean_layoffs(bad)).collect()


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    clean = cleaning.clean_layoffs(empty)
    assert clean.count() == 0
    for name, analysis in analyses.ANALYSES.items():
        result = analysis(clean).collect()
        assert len(result) == (1 if name in ("peak_values", "date_range") else 0), name


# Made-up clean-table rows, each breaking at most one promise of cleaning.
# company, industry, total_laid_off, percentage_laid_off, country
CHECKED_ROWS = [
    (" Acme", "Retail", 10, "0.1", US),           # company_outer_spaces
    ("Beta", "Crypto Currency", 10, "0.1", US),   # crypto_variants
    ("Gamma", "Crypto", 10, "0.1", "United States."),  # us_trailing_period
    ("Delta", "Retail", None, None, US),          # no_measures
    ("Epsilon", "", 10, "0.1", US),               # blank_industry
    ("Zeta", None, 10, "0.1", US),                # missed_backfill: its company has an industry
    ("ZETA", "Travel", 10, "0.1", US),
    ("Eta", None, 10, "0.1", US),                 # no donor in its company: not missed
    (None, None, 10, "0.1", US),                  # NULL company: never a donor group
    (None, "Retail", 10, "0.1", US),
]


def _clean_table(spark, rows):
    full = [(c, "Somewhere", i, t, p, D(2023, 1, 5), "Seed", k, 1) for c, i, t, p, k in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_validation_counts_each_broken_promise_once(spark):
    report = {r.check: (r.violations, r.passed)
              for r in validate_clean_table(_clean_table(spark, CHECKED_ROWS)).collect()}
    assert report == {name: (1, False) for name in CHECKS}


def test_validation_passes_a_clean_table_and_fails_strictly_otherwise(spark):
    good = _clean_table(spark, [r for r in CHECKED_ROWS if r[0] in ("ZETA", "Eta", None)])
    report = validate_clean_table(good, strict=True).collect()
    assert sorted(r.check for r in report) == sorted(CHECKS)
    assert all(r.violations == 0 and r.passed for r in report)
    empty = validate_clean_table(good.limit(0), strict=True).collect()
    assert all(r.violations == 0 for r in empty)
    with pytest.raises(Exception, match="crypto_variants"):
        validate_clean_table(_clean_table(spark, CHECKED_ROWS[1:2]), strict=True).collect()
    # A consumer that does not read the verdict still fails.
    with pytest.raises(Exception, match="clean table check failed"):
        validate_clean_table(_clean_table(spark, CHECKED_ROWS[1:2]), strict=True).count()


def test_donors_are_found_without_sorting_what_a_task_reads(spark, sample_dir):
    plan = peer_values(jobs.read_raw(spark, sample_dir), "company", "industry")._jdf.queryExecution().executedPlan().toString()
    # The scan is at the bottom of the plan.
    assert "HashAggregate" in plan[plan.rindex("Exchange"):] and "Sort" not in plan[plan.rindex("Exchange"):]
