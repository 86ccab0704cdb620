"""Analyses of the clean layoffs table.

Every function takes the clean table and returns one result. Text keys
(company, industry, country, stage, location) group ignoring case and accents
but not spaces, and each group is shown by its binary-smallest spelling.
``total`` always means ``SUM(total_laid_off)``: NULLs are ignored and a group
whose counts are all NULL totals NULL. Months are ``'yyyy-MM'`` labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.dates import month_label, year_of
from cleanframe.functions.numbers import divide_by_text, round_half_even, text_equals_number
from cleanframe.functions.text import CI_AI, ci, ci_equals
from cleanframe.operators.aggregate import collated_sum, count_distinct_collated, sum_by
from cleanframe.operators.window import (
    dense_rank_within,
    running_total,
    running_values_within,
    sort_by,
    top_k,
    top_ranks_per_group,
)
from cleanframe.sources.schemas import EVENT_COLUMNS

MEASURE = "total_laid_off"
HOME_COUNTRY = "United States"


def peak_values(clean: DataFrame) -> DataFrame:
    """Largest layoff count, and the largest fraction compared as text."""
    return clean.agg(F.max(MEASURE).alias("max_total_laid_off"),
                     F.max("percentage_laid_off").alias("max_percentage_laid_off"))


def full_shutdowns(clean: DataFrame) -> DataFrame:
    """Events whose fraction reads as exactly 1, largest counts first."""
    return sort_by(clean.filter(text_equals_number("percentage_laid_off", 1)), MEASURE,
                   descending=True).select(EVENT_COLUMNS)


def _totals_by(clean: DataFrame, key: str, collation: str = CI_AI) -> DataFrame:
    return sort_by(sum_by(clean, key, MEASURE, "total_layoffs", collation), "total_layoffs",
                   descending=True)


def totals_by_company(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per company group, largest first."""
    return _totals_by(clean, "company", collation)


def totals_by_country(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per country group, largest first; 'Germany.' and 'Germany' stay apart."""
    return _totals_by(clean, "country", collation)


def totals_by_stage(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per funding stage, largest first; 'Unknown' is an ordinary stage."""
    return _totals_by(clean, "stage", collation)


def totals_by_location(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per location group, largest first."""
    return _totals_by(clean, "location", collation)


def date_range(clean: DataFrame) -> DataFrame:
    """First and last event date."""
    return clean.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def top_industries(clean: DataFrame, k: int = 5, collation: str = CI_AI) -> DataFrame:
    """The ``k`` industry groups with the largest totals; the NULL industry competes."""
    totals = sum_by(clean, "industry", MEASURE, "total_layoffs", collation)
    return top_k(totals, "total_layoffs", k, tie_break=["industry"])


def daily_totals(clean: DataFrame, country: str = HOME_COUNTRY, collation: str = CI_AI) -> DataFrame:
    """Total per day in one country, by date, the NULL date first."""
    rows = clean.filter(ci_equals("country", country, collation))
    days = rows.groupBy("date").agg(F.sum(MEASURE).alias("layoffs_per_day"))
    return sort_by(days, "date")


def country_daily_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per country group and day, by country then date."""
    days = collated_sum(clean, ["country", "date"], MEASURE, "layoffs_per_day",
                        collated=["country"], collation=collation)
    return sort_by(days, "country", "date")


def _by_month(clean: DataFrame, name: str) -> DataFrame:
    return clean.withColumn(name, month_label("date"))


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Total per month, ascending; undated events are left out."""
    months = (_by_month(clean.filter(F.col("date").isNotNull()), "month")
              .groupBy("month").agg(F.sum(MEASURE).alias("layoffs_per_month")))
    return sort_by(months, "month")


def monthly_totals_with_undated(clean: DataFrame) -> DataFrame:
    """Total per month, the undated events as a NULL month first."""
    months = _by_month(clean, "months").groupBy("months").agg(
        F.sum(MEASURE).alias("monthly_layoffs"))
    return sort_by(months, "months")


def monthly_running_total(clean: DataFrame) -> DataFrame:
    """Monthly totals and their cumulative sum; the NULL month counts first.

    The window runs over one row per month, so its single partition holds
    at most a few hundred rows however large the table is.
    """
    months = _by_month(clean, "month").groupBy("month").agg(F.sum(MEASURE).alias("total_layoffs"))
    return sort_by(running_total(months, "month", "total_layoffs", "rolling_sum"), "month")


def monthly_running_total_known(clean: DataFrame) -> DataFrame:
    """As :func:`monthly_running_total` over known counts only, so all-NULL months vanish."""
    months = (_by_month(clean.filter(F.col(MEASURE).isNotNull()), "months")
              .groupBy("months").agg(F.sum(MEASURE).alias("monthly_layoffs")))
    return sort_by(running_total(months, "months", "monthly_layoffs", "rolling_layoffs"), "months")


def within_month_running_totals(clean: DataFrame, amount: str | None = None) -> DataFrame:
    """Distinct partial sums within each month when its counts are added smallest first.

    Equal counts share a running value: counts 5, 7, 10, 10 give 5, 12, 32. In a
    summary, ``amount`` names the column with the sum of a month's equal counts.
    """
    rows = _by_month(clean.filter(F.col(MEASURE).isNotNull()), "months")
    return running_values_within(rows, "months", MEASURE, "total_layoffs", amount)


def year_totals(clean: DataFrame) -> DataFrame:
    """Total per calendar year, the NULL year first."""
    years = clean.withColumn("years", year_of("date")).groupBy("years").agg(
        F.sum(MEASURE).alias("total_layoffs"))
    return sort_by(years, "years")


def company_year_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per company group and calendar year, by company."""
    totals = collated_sum(clean.withColumn("calendar_year", year_of("date")),
                          ["company", "calendar_year"], MEASURE, "total_layoffs",
                          collated=["company"], collation=collation)
    return sort_by(totals, "company")


def _company_years(clean: DataFrame, collation: str) -> DataFrame:
    dated = clean.filter(F.col("date").isNotNull()).withColumn("years", year_of("date"))
    return collated_sum(dated, ["company", "years"], MEASURE, "total_layoffs",
                        collated=["company"], collation=collation)


def company_year_ranks(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Dense rank of company totals within each year, by rank."""
    ranked = dense_rank_within(_company_years(clean, collation), ["years"], "total_layoffs",
                               "ranking")
    return sort_by(ranked, "ranking")


def top_companies_per_year(clean: DataFrame, n: int = 5, collation: str = CI_AI) -> DataFrame:
    """Companies ranked 1 to ``n`` within each year, ties included."""
    return top_ranks_per_group(_company_years(clean, collation), ["years"], "total_layoffs",
                               "ranking", n)


def industry_year_ranks(clean: DataFrame, n: int = 5, collation: str = CI_AI) -> DataFrame:
    """Industries ranked 1 to ``n`` within each year, ties included."""
    dated = clean.filter(F.col("date").isNotNull()).withColumn("years", year_of("date"))
    totals = collated_sum(dated, ["industry", "years"], MEASURE, "total_layoffs",
                          collated=["industry"], collation=collation)
    return top_ranks_per_group(totals, ["years"], "total_layoffs", "ranking", n)


def country_monthly_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per country group and month, with each country's running total over months."""
    dated = _by_month(clean.filter(F.col("date").isNotNull()), "month")
    totals = collated_sum(dated, ["country", "month"], MEASURE, "total_layoffs",
                          collated=["country"], collation=collation)
    ranked = running_total(totals, "month", "total_layoffs", "rolling_sum",
                           partition=[ci("country", collation)])
    return sort_by(ranked, "country", "month")


def country_year_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per country group and year: years ascending, totals descending within a year."""
    totals = collated_sum(clean.withColumn("years", year_of("date")), ["country", "years"],
                          MEASURE, "total_layoffs", collated=["country"], collation=collation)
    return totals.orderBy(F.col("years").asc_nulls_first(), F.col("total_layoffs").desc_nulls_last())


def industry_monthly_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Total per industry group and month, the NULL month kept."""
    totals = collated_sum(_by_month(clean, "month"), ["industry", "month"], MEASURE,
                          "total_layoffs", collated=["industry"], collation=collation)
    return sort_by(totals, "industry", "month")


def company_running_totals(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Per company group and date: the day's total and the company's running total.

    The window is partitioned by the company key over one row per company
    and date, so even the largest company contributes only its distinct
    dates. Each row shows the smallest spelling among that day's rows.
    """
    days = collated_sum(clean, ["company", "date"], MEASURE, "day_total", collated=["company"],
                        collation=collation)
    running = running_total(days, "date", "day_total", "running_total",
                            partition=[ci("company", collation)])
    return sort_by(running, "company", "date")


def distinct_companies(clean: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Distinct non-NULL companies, counted as collated groups and as exact spellings."""
    counts = count_distinct_collated(clean, "company", collation)
    return counts.select(F.col("collated_company").alias("collated_companies"),
                         F.col("binary_company").alias("binary_companies"))


def headcount_figures(clean: DataFrame) -> DataFrame:
    """Per event with both measures: the implied workforce before the layoff.

    The count is divided by the fraction read as an exact decimal and
    rounded half to even; a zero or non-numeric fraction gives NULL.
    """
    both = clean.filter(F.col(MEASURE).isNotNull() & F.col("percentage_laid_off").isNotNull())
    return both.withColumn(
        "employees_before_layoffs",
        round_half_even(divide_by_text(MEASURE, "percentage_laid_off")))


def implied_headcount(clean: DataFrame) -> DataFrame:
    """Implied workforce before each layoff, one row per event with both measures."""
    return headcount_figures(clean).select(
        "company", "industry", MEASURE, "percentage_laid_off", "employees_before_layoffs")


def implied_headcount_by_company(clean: DataFrame, collation: str = CI_AI,
                                 accuracy: int = 10000) -> DataFrame:
    """One workforce estimate per company group from its events' implied figures.

    ``employees_before_layoffs`` is the figure of the company's earliest
    dated event (its size before the first recorded layoff; undated events
    count last, and a tie on the date takes the larger figure).
    ``median_employees`` is the approximate median of all its figures, which
    is robust to a single misreported fraction; ``events`` counts the figures.
    """
    figures = headcount_figures(clean).filter(F.col("employees_before_layoffs").isNotNull())
    first = F.min(F.struct(
        F.col("date").isNull().alias("undated"), F.col("date"),
        (-F.col("employees_before_layoffs")).alias("neg"), F.col("employees_before_layoffs")))
    grouped = figures.groupBy(ci("company", collation).alias("_g")).agg(
        F.min("company").alias("company"),
        F.count(F.lit(1)).alias("events"),
        first["date"].alias("first_event_date"),
        first["employees_before_layoffs"].alias("employees_before_layoffs"),
        F.percentile_approx("employees_before_layoffs", 0.5, accuracy).alias("median_employees"))
    return sort_by(grouped.drop("_g"), "company")


def approx_median_headcount_by_industry(clean: DataFrame, collation: str = CI_AI,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate median implied workforce per industry group, with the exact event count.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does
    not grow with a group's size; ``accuracy`` bounds the rank error to
    ``n / accuracy``.
    """
    figures = headcount_figures(clean).filter(F.col("employees_before_layoffs").isNotNull())
    grouped = figures.groupBy(ci("industry", collation).alias("_g")).agg(
        F.min("industry").alias("industry"),
        F.percentile_approx("employees_before_layoffs", 0.5, accuracy).alias("median_headcount"),
        F.count(F.lit(1)).alias("events"))
    return grouped.select("industry", "median_headcount", "events")


def approx_distinct_companies_by_month(clean: DataFrame, collation: str = CI_AI,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct company groups per month, the NULL month kept.

    HyperLogLog++ sketches are merged across tasks, so no month's companies
    are ever gathered in one place; with ``rsd=0.01`` the error stays well
    inside 5% at 95% confidence.
    """
    months = _by_month(clean, "month").groupBy("month").agg(
        F.approx_count_distinct(ci("company", collation), rsd).alias("companies"))
    return sort_by(months, "month")


# The seventeen analyses of the workflow, by the name their tables are written under.
ANALYSES = {
    "peak_values": peak_values,
    "full_shutdowns": full_shutdowns,
    "totals_by_company": totals_by_company,
    "date_range": date_range,
    "top_industries": top_industries,
    "totals_by_country": totals_by_country,
    "daily_totals": daily_totals,
    "totals_by_stage": totals_by_stage,
    "monthly_totals": monthly_totals,
    "monthly_running_total": monthly_running_total,
    "company_year_totals": company_year_totals,
    "company_year_ranks": company_year_ranks,
    "top_companies_per_year": top_companies_per_year,
    "within_month_running_totals": within_month_running_totals,
    "monthly_running_total_known": monthly_running_total_known,
    "implied_headcount": implied_headcount,
    "monthly_totals_with_undated": monthly_totals_with_undated,
}
