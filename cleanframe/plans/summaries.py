"""Sums of the clean table, taken in one pass, that feed every analysis of totals.

Each summary holds the events' known counts summed over some columns and looks
like a clean table with few rows: an analysis that sums events gives the same
result over the summary. Spellings stay apart in it, so that analyses still
choose which one to show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.plans import analyses
from cleanframe.sources.schemas import CLEAN_SCHEMA
from cleanframe.sources.tables import read_table, write_table

# What each summary keeps apart: a company's years, a country's days, and so on. ``counts`` has the number of people of
# single events by month.
SUMMARIES = {
    "company_years": ("company", "_year"),
    "country_days": ("country", "date"),
    "industries": ("industry",),
    "stages": ("stage",),
    "counts": ("_month", "_count"),
    "fractions": ("percentage_laid_off",),
}
# The summaries that an analysis reads. Those not listed need single events.
SOURCES = {
    "peak_values": ["counts", "fractions"],
    "totals_by_company": ["company_years"],
    "date_range": ["country_days"],
    "top_industries": ["industries"],
    "totals_by_country": ["country_days"],
    "daily_totals": ["country_days"],
    "totals_by_stage": ["stages"],
    "monthly_totals": ["country_days"],
    "monthly_running_total": ["country_days"],
    "company_year_totals": ["company_years"],
    "company_year_ranks": ["company_years"],
    "top_companies_per_year": ["company_years"],
    "within_month_running_totals": ["counts"],
    "monthly_running_total_known": ["country_days"],
    "monthly_totals_with_undated": ["country_days"],
}


def summarise(clean: DataFrame) -> DataFrame:
    """All summaries in one table; ``summary`` names the one a row belongs to.

    Spark reads the clean table once and sums in every map task before the
    shuffle, so a company or country with a large share of the events adds no
    more rows than any other. ``amount`` is the sum; it also stands in
    ``total_laid_off``, except in ``counts``, where that is the count of one event,
    and in ``fractions``, where it is NULL. Only numbers are aggregated, as Spark
    would sort all events for the greatest text.
    """
    keys = list(dict.fromkeys(key for columns in SUMMARIES.values() for key in columns))
    events = (clean.withColumn("_year", F.trunc("date", "year")).withColumn("_month", F.trunc("date", "month"))
              .withColumn("_count", F.col(analyses.MEASURE)))
    # Bits of grouping_id, from the first key down, tell which keys a row is not grouped by.
    numbers = {sum(1 << len(keys) - 1 - i for i, key in enumerate(keys) if key not in columns): name
               for name, columns in SUMMARIES.items()}
    summary = F.element_at(F.create_map(*[F.lit(x) for item in numbers.items() for x in item]), F.grouping_id().cast("int"))
    sums = events.groupingSets([[events[key] for key in columns] for columns in SUMMARIES.values()], *keys).agg(
        summary.alias("summary"), F.sum(analyses.MEASURE).alias("amount"))
    total = F.when(F.col("summary") == "counts", F.col("_count")).when(F.col("summary") != "fractions", F.col("amount"))
    return sums.select("summary", "amount", "company", "industry", "stage", "country", "percentage_laid_off",
                       F.coalesce("date", "_year", "_month").alias("date"), total.cast("bigint").alias(analyses.MEASURE))


def analyse(clean: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Every analysis of the clean table by name, from the summaries wherever those suffice.

    The summaries are written to ``folder`` once. Together with the analyses of
    single events, the clean table is read three times.
    """
    summaries = summarise(clean)
    write_table(summaries, folder, partition_by=["summary"])
    stored = read_table(clean.sparkSession, folder, summaries.schema)
    results = {}
    for name, analysis in analyses.ANALYSES.items():
        sources = SOURCES.get(name)
        rows = stored.where(F.col("summary").isin(sources)) if sources else clean
        if sources and "counts" in sources:
            # Single events' counts, with the type they have in the clean table.
            rows = rows.withColumn(analyses.MEASURE, F.col(analyses.MEASURE).cast(CLEAN_SCHEMA[analyses.MEASURE].dataType))
        results[name] = analysis(rows, amount="amount") if name == "within_month_running_totals" and sources else analysis(rows)
    return results
