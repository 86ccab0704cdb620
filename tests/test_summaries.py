"""Analyses over summaries equal those over single events, and read the clean table three times."""

from pyspark.sql import functions as F

from cleanframe import jobs
from cleanframe.plans import analyses, suites, summaries
from cleanframe.sources.schemas import CLEAN_SCHEMA
from cleanframe.sources.tables import replace_and_read


def test_summaries_give_the_same_analyses(spark, odd_dir, sample_dir, scratch):
    for folder in (odd_dir, sample_dir):
        clean = jobs.clean(spark, folder)
        results = summaries.analyse(clean, f"{scratch}/{folder.rpartition('/')[2]}")
        assert list(results) == list(analyses.ANALYSES)
        for name, found in results.items():
            expected = analyses.ANALYSES[name](clean)
            assert found.dtypes == expected.dtypes, name
            assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0, name


def test_suite_reads_the_clean_table_at_most_three_times(spark, sample_dir, scratch):
    clean = replace_and_read(jobs.clean(spark, sample_dir), f"{scratch}/clean", CLEAN_SCHEMA)
    results = summaries.analyse(clean, f"{scratch}/summaries")
    scans = [name for name, result in results.items() if f"{scratch}/clean" in " ".join(result.inputFiles())]
    assert sorted(scans) == ["full_shutdowns", "implied_headcount"]


def test_events_are_summed_without_sorting_them(spark, sample_dir):
    plan = summaries.summarise(jobs.clean(spark, sample_dir))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_an_empty_clean_table_gives_empty_analyses(spark, scratch):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    report = {r["analysis"]: r["rows"] for r in suites.write_analyses(spark, empty, scratch).collect()}
    assert {name: rows for name, rows in report.items() if rows} == {"peak_values": 1, "date_range": 1}
    assert spark.read.parquet(f"{scratch}/analyses/peak_values").where(F.col("max_total_laid_off").isNull()).count() == 1
