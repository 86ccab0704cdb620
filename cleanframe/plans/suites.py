"""Entry points that clean once and write every analysis as its own table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cleanframe.plans.cleaning import cleaned
from cleanframe.plans.summaries import analyse
from cleanframe.sources.schemas import CLEAN_SCHEMA
from cleanframe.sources.tables import replace_and_read, write_table

REPORT_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType()),
    T.StructField("rows", T.LongType()),
])


# Results written at the same time. Each is a separate Spark job, most over a
# small summary with few tasks, so running several at once keeps the cluster's
# task slots busy.
CONCURRENT_WRITES = 4


def write_results(spark: SparkSession, results: dict[str, DataFrame], out_dir: str,
                  concurrent_writes: int = CONCURRENT_WRITES) -> DataFrame:
    """Write each result to ``out_dir/<name>`` and report its row count.

    Every table replaces an earlier one, so a rerun after a stop rewrites
    all of them. Up to ``concurrent_writes`` tables are written at once; a
    failed write fails the report once the other writes have ended. Row
    counts are read from the written files' footers.
    """
    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, result = item
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(result, path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        report = list(pool.map(write_one, results.items()))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def write_analyses(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the summaries of the clean table and every analysis as its own table."""
    folder = out_dir.rstrip("/")
    return write_results(spark, analyse(clean, f"{folder}/summaries"), f"{folder}/analyses")


def clean_and_analyse(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean ``raw`` once into ``out_dir/layoffs_clean``, then write every analysis of it."""
    path = f"{out_dir.rstrip('/')}/layoffs_clean"
    with cleaned(raw, path) as rows:
        clean = replace_and_read(rows, path, CLEAN_SCHEMA)
    return write_analyses(spark, clean, out_dir)
