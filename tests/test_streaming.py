"""Streams give the batch result whatever the batch boundaries and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleanframe import jobs
from cleanframe.plans import uploads
from cleanframe.plans.analyses import top_companies_per_year
from cleanframe.plans.cleaning import clean_layoffs
from cleanframe.streaming import uploads as streams


def landing_folder(spark, sample_dir, scratch, files=4):
    """Split the sample upload lines into several files, repeating one of them."""
    lines = jobs.read_uploads(spark, sample_dir)
    folder = f"{scratch}/landing"
    bucket = F.abs(F.hash("upload_id", "line_no")) % files
    for i in range(files):
        lines.filter(bucket == i).write.parquet(f"{folder}/part{i}")
    lines.filter(bucket == 0).write.parquet(f"{folder}/again")
    return folder, lines


def run(spark, start, folder, out, files_per_trigger):
    start(spark, folder, out, f"{out}/_checkpoint", max_files_per_trigger=files_per_trigger)


def test_import_stream_matches_batch_import(spark, sample_dir, scratch):
    folder, lines = landing_folder(spark, sample_dir, scratch)
    src = f"{folder}/*"
    out = f"{scratch}/import"
    run(spark, streams.import_stream, src, out, 1)
    run(spark, streams.import_stream, src, out, 1)       # a restart finds nothing new
    got, expected = streams.read_imported(spark, out), uploads.import_uploads(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    q_got, q_expected = streams.read_quarantined(spark, out), uploads.quarantine_uploads(lines)
    assert q_got.exceptAll(q_expected).count() == 0 and q_got.count() == q_expected.count()


def test_totals_streams_count_each_line_once(spark, sample_dir, scratch):
    folder, lines = landing_folder(spark, sample_dir, scratch)
    src = f"{folder}/*"
    run(spark, streams.monthly_totals_stream, src, f"{scratch}/m", 2)
    run(spark, streams.company_totals_stream, src, f"{scratch}/c", 3)
    imported = uploads.import_uploads(lines)
    months = streams.read_monthly_totals(spark, f"{scratch}/m")
    assert months.agg(F.sum("lines")).first()[0] == imported.count()
    assert months.agg(F.sum("total_layoffs")).first()[0] == imported.agg(F.sum("total_laid_off")).first()[0]
    companies = streams.read_company_totals(spark, f"{scratch}/c")
    assert companies.agg(F.sum("lines")).first()[0] == imported.count()


def test_reconcile_stream_matches_batch(spark, sample_dir, scratch):
    folder, lines = landing_folder(spark, sample_dir, scratch)
    manifest = jobs.read_manifest(spark, sample_dir)
    out = f"{scratch}/r"
    run(spark, streams.reconcile_stream, f"{folder}/*", out, 2)
    got = streams.read_reconciled(spark, out, manifest)
    all_lines = lines.unionByName(lines.filter(F.abs(F.hash("upload_id", "line_no")) % 4 == 0))
    expected = uploads.reconcile_uploads(manifest, all_lines)
    assert got.exceptAll(expected).count() == 0 and got.count() == expected.count()


def stream_jobs(spark, data_dir):
    """Each stream job's result beside that of the batch job it must equal."""
    lines = jobs.read_uploads(spark, data_dir)
    imported = uploads.import_uploads(lines)
    yield jobs.stream_import_uploads(spark, data_dir), imported
    yield jobs.stream_reconcile_uploads(spark, data_dir), jobs.reconcile_uploads(spark, data_dir)
    yield (jobs.stream_monthly_totals(spark, data_dir).agg(F.coalesce(F.sum("lines"), F.lit(0))),
           imported.agg(F.count("*")))
    yield (jobs.stream_company_totals(spark, data_dir).agg(F.coalesce(F.sum("lines"), F.lit(0))),
           imported.agg(F.count("*")))
    yield (jobs.stream_top_companies_per_year(spark, data_dir),
           top_companies_per_year(clean_layoffs(jobs.append_uploads_to_raw(spark, data_dir))))


def check_streams(spark, data_dir):
    for got, expected in stream_jobs(spark, data_dir):
        assert got.count() == expected.count()
        assert got.exceptAll(expected.select(*expected.columns)).count() == 0


def test_streams_read_folders_and_lines_added_later(spark, sample_dir, scratch):
    jobs.read_manifest(spark, sample_dir).write.parquet(f"{scratch}/upload_manifest.parquet")
    jobs.read_raw(spark, sample_dir).limit(300).write.parquet(f"{scratch}/layoffs_raw.parquet")
    lines, path = jobs.read_uploads(spark, sample_dir), f"{scratch}/layoff_uploads.parquet"
    lines.limit(0).write.parquet(path)
    check_streams(spark, scratch)
    for part in (0, 1):
        lines.filter(F.col("line_no") % 2 == part).repartition(2).write.mode("append").parquet(path)
        check_streams(spark, scratch)


def test_a_rewritten_file_is_read_again(spark, sample_dir, scratch):
    lines = jobs.read_uploads(spark, sample_dir).toPandas()
    for size in (50, 200):
        lines.head(size).to_parquet(f"{scratch}/layoff_uploads.parquet", coerce_timestamps="us")
        got = jobs.stream_import_uploads(spark, scratch)
        assert got.count() == uploads.import_uploads(jobs.read_uploads(spark, scratch)).count() > 0
