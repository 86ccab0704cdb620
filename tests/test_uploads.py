"""Validation of uploaded lines and exactly-once appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cleanframe import jobs
from cleanframe.plans import uploads
from cleanframe.sources.schemas import UPLOAD_SCHEMA

T0 = dt.datetime(2023, 3, 1, 12, 0, 0)


def line(n, total="10", pct="0.1", date="3/6/2023", funds="5", company="Acme", upload=1):
    return (upload, n, T0, company, "City", "Retail", total, pct, date, "Seed", "India", funds)


# Lines made up for the test: each carries one kind of field text.
LINES = [
    line(1),
    line(2, total="1,200"), line(3, total="12abc"), line(4, total=" 120"), line(5, total="+40"),
    line(6, total="-7"), line(7, total="99999999999"), line(8, total=""), line(9, total="NULL"),
    line(10, pct="25%"), line(11, pct="0,5"), line(12, pct="1.5"), line(13, pct=" 0.1"),
    line(14, pct=".5"), line(15, pct=""), line(16, pct="1."),
    line(17, date="2/30/2023"), line(18, date="3/6/23"), line(19, date="2023-03-06"),
    line(20, date="Jan 5, 2023"), line(21, date="03/06/2023"), line(22, date=""),
    line(23, funds="N/A"), line(24, funds="$300"),
    line(25, company='"Acme, Inc."'), line(26, company="NULL"), line(27, company='"say ""hi"""'),
    line(28, total="3.5", pct="2"),
]
EXPECTED_REASONS = {2: "total_laid_off", 3: "total_laid_off", 4: "total_laid_off", 5: "total_laid_off",
                    7: "total_laid_off", 10: "percentage_laid_off", 11: "percentage_laid_off",
                    12: "percentage_laid_off", 13: "percentage_laid_off", 17: "date", 18: "date",
                    19: "date", 20: "date", 23: "funds_raised_millions",
                    24: "funds_raised_millions", 28: "total_laid_off"}


def test_field_rules(spark):
    df = spark.createDataFrame(LINES + LINES[:3], UPLOAD_SCHEMA)
    quarantined = {r.line_no: r.reason for r in uploads.quarantine_uploads(df).collect()}
    assert quarantined == EXPECTED_REASONS
    imported = {r.line_no: r for r in uploads.import_uploads(df).collect()}
    assert set(imported) | set(quarantined) == set(range(1, 29))
    assert imported[6].total_laid_off == -7
    assert imported[8].total_laid_off is None and imported[9].total_laid_off is None
    assert imported[14].percentage_laid_off == ".5" and imported[15].percentage_laid_off == ""
    assert imported[21].date == "03/06/2023" and imported[22].date is None
    assert imported[25].company == "Acme, Inc."
    assert imported[26].company is None
    assert imported[27].company == 'say "hi"'


def test_reconcile_statuses(spark):
    lines = spark.createDataFrame([line(1, upload=1), line(1, upload=1), line(2, upload=1),
                                   line(1, upload=2), line(9, upload=4)], UPLOAD_SCHEMA)
    manifest = spark.createDataFrame(
        [(1, "a.csv", T0, 2, "x"), (2, "b.csv", T0, 3, None), (3, "c.csv", T0, 1, "x")],
        "upload_id long, file_name string, sent_at timestamp, declared_rows int, sender string")
    got = {r.upload_id: (r.received_lines, r.repeated_lines, r.status)
           for r in uploads.reconcile_uploads(manifest, lines).collect()}
    assert got == {1: (2, 1, "complete"), 2: (1, 0, "truncated"), 3: (0, 0, "missing")}
    quality = {r.sender: tuple(r)[1:] for r in uploads.upload_quality_by_sender(manifest, lines).collect()}
    assert quality == {"x": (2, 1, 0, 1, 2, 0), None: (1, 0, 1, 0, 1, 0)}


def test_each_upload_line_is_appended_once_across_batches_and_reruns(spark, sample_dir, scratch):
    lines = spark.createDataFrame(LINES, UPLOAD_SCHEMA)
    raw, table = jobs.read_raw(spark, sample_dir), f"{scratch}/layoffs_raw"
    first = lines.filter(F.col("line_no") <= 12)
    second = lines.filter(F.col("line_no") > 8)            # overlaps the first batch
    for batch in (first, second, second, lines):           # the third is a rerun after a stop
        result = uploads.append_uploads(spark, raw, batch, table)
    added = result.filter("upload_id is not null")
    expected = uploads.import_uploads(lines).select(added.columns)
    assert added.count() == expected.count() and added.exceptAll(expected).count() == 0
    kept = result.filter("upload_id is null").select(raw.columns)
    assert kept.count() == raw.count() and kept.exceptAll(raw).count() == 0


def test_append_uploads_keeps_raw_rows(spark, sample_dir):
    combined = jobs.append_uploads_to_raw(spark, sample_dir)
    raw = jobs.read_raw(spark, sample_dir)
    assert combined.count() == raw.count() + jobs.import_uploads(spark, sample_dir).count()


def test_lines_move_before_they_are_sorted_for_copies(spark, sample_dir):
    plan = uploads.parsed_lines(jobs.read_uploads(spark, sample_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
