"""Cleaning only what new lines touch gives the same table as cleaning everything."""

import os

import pytest
from pyspark.sql import functions as F

from cleanframe import jobs
from cleanframe.operators import dedup
from cleanframe.plans import cleaning, incremental, uploads
from cleanframe.sources.schemas import EVENT_COLUMNS
from cleanframe.sources.tables import partition_versions, write_table

PARTS = 8


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_equals_a_full_cleaning_and_leaves_other_parts_alone(spark, odd_dir, sample_dir, scratch):
    for name in (odd_dir, sample_dir):
        folder = f"{scratch}/{name.rpartition('/')[2]}"
        raw, lines = jobs.read_raw(spark, name), jobs.read_uploads(spark, name)
        table, clean = f"{folder}/raw", f"{folder}/clean"
        # The lines of one file, then those of all.
        one = lines.where(F.col("upload_id") == lines.agg(F.min("upload_id")).first()[0]).where("line_no <= 3")
        before = None
        for batch in (lines.limit(0), one, one, lines):
            combined = uploads.append_uploads(spark, raw, batch, table, PARTS).select(EVENT_COLUMNS)
            raw_before = {} if before is None else before[0]
            found = incremental.refresh_clean_table(spark, table, clean, PARTS)
            assert same_rows(found, cleaning.clean_layoffs(combined))
            now = partition_versions(spark, table), partition_versions(spark, clean)
            if before:
                untouched = {part for part, version in now[0].items() if raw_before.get(part) == version}
                assert {part: now[1].get(part) for part in untouched} == {part: before[1].get(part) for part in untouched}
                assert batch is lines or untouched
            before = now


def test_rows_neither_move_nor_wait_in_memory_to_be_stored_in_parts(spark, sample_dir, scratch):
    rows = jobs.read_raw(spark, sample_dir)
    stored = incremental.with_part(rows, PARTS)
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    write_table(stored, f"{scratch}/parts", [incremental.PART])
    assert same_rows(spark.read.parquet(f"{scratch}/parts").select(EVENT_COLUMNS), rows)
    assert "Exchange" in incremental.with_part(rows, 1000)._jdf.queryExecution().executedPlan().toString()


def test_a_stopped_refresh_is_made_up_for(spark, sample_dir, scratch, monkeypatch):
    raw, lines = jobs.read_raw(spark, sample_dir), jobs.read_uploads(spark, sample_dir)
    table, clean = f"{scratch}/raw", f"{scratch}/clean"
    uploads.append_uploads(spark, raw, lines.limit(0), table, PARTS)
    incremental.refresh_clean_table(spark, table, clean, PARTS)
    combined = uploads.append_uploads(spark, raw, lines, table, PARTS).select(EVENT_COLUMNS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_table", stop)
        with pytest.raises(RuntimeError):
            incremental.refresh_clean_table(spark, table, clean, PARTS)
    assert same_rows(incremental.refresh_clean_table(spark, table, clean, PARTS), cleaning.clean_layoffs(combined))


def test_invalid_lines_are_quarantined_beside_the_raw_table(spark, sample_dir, scratch):
    lines = jobs.read_uploads(spark, sample_dir)
    uploads.append_uploads(spark, jobs.read_raw(spark, sample_dir), lines, f"{scratch}/raw")
    stored = spark.read.parquet(f"{scratch}/raw_quarantine")
    assert stored.count() > 0 and same_rows(stored, uploads.quarantine_uploads(lines))


def test_changed_rules_clean_again(spark, sample_dir, monkeypatch):
    before = jobs._clean_path(spark, sample_dir)
    assert before == jobs._clean_path(spark, sample_dir)
    monkeypatch.setattr(jobs, "rules_version", lambda: "other")
    assert before != jobs._clean_path(spark, sample_dir)


def test_changes_turn_the_clean_table_into_the_one_with_uploads(spark, odd_dir, sample_dir):
    for folder in (odd_dir, sample_dir):
        before, after, changes = jobs.clean(spark, folder), jobs.clean_with_uploads(spark, folder), jobs.clean_table_changes(spark, folder)
        copies = F.explode(F.sequence(F.lit(1), F.abs("change").cast("int")))
        gone, new = (changes.where(F.col("change") * sign > 0).select(*before.columns, copies).drop("col") for sign in (-1, 1))
        assert same_rows(before.exceptAll(gone).unionByName(new), after)
        assert gone.count() == before.count() + new.count() - after.count()


def test_line_outcomes_by_hand_and_by_count(spark, odd_dir, sample_dir):
    for folder in (odd_dir, sample_dir):
        found = jobs.upload_line_outcomes(spark, folder)
        lines = jobs.read_uploads(spark, folder).select("upload_id", "line_no").distinct()
        assert same_rows(found.select("upload_id", "line_no"), lines)
        outcomes = {r["outcome"]: r["count"] for r in found.groupBy("outcome").count().collect()}
        assert outcomes.get("used", 0) == jobs.clean_with_uploads(spark, folder).count() - jobs.clean(spark, folder).count()
        assert outcomes.get("invalid", 0) == jobs.quarantine_uploads(spark, folder).count()


@pytest.mark.parametrize("report", [jobs.yearly_changes_after_uploads, jobs.clean_table_changes])
def test_tables_before_and_after_uploads_come_from_one_pass(spark, odd_dir, scratch, monkeypatch, report):
    # A path of its own, for which no table is stored yet.
    os.symlink(odd_dir, f"{scratch}/tables")
    passes, together = [], dedup._together
    monkeypatch.setattr(dedup, "_together", lambda *args: passes.append(args) or together(*args))
    report(spark, f"{scratch}/tables")
    assert len(passes) == 1
    raw = jobs.read_raw(spark, odd_dir)
    before, after = jobs.clean_before_and_after(spark, f"{scratch}/tables")
    assert same_rows(before, cleaning.clean_layoffs(raw))
    assert same_rows(after, cleaning.clean_layoffs(raw.unionByName(uploads.import_uploads(jobs.read_uploads(spark, odd_dir)).select(EVENT_COLUMNS))))
