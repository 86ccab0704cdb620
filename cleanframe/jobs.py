"""Jobs: one function per result, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables (``layoffs_raw.parquet``,
``layoff_uploads.parquet``, ``upload_manifest.parquet``). Jobs that persist
tables write them below the session's ``spark.checkpoint.dir`` in a folder
keyed by the input, replacing what an earlier run wrote. Each job returns a
DataFrame of its result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanframe.config import input_tag, workspace
from cleanframe.functions.dates import parse_mdy
from cleanframe.functions.text import has_outer_space, is_null_or_blank, trim_spaces, trim_trailing
from cleanframe.operators.audit import (
    filter_all_null,
    filter_any_of,
    filter_null_or_blank,
    filter_prefix,
    peer_pairs_summary,
    preview_transform,
)
from cleanframe.operators.aggregate import distinct_mapping, distinct_values
from cleanframe.operators.window import sort_by
from cleanframe.plans import analyses, cleaning, history, profiling, suites, uploads
from cleanframe.plans.incremental import clean_before_and_after_uploads, parts_for, refresh_clean_table, rules_version
from cleanframe.sources.schemas import (
    CLEAN_SCHEMA,
    EVENT_COLUMNS,
    IMPORTED_SCHEMA,
    MANIFEST_SCHEMA,
    RAW_SCHEMA,
    UPLOAD_SCHEMA,
)
from cleanframe.sources.tables import (
    create_typed_table,
    insert_rows,
    is_folder,
    read_table,
    replace_and_read,
    spread,
    table_exists,
    table_path,
    table_version,
    write_table,
)
from cleanframe.streaming import uploads as streams

RAW = "layoffs_raw"


def raw_path(data_dir: str) -> str:
    return table_path(data_dir, RAW)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table with its declared schema."""
    return read_table(spark, raw_path(data_dir), RAW_SCHEMA).select(EVENT_COLUMNS)


def job_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job over ``data_dir`` keeps its tables."""
    return workspace(spark, input_tag(data_dir), *parts)


def _clean_path(spark: SparkSession, data_dir: str) -> str:
    """Where the clean table of the present raw table and cleaning rules is kept."""
    return job_folder(spark, data_dir, "clean", rules_version(), table_version(spark, raw_path(data_dir)))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, written once for each version of the raw table and of the rules, then read by every job."""
    target = _clean_path(spark, data_dir)
    return read_table(spark, target, CLEAN_SCHEMA) if table_exists(spark, target) else clean_layoffs(spark, data_dir)


# ---------------------------------------------------------------- cleaning steps

def staging_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw table into an empty staging table of the same shape, leaving raw untouched."""
    target = job_folder(spark, data_dir, "layoffs_staging")
    staging = create_typed_table(spark, target, RAW_SCHEMA)
    insert_rows(read_raw(spark, data_dir), target)
    return read_table(spark, target, staging.schema)


def number_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working table: raw rows numbered within their group of copies, written once."""
    working = cleaning.number_copies(read_raw(spark, data_dir))
    target = job_folder(spark, data_dir, "layoffs_working")
    return replace_and_read(working, target, working.schema)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of raw rows, numbered 2 and up within their group."""
    return cleaning.surplus_copies(read_raw(spark, data_dir))


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of copies of the raw table."""
    return cleaning.deduplicate(read_raw(spark, data_dir))


def trim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with outer spaces removed from company."""
    return cleaning.trim_company(read_raw(spark, data_dir))


def unify_crypto_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with every Crypto spelling of industry rewritten to 'Crypto'."""
    return cleaning.unify_crypto(read_raw(spark, data_dir))


def repair_united_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with trailing periods stripped from United States spellings."""
    return cleaning.repair_united_states(read_raw(spark, data_dir))


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with date parsed to DATE; text naming no date fails the job."""
    return cleaning.parse_event_dates(read_raw(spark, data_dir))


def override_airbnb_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with Airbnb's industry set to 'Travel'."""
    return cleaning.override_airbnb(read_raw(spark, data_dir))


def blank_industry_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with empty industry text turned into NULL."""
    return cleaning.blank_industry_to_null(read_raw(spark, data_dir))


def backfill_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows (blanks as NULL) with missing industries filled from the same company."""
    return cleaning.backfill_industry(cleaning.blank_industry_to_null(read_raw(spark, data_dir)))


def drop_rows_without_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that carry a layoff count or fraction."""
    return cleaning.drop_rows_without_measures(read_raw(spark, data_dir))


def clean_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table and write the clean table, which every later job reads."""
    target = _clean_path(spark, data_dir)
    with cleaning.cleaned(spread(read_raw(spark, data_dir)), target) as rows:
        return replace_and_read(rows, target, CLEAN_SCHEMA)


def layoffs_flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and persist the table, then rank the top five companies of each year."""
    return analyses.top_companies_per_year(clean_layoffs(spark, data_dir))


# ---------------------------------------------------------------- analyses

def _analysis(name: str):
    fn = analyses.ANALYSES.get(name) or getattr(analyses, name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean(spark, data_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


peak_values = _analysis("peak_values")
full_shutdowns = _analysis("full_shutdowns")
totals_by_company = _analysis("totals_by_company")
date_range = _analysis("date_range")
top_industries = _analysis("top_industries")
totals_by_country = _analysis("totals_by_country")
daily_totals = _analysis("daily_totals")
totals_by_stage = _analysis("totals_by_stage")
monthly_totals = _analysis("monthly_totals")
monthly_running_total = _analysis("monthly_running_total")
company_year_totals = _analysis("company_year_totals")
company_year_ranks = _analysis("company_year_ranks")
top_companies_per_year = _analysis("top_companies_per_year")
within_month_running_totals = _analysis("within_month_running_totals")
monthly_running_total_known = _analysis("monthly_running_total_known")
implied_headcount = _analysis("implied_headcount")
monthly_totals_with_undated = _analysis("monthly_totals_with_undated")
industry_year_ranks = _analysis("industry_year_ranks")
country_monthly_totals = _analysis("country_monthly_totals")
distinct_companies = _analysis("distinct_companies")
industry_monthly_totals = _analysis("industry_monthly_totals")
country_year_totals = _analysis("country_year_totals")
company_running_totals = _analysis("company_running_totals")
implied_headcount_by_company = _analysis("implied_headcount_by_company")
approx_distinct_companies_by_month = _analysis("approx_distinct_companies_by_month")
approx_median_headcount_by_industry = _analysis("approx_median_headcount_by_industry")
totals_by_location = _analysis("totals_by_location")
year_totals = _analysis("year_totals")
country_daily_totals = _analysis("country_daily_totals")


def layoff_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's layoffs grouped into rounds more than 30 days apart."""
    return history.layoff_rounds(clean(spark, data_dir))


def estimate_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that report only a fraction, with a count estimated from the last known workforce."""
    return history.estimate_missing_counts(clean(spark, data_dir))


# ---------------------------------------------------------------- audits of the raw table

def rows_without_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with neither a layoff count nor a fraction."""
    return filter_all_null(read_raw(spark, data_dir), cleaning.MEASURES)


def null_or_blank_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose industry is NULL or ''."""
    return filter_null_or_blank(read_raw(spark, data_dir), "industry")


def named_company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of Airbnb and of companies starting with 'Bally'."""
    return filter_any_of(read_raw(spark, data_dir), "company", equals=[cleaning.AIRBNB],
                         prefixes=["Bally"])


def crypto_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose industry is a Crypto spelling."""
    return filter_prefix(read_raw(spark, data_dir), "industry", cleaning.CRYPTO_PREFIX)


def preview_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text beside the date it would become (NULL if none)."""
    return preview_transform(read_raw(spark, data_dir), "date", parse_mdy("date"))


def preview_company_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct company texts that trimming would change, beside their trimmed form."""
    raw = read_raw(spark, data_dir).filter(has_outer_space("company"))
    return preview_transform(raw, "company", trim_spaces("company"))


def distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry groups of the raw table, NULL first."""
    return sort_by(distinct_values(read_raw(spark, data_dir), "industry"), "industry")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location groups of the raw table, NULL first."""
    return sort_by(distinct_values(read_raw(spark, data_dir), "location"), "location")


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country groups of the raw table, NULL first; trailing periods keep groups apart."""
    return sort_by(distinct_values(read_raw(spark, data_dir), "country"), "country")


def united_states_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country groups starting with 'United States'."""
    rows = filter_prefix(read_raw(spark, data_dir), "country", cleaning.US_PREFIX)
    return sort_by(distinct_values(rows, "country"), "country")


def country_period_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country group beside its value without trailing periods."""
    mapping = distinct_mapping(read_raw(spark, data_dir), "country", trim_trailing("country", "."),
                               "trimmed")
    return sort_by(mapping, "country")


def surplus_copies_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that are copies of each other, numbered 2 and up."""
    return cleaning.surplus_copies(clean(spark, data_dir))


def donor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw row lacking an industry, the industries its company's other rows offer.

    One row per recipient row and candidate industry spelling, with how many
    same-company rows carry it, so the choice a backfill makes can be judged
    without pairing every recipient with every donor row.
    """
    raw = read_raw(spark, data_dir)
    return peer_pairs_summary(raw, "company", "industry", is_null_or_blank("industry"))


# ---------------------------------------------------------------- profiles and checks

def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-text counts per raw column."""
    return profiling.column_null_counts(read_raw(spark, data_dir))


def company_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company spelling with its canonical form and row counts."""
    return profiling.company_spelling_variants(read_raw(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of raw company names one typing error apart."""
    return profiling.similar_company_names(read_raw(spark, data_dir))


def industry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose raw rows disagree on industry."""
    return profiling.industry_conflicts(read_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step did to the raw table."""
    return profiling.cleaning_audit(spread(read_raw(spark, data_dir)))


def validate_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per cleaning promise; computing it fails when any check fails."""
    return profiling.validate_clean_table(clean(spark, data_dir), strict=True)


def analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once, write every analysis as a table and report each one's row count."""
    return suites.clean_and_analyse(spark, spread(read_raw(spark, data_dir)),
                                    job_folder(spark, data_dir, "analysis_suite"))


# ---------------------------------------------------------------- uploads

UPLOADS = "layoff_uploads"
MANIFEST = "upload_manifest"


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines with their declared schema."""
    return read_table(spark, table_path(data_dir, UPLOADS), UPLOAD_SCHEMA)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of sent files with its declared schema."""
    return read_table(spark, table_path(data_dir, MANIFEST), MANIFEST_SCHEMA)


def import_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid upload lines as raw-schema rows and invalid ones to quarantine."""
    folder = job_folder(spark, data_dir, "uploads")
    parsed = uploads.parsed_lines(read_uploads(spark, data_dir))
    write_table(uploads.quarantined_rows(parsed), f"{folder}/quarantine")
    return replace_and_read(uploads.imported_rows(parsed), f"{folder}/imported", IMPORTED_SCHEMA)


def quarantine_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines that fail validation, with the first failing field."""
    return uploads.quarantine_uploads(read_uploads(spark, data_dir))


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sent file against what arrived for it."""
    return uploads.reconcile_uploads(read_manifest(spark, data_dir), read_uploads(spark, data_dir))


def upload_quality_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and validation quality per sending system."""
    return uploads.upload_quality_by_sender(read_manifest(spark, data_dir),
                                            read_uploads(spark, data_dir))


def _uploads_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the raw table with uploads and what follows from it are kept, for each version of the raw table."""
    return job_folder(spark, data_dir, "uploads", table_version(spark, raw_path(data_dir)))


def append_uploads_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid upload line once to a working copy of the raw table, quarantine the others, and return that table."""
    table = uploads.append_uploads(spark, spread(read_raw(spark, data_dir)), read_uploads(spark, data_dir),
                                   f"{_uploads_folder(spark, data_dir)}/layoffs_raw", parts_for(spark, raw_path(data_dir)))
    return table.select(EVENT_COLUMNS)


def _refresh_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Where the raw table with uploads and its clean table are kept."""
    folder = _uploads_folder(spark, data_dir)
    return f"{folder}/layoffs_raw", f"{folder}/{rules_version()}/layoffs_clean"


def clean_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the clean table of raw rows and valid upload lines up to date, cleaning only companies with new lines."""
    append_uploads_to_raw(spark, data_dir)
    return refresh_clean_table(spark, *_refresh_paths(spark, data_dir), parts_for(spark, raw_path(data_dir)))


def clean_before_and_after(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean tables without and with uploads. If neither is stored yet, both come from one pass over the rows."""
    before, (table, after) = _clean_path(spark, data_dir), _refresh_paths(spark, data_dir)
    if not table_exists(spark, before) and not table_exists(spark, after):
        append_uploads_to_raw(spark, data_dir)
        parts = parts_for(spark, raw_path(data_dir))
        clean_before_and_after_uploads(spark, table, before, after, parts)
        return clean(spark, data_dir), refresh_clean_table(spark, table, after, parts)
    return clean(spark, data_dir), clean_with_uploads(spark, data_dir)


def refresh_analyses_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply uploads, bring the clean table up to date and rewrite every analysis."""
    return suites.write_analyses(spark, clean_with_uploads(spark, data_dir), job_folder(spark, data_dir, "refresh_with_uploads"))


def clean_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that enter and leave the clean table when uploads are applied, written as a table."""
    changes = history.row_changes(*clean_before_and_after(spark, data_dir))
    return replace_and_read(changes, f"{_uploads_folder(spark, data_dir)}/clean_table_changes", changes.schema)


def upload_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each uploaded line: invalid, known, repeated, no_measures or used."""
    return uploads.line_outcomes(read_raw(spark, data_dir), read_uploads(spark, data_dir))


def yearly_changes_after_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly company totals that the uploads changed, with old and new ranks."""
    return history.yearly_changes(*clean_before_and_after(spark, data_dir))


def project_incomplete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's uploaded total, projected to what late reports will make of it."""
    lines = read_uploads(spark, data_dir)
    arrivals = lines.groupBy("upload_id", "line_no").agg(F.min("received_at").alias("received_at"))
    return history.project_incomplete_months(uploads.import_uploads(lines).join(arrivals, ["upload_id", "line_no"]))


# ---------------------------------------------------------------- streams
# Each job runs its stream over the lines available now and returns the
# result table; a later run resumes from the checkpoint and adds new lines.

def _stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a stream keeps its progress and results.

    A stream remembers which files it has read by their paths. New files in a
    folder are read next time, but a single file that was rewritten would be
    passed over, so each version of it gets a folder of its own.
    """
    path = table_path(data_dir, UPLOADS)
    version = [] if is_folder(spark, path) else [table_version(spark, path)]
    return job_folder(spark, data_dir, "streams", name, *version)


def stream_import_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import uploaded lines as they arrive, quarantining invalid ones."""
    folder = _stream_folder(spark, data_dir, "import")
    streams.import_stream(spark, table_path(data_dir, UPLOADS), folder, f"{folder}/_checkpoint")
    return streams.read_imported(spark, folder)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of uploaded lines, kept current as lines arrive."""
    folder = _stream_folder(spark, data_dir, "monthly_totals")
    streams.monthly_totals_stream(spark, table_path(data_dir, UPLOADS), folder,
                                  f"{folder}/_checkpoint")
    return streams.read_monthly_totals(spark, folder)


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company totals of uploaded lines, kept current as lines arrive."""
    folder = _stream_folder(spark, data_dir, "company_totals")
    streams.company_totals_stream(spark, table_path(data_dir, UPLOADS), folder,
                                  f"{folder}/_checkpoint")
    return streams.read_company_totals(spark, folder)


def stream_reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each sent file, kept current as its lines arrive."""
    folder = _stream_folder(spark, data_dir, "reconcile")
    streams.reconcile_stream(spark, table_path(data_dir, UPLOADS), folder, f"{folder}/_checkpoint")
    return streams.read_reconciled(spark, folder, read_manifest(spark, data_dir))


def stream_top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five companies per year of raw plus uploaded rows, kept current as lines arrive."""
    folder = _stream_folder(spark, data_dir, "top_companies")
    streams.top_companies_stream(spark, table_path(data_dir, UPLOADS), folder, f"{folder}/_checkpoint")
    return streams.read_top_companies(spark, folder, read_raw(spark, data_dir))
