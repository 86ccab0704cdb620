"""Reference SQL for the jobs, in DuckDB's dialect.

Each file in ``sql/`` states what one job returns, as SQL over the input
tables registered under their own names (``layoffs_raw``, ``layoff_uploads``,
``upload_manifest``). The tests run it with DuckDB and compare the rows with
the Spark job.

Some files read relations that other files define: ``layoffs_clean`` (the
clean table), ``uploads_parsed``, ``uploads_imported``,
``uploads_quarantined``, ``uploads_reconciled`` and ``layoffs_combined`` (raw
rows plus imported upload lines). :func:`reference_sql` prepends their
definitions as common table expressions, so each query it returns runs on
its own.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Relations defined by another reference query, and the query that defines each.
DERIVED = {
    "uploads_parsed": "parse_uploads",
    "uploads_imported": "import_uploads",
    "uploads_quarantined": "quarantine_uploads",
    "uploads_reconciled": "reconcile_uploads",
    "layoffs_combined": "append_uploads_to_raw",
    "layoffs_clean": "clean_layoffs",
}

# The analyses written by the analysis suites, in their report order.
SUITE_ANALYSES = [
    "peak_values", "full_shutdowns", "totals_by_company", "date_range", "top_industries",
    "totals_by_country", "daily_totals", "totals_by_stage", "monthly_totals",
    "monthly_running_total", "company_year_totals", "company_year_ranks",
    "top_companies_per_year", "within_month_running_totals", "monthly_running_total_known",
    "implied_headcount", "monthly_totals_with_undated",
]

# Jobs whose result is another job's result over raw rows plus uploaded lines.
OVER_UPLOADS = {
    "clean_with_uploads": "SELECT * FROM layoffs_clean",
    "stream_top_companies_per_year": None,
    "refresh_analyses_with_uploads": None,
}

# Jobs whose final result equals another job's.
SAME_AS = {
    "stream_import_uploads": "import_uploads",
    "stream_reconcile_uploads": "reconcile_uploads",
    "stream_top_companies_per_year": "top_companies_per_year",
    "layoffs_flagship": "top_companies_per_year",
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _suite() -> str:
    parts = [f"SELECT '{a}' AS analysis, count(*)::BIGINT AS \"rows\" FROM (\n{_text(a)}\n)"
             for a in SUITE_ANALYSES]
    return "\nUNION ALL\n".join(parts)


def _body(name: str) -> str:
    if name in ("analysis_suite", "refresh_analyses_with_uploads"):
        return _suite()
    if OVER_UPLOADS.get(name):
        return OVER_UPLOADS[name]
    return _text(SAME_AS.get(name, name))


def _mentions(text: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", text) is not None


def reference_sql(name: str) -> str:
    """The self-contained reference SQL of job ``name``."""
    raw_relation = "layoffs_combined" if name in OVER_UPLOADS else "layoffs_raw"
    body = _body(name)
    own = SAME_AS.get(name, name)
    definitions: dict[str, str] = {}

    def collect(text: str, owner: str) -> None:
        for relation, source in DERIVED.items():
            if source == owner or relation in definitions or not _mentions(text, relation):
                continue
            definition = _text(source)
            if relation == "layoffs_clean":
                definition = definition.replace("FROM layoffs_raw", f"FROM {raw_relation}")
            collect(definition, source)
            definitions[relation] = definition

    collect(body, own)
    if not definitions:
        return body
    ctes = ",\n".join(f"{relation} AS (\n{text}\n)" for relation, text in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    names = {p.stem for p in SQL_DIR.glob("*.sql")} - {"parse_uploads"}
    return sorted(names | set(OVER_UPLOADS) | set(SAME_AS) | {"analysis_suite"})
