"""Hand-made events with worked-out reports over time."""

from __future__ import annotations

from datetime import datetime

from cleanframe.plans import profiling
from cleanframe.sources.schemas import RAW_SCHEMA


def event(company, total, fraction, date, industry=None, country=None):
    return (company, None, industry, total, fraction, date, None, country, None)


def day(text):
    return datetime.strptime(text, "%Y-%m-%d").date()


def test_audit_counts_the_rows_each_step_changes(spark):
    raw = spark.createDataFrame([
        event(" acme", 5, None, "1/2/2022", "Crypto Currency", "United States."), event(" ACME", 5, None, "1/2/2022", "crypto currency", "United States."),
        event("acme", 6, None, None, ""), event("Airbnb", None, None, "1/2/2022", "Travel"),
    ], RAW_SCHEMA)
    rows = [tuple(r) for r in profiling.cleaning_audit(raw).orderBy("step").collect()]
    assert rows == [
        (1, "remove_duplicates", 4, 3, 0), (2, "trim_company", 3, 3, 1), (3, "unify_crypto_industry", 3, 3, 1),
        (4, "repair_united_states", 3, 3, 1), (5, "parse_event_dates", 3, 3, 2), (6, "override_airbnb_industry", 3, 3, 0),
        (7, "blank_industry_to_null", 3, 3, 1), (8, "backfill_industry", 3, 3, 1), (9, "drop_rows_without_measures", 3, 2, 0)]
