"""The layoffs cleaning workflow: raw event table to clean table.

Steps, in order:

1. rows equal in all nine columns (text ignoring case and accents, NULL
   matching NULL) are copies; keep the one sorting first in binary order;
2. strip outer spaces from ``company``;
3. every industry starting with ``Crypto`` becomes ``Crypto``;
4. countries starting with ``United States`` lose trailing periods;
5. parse ``date`` as month/day/year, failing on text that names no date;
6. rows of ``Airbnb`` get industry ``Travel``;
7. industry ``''`` becomes NULL;
8. a NULL industry takes the binary-smallest known industry of the same
   company, NULL companies never matching;
9. rows with neither ``total_laid_off`` nor ``percentage_laid_off`` are
   dropped; they still donated in step 8.

Deduplication sees the values before standardisation, so rows that differ
only by dirt can become copies afterwards; :func:`surplus_copies` lists them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.text import CI_AI
from cleanframe.operators.cleaning import (
    backfill_from_peers,
    blank_to_null,
    canonicalize_prefix,
    drop_all_null_rows,
    override_by_key,
    parse_date_column,
    strip_trailing_where,
    trim_column,
)
from cleanframe.operators.dedup import (
    find_duplicates,
    number_duplicates,
    remove_duplicates,
    remove_duplicates_before_and_after,
)
from cleanframe.sources.schemas import EVENT_COLUMNS
from cleanframe.sources.tables import delete_table, read_table, write_table

# Fixed values of the workflow: the industry label family to unify, the
# country whose spellings carry stray periods, and the company whose
# industry is set by hand.
CRYPTO_PREFIX = "Crypto"
CRYPTO_LABEL = "Crypto"
US_PREFIX = "United States"
AIRBNB = "Airbnb"
AIRBNB_INDUSTRY = "Travel"
MEASURES = ["total_laid_off", "percentage_laid_off"]


def deduplicate(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Step 1: one row per group of copies over the nine event columns."""
    return remove_duplicates(raw.select(EVENT_COLUMNS), EVENT_COLUMNS, collation)


def number_copies(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """The working table: raw rows with ``row_num`` numbering each group of copies."""
    return number_duplicates(raw.select(EVENT_COLUMNS), EVENT_COLUMNS, collation)


def surplus_copies(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Rows deduplication would delete, with ``row_num`` 2 and up."""
    return find_duplicates(df.select(EVENT_COLUMNS), EVENT_COLUMNS, collation)


def trim_company(df: DataFrame) -> DataFrame:
    """Step 2."""
    return trim_column(df, "company")


def unify_crypto(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Step 3."""
    return canonicalize_prefix(df, "industry", CRYPTO_PREFIX, CRYPTO_LABEL, collation)


def repair_united_states(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Step 4."""
    return strip_trailing_where(df, "country", ".", US_PREFIX, collation)


def parse_event_dates(df: DataFrame) -> DataFrame:
    """Step 5: ``date`` becomes a DATE; unparseable text fails the job."""
    return parse_date_column(df, "date", strict=True)


def override_airbnb(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Step 6."""
    return override_by_key(df, "company", AIRBNB, "industry", AIRBNB_INDUSTRY, collation)


def blank_industry_to_null(df: DataFrame) -> DataFrame:
    """Step 7."""
    return blank_to_null(df, ["industry"])


def backfill_industry(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Step 8: fill NULL industries from rows of the same company."""
    return backfill_from_peers(df, "company", "industry", collation)


def drop_rows_without_measures(df: DataFrame) -> DataFrame:
    """Step 9."""
    return drop_all_null_rows(df, MEASURES)


def repair_columns(df: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Steps 2 to 7; columns other than the event's stay as they are."""
    return (df.transform(trim_company)
            .transform(lambda d: unify_crypto(d, collation))
            .transform(lambda d: repair_united_states(d, collation))
            .transform(parse_event_dates)
            .transform(lambda d: override_airbnb(d, collation))
            .transform(blank_industry_to_null))


def repair_rows(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Steps 1 to 7: one row per group of copies, with every column repaired."""
    return repair_columns(deduplicate(raw, collation), collation)


def complete_rows(repaired: DataFrame, collation: str = CI_AI) -> DataFrame:
    """Steps 8 and 9."""
    return drop_rows_without_measures(backfill_industry(repaired, collation)).select(EVENT_COLUMNS)


def clean_layoffs(raw: DataFrame, collation: str = CI_AI) -> DataFrame:
    """The whole workflow as one lazy plan; see the module docstring."""
    return complete_rows(repair_rows(raw, collation), collation)


@contextmanager
def _stored(repaired: DataFrame, path: str) -> Iterator[DataFrame]:
    """The repaired rows, stored beside ``path`` until the ``with`` block ends.

    Filling in industries reads them three times, and copies should be removed only once.
    """
    target = f"{path}_repaired_{uuid4().hex}"
    write_table(repaired, target)
    yield read_table(repaired.sparkSession, target, repaired.schema)
    delete_table(repaired.sparkSession, target)


@contextmanager
def cleaned(raw: DataFrame, path: str) -> Iterator[DataFrame]:
    """The clean rows, to be written to ``path`` inside the ``with`` block."""
    with _stored(repair_rows(raw), path) as repaired:
        yield complete_rows(repaired)


@contextmanager
def cleaned_before_and_after(raw: DataFrame, added: str, path: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The clean rows of ``raw`` without the rows marked as ``added`` and with them, to be written inside the ``with`` block.

    Copies are removed and columns repaired once for both; ``path`` is where one of them will be written.
    """
    with _stored(repair_columns(remove_duplicates_before_and_after(raw, added, EVENT_COLUMNS)), path) as repaired:
        yield complete_rows(repaired.where(F.col("before"))), complete_rows(repaired.where(F.col("after")))

