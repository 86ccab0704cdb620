"""Column repairs. Each returns the table as it would be after the update.

Updates that apply to some rows use ``when(...).otherwise(old)``, so a row
whose condition is NULL keeps its value, as an ``UPDATE ... WHERE`` would.
All of them are projections that Spark fuses into one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.dates import is_unparseable_mdy, parse_mdy, parse_mdy_strict
from cleanframe.functions.text import CI_AI, ci, ci_equals, ci_startswith, trim_spaces, trim_trailing


def trim_column(df: DataFrame, col: str) -> DataFrame:
    """Remove outer spaces from ``col``; tabs and inner spaces stay."""
    return df.withColumn(col, trim_spaces(col))


def canonicalize_prefix(df: DataFrame, col: str, prefix: str, label: str,
                        collation: str = CI_AI) -> DataFrame:
    """Rewrite every value starting with ``prefix`` to ``label``."""
    return df.withColumn(col, F.when(ci_startswith(col, prefix, collation), F.lit(label))
                         .otherwise(F.col(col)))


def strip_trailing_where(df: DataFrame, col: str, char: str, prefix: str,
                         collation: str = CI_AI) -> DataFrame:
    """Strip trailing ``char`` from values that start with ``prefix``."""
    return df.withColumn(col, F.when(ci_startswith(col, prefix, collation), trim_trailing(col, char))
                         .otherwise(F.col(col)))


def parse_date_column(df: DataFrame, col: str, strict: bool = True) -> DataFrame:
    """Replace month/day/year text with a DATE (which also retypes the column).

    Strict parsing fails the job on text that names no date. The check is
    also applied as a filter, so it runs even when a later projection does
    not use the column and the optimiser prunes the parsed value.
    """
    if not strict:
        return df.withColumn(col, parse_mdy(col))
    checked = df.filter(F.when(is_unparseable_mdy(col), parse_mdy_strict(col, col).isNotNull())
                        .otherwise(F.lit(True)))
    return checked.withColumn(col, parse_mdy(col))


def override_by_key(df: DataFrame, key: str, match: str, col: str, value: str,
                    collation: str = CI_AI) -> DataFrame:
    """Set ``col`` to ``value`` on every row whose ``key`` equals ``match``."""
    return df.withColumn(col, F.when(ci_equals(key, match, collation), F.lit(value))
                         .otherwise(F.col(col)))


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn '' into NULL; values of spaces are not blank."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def drop_all_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete rows where every one of ``cols`` is NULL."""
    return df.dropna(how="all", subset=list(cols))


def peer_values(df: DataFrame, key: str, col: str, collation: str = CI_AI) -> DataFrame:
    """One donor per key group: the binary-smallest known ``col`` (``_key``, ``_donor``).

    Every map task first keeps each value of a key once, so a company holding
    a large share of rows costs no more than any other here. Spark finds
    distinct values by hashing, but sorts all rows of a task for the smallest
    text, so that is taken of the distinct values only. Without the
    repartitioning, Spark would leave out the first of the two steps.
    """
    return (df.filter(F.col(col).isNotNull() & F.col(key).isNotNull())
            .select(ci(key, collation).alias("_key"), F.col(col).alias("_donor")).distinct().repartition("_key")
            .groupBy("_key").agg(F.min("_donor").alias("_donor")))


def backfill_from_peers(df: DataFrame, key: str, col: str, collation: str = CI_AI,
                        donors: DataFrame | None = None) -> DataFrame:
    """Fill a NULL ``col`` from another row with an equal ``key``.

    The donor is the binary-smallest known value of the key group, so the
    result does not depend on row order. A NULL key never matches, and rows
    without a donor stay NULL. Only rows missing the value take part in the
    join; the others pass straight through. The donor table has one row per
    key; adaptive execution broadcasts it when its measured size is small and
    otherwise sort-merge joins, splitting skewed partitions of the hot key.
    """
    if donors is None:
        donors = peer_values(df, key, col, collation)
    missing = df.filter(F.col(col).isNull())
    filled = (missing.join(donors, ci(key, collation) == F.col("_key"), "left")
              .withColumn(col, F.coalesce(F.col(col), F.col("_donor")))
              .select(df.columns))
    return df.filter(F.col(col).isNotNull()).unionByName(filled)
