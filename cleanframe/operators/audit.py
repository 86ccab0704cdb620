"""Filters and previews used to inspect a table before and after cleaning.

None of these change data; they list rows or values worth looking at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.text import CI_AI, ci, ci_equals, ci_startswith, is_null_or_blank


def filter_prefix(df: DataFrame, col: str, prefix: str, collation: str = CI_AI) -> DataFrame:
    """Rows whose text starts with ``prefix`` under the collation."""
    return df.filter(ci_startswith(col, prefix, collation))


def filter_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return df.filter(cond)


def filter_null_or_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or exactly ''."""
    return df.filter(is_null_or_blank(col))


def filter_any_of(df: DataFrame, col: str, equals: Sequence[str] = (),
                  prefixes: Sequence[str] = (), collation: str = CI_AI) -> DataFrame:
    """Rows whose ``col`` equals one of ``equals`` or starts with one of ``prefixes``."""
    cond = F.lit(False)
    for value in equals:
        cond = cond | ci_equals(col, value, collation)
    for prefix in prefixes:
        cond = cond | ci_startswith(col, prefix, collation)
    return df.filter(F.coalesce(cond, F.lit(False)))


def preview_transform(df: DataFrame, col: str, expr: Column, name: str = "proposed",
                      distinct: bool = True) -> DataFrame:
    """Each value beside its proposed replacement.

    With ``distinct`` each exact value appears once, which is what a person
    reviewing a change needs and keeps the preview small.
    """
    values = df.select(col).distinct() if distinct else df.select(col)
    return values.withColumn(name, expr)


def peer_pairs_summary(df: DataFrame, key: str, col: str, recipients: Column,
                       collation: str = CI_AI) -> DataFrame:
    """For each recipient row, the candidate donor values of its key group with their row counts.

    This answers "which values could fill this row" without pairing every
    recipient with every donor row, which grows with the square of a key
    group's size. Blank values fill nothing and are no candidates.
    """
    donors = (df.filter((F.col(col) != "") & F.col(key).isNotNull())
              .groupBy(ci(key, collation).alias("_key"), F.col(col).alias("donor_value"))
              .agg(F.count(F.lit(1)).alias("donor_rows"), F.min(key).alias("donor_key")))
    wanted = df.filter(recipients & F.col(key).isNotNull())
    return (wanted.join(donors, ci(key, collation) == F.col("_key"), "inner")
            .drop("_key"))
