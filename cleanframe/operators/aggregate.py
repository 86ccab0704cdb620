"""Grouped sums and distinct values under a collation.

A group key compared under a collation is shown by the group's
binary-smallest spelling. Sums keep SQL semantics: NULLs are ignored and a
group whose values are all NULL sums to NULL.

Grouping on a collated string runs as a sort-based aggregate. The sums
therefore first aggregate on the exact spelling (a hash aggregate with a
map-side partial step), and only the much smaller table of spellings is then
merged on the collated key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanframe.functions.text import BINARY, CI_AI, ci


def _name(c: str | Column) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("group keys given as expressions must be aliased and passed by name")


def collated_sum(df: DataFrame, keys: Sequence[str], measure: str, alias: str,
                 collated: Sequence[str] | None = None, collation: str = CI_AI,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """``SUM(measure)`` per key, string keys in ``collated`` compared under the collation.

    ``extra`` adds further aggregates of the input rows that can be merged by
    summation (counts, for example). The output has one column per key,
    showing the group's binary-smallest spelling, then ``alias`` and the
    ``extra`` columns.
    """
    keys = [_name(k) for k in keys]
    collated = list(keys if collated is None else collated)
    extra = extra or {}
    by_spelling = df.groupBy(*keys).agg(F.sum(measure).alias(alias),
                                        *[agg.alias(n) for n, agg in extra.items()])
    if not collated or collation == BINARY:
        return by_spelling
    group_keys = [ci(k, collation).alias(f"_g_{k}") if k in collated else F.col(k) for k in keys]
    merged = by_spelling.groupBy(*group_keys).agg(
        *[F.min(k).alias(k) for k in keys if k in collated],
        F.sum(alias).alias(alias),
        *[F.sum(n).alias(n) for n in extra])
    return merged.select(*keys, alias, *extra)


def sum_by(df: DataFrame, key: str, measure: str, alias: str, collation: str = CI_AI) -> DataFrame:
    """``SUM(measure)`` per collated key."""
    return collated_sum(df, [key], measure, alias, collation=collation)


def distinct_values(df: DataFrame, col: str, collation: str = CI_AI) -> DataFrame:
    """One row per value group of ``col``, NULL included, shown by its smallest spelling.

    Exact spellings are found first with a hash aggregate, then merged on the
    collated key.
    """
    spellings = df.select(col).distinct()
    if collation == BINARY:
        return spellings
    return spellings.groupBy(ci(col, collation).alias("_g")).agg(F.min(col).alias(col)).select(col)


def distinct_mapping(df: DataFrame, col: str, expr: Column, name: str,
                     collation: str = CI_AI) -> DataFrame:
    """Distinct pairs of a value group and its replacement."""
    return distinct_values(df, col, collation).withColumn(name, expr)


def count_distinct_collated(df: DataFrame, col: str, collation: str = CI_AI) -> DataFrame:
    """Exact counts of distinct non-NULL values, collated and byte for byte."""
    spellings = df.select(col).distinct()
    return spellings.agg(
        F.count_distinct(ci(col, collation)).alias(f"collated_{col}"),
        F.count(col).alias(f"binary_{col}"))
