"""Running totals, dense ranks and ordering.

Windows here run over aggregated rows (one per month, per company and date,
per distinct value), never over raw events, so a window partition is bounded
by the number of distinct periods or values rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: str, measure: str, alias: str,
                  partition: Sequence[str | Column] = ()) -> DataFrame:
    """Cumulative ``SUM(measure)`` in ``order``, within ``partition`` if given.

    The frame is ``RANGE UNBOUNDED PRECEDING .. CURRENT ROW``: rows tied on
    the order value share one total. NULLs order first and are skipped by the
    sum, which stays NULL until a value is known.
    """
    window = Window.orderBy(F.col(order).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    if partition:
        window = window.partitionBy(*partition)
    return df.withColumn(alias, F.sum(measure).over(window))


def running_values_within(df: DataFrame, partition: str, order: str, alias: str, amount: str | None = None) -> DataFrame:
    """Distinct values reached by a cumulative sum of ``order`` within ``partition``.

    Equal values of ``order`` share one running value, so the sum of each
    distinct value is taken first; the window then runs over distinct values
    only, however many events a partition holds. Where rows already stand for
    several events with one value, ``amount`` names their sum.
    """
    steps = df.filter(F.col(order).isNotNull()).groupBy(partition, order).agg(
        F.sum(amount or order).alias("_step"))
    window = (Window.partitionBy(partition).orderBy(F.col(order).asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (steps.withColumn(alias, F.sum("_step").over(window))
            .select(partition, alias).distinct())


def dense_rank_within(df: DataFrame, partition: Sequence[str], measure: str, alias: str,
                      max_rank: int | None = None) -> DataFrame:
    """Dense rank of ``measure`` descending within ``partition`` (with ``max_rank``).

    Equal values share a rank and ranks have no gaps; NULL ranks after every
    known value. ``df`` is meant to hold aggregated rows, one per group and
    partition. The distinct values are ranked and joined back, so a window
    partition holds values, not groups. With ``max_rank``, rows ranked beyond
    it are dropped, so ties can yield more rows than ``max_rank``; Spark then
    keeps only the top ranks of each partition before the shuffle, and ``df``
    itself is ranked.
    """
    order = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    rank = F.dense_rank().over(order).cast("int")
    if max_rank is not None:
        return df.withColumn(alias, rank).filter(F.col(alias) <= max_rank)
    keys = [*partition, measure]
    ranks = (df.select(*keys).distinct().withColumn(alias, rank)
             .withColumnsRenamed({k: f"_ranked_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"_ranked_{k}")) for k in keys]
    return df.join(ranks, same).select(*df.columns, alias)


def top_ranks_per_group(df: DataFrame, partition: Sequence[str], measure: str, alias: str,
                        n: int) -> DataFrame:
    """Rows whose dense rank within ``partition`` is at most ``n``, ties included."""
    return dense_rank_within(df, partition, measure, alias, max_rank=n)


def sort_by(df: DataFrame, *cols: str | Column, descending: bool = False) -> DataFrame:
    """Order by columns: ascending with NULLs first, descending with NULLs last."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    order = [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, NULLs last.

    Ties are broken by ``tie_break`` ascending, NULLs first, so the result
    is deterministic. Spark plans this as a top-k without a global sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]
    return df.orderBy(*order).limit(k)
