"""Finding, numbering and removing copies of rows.

Rows are copies when they are equal in every key column under a collation
(by default: ignoring case and accents, NULL matching NULL). Within a group
of copies the rows are numbered in binary order of their values, column by
column, and the first one is the row that deduplication keeps.

A group of copies can be huge (a file delivered many times, a default row
repeated by a feed), so equal rows are merged and counted before the shuffle,
a stretch of the input at a time. That takes little memory however long the
input of a task is. The rows are then shuffled once, without their keys, and
sorted where they arrive:

* removal takes the first row of each group, for a table with and without its
  latest rows at once if both are wanted;
* numbering numbers the distinct spellings of a group (few, even when the
  group is large) and then regenerates the rows in chunks of bounded size that
  are spread over tasks before they are expanded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanframe.functions.text import CI_AI, ci

# Copies of one spelling that are generated together.
COPIES_PER_TASK = 1 << 20
# Rows among which a task merges equal ones before the shuffle.
ROWS_AT_ONCE = 100_000
# Rows that a task sorts after the shuffle, on average; they take under 1 GB.
ROWS_PER_TASK = 500_000


def _keys(df: DataFrame, keys: Sequence[str] | None) -> list[str]:
    return list(keys) if keys else list(df.columns)


def _collated_keys(df: DataFrame, keys: list[str], collation: str):
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return [ci(k, collation) if k in string_cols else F.col(k) for k in keys]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of each stretch of the input as one, with their number in ``_copies``."""
    def merged() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        counted = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")])
        # Texts with few values first, so that neighbours are alike and the shuffle compresses them better.
        texts = [f.name for f in table.schema if pa.types.is_string(f.type)]
        if texts:
            texts.sort(key=lambda name: pc.count_distinct(counted[name]).as_py())
            counted = counted.sort_by([(name, "ascending") for name in texts])
        return iter(counted.select([*table.column_names, "count_all"]).rename_columns([*table.column_names, "_copies"]).to_batches())

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield from merged()
            held, rows = [], 0
    if rows:
        yield from merged()


def _together(df: DataFrame, keys: list[str], collation: str) -> DataFrame:
    """The rows of ``df`` with ``_copies``, all of one group in one partition; most equal rows are merged.

    Spark makes as many partitions as its setting says, or fewer. A large table
    gets more, so that the memory of a task does not grow with the table.
    """
    if any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)) for f in df.schema.fields):
        merged = df.withColumn("_copies", F.lit(1).cast("bigint"))
    else:
        merged = df.mapInArrow(_merge, T.StructType([*df.schema.fields, T.StructField("_copies", T.LongType())]))
    needed = df.count() // ROWS_PER_TASK
    more = [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return merged.repartition(*more, *_collated_keys(df, keys, collation))


def number_duplicates(df: DataFrame, keys: Sequence[str] | None = None, collation: str = CI_AI,
                      counter: str = "row_num", min_number: int = 1,
                      copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add ``counter``: each row's number, 1 to n, within its group of copies.

    Rows equal byte for byte are interchangeable, so the output holds each
    distinct row once per copy with its number. Only numbers of at least
    ``min_number`` are produced, which lets :func:`find_duplicates` skip the
    rows deduplication keeps without generating them.
    """
    keys = _keys(df, keys)
    others = [c for c in df.columns if c not in keys]
    if others:
        raise ValueError(f"number_duplicates needs every column in the key; not keyed: {others}")
    names = [f"_k{i}" for i in range(len(keys))]
    spellings = (_together(df, keys, collation)
                 .groupBy(*[k.alias(n) for k, n in zip(_collated_keys(df, keys, collation), names)], *keys)
                 .agg(F.sum("_copies").alias("_copies")))
    group = Window.partitionBy(*names).orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    spellings = spellings.withColumn(
        "_offset",
        F.coalesce(F.sum("_copies").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    spellings = spellings.withColumn("_first", F.greatest(F.col("_offset") + 1, F.lit(min_number)))
    spellings = spellings.withColumn("_last", F.col("_offset") + F.col("_copies"))
    spellings = spellings.filter(F.col("_first") <= F.col("_last"))
    # Each chunk starts at one of these numbers.
    starts = F.sequence("_first", "_last", F.lit(copies_per_task).cast("bigint"))
    chunks = spellings.withColumn("_start", F.explode(starts)).repartition("_start", *keys)
    end = F.least(F.col("_last"), F.col("_start") + copies_per_task - 1)
    numbers = F.sequence(F.col("_start").cast("int"), end.cast("int"))
    return chunks.select(*keys, F.explode(numbers).alias(counter))


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None, collation: str = CI_AI,
                    counter: str = "row_num") -> DataFrame:
    """The surplus copies: every row numbered 2 or more in its group."""
    return number_duplicates(df, keys, collation, counter, min_number=2)


def remove_duplicates(df: DataFrame, keys: Sequence[str] | None = None,
                      collation: str = CI_AI) -> DataFrame:
    """Keep one row per group of copies: the one whose values sort first.

    Columns outside ``keys`` are carried along from the kept row.
    """
    keys = _keys(df, keys)
    names = [f"_k{i}" for i in range(len(keys))]
    ordered = keys + [c for c in df.columns if c not in keys]
    first = (_together(df, keys, collation)
             .groupBy(*[k.alias(n) for k, n in zip(_collated_keys(df, keys, collation), names)])
             .agg(F.min(F.struct(*ordered)).alias("_row")))
    return first.select([F.col("_row")[c].alias(c) for c in df.columns])


def remove_duplicates_before_and_after(df: DataFrame, added: str, keys: Sequence[str], collation: str = CI_AI) -> DataFrame:
    """What :func:`remove_duplicates` keeps of the rows without ``added`` and of all rows, moving the rows only once.

    Args:
        added: a boolean column that tells which rows are new; never NULL.

    Returns the ``keys`` of each kept row with ``before`` and ``after``: whether it is kept
    without the new rows and whether it is kept with them. Most rows are kept both times.
    """
    keys = list(keys)
    rows = df.select(*keys, added)
    names = [f"_k{i}" for i in range(len(keys))]
    row = F.struct(*keys)
    kept = (_together(rows, keys, collation)
            .groupBy(*[k.alias(n) for k, n in zip(_collated_keys(rows, keys, collation), names)])
            .agg(F.min(F.when(~F.col(added), row)).alias("_before"), F.min(row).alias("_after")))
    same = F.col("_before").eqNullSafe(F.col("_after"))
    either = F.array(F.struct(F.col("_after").alias("row"), same.alias("before"), F.lit(True).alias("after")),
                     F.struct(F.col("_before").alias("row"), F.lit(True).alias("before"), F.lit(False).alias("after")))
    wanted = F.when(same | F.col("_before").isNull(), F.slice(either, 1, 1)).otherwise(either)
    return kept.select(F.explode(wanted).alias("_kept")).select("_kept.row.*", "_kept.before", "_kept.after")
