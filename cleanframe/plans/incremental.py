"""Keep the clean table current without cleaning everything again.

Every cleaning step looks at single rows or at rows of one company: copies have
equal companies, and a missing industry comes from the same company. So the raw
and the clean table are stored in parts by company, and only parts whose raw
files changed since they were last cleaned are cleaned again.
"""

from __future__ import annotations

import inspect
from hashlib import sha1

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanframe.functions import dates, text
from cleanframe.functions.text import fold, trim_spaces
from cleanframe.operators import cleaning as repairs
from cleanframe.operators import dedup
from cleanframe.plans import cleaning
from cleanframe.sources.schemas import CLEAN_SCHEMA, IMPORTED_SCHEMA, RAW_SCHEMA
from cleanframe.sources.tables import (
    FOLDERS_AT_ONCE,
    partition_versions,
    read_table,
    replace_partitions,
    table_bytes,
    table_exists,
    write_table,
)

PART = "company_part"
# Compressed bytes that a part should hold, and parts of a small table.
BYTES_PER_PART = 256 << 20
LEAST_PARTS = 16
VERSIONS = "part string, version string"


def rules_version() -> str:
    """A tag that changes whenever the code of a cleaning rule does, so that no table cleaned by older rules is reused."""
    sources = "".join(inspect.getsource(module) for module in (cleaning, repairs, dedup, dates, text))
    return sha1(sources.encode("utf-8")).hexdigest()[:12]


def parts_for(spark: SparkSession, raw_path: str) -> int:
    """How many parts to store a raw table in."""
    return max(LEAST_PARTS, table_bytes(spark, raw_path) // BYTES_PER_PART)


def company_part(parts: int) -> Column:
    """The part of a row; names that differ by case, accents or outer spaces share one, and so do all without a name."""
    return F.pmod(F.xxhash64(fold(trim_spaces("company"))), F.lit(parts)).cast("int")


def with_part(df: DataFrame, parts: int) -> DataFrame:
    """Add the part. Every task can write to a few parts; rows of many move first, so that each part has few files."""
    rows = df.withColumn(PART, company_part(parts))
    return rows if parts <= FOLDERS_AT_ONCE else rows.hint("rebalance", PART)


def _record_versions(spark: SparkSession, versions: dict[str, str], clean_path: str) -> None:
    write_table(spark.createDataFrame(list(versions.items()), VERSIONS).coalesce(1), f"{clean_path}_versions")


def clean_before_and_after_uploads(spark: SparkSession, raw_path: str, before_path: str, clean_path: str, parts: int) -> None:
    """Write two clean tables from one pass over the raw table at ``raw_path``.

    The one at ``before_path`` is that of the rows that no upload added. The one at
    ``clean_path`` is that of all rows, as :func:`refresh_clean_table` keeps it.
    """
    current = partition_versions(spark, raw_path)
    rows = read_table(spark, raw_path, T.StructType([*RAW_SCHEMA.fields, IMPORTED_SCHEMA["upload_id"]]))
    added = rows.withColumn("added", F.col("upload_id").isNotNull())
    with cleaning.cleaned_before_and_after(added, "added", clean_path) as (before, after):
        write_table(before, before_path)
        write_table(with_part(after, parts), clean_path, [PART])
    _record_versions(spark, current, clean_path)


def refresh_clean_table(spark: SparkSession, raw_path: str, clean_path: str, parts: int) -> DataFrame:
    """Clean the changed parts of the raw table at ``raw_path`` into the table at ``clean_path`` and return that.

    Both tables are stored in folders by ``company_part``. After a part is
    written, the version of its raw files is recorded. A job that stops earlier
    leaves the record as it was, and the next one cleans those parts again.
    """
    current, record = partition_versions(spark, raw_path), f"{clean_path}_versions"
    cleaned = {r["part"]: r["version"] for r in spark.read.schema(VERSIONS).parquet(record).collect()} if (
        table_exists(spark, record) and table_exists(spark, clean_path)) else {}
    changed = [int(part) for part, version in current.items() if cleaned.get(part) != version]
    if changed or not cleaned:
        rows = read_table(spark, raw_path, T.StructType([*RAW_SCHEMA.fields, T.StructField(PART, T.IntegerType())]))
        with cleaning.cleaned(rows.where(F.col(PART).isin(changed)).drop(PART), clean_path) as clean:
            if cleaned:
                replace_partitions(with_part(clean, parts), clean_path, [PART])
            else:
                write_table(with_part(clean, parts), clean_path, [PART])
        _record_versions(spark, current, clean_path)
    return read_table(spark, clean_path, T.StructType([*CLEAN_SCHEMA.fields, T.StructField(PART, T.IntegerType())])).drop(PART)
