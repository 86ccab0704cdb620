"""Importing uploaded CSV lines and reconciling them with the files that were sent.

Uploaded lines arrive out of order, some files twice, some truncated and
some never. These jobs turn the lines into raw-schema rows exactly once,
set invalid lines aside, compare each file's arrivals with its manifest
entry, and append the valid rows to the raw table so that a restart neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanframe.functions.text import ci
from cleanframe.plans.incremental import PART, with_part
from cleanframe.sources.schemas import EVENT_COLUMNS, IMPORTED_SCHEMA, RAW_SCHEMA
from cleanframe.sources.tables import append_table, holds_rows, read_table, replace_and_read, write_table
from cleanframe.sources.uploads import LINE_KEY, distinct_lines, parse_upload_lines


def parsed_lines(uploads: DataFrame) -> DataFrame:
    """Distinct upload lines, parsed, with the reason of any invalid field."""
    return parse_upload_lines(distinct_lines(uploads.drop("received_at")))


def imported_rows(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as raw-schema rows keyed by file and line."""
    return parsed.filter(F.col("reason").isNull()).select(*LINE_KEY, *EVENT_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines with the first field that fails."""
    return parsed.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def import_uploads(uploads: DataFrame) -> DataFrame:
    """One raw-schema row per distinct valid (upload_id, line_no)."""
    return imported_rows(parsed_lines(uploads))


def quarantine_uploads(uploads: DataFrame) -> DataFrame:
    """One row per distinct invalid (upload_id, line_no) with its reason."""
    return quarantined_rows(parsed_lines(uploads))


def line_arrivals(uploads: DataFrame) -> DataFrame:
    """Per file: distinct lines received, surplus copies and first and last arrival.

    Lines are repartitioned by file once; both the per-line and the per-file
    aggregation then run on that partitioning without another shuffle. A file
    holds at most a few thousand lines, so no partition is dominated by one.
    """
    by_file = uploads.select("upload_id", "line_no", "received_at").repartition("upload_id")
    per_line = by_file.groupBy("upload_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))
    return per_line.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.col("copies") - 1).alias("repeated_lines"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"))


def file_status(received: F.Column, declared: F.Column) -> F.Column:
    """'missing', 'truncated', 'extra' or 'complete'."""
    return (F.when(received == 0, F.lit("missing"))
            .when(received < declared, F.lit("truncated"))
            .when(received > declared, F.lit("extra"))
            .otherwise(F.lit("complete")))


def reconcile(manifest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each manifest row beside what arrived for it, with a completeness status."""
    joined = manifest.join(arrivals, "upload_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "upload_id", "file_name", "sent_at", "declared_rows",
        received.alias("received_lines"),
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        "first_received_at", "last_received_at",
        file_status(received, F.col("declared_rows")).alias("status"))


def reconcile_uploads(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """Each sent file checked against its arrived lines."""
    return reconcile(manifest, line_arrivals(uploads))


def upload_quality_by_sender(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """Delivery and validation quality per sending system, the NULL sender included."""
    files = reconcile_uploads(manifest, uploads)
    invalid = (quarantine_uploads(uploads).groupBy("upload_id")
               .agg(F.count(F.lit(1)).alias("invalid_lines")))
    per_file = files.join(manifest.select("upload_id", "sender"), "upload_id").join(
        invalid, "upload_id", "left")
    return per_file.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "missing").alias("missing_files"),
        F.count_if(F.col("status") == "truncated").alias("truncated_files"),
        F.count_if(F.col("repeated_lines") > 0).alias("repeated_files"),
        F.sum("received_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("invalid_lines"), F.lit(0)).cast("bigint").alias("invalid_lines"))


def line_outcomes(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per distinct upload line with the first ``outcome`` that applies.

    ``invalid``: a field is wrong. ``known``: the raw table has an equal row.
    ``repeated``: an earlier valid line, by file and line number, is equal.
    ``no_measures``: neither a count nor a fraction. ``used``: it adds a clean row.
    Text is equal when it is so without case and accents, and NULL equals NULL.
    """
    texts = {f.name for f in RAW_SCHEMA.fields if f.dataType.typeName() == "string"}
    event = F.struct(*[(ci(c) if c in texts else F.col(c)).alias(c) for c in EVENT_COLUMNS])
    parsed = parsed_lines(uploads)
    place = F.struct(*LINE_KEY)
    lines = imported_rows(parsed).select(event.alias("event"), place.alias("place"),
                                         (F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull()).alias("empty"))
    # A raw row has no place, so it counts for no line as the first.
    known = raw.select(event.alias("event"), F.lit(True).alias("known"), F.lit(None).cast(lines.schema["place"].dataType).alias("place"))
    firsts = (known.unionByName(lines.select("event", F.lit(False).alias("known"), "place"))
              .groupBy("event").agg(F.bool_or("known").alias("known"), F.min("place").alias("first")))
    outcome = (F.when(F.col("known"), "known").when(F.col("place") != F.col("first"), "repeated")
               .when(F.col("empty"), "no_measures").otherwise("used"))
    return (lines.join(firsts, "event").select("place.*", outcome.alias("outcome"))
            .unionByName(quarantined_rows(parsed).select(*LINE_KEY, F.lit("invalid").alias("outcome"))))


def append_uploads(spark: SparkSession, raw: DataFrame, uploads: DataFrame, path: str, parts: int = 1) -> DataFrame:
    """Append every valid upload line that is not yet there to the raw table at ``path``; return the table.

    The first call copies ``raw`` there, which itself stays untouched. Appended
    rows carry their ``upload_id`` and ``line_no``, which are NULL for others, so
    one append both adds a line and records it. Spark commits an append as a
    whole: a job that stops before the commit adds nothing, and a rerun after
    it finds the lines there. Any split of the lines into batches therefore
    adds each valid line exactly once, and lines of earlier batches stay.

    The table is stored in ``parts`` by company. All lines are parsed once, into
    the table beside it that ends in ``_lines``; those that no field rules out
    are appended, and the others listed in the table that ends in ``_quarantine``.
    """
    if not holds_rows(spark, path):
        write_table(with_part(raw.select(*EVENT_COLUMNS, *[F.lit(None).cast(IMPORTED_SCHEMA[c].dataType).alias(c)
                                                           for c in LINE_KEY]), parts), path, [PART])
    schema = T.StructType([IMPORTED_SCHEMA[c] for c in (*EVENT_COLUMNS, *LINE_KEY)])
    parsed = parsed_lines(uploads)
    parsed = replace_and_read(parsed, f"{path}_lines", parsed.schema)
    write_table(quarantined_rows(parsed), f"{path}_quarantine")
    recorded = read_table(spark, path, schema).filter("upload_id is not null").select(*LINE_KEY)
    new = imported_rows(parsed)
    # Without recorded lines, as on the first call, no line needs to move for a comparison.
    if not recorded.isEmpty():
        new = new.join(recorded, LINE_KEY, "left_anti")
    append_table(with_part(new.select(*EVENT_COLUMNS, *LINE_KEY), parts), path, [PART])
    return read_table(spark, path, schema).drop(PART)
