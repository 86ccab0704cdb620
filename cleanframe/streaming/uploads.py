"""Structured Streaming jobs over uploaded CSV lines.

Lines arrive as Parquet files in a landing folder. Every job reads them with
the file source and a declared schema, keeps its progress and state in a
checkpoint folder, and writes each micro-batch through ``foreachBatch`` into
a folder named by the batch id. A batch that is replayed after a restart
overwrites its own folder, so no line is lost or counted twice, and the
result does not depend on how lines were split into batches.

* :func:`import_stream` drops re-delivered lines with a state store keyed by
  (upload_id, line_no) - no watermark, so a line counts however late it
  arrives - and writes each batch's imported and quarantined lines.
* :func:`monthly_totals_stream` and :func:`company_totals_stream` add each
  batch's new lines as per-batch partial totals; reading the result sums the
  partials.
* :func:`reconcile_stream` keeps per-line counts and arrival times in state
  and writes the lines a batch changed; reading takes each line's latest
  state and aggregates per file.
* :func:`top_companies_stream` appends each batch's imported rows. Reading
  the result ranks the companies of the raw table plus all imported rows, so
  a late line re-ranks its year.

State lives in RocksDB on the executors' disks, so it may outgrow their memory.

Text keys kept in state are exact strings; case- and accent-insensitive
merging happens when results are read, because state keys must compare
byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanframe.functions.dates import month_label, parse_mdy
from cleanframe.functions.text import CI_AI, ci, trim_spaces
from cleanframe.plans.analyses import top_companies_per_year
from cleanframe.plans.cleaning import clean_layoffs
from cleanframe.plans.uploads import file_status, imported_rows, quarantined_rows
from cleanframe.sources.schemas import EVENT_COLUMNS, IMPORTED_SCHEMA, UPLOAD_SCHEMA
from cleanframe.sources.tables import path_exists, write_table
from cleanframe.sources.uploads import LINE_KEY, parse_upload_lines

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def upload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded lines as a stream from a landing folder, a pattern of folders or a single Parquet file.

    The file source takes a single file only when it matches a pattern, so the
    last character of a plain path becomes a pattern of itself.
    """
    path = path.rstrip("/")
    pattern = path if set("*?[{") & set(path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True):
    for key, value in STATE_STORE.items():
        stream.sparkSession.conf.set(key, value)
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every written batch of a folder, or an empty table when none was written yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(schema.fieldNames())


def distinct_upload_lines(lines: DataFrame) -> DataFrame:
    """Drop re-delivered lines, keeping every (upload_id, line_no) once, however late."""
    return lines.dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------- import with quarantine

def import_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Import lines continuously into ``out_dir/imported`` and ``out_dir/quarantine``."""
    lines = distinct_upload_lines(upload_stream(spark, source, max_files_per_trigger))
    parsed = parse_upload_lines(lines.drop("received_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("reason").isNull(), F.lit("imported")).otherwise(F.lit("quarantined"))
        (batch.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome")
         .parquet(_batch_path(f"{out_dir}/batches", batch_id)))

    return _run(parsed, write, checkpoint, available_now=available_now)


PARSED_BATCH_SCHEMA = T.StructType(IMPORTED_SCHEMA.fields + [
    T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])


def read_imported(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines imported so far by :func:`import_stream`."""
    rows = _read_batches(spark, f"{out_dir}/batches", PARSED_BATCH_SCHEMA)
    return imported_rows(rows.filter(F.col("outcome") == "imported"))


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines quarantined so far by :func:`import_stream`."""
    rows = _read_batches(spark, f"{out_dir}/batches", PARSED_BATCH_SCHEMA)
    return quarantined_rows(rows.filter(F.col("outcome") == "quarantined"))


# ---------------------------------------------------------------- running totals as per-batch partials

def _partials_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     partial: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None,
                     available_now: bool):
    lines = distinct_upload_lines(upload_stream(spark, source, max_files_per_trigger))
    rows = imported_rows(parse_upload_lines(lines.drop("received_at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(partial(batch), _batch_path(f"{out_dir}/partials", batch_id))

    return _run(rows, write, checkpoint, available_now=available_now)


def _month_partial(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("month", month_label(parse_mdy("date")))
            .groupBy("month").agg(F.sum("total_laid_off").alias("total_layoffs"),
                                  F.count(F.lit(1)).alias("lines")))


MONTH_PARTIAL_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("total_layoffs", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def monthly_totals_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep monthly totals of imported lines current; late lines add to their event month."""
    return _partials_stream(spark, source, out_dir, checkpoint, _month_partial,
                            max_files_per_trigger, available_now)


def read_monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly totals so far: the sum of every batch's partial totals."""
    parts = _read_batches(spark, f"{out_dir}/partials", MONTH_PARTIAL_SCHEMA)
    return parts.groupBy("month").agg(F.sum("total_layoffs").alias("total_layoffs"),
                                      F.sum("lines").alias("lines"))


def _company_partial(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("company", trim_spaces("company"))
            .groupBy("company").agg(F.sum("total_laid_off").alias("total_layoffs"),
                                    F.count(F.lit(1)).alias("lines")))


COMPANY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("total_layoffs", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def company_totals_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep per-company totals of imported lines current."""
    return _partials_stream(spark, source, out_dir, checkpoint, _company_partial,
                            max_files_per_trigger, available_now)


def read_company_totals(spark: SparkSession, out_dir: str, collation: str = CI_AI) -> DataFrame:
    """Company totals so far, trimmed spellings merged ignoring case and accents."""
    parts = _read_batches(spark, f"{out_dir}/partials", COMPANY_PARTIAL_SCHEMA)
    return (parts.groupBy(ci("company", collation).alias("_g"))
            .agg(F.min("company").alias("company"), F.sum("total_layoffs").alias("total_layoffs"),
                 F.sum("lines").alias("lines"))
            .select("company", "total_layoffs", "lines"))


# ---------------------------------------------------------------- file reconciliation

LINE_STATE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("copies", T.LongType()),
    T.StructField("first_at", T.TimestampType()),
    T.StructField("last_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def reconcile_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep per-line arrival counts and times current; each batch writes the lines it changed."""
    lines = upload_stream(spark, source, max_files_per_trigger)
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                    _batch_path(f"{out_dir}/line_state", batch_id))

    return _run(per_line, write, checkpoint, output_mode="update", available_now=available_now)


def read_reconciled(spark: SparkSession, out_dir: str, manifest: DataFrame) -> DataFrame:
    """Each manifest row with its lines' latest arrival state, as in the batch reconciliation."""
    states = _read_batches(spark, f"{out_dir}/line_state", LINE_STATE_SCHEMA)
    latest = states.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("copies", "first_at", "last_at"), "batch_id").alias("s"))
    per_file = latest.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.col("s.copies") - 1).alias("repeated_lines"),
        F.min("s.first_at").alias("first_received_at"),
        F.max("s.last_at").alias("last_received_at"))
    joined = manifest.join(per_file, "upload_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "upload_id", "file_name", "sent_at", "declared_rows", received.alias("received_lines"),
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        "first_received_at", "last_received_at",
        file_status(received, F.col("declared_rows")).alias("status"))


# ---------------------------------------------------------------- top companies per year

def top_companies_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the imported rows behind :func:`read_top_companies` current."""
    lines = distinct_upload_lines(upload_stream(spark, source, max_files_per_trigger))
    rows = imported_rows(parse_upload_lines(lines.drop("received_at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, _batch_path(f"{out_dir}/imported", batch_id))

    return _run(rows, write, checkpoint, available_now=available_now)


def read_top_companies(spark: SparkSession, out_dir: str, raw: DataFrame) -> DataFrame:
    """The top five companies per year of the raw rows and all rows imported so far.

    Cleaning is global (copies across raw and uploaded rows, industry donors),
    so it runs once for each reading instead of once for each batch.
    """
    imported = _read_batches(spark, f"{out_dir}/imported", IMPORTED_SCHEMA)
    combined = raw.select(EVENT_COLUMNS).unionByName(imported.select(EVENT_COLUMNS))
    return top_companies_per_year(clean_layoffs(combined))

