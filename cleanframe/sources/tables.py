"""Reading and writing tables.

Every table is a Parquet folder read with a declared schema. Replacing a table
deletes the previous one first: after a job that stops half way, run it again.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cleanframe.sources.schemas import RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan over all cores when it yields fewer partitions than that.

    A Parquet file is split by row group, so a small table in one large row
    group is read by a single task, and every per-row expression and the
    map side of the first aggregation would run on one core. One round-robin
    shuffle spreads the rows first. Inputs with at least as many partitions
    as the cluster has cores are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Folders that a task writes to side by side. Spark sorts the rows of a task that needs more.
FOLDERS_AT_ONCE = 64


@contextmanager
def _folders_at_once(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to several folders without sorting their rows first, which takes memory for all rows of a task."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(FOLDERS_AT_ONCE, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``, in one folder for each value of ``partition_by``."""
    with _folders_at_once(df.sparkSession):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df``'s rows to the table at ``path``; earlier rows stay as they are."""
    with _folders_at_once(df.sparkSession):
        df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the folders of the values that ``df`` holds; the table's other folders stay as they are."""
    with _folders_at_once(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller itself wrote in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of every file below ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def _digest(files: list[tuple[str, int, int]]) -> str:
    return hashlib.sha1("\n".join(f"{name} {size} {time}" for name, size, time in files).encode("utf-8")).hexdigest()[:12]


def table_version(spark: SparkSession, path: str) -> str:
    """A tag that changes whenever a file of the table at ``path`` is added, removed or rewritten."""
    return _digest(_files(spark, path))


def table_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files of the table at ``path``."""
    return sum(size for _, size, _ in _files(spark, path))


def partition_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """For each folder ``column=value`` of the table at ``path``, its value and the version of its files."""
    found = defaultdict(list)
    for file in _files(spark, path):
        folder, _, name = file[0].rpartition("/")
        column, equals, value = folder.rpartition("/")[2].partition("=")
        if equals and not name.startswith(("_", ".")) and "/_temporary/" not in file[0] and "/.spark-staging" not in file[0]:
            found[value].append(file)
    return {value: _digest(files) for value, files in found.items()}


def holds_rows(spark: SparkSession, path: str) -> bool:
    """True when a committed data file is at ``path``, whatever markers the committer leaves."""
    return path_exists(spark, path) and any(
        name.rpartition("/")[2].startswith("part-") and "/_temporary/" not in name for name, _, _ in _files(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of files, not a single file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed table is at ``path`` (its ``_SUCCESS`` marker is present)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def replace_and_read(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return a scan of the written table.

    Reading the written table back cuts the lineage, so later stages start
    from the stored files instead of recomputing the whole chain.
    """
    write_table(df, path)
    return read_table(df.sparkSession, path, schema)


def import_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Load a raw CSV export with a header.

    Only the literal ``NULL`` reads as NULL, so a quoted empty field stays ''
    and the two kinds of missing value remain distinguishable. A field that
    does not fit its declared type fails the load instead of becoming NULL.
    Quoted text may hold line breaks, so one task reads a whole file: a large
    export should come in many files.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "NULL")
            .option("emptyValue", "")
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path))


def load_raw_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Import the CSV files at ``source`` and store them as the raw table at ``target``."""
    return replace_and_read(import_raw_csv(spark, source), target, RAW_SCHEMA)


def create_typed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with the declared columns (``CREATE TABLE``)."""
    empty = spark.createDataFrame([], schema)
    write_table(empty, path)
    return read_table(spark, path, schema)


def clone_schema(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """An empty table shaped like ``source`` (``CREATE TABLE ... LIKE``)."""
    return create_typed_table(spark, path, source.schema)


def insert_rows(df: DataFrame, path: str) -> None:
    """Append rows matched to the target's columns by position (``INSERT ... SELECT``)."""
    target = df.sparkSession.read.parquet(path)
    if len(target.columns) != len(df.columns):
        raise ValueError(f"insert needs {len(target.columns)} columns, got {len(df.columns)}")
    aligned = df.toDF(*target.columns)
    aligned = aligned.select([aligned[f.name].cast(f.dataType) for f in target.schema.fields])
    append_table(aligned, path)


def insert_derived(df: DataFrame, path: str, extra: dict[str, Column]) -> None:
    """Append ``df`` with computed columns added after its own (``INSERT ... SELECT *, expr``).

    The computed columns are evaluated per row in the same scan that writes
    them, so storing a derived table costs no extra pass over the input.
    """
    insert_rows(df.withColumns(extra), path)
