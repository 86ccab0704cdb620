"""Intermediate tables of a job, written below the session's shared checkpoint folder.

A written table cuts lineage: when an executor is lost, Spark recomputes from
the table instead of from the input. Each job run gets a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cleanframe.config import workspace


class Scratch:
    """The tables that one run of a job writes; it discards only tables it wrote."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = workspace(spark, "llm", f"{job}-{uuid.uuid4().hex}")
        self._paths: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def discard(self, saved: DataFrame) -> None:
        """Delete a table that ``save`` returned once nothing reads it any more."""
        path = self._paths.pop(id(saved))
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
