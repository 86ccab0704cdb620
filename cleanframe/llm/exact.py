"""Exact duplicates, found by a stream that remembers every text it has seen.

The stream's state has one entry per distinct text and never expires: the
SHA-256 digest, the number of documents, and the id and place of the document
that stays. It lives in RocksDB on the executors' disks with checkpoints in the
shared folder, so it may outgrow memory and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanframe.llm.storage import Scratch

# State in RocksDB, without the megabytes that it would set aside for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember_texts(spark: SparkSession, path: str, checkpoint: str, digest=sha256) -> DataFrame:
    """Run the table at ``path`` through the stream and return its state.

    A later call with the same ``checkpoint`` reads only files added since.
    Returns one row per digest: ``digest``, ``keep_id`` (the largest ``doc_id``),
    ``file`` and ``row`` where that document stands, and ``group_size``.
    """
    # As a pattern, the path may name a folder or a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    documents = spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    seen = (documents.select(digest(F.coalesce("text", F.lit(""))).alias("digest"), place.alias("place"))
            .groupBy("digest").agg(F.max("place").alias("place"), F.count("*").alias("group_size")))
    former = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (seen.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", checkpoint).start().awaitTermination())
    finally:
        for key, value in former.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.format("statestore").load(checkpoint).select(
        "key.digest", F.col("value.max.doc_id").alias("keep_id"), "value.max.file", "value.max.row",
        F.col("value.count").alias("group_size"))


def exact_duplicates(spark: SparkSession, path: str, digest=sha256) -> DataFrame:
    """Find which documents of the Parquet table at ``path`` have identical texts.

    The table needs ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored, and a null text counts as empty. ``digest`` turns a text column
    into the key under which the stream remembers it.

    Returns one row per document: ``doc_id``, ``digest``, ``keep_id`` (the
    largest ``doc_id`` with the same text) and ``group_size``. Texts that share
    a digest are compared byte by byte; should they differ, they form groups
    of their own. An empty table gives an empty result.
    """
    scratch = Scratch(spark, "exact-duplicates")
    state = remember_texts(spark, path, f"{scratch.root}/stream", digest)
    documents = spark.read.parquet(path).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = scratch.save(documents.select("doc_id", digest(F.col("text")).alias("digest"))
                          .join(state.drop("file", "row"), "digest")
                          .select("doc_id", "digest", "keep_id", "group_size"), "groups")
    hits = documents.join(groups.where("group_size > 1").select("doc_id", "digest"), "doc_id")
    differing = scratch.save(hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                             .where("low != high").select("digest"), "differing")
    if differing.isEmpty():
        return groups
    apart = hits.join(differing, "digest", "left_semi")
    exact = apart.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.join(differing, "digest", "left_anti").unionByName(
        apart.join(exact, ["digest", "text"]).select(*groups.columns))
