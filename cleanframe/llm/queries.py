"""The corpus jobs over a folder of tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanframe.llm import (
    decontamination, exact, language, lines, mixing, packing, pages, phrases, quality, search, simhash, substring,
)
from cleanframe.llm.shipping import ship_library


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_remainder(divisor: int):
    """A fixed split of documents by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from the fit."""
    documents = _table(spark, data_dir, "documents")
    held_out = _id_remainder(4) == 2
    model = language.fit_language_model(documents.where(~held_out))
    return language.predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash over four-word shingles with at most four differing bits."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the documents is held out from the fit."""
    held_out = _id_remainder(3) == 1
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(documents, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 20 words that repeat earlier text, and give the digest of what is left."""
    cleaned = substring.remove_repeats(_table(spark, data_dir, "documents"), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with weights 5, 2, 1 in turn, each used at most three times over."""
    return mixing.plan_mix(_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays."""
    groups = exact.exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                         F.col("digest").alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, with up to a tenth of their characters edited."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return pages.extract_pages(_table(spark, data_dir, "pages"))


def packed_tokens(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Pack all documents into rows of 2,048 token ids; ``vocabulary_dir`` defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_tokens(_table(spark, data_dir, "documents"), packing.Vocabulary.load(spark, path), row_tokens=2048)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 80 % similar to an earlier line."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents"), similarity=0.8)


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item and return the 20 that fit it best."""
    return search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=20)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 2,000 most surprising phrases of each language among those that occur 100 times or more."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"), longest=5, least=100, top=2000)
