"""Turn a table of documents into packed training rows.

Each stage takes what the one before it kept. The stages run in this order:
texts without an identifiable language go, one document of each group of near
duplicates stays, documents that hold benchmark items go, the sources are mixed
by weight, and the texts become rows of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cleanframe.llm import decontamination, language, mixing, packing, simhash
from cleanframe.llm.shipping import ship_library
from cleanframe.llm.storage import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the languages that ``lang`` names and drop texts that belong to none of them."""
    ship_library(spark)
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ by few bits."""
    ship_library(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    ship_library(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the words, repeating small sources up to three times."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), max_repeats=3)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents with the vocabulary in the folder ``TOKENIZER_DIR`` and pack them into rows."""
    ship_library(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_tokens(docs, packing.Vocabulary.load(spark, path), row_tokens=2048)


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("pack tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, writing each stage's result before the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
