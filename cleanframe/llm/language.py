"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.characters import code_points, letters
from cleanframe.llm.rows import keep_rows

UNDETERMINED = "und"
BUCKET_BITS = 16
LONGEST_GRAM = 3
# Texts are processed in blocks of about this many characters. A longer text
# is cut every so many characters and the scores of its parts are added.
BLOCK_CHARS = 1 << 18
MAX_LANGUAGES = 1000
GAP = "\0" * LONGEST_GRAM


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their log prior, and a log-probability per language and n-gram bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


def _blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts with the index of the text each belongs to, in blocks of bounded length."""
    owners, parts, length = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), BLOCK_CHARS):
            owners.append(i)
            parts.append(text[at:at + BLOCK_CHARS])
            length += len(parts[-1])
            if length >= BLOCK_CHARS:
                yield owners, parts
                owners, parts, length = [], [], 0
    if parts:
        yield owners, parts


def _gram_buckets(parts: list[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Where each part starts, and for each n-gram length the bucket of the n-gram at each position.

    Letters count in lower case; a run of other characters counts as one space.
    """
    lowered = [p.lower() for p in parts]
    codes = code_points(GAP.join(lowered) + GAP)
    lengths = np.array([len(p) + LONGEST_GRAM for p in lowered])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    letter = letters()[codes]
    keep = letter | (codes == 0)
    keep[1:] |= letter[:-1]
    keep[starts] = True
    codes = np.where(letter | (codes == 0), codes, np.uint32(32))[keep]
    starts = (np.cumsum(keep) - 1)[starts]

    def grams() -> Iterator[np.ndarray]:
        padded = np.concatenate((codes, np.zeros(LONGEST_GRAM, np.uint32)))
        rolling = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST_GRAM):
            rolling = (rolling + padded[n:n + len(codes)] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            rolling ^= rolling >> np.uint32(15)
            yield (rolling * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)

    return starts, grams()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the n-gram counts of a partition's texts by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for owners, parts in _blocks(batch.column(1).to_pylist()):
            starts, grams = _gram_buckets(parts)
            ends = np.concatenate((starts[1:], [np.iinfo(np.int64).max]))
            for buckets in grams:
                for owner, start, end in zip(owners, starts, ends):
                    total = counts.setdefault(languages[owner], np.zeros(1 << BUCKET_BITS, np.int64))
                    total += np.bincount(buckets[start:end], minlength=1 << BUCKET_BITS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
            names=["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, max_documents: int = 1000) -> LanguageModel:
    """Learn a model from ``doc_id``, ``text`` and ``lang``.

    Rows without ``text`` or ``lang`` are left out. Of each language, about
    ``max_documents`` documents are used, chosen by a hash of ``doc_id``, so
    that the fit takes the same time however large the table is. Each language
    is as likely as its share of all labelled rows.
    """
    rows = labelled.where("lang is not null and text is not null")
    found = rows.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is lang a language column?")
    if not found:
        return LanguageModel([], np.empty(0), np.empty((0, 1 << BUCKET_BITS)))
    languages = [r["lang"] for r in found]
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], min(1.0, max_documents / r["count"]))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    grams = (chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, bucket int, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    index = {language: i for i, language in enumerate(languages)}
    counts[grams["lang"].map(index).to_numpy(np.int64), grams["bucket"].to_numpy(np.int64)] += grams["n"].to_numpy()
    sizes = np.array([r["count"] for r in found], float)
    return LanguageModel(languages, np.log(sizes / sizes.sum()),
                         np.log(counts / counts.sum(axis=1, keepdims=True)))


def score_texts(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """The probability of each language (columns) for each text (rows)."""
    total = np.tile(model.log_prior, (len(texts), 1))
    for owners, parts in _blocks(texts):
        starts, grams = _gram_buckets(parts)
        for buckets in grams:
            for i, chances in enumerate(model.log_probability):
                np.add.at(total[:, i], owners, np.add.reduceat(chances[buckets], starts))
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _best_languages(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    rows = np.flatnonzero([bool(t and any(map(str.isalpha, t))) for t in texts])
    if len(rows) and model.languages:
        chances = score_texts([texts[i] for i in rows], model)
        best[rows], score[rows] = chances.argmax(axis=1), chances.max(axis=1)
    return np.array([*model.languages, UNDETERMINED], object)[best], score


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns one row per document: ``doc_id``, ``lang_pred`` and ``score``, the
    probability of that language from 0 to 1. A text that is null or has no
    letter is ``und`` with score 0, and so is every text when the model knows
    no language. Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _best_languages(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return (documents.select("doc_id", "text")
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double"))


def keep_identified(documents: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """Keep the documents whose language is identified with at least ``min_score``, with all their columns.

    Null texts and texts without a letter go.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def decide(texts: list[str | None]) -> list[bool]:
        best, score = _best_languages(texts, shared.value)
        return ((best != UNDETERMINED) & (score >= min_score)).tolist()

    return keep_rows(documents, decide)
