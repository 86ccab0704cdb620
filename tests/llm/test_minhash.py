"""Fingerprints against the exact overlap of shingles, on small made-up texts."""

import re

from pyspark.sql import functions as F

from cleanframe.llm import minhash

ODD = [None, "", " \n\t", "one", "one two", " one\ttwo ", "One two", "é ñ ü", "a" * 5000, "same " * 400]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def overlap(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def compare(spark, pairs):
    a, b = minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", minhash.likeness(a, b).alias("likeness"), (a == b).alias("equal")).collect()
    return [(r["likeness"], r["equal"]) for r in sorted(found)]


def test_likeness_follows_the_overlap_of_shingles(spark):
    pairs = []
    for words in (20, 60, 150, 400, 3000):
        for same in range(1, 10):
            for version in "xyz":
                text = [f"{version}{i}" for i in range(words)]
                kept = words * same // 10
                pairs.append((" ".join(text), " ".join(text[:kept] + [f"new{i}" for i in range(words - kept)])))
    errors = [likeness - overlap(*pair) for pair, (likeness, _) in zip(pairs, compare(spark, pairs))]
    # Standard errors are near 0.05, and a little larger where many bins are empty.
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06
    assert abs(sum(errors) / len(errors)) < 0.02


def test_equal_shingles_give_equal_fingerprints_and_odd_texts_a_defined_one(spark):
    pairs = [(a, b) for a in ODD for b in ODD]
    for (a, b), (likeness, equal) in zip(pairs, compare(spark, pairs)):
        assert equal == (shingles(a) == shingles(b))
        assert likeness == 1 if equal else likeness < 0.3


def test_fingerprint_texts_keeps_rows_and_clashing_columns(documents):
    table = documents("a b", "a b", None).withColumn("fingerprint", F.lit("mine")).withColumn("x", F.lit(1))
    found = minhash.fingerprint_texts(table)
    assert sorted(found.columns) == sorted(table.columns) and found.count() == 3
    assert minhash.fingerprint_texts(table.limit(0)).count() == 0
    assert len(found.select(minhash.as_text(F.col("fingerprint")).alias("t")).first()["t"]) == minhash.BINS * minhash.BITS // 4
