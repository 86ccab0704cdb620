"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cleanframe.llm import search

ODD = [None, "", " ,. ", "one", "One, two one", "café au lait", "CAFÉ", "x" * 5000, "a_b-c 9", "same " * 3000]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def expected(texts, queries, top):
    found = {i: terms(t) for i, t in texts.items() if terms(t)}
    n, total = len(found), sum(sum(t.values()) for t in found.values())
    holding = Counter(term for t in found.values() for term in t)
    result = {}
    for item, text in queries.items():
        scores = []
        for doc_id, own in found.items():
            m = 75 + 25 * sum(own.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 12 * m)) for term, times in terms(text).items())
            if score > 0:
                scores.append((-score, doc_id))
        result[item] = [(doc_id, -score) for score, doc_id in sorted(scores)[:top]]
    return result


@pytest.mark.parametrize("leaf,block", [(search.LEAF, search.BLOCK), (1, 8192), (3, 50)])
def test_search_matches_scoring_every_document(leaf, block):
    rng = random.Random(leaf)
    words = [f"w{i}" for i in range(120)]
    vectors = []
    for i in range(400):
        chosen = sorted(rng.sample(range(120), rng.randint(0, 12)))
        vectors.append((chosen, [rng.randint(1, 10**6) for _ in chosen]) if i % 7 else ([3, 5], [10, 10]))
    weights = np.array([rng.randint(0, 9000) for _ in words])
    queries = [np.bincount([rng.randrange(120) for _ in range(n)], minlength=120) for n in (0, 1, 3, 9, 40)]
    found = [[] for _ in queries]
    before = search.LEAF
    search.LEAF = leaf
    try:
        for at in range(0, 400, block):
            part = vectors[at:at + block]
            first = np.concatenate(([0], np.cumsum([len(c) for c, _ in part]))).astype(int)
            matrix = search.Vectors(first, np.array([c for cs, _ in part for c in cs], int), np.array([v for _, vs in part for v in vs]))
            search.search_block(np.arange(at, at + len(part)), matrix, queries, weights, found, 20)
    finally:
        search.LEAF = before
    for query, best in zip(queries, found):
        scores = [(-sum(int(query[c]) * int(weights[c]) * v for c, v in zip(*row)), i) for i, row in enumerate(vectors)]
        assert sorted((-s, -i) for s, i in best) == sorted(x for x in scores if x[0] < 0)[:20]


def test_search_documents(spark, documents, monkeypatch):
    rng = random.Random(3)
    made = [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randint(1, 80))) for _ in range(300)]
    texts = dict(enumerate([*ODD, *made, *made[:40]]))
    queries = {1: None, 2: "", 3: "one two ONE", 4: "café nowhere", 5: made[0], 6: made[1] + " " + made[1], 7: "same", 8: "w1, w2; w3", 9: made[0]}
    table = documents(*texts.values()).repartition(5)
    items = spark.createDataFrame(list(queries.items()), "item_id int, text string")
    for at_once in (1000, 4):
        monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
        rows = search.search_documents(table, items, 20).collect()
        found = {item: [(r["doc_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["item_id"] == item] for item in queries}
        assert found == expected(texts, queries, 20)
    assert search.search_documents(table.limit(0), items).count() == 0
    assert search.search_documents(table, items.limit(0)).count() == 0
