"""Phrase mining against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cleanframe.llm import phrases

# Odd rows: missing, empty and blank texts, long words, characters of several bytes, every kind of separator.
ODD = [None, "", " \t", "A b", "a B a b. A b", "É é x\x0by\x0cz\r\n.a;b", "a" * 5000, "中文 \U0001f600 中文"]


def count(texts, longest):
    found = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[""] += len(words)
            for size in range(1, longest + 1):
                found.update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def expected(rows, longest, least, top):
    result = {}
    for lang in {lang or "und" for _, lang in rows}:
        f = count([text for text, other in rows if (other or "und") == lang], longest)
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        scored = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and b >= a for other, b in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, k = min((1000 * a * f[""] // (f[l] * f[r]), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), f[cuts[k][0]], f[cuts[k][1]], f[""]))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return result


def made_rows(seed, size):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "hall", "x", "été"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ".", ", "]) for _ in range(rng.randint(1, 40))) for _ in range(size)]
    return [(text, rng.choice(["en", "en", "en", "fr", None])) for text in texts] + [(text, "en") for text in ODD]


@pytest.mark.parametrize("longest,least,top", [(5, 3, 2000), (3, 8, 5), (2, 1, 2000)])
def test_phrases_match_plain_counting(documents, monkeypatch, longest, least, top):
    # Small ranges, so that phrases are spread over several of them.
    monkeypatch.setattr(phrases, "RUNS_PER_RANGE", 200)
    rows = made_rows(longest, 150)
    table = documents(*[(text, lang, None) for text, lang in rows]).repartition(3)
    found = phrases.mine_phrases(table, longest, least, top).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == expected(rows, longest, least, top)


def test_transducers_keep_their_runs_when_cut_united_and_stored():
    texts = [text for text, _ in made_rows(9, 60)]
    whole = phrases.read_runs(pa.array(texts), 5)
    parts = []
    for at in range(0, len(texts), 7):
        part = phrases.read_runs(pa.array(texts[at:at + 7]), 5)
        cut = part.position((b"new", b"york"))
        parts += [part.between(0, cut), part.between(cut, len(part))]
    united = phrases.CountTransducer.union([phrases.CountTransducer.from_bytes(p.to_bytes(), 5) for p in parts])
    assert united.words.equals(whole.words)
    assert np.array_equal(united.runs, whole.runs) and np.array_equal(united.weights, whole.weights)
    plain = count(texts, 5)
    assert {p.as_py().decode(): int(c) for _, ps, cs in united.counts(1) for p, c in zip(ps, cs)} == plain


def test_scores_are_exact_beyond_64_bits_and_empty_tables_give_nothing(documents):
    table = documents(("a b " * 4000, "en", None), ("c d. " * 3000, "en", None))
    found = {r["phrase"]: r["score"] for r in phrases.mine_phrases(table, 2).collect()}
    assert found == {"a b": 1000 * 4000 * 14000 // 4000**2, "b a": 1000 * 3999 * 14000 // 4000**2, "c d": 1000 * 3000 * 14000 // 3000**2}
    assert phrases.mine_phrases(table.limit(0)).count() == 0
