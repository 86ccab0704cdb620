"""Duplicate removal against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from cleanframe.llm import exact, lines, simhash, substring


def words(n, seed, size=200):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


# Made-up texts with odd rows: missing, empty, blank, repeated and long ones.
ODD = [None, "", " \n\t", "one", "one", "One two three", "é ñ ü", "a" * 5000, " ".join(words(3000, 7))]


def test_fingerprint_follows_its_definition():
    for text in ("", "One", "one two\tthree", "The Quick  brown fox jumps over the lazy dog É É"):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) == bits


def test_near_duplicates_match_all_pairs(documents):
    base = words(400, 1, 5000)
    edited = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 400, 9)]
    texts = [*ODD, " ".join(base), *edited, *(" ".join(words(60, s)) for s in range(100, 140))]
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(*texts)).collect()}
    prints = [simhash.fingerprint(t, 4) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == label


def test_spanning_links_connect_dense_and_sparse_values():
    rng = np.random.default_rng(3)
    near = np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
    values = np.concatenate((near, rng.integers(0, 1 << 63, 300, np.uint64)))
    i, _ = simhash.spanning_links(values, 4)
    assert len(i) == 299


def test_drop_near_duplicates_keeps_rows_with_clashing_columns(documents):
    table = documents("a b c d e", "a b c d e", "other words stand here").withColumn("component_id", F.lit("mine"))
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"], r["component_id"]) for r in kept.collect()) == [(0, "mine"), (2, "mine")]


def test_repeats_match_brute_force(documents):
    passage = words(35, 5)
    texts = [*ODD, " ".join(words(50, 1) + passage), " ".join(passage * 3), " ".join(passage[:19]),
             " ".join(words(13, 2) + passage[4:30] + words(9, 3)), " ".join(words(3000, 7)), "same " * 60]
    found = {r["doc_id"]: r for r in substring.remove_repeats(documents(*texts), 20, ids_per_block=4).collect()}
    seen = set()
    for i, text in enumerate(texts):
        parts = (text or "").encode().split()
        keep = [True] * len(parts)
        for at in range(len(parts) - 19):
            window = tuple(parts[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        left = b" ".join(p for p, k in zip(parts, keep) if k).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (
            len(parts), keep.count(False), left)


def test_similar_lines_go_and_the_first_stays(documents):
    line = "the quick brown fox jumps over the lazy dog near the river bank at dawn today " * 3
    table = documents(f"{line}\nalone", f"other words\n{line.upper()}!!\n\n", None, "", "other words", ids=[5, 1, 2, 3, 9])
    found = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in lines.remove_repeated_lines(table).collect()}
    assert found == {1: (4, 0, f"other words\n{line.upper()}!!\n\n"), 5: (2, 1, "alone"), 2: (1, 0, ""), 3: (1, 0, ""),
                     9: (1, 1, "")}


def test_line_normalisation():
    text = "Ab_c,  D9\n\n\u00c9T\u00c9 \u0130x\u00b2\t--\r\n\U0001f600 \u4e2d\u6587."
    plain = [" ".join(re.findall(r"[^\W_]+", line.lower())) for line in text.split("\n")]
    assert lines.normalised_lines(text) == plain
    assert lines.normalised_lines("") == [""]


def test_lines_with_a_typo_or_a_changed_word_go(documents):
    rng = random.Random(5)
    originals, edited = [], []
    for i in range(60):
        parts = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 8))) for _ in range(8 + i // 4)]
        originals.append(" ".join(parts))
        at = rng.randrange(len(parts))
        parts[at] = parts[at][:2] + "z" + parts[at][2:] if i % 2 else "changed"
        edited.append(" ".join(parts))
    assert all(lines.similar(a, b, 0.8) for a, b in zip(originals, edited))
    found = {r["doc_id"]: r["n_removed"]
             for r in lines.remove_repeated_lines(documents("\n".join(originals), "\n".join(edited))).collect()}
    assert found[0] == 0 and found[1] >= 58


def test_line_votes_match_counting(monkeypatch):
    found = ["a", "one", " ".join(str(i) for i in range(700)), "a b c", "same " * 255 + "same", "\U0001f600 \u4e2d\u6587"]
    whole = lines.line_votes(found)
    assert (whole == np.concatenate([lines.line_votes([line]) for line in found])).all()
    # Each character starts one n-gram, and every n-gram votes on every bit.
    assert all(((row - len(line)) % 2 == 0).all() and abs(row).max() <= len(line) for row, line in zip(whole, found))
    monkeypatch.setattr(lines, "CHARACTERS_AT_ONCE", 7)
    assert (lines.line_votes(found) == whole).all()


def test_halves_are_found_with_their_closest_votes_turned():
    fingerprints, closest, _ = lines.line_features([" ".join(words(20, seed)) for seed in range(30)])
    for value, places, keys in zip(fingerprints.tolist(), closest.tolist(), lines.half_keys(fingerprints, closest)):
        expected = set()
        for half in range(2):
            found = [places >> 5 * (half * lines.TURNED + i) & 31 for i in range(lines.TURNED)]
            for choice in range(1 << lines.TURNED):
                turned = sum(1 << at for i, at in enumerate(found) if choice >> i & 1)
                expected.add((value >> 32 * half & 0xFFFFFFFF ^ turned) | half << 32)
        assert set(keys.tolist()) == expected and len(expected) == 2 << lines.TURNED


@pytest.mark.parametrize("window", [1, 4, 64])
def test_large_blocks_link_every_line_with_a_near_one(monkeypatch, window):
    monkeypatch.setattr(lines, "WINDOW", window)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 20, np.uint64)
    near = np.concatenate([centres, centres ^ np.uint64(1), centres ^ np.uint64(1 << 63), centres ^ np.uint64(6)])
    blocks, sizes = np.zeros(len(near), np.int64), np.full(len(near), 200, np.int32)
    a, b = lines.nearest_links(blocks, near, sizes, 0.8)
    assert (np.bitwise_count(a ^ b) <= lines.differing_bits(np.array([200]))).all()
    centre = {int(v): i % len(centres) for i, v in enumerate(near)}
    linked = {int(v) for v in np.concatenate((a, b))}
    assert linked == set(centre) and all(centre[int(x)] == centre[int(y)] for x, y in zip(a, b))
    a, _ = lines.nearest_links(np.arange(len(near)), near, sizes, 0.8)
    assert not len(a)


def test_similar_lines_match_comparing_all_pairs(documents):
    rng = random.Random(8)
    texts = []
    for group in range(12):
        line = words(rng.randint(10, 40), group, 5000)
        for _ in range(rng.randint(1, 9)):
            changed = list(line)
            changed[rng.randrange(len(line))] = f"new{rng.randrange(100)}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    group = list(range(len(texts)))
    for i, text in enumerate(texts):
        for j in range(i):
            if lines.similar(texts[j], text, 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r["n_removed"] for r in lines.remove_repeated_lines(documents(*texts)).collect()}
    assert found == {i: int(g != i) for i, g in enumerate(group)}


@pytest.mark.parametrize("others", [0, 20])
def test_a_line_between_two_groups_joins_them(documents, others):
    # The last line is similar to both before it, which are not similar to each other.
    middle = words(40, 3, 5000)
    one = [f"first{i}" if i < 5 else word for i, word in enumerate(middle)]
    other = [f"second{i}" if i >= 35 else word for i, word in enumerate(middle)]
    texts = [" ".join(x) for x in (one, other, middle)]
    assert [lines.similar(texts[a], texts[b], 0.8) for a, b in ((0, 1), (0, 2), (1, 2))] == [False, True, True]
    # Further lines that only share a third of the words make their block large.
    texts += [" ".join([*words(13, 100 + i, 5000), *middle[13:27], *words(13, 200 + i, 5000)]) for i in range(others)]
    found = {r["doc_id"]: r["n_removed"] for r in lines.remove_repeated_lines(documents(*texts)).collect()}
    assert found == {i: int(i in (1, 2)) for i in range(len(texts))}


def test_line_similarity():
    assert lines.edit_distance("kitten", "sitting") == 3
    assert lines.edit_distance("kitten", "sitting", 3) == 3 and lines.edit_distance("abcdefgh", "stuvwxyz", 2) > 2
    assert lines.similar("abcdefghij", "abcdefghxx", 0.8) and not lines.similar("abcdefghij", "abcdefgxxx", 0.8)


def test_exact_duplicates(spark, documents, tmp_path):
    path = str(tmp_path / "documents.parquet")
    documents(*ODD).repartition(3).write.parquet(path)
    found = {r["doc_id"]: r for r in exact.exact_duplicates(spark, path).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        same = [j for j, other in enumerate(ODD) if (other or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"]) == (max(same), len(same))
        assert found[i]["digest"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_texts_that_share_a_digest_stay_apart(spark, documents, tmp_path):
    path = str(tmp_path / "documents.parquet")
    documents("ab", "ac", "ab", "b").write.parquet(path)
    found = exact.exact_duplicates(spark, path, digest=lambda text: F.substring(text, 1, 1)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == [(0, 2, 2), (1, 1, 1), (2, 2, 2), (3, 3, 1)]


def test_empty_tables(spark, documents, tmp_path):
    empty = documents("x").limit(0)
    path = str(tmp_path / "documents.parquet")
    empty.write.parquet(path)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert substring.remove_repeats(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == 0
    assert exact.exact_duplicates(spark, path).count() == 0
