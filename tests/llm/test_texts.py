"""Classifiers, extraction, leaks, mixing and packing on small made-up texts."""

import os
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from cleanframe.llm import decontamination, language, mixing, packing, pages, quality

SAMPLES = {"en": "the cat sat on the mat and the dog ran with them", "de": "der hund und die katze sind nicht im garten",
           "fr": "le chat est dans le jardin avec les chiens"}


def shuffled(text, seed):
    parts = text.split()
    random.Random(seed).shuffle(parts)
    return " ".join(parts)


def test_language_of_unseen_texts(documents):
    rows = [(shuffled(text, s), lang, None) for lang, text in SAMPLES.items() for s in range(20)]
    model = language.fit_language_model(documents(*rows, ("no label", None, None), (None, "en", None)))
    odd = [None, "", "123 !?", "x"]
    table = documents(*(shuffled(t, 99) for t in SAMPLES.values()), *odd)
    found = {r["doc_id"]: r for r in language.predict_languages(table, model).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == list(SAMPLES)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [r["doc_id"] for r in language.keep_identified(table, model, 0.9).orderBy("doc_id").collect()][:3] == [0, 1, 2]


def test_language_without_labels(documents):
    table = documents("some text", None)
    model = language.fit_language_model(table)
    assert {r["lang_pred"] for r in language.predict_languages(table, model).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, documents):
    def text(good, seed):
        lines = ["The weather was mild, and people walked home." if good else "### BUY ### NOW $$$ 999 %%%"] * 4
        return "\n".join(shuffled(line, seed + i) for i, line in enumerate(lines))
    table = documents(*(text(i % 2, i) for i in range(60)), None, "", "\n \n")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(table, quality.fit_quality_model(table, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60))
    assert [scores[i] for i in (60, 61, 62)] == [0.0] * 3


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    model = quality.QualityModel(np.zeros(quality.LINE_FEATURES), np.ones(quality.LINE_FEATURES),
                                 rng.normal(size=3 * quality.LINE_FEATURES + 1), rng.normal(size=(2, 2)))
    sizes = np.array([4, 1, 3])
    features = rng.normal(size=(8, quality.LINE_FEATURES))
    found, at = model.marginals(features, sizes), 0
    for size in sizes:
        own = np.vstack((np.zeros(quality.LINE_FEATURES), features[at:at + size], np.zeros(quality.LINE_FEATURES)))
        scores = np.hstack((np.ones((size, 1)), own[1:-1], own[:-2], own[2:])) @ model.weights
        total = np.zeros(size + 1)
        for state in np.ndindex(*[2] * size):
            weight = np.exp(sum(s * y for s, y in zip(scores, state)) + sum(model.steps[p] for p in zip(state, state[1:])))
            total += weight * np.array([*state, 1])
        np.testing.assert_allclose(found[at:at + size], total[:-1] / total[-1])
        at += size


def test_long_and_deeply_nested_pages():
    for start, end in (("<span>", "</span>"), ("<div>", "</div>"), ("<font><center>", ""), ("<span><div>", "")):
        html = f"<article>{(start + 'a, b ') * 20000}{end * 20000}<p>last, words</article><footer>Mine</footer>"
        assert pages.main_text(html) == "a, b " * 20000 + "last, words"
    assert pages.main_text(f"<div {'a' * 300000}>x, y</div>") == "x, y"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain, text only", "plain, text only"),
    ("<nav><a href=x>Home, sweet, home</a></nav><article><h1>A &amp; B</h1><p><b>One, two<br>three<p>four&#33;</article>"
     "<footer>Mine</footer>", "A & B One, two three four!"),
    ("<body><div class='sidebar'><p>Ads, ads, ads</p></div><div><p>Real, prose, here</p><form>Join, us</form></div>"
     "<div id=comments><p>I, like, this, very, much</p></div><script>var x='<p>a,b,c</p>'</script>", "Real, prose, here"),
    ("<p>cut off <a href='", "cut off"),
])
def test_main_text(html, text):
    assert pages.main_text(html) == text


PROSE = "<p>Long, calm, plain words that tell, in order, what happened here.</p>"


@pytest.mark.parametrize("page", [
    "<div class='elementor-widget elementor-widget-text-editor'>{0}</div>"
    "<div class='elementor-widget elementor-widget-share-buttons'>Send it, now</div>"
    "<div class='elementor-widget elementor-widget-text-editor'>{0}</div>",
    "<div class='widget Blog'>{0}{0}</div><div class='sidebar'>About, me</div>",
    "<div class='site has-sidebar'>{0}{0}<div class='sidebar'>About, me</div></div>",
    "<div class='no-sidebar'>{0}{0}</div>",
    "<form id=aspnetForm><input name=q><select><option>One, two</select><div>{0}{0}</div><button>Go, now</button></form>",
])
def test_wrappers_of_the_article_stay(page):
    text = PROSE[3:-4]
    assert pages.main_text(f"<body>{page.format(PROSE)}</body>") == f"{text} {text}"


def test_long_comments_do_not_replace_the_article():
    assert pages.main_text(f"<div>{PROSE}</div><div id=comments><article>{PROSE * 9}</article></div>") == PROSE[3:-4]


def test_short_parts_of_the_article_stay():
    text, short = PROSE[3:-4], "<h4>More</h4><p>Short, end</p>"
    assert pages.main_text(f"<main><section>{PROSE * 5}</section><section>{short}</section></main>") == (
        " ".join([text] * 5) + " More Short, end")
    assert pages.main_text(f"<body><div>{PROSE * 5}</div><div class=ad>Buy, now</div><div>{short}</div>"
                           "<ul><li>One<li>Two</ul><table><tr><td>3</table><h5>End</h5><div><a href=x>Home</a></div>") == (
        " ".join([text] * 5) + " More Short, end One Two 3 End")


def test_pages_keep_their_keys(spark):
    table = spark.createDataFrame([(1, "u", "<p>a, b</p>"), (2, None, None)], "page_id bigint, url string, html string")
    found = [tuple(r) for r in pages.extract_pages(table).orderBy("page_id").collect()]
    assert found == [(1, "u", "a, b", 4), (2, None, "", 0)]


def test_benchmark_items_are_found_with_edits(spark, documents):
    rng = random.Random(4)
    item = " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(30))
    edited = item.upper().replace(" ", "\n", 5)
    edited = edited[:40] + "xx" + edited[45:90] + edited[92:]
    clean = " ".join(sorted(item.split()))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    table = documents(f"before {item} after", clean, f"{clean} {edited}. {clean}", None, "", item[:60]).withColumn(
        "_found", F.lit(1))
    found = decontamination.find_benchmark_items(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (2, 1)]
    exact = next(r for r in found if r["doc_id"] == 0)
    assert (exact["start"], exact["end"], exact["edits"]) == (7, 7 + len(item), 0)
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]


def test_benchmark_items_with_missing_letters_are_found_at_the_ends_of_a_text():
    rng = random.Random(6)
    item, other = ("".join(rng.choice("abcdefghijklmnop") for _ in range(100)) for _ in range(2))
    benchmark = decontamination.Benchmark.build([(1, item)], 8, 0.1)
    for missing in (slice(50, 51), slice(45, 54), slice(0, 9), slice(91, 100)):
        edited = item[:missing.start] + item[missing.stop:]
        size = missing.stop - missing.start
        for before, after in (("", ""), ("", other), (other, ""), (other, other)):
            (_, start, end, edits), = decontamination._search_text(benchmark, before + edited + after)
            assert edits == size if before == after == "" else 0 < edits <= size
            assert abs(start - len(before)) <= size and abs(end - len(before + edited)) <= size


def test_benchmark_items_at_the_edges_of_blocks_are_found_once(monkeypatch):
    rng = random.Random(8)
    item, other = ("".join(rng.choice("abcdefghijklmnop") for _ in range(n)) for n in (100, 2000))
    benchmark = decontamination.Benchmark.build([(1, item)], 8, 0.1)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    for at in range(300, 900, 3):
        assert list(decontamination._search_text(benchmark, other[:at] + item + other[at:])) == [(1, at, at + 100, 0)]


def test_shared_grams_count_alike_in_parts(monkeypatch):
    benchmark = decontamination.Benchmark.build([(1, "0 " * 50), (2, "to be or not to be " * 3)], 8, 0.1)
    text = "0 " * 300 + "to be or not to be " * 20
    whole = list(decontamination._search_text(benchmark, text))
    monkeypatch.setattr(decontamination, "GRAMS_AT_ONCE", 50)
    assert whole and list(decontamination._search_text(benchmark, text)) == whole


def test_mix_reaches_its_targets(documents):
    rows = [("w " * n, None, source) for source, sizes in {"a": [5] * 4, "b": [30] * 9, "c": [9] * 40, None: [7, 0]}.items()
            for n in sizes] + [(None, None, "a")]
    table = documents(*rows)
    plan = mixing.plan_mix(table).collect()
    assert len(plan) == len(rows)
    total = sum(r["size"] for r in plan)
    assert total == 20 + 270 + 360 + 7
    # "a" and the null source, with weight 5 each, stop at three times their size; "b" and "c" share the rest 2 to 1.
    rest = total - 60 - 21
    targets = {20: 60, 7: 21, 270: rest * 2 / 3, 360: rest / 3}
    for r in plan:
        assert r["target"] == pytest.approx(targets[r["source_size"]]) and r["taken"] <= 3 * r["size"]
    for size, target in targets.items():
        assert sum(r["taken"] for r in plan if r["source_size"] == size) == round(target)
    assert sorted(plan) == sorted(mixing.plan_mix(table.repartition(5)).collect())
    mixed = mixing.mix_documents(table.withColumn("taken", F.lit("mine")))
    assert mixed.columns == [*table.columns, "taken"]
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in plan)


def test_packed_rows_give_the_texts_back(spark, documents):
    vocabulary = packing.Vocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["short", "é <|endoftext|> \n  x ", None, "", *(f"number {i} " * i for i in range(1, 60))]
    rows = packing.pack_tokens(documents(*texts), vocabulary, row_tokens=64).collect()
    tokenizer = packing.Tokenizer(vocabulary)
    pieces = {}
    for row in rows:
        ids = np.frombuffer(row["input_ids"], tokenizer.dtype)
        ends = row["cumulative_lengths"]
        assert len(ids) == 64 and row["position_resets"] == ends[:-1] and (ids[ends[-1]:] == tokenizer.end).all()
        for doc_id, offset, start, end in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            pieces[doc_id, offset] = ids[start:end].tolist()
    for i, text in enumerate(texts):
        joined = [t for key in sorted(k for k in pieces if k[0] == i) for t in pieces[key]]
        assert joined == ([*tokenizer.encode(text).tolist(), tokenizer.end] if text else [])


def test_long_white_space_is_encoded(spark):
    vocabulary = packing.Vocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = packing.Tokenizer(vocabulary)
    text = "a" + " " * 1_200_000 + "b" + "\n" * 1_000_000
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_best_fit_decreasing():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(500)]
    rows, room = [], []
    for piece in sorted(range(500), key=lengths.__getitem__, reverse=True):
        fits = [(left, i) for i, left in enumerate(room) if left >= lengths[piece]]
        at = min(fits)[1] if fits else len(room)
        room[at:at + 1] = [(room[at] if fits else 50) - lengths[piece]]
        rows.append(at)
    packed = packing.pack(lengths, 50)
    assert len(packed) == len(room) and sorted(i for row in packed for i in row) == list(range(500))
    assert sorted(50 - sum(lengths[i] for i in row) for row in packed) == sorted(room)


def test_empty_tables(documents, spark):
    empty = documents("x").limit(0)
    assert mixing.plan_mix(empty).count() == mixing.mix_documents(empty).count() == 0
    assert language.predict_languages(empty, language.fit_language_model(empty)).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_quality(empty, quality.fit_quality_model(empty, labels)).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_benchmark_items(documents("some text"), items).count() == 0


def test_texts_without_letters_have_no_language(documents):
    table = documents(("the cat and the dog", "en", None), ("le chat et le chien", "fr", None), "²", "½ 12 ①", "the ²")
    model = language.fit_language_model(table)
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(table, model).collect()}
    assert found == {0: "en", 1: "fr", 2: "und", 3: "und", 4: "en"}
