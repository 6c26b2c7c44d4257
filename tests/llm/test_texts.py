"""The operators on single texts, against brute force, exact round trips and other libraries.

All texts are made up for the tests.
"""
from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, language, main_text, packed_ids, pair_merge, repetition, token_files, toxicity

ODD = ["", None, " a  b", "aaaa aaaaaaa hahahahaha", "it's DON'T we'll <|endoftext|>x<|startoftext|> y<|end",
       "ΑΣ Σ ΣΑΣ É é\t\xa0x\x85y\x1cz", "日本語 ①② ١٢ 🎉🎉", "İstanbul ǅ  q", "\n\n", "word " * 3000]


def made_up_texts(n: int = 200) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice("abcdeé THE .,'\n1<|>") for _ in range(rng.randrange(400))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(spark):
    path, texts = jobs.tokenizer_file(), [*ODD, *made_up_texts()]
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = docs.select("i", pair_merge.encode(F.col("text"), path).alias("ids"))
    for r in rows.select("i", "ids", pair_merge.decode(F.col("ids"), path).alias("decoded")).collect():
        want = tokenizer.encode(texts[r.i] or "", add_special_tokens=False).ids
        assert r.ids == want, texts[r.i]
        assert r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_every_character_is_split_as_by_the_tokenizers_library():
    path = jobs.tokenizer_file()
    tokenizer, merger = Tokenizer.from_file(path), pair_merge.PairMerger(path)
    pieces = [f"a{c}1{c}{c}'s" for c in map(chr, range(0x21, 0x20000)) if not "\ud800" <= c <= "\udfff" and not c.isspace()]
    ids, counts = merger.pieces(pieces)
    want = [e.ids for e in tokenizer.encode_batch(pieces, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("odd", [ODD, []])
def test_token_files_round_trip(spark, tmp_path, odd):
    path, texts = jobs.tokenizer_file(), [*odd, *made_up_texts(50)]
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(len(texts) - i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, page int")
    token_files.write_token_files(docs.repartition(3), str(tmp_path / "ids"), path, page_ids=500)
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = tokenizer.encode(texts[len(texts) - r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)


@pytest.mark.parametrize("n", [0, 1, 5, 256, 257, 3000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32 - 1])
def test_packed_ids_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    ids[3:4] = 2**32 - 1  # an outlier
    page = packed_ids.pack(ids)
    assert (packed_ids.unpack(page) == ids).all()
    assert (packed_ids.unpack(page, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_repetition_counts_equal_brute_force(spark):
    texts = ["", " a b\na b\n\n a b", "x y z x y z", "a\tb\x0bc d a\tb", "\n\n  \n", *made_up_texts()]
    word = re.compile(r"[^\x20\x09-\x0D]+")
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "i int, text string")
    for r in docs.select("i", repetition.repetition_rules(F.col("text")).alias("r")).select("i", "r.*").collect():
        text = ([*texts, ""])[r.i]
        w = word.findall(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = Counter(windows)
        again = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if word.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_repetition_keeps_plain_text_and_rejects_copies():
    rng = random.Random(1)
    plain = " ".join(f"w{rng.randrange(10**6)}" for _ in range(300))
    line = " ".join(f"w{k}" for k in range(20))
    found = repetition.measure([plain, f"{line}\n" * 10, "too short"])
    assert found["kept"].tolist() == [True, False, False]


def test_repetition_rejects_on_coverage_alone():
    def text(size: int, copies: int, between: str) -> str:
        """100 words, of which size * copies lie in copies of one sequence."""
        other = [f"w{k:03}" for k in range(100 - size * copies)]
        step = len(other) // copies
        parts = [other[i * step : (i + 1) * step if i < copies - 1 else None] for i in range(copies)]
        return between.join(f"{' '.join(f'r{k:03}' for k in range(size))}{between}{' '.join(p)}" for p in parts)

    found = repetition.measure([text(5, 8, " "), text(11, 3, " "), text(16, 2, " "), text(2, 16, "\n"), text(14, 2, "\n"), text(5, 5, " ")])
    assert not found["base_failed"].any()
    assert found["kept"].tolist() == [False, False, False, False, True, True]


def test_forward_backward_equals_all_paths():
    import itertools
    rng = np.random.default_rng(0)
    counts, scores, steps = np.array([3, 1, 0, 4]), rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    found, _ = language.forward_backward(scores, counts, steps)
    at = 0
    for n in counts.tolist():
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[at + i, j] for i, j in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
            want[np.arange(n), list(path)] += weight
        assert np.allclose(found[at : at + n], want / want.sum(axis=1, keepdims=True) if n else want)
        at += n


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = jobs.language_labels(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    pairs = found.join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in pairs) >= 0.97 * len(pairs)


def test_languages_of_switching_and_odd_texts():
    english, french = "the cat and the dog think that this is right", "le chat est dans la maison avec une belle souris"
    model = language.fit([english] * 40 + [french] * 40, ["en"] * 40 + ["fr"] * 40)
    found = language.label_texts([f"{english}. {french}", "", "12 34"], model)
    assert [s["lang"] for s in found["spans"][0]] == ["en", "fr"]
    assert found["lang_pred"].tolist()[1:] == ["und", "und"] and found["score"].tolist()[1:] == [0, 0]


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_toxicity_learns_a_pair_of_terms(spark):
    rows = [("they", 0), ("vermin", 0), ("they vermin", 1), ("hello", 0)] * 100
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), iterations=200)
    both, one, other, none = model.scores(["They are vermin!", "they", "vermin", ""])
    assert both > 0.7 and max(one, other, none) < 0.5
    assert toxicity.fit(spark.createDataFrame([("a", None)], "text string, toxic int")).scores([""])[0] == 0.5


def test_toxicity_learns_terms_that_are_neutral_alone(spark):
    """Rows are toxic if both or neither of two terms occur, among others that say nothing."""
    rng = random.Random(3)
    def row(a: int, b: int) -> tuple[str, int]:
        other = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(10)]
        return " ".join([*other, *["group"] * a, *["claim"] * b]), int(a == b)
    rows = [row(i & 1, i >> 1 & 1) for i in range(1200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), iterations=200)
    scores = model.scores([row(a, b)[0] for a, b in [(1, 1), (0, 0), (1, 0), (0, 1)] for _ in range(50)])
    right = (scores > 0.5) == np.repeat([True, True, False, False], 50)
    assert right.mean() > 0.9
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int")).scores(["a"])[0] == 0.5


PAGE = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><div id="page">
<div class="cookie-notice">We use cookies</div><div class="content"><h1>Title &amp; more</h1>
<section><p>First   long paragraph with many words in it, said the author.<p>Second one<br>broken line.</section>
<section><p>Another section with text of its own, quite long too.</p><ul><li>one<li>two</ul></section></div>
<aside>side</aside><div class="comments"><p>Great post!</p></div><form><input name=q><label>Search</label></form></div>
<footer>&copy; x</footer><script>var a = "</p>";</script>"""


def test_main_text():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "Title & more", "First long paragraph with many words in it, said the author.", "Second one broken line.",
        "Another section with text of its own, quite long too.", "one", "two"]
    odd = [None, "", " ", "plain text", "<p>a</p>x<b>y</b>z", "</p></div>q<", "<article><header><h1>H</h1></header><p>x</p></article>"]
    assert [main_text.main_text(x) for x in odd] == ["", "", "", "plain text", "a\n\nxyz", "q<", "H\n\nx"]
    assert main_text.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


@pytest.mark.parametrize("before, after", [
    ('<div class="content has-sidebar">', '<div class="sidebar">Side column</div></div>'),
    ('<div class="sidebar-left"><article>', '</article><div class="sidebar">Side column</div></div>'),
    ('<div class="layout sidebar-left"><div id="search-result">', '</div><div class="ad">Buy now</div></div>'),
    ('<p class="notice">Read this first', ''),
    ('<article><p class="notice">Read this first', '</article>'),
    ('<div class="ad">Buy now</div><div>', '</div><div class="comments"><p>' + "I think so too. " * 50 + '</div>'),
    ('<main>', '</main><div id="comments"><article class="comment">' + "I think so too. " * 50 + '</article></div>'),
    ('<div class="ad">' + "Buy now. " * 50 + '</div><article>', '</article>'),
    ('<main><div class="sidebar-left">', '</div><div class="ad">Buy now</div></main>'),
    ('<div>', '</div><div class="related"><article>Another page</article><article>A third page</article></div>'),
])
def test_main_text_stays_inside_and_after_marked_elements(before, after):
    page = f"<body><nav>Home</nav>{before}<p>The first paragraph of the article, with many words.<p>The second one, as long as the first.</p>{after}</body>"
    assert main_text.main_text(page).split("\n\n") == ["The first paragraph of the article, with many words.", "The second one, as long as the first."]


@pytest.mark.parametrize("name", ["header", "site-header", "masthead", "cookiebar"])
def test_page_headers_go_and_headers_of_articles_stay(name):
    text = "<p>The first paragraph of the article, with many words.<p>The second one, as long as the first."
    outside = f'<body><div class="{name}">My Site</div><div class="content">{text}</div></body>'
    inside = f'<body><article><div class="{name}">The title</div>{text}</article></body>'
    assert main_text.main_text(outside).startswith("The first") and main_text.main_text(inside).startswith("The title")


@pytest.mark.parametrize("page", [
    "<div>" * 180_000, "<span>" * 90_000 + "</p>" * 90_000, "<a " * 330_000, '<a href="' * 110_000, "<b \"" * 200_000,
    "<ul>" + "<span>" * 80_000 + "<li></li>" * 60_000, "<nav>" + "<div>" * 90_000 + "</div>" * 90_000, "</script" * 120_000,
    "<script></script" * 60_000, "<!--" * 250_000, "<p>" + "<b>" * 150_000 + "<p>x" * 100_000])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    start = time.process_time()
    main_text.main_text(page + "text")
    assert time.process_time() - start < 10


def test_languages_of_odd_tables(spark):
    docs = spark.createDataFrame([("le chat est dans la maison", "fr", 1), ("the cat and the dog", "en", 2)] * 20, "text string, language string, key int")
    model = language.fit_on(docs, lang_col="language")
    assert model.languages == ["en", "fr"]
    nothing = language.fit_on(docs.limit(0), lang_col="language")
    assert language.label_texts(["the cat", ""], nothing)["lang_pred"].tolist() == ["und", "und"]


def test_operators_on_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = jobs.tokenizer_file()
    columns = [
        language.identify_languages(F.col("text"), language.fit_on(none.withColumn("lang", F.lit(None).cast("string")))),
        main_text.extract_main_text(F.col("text")), repetition.repetition_rules(F.col("text")), pair_merge.encode(F.col("text"), path),
        toxicity.toxicity_score(F.col("text"), toxicity.fit(toxicity.labelled_sample(none, none.selectExpr("doc_id", "1 AS toxic"))))]
    assert all(none.select(column).count() == 0 for column in columns)
    token_files.write_token_files(none, str(tmp_path / "ids"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
