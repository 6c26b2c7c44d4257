"""The operators on whole tables, against brute force. All rows are made up for the tests."""
from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tallyhouse.llm import decontaminate, revisits, url_rules

from ..conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def copies(seed: int = 1) -> list[tuple[int, str | None]]:
    """Groups of near copies of texts of 1 to 150 words, and odd texts."""
    rng, rows = random.Random(seed), []
    for _ in range(50):
        base = [rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 15, 30, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 40])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
            rows.append((len(rows) * 3 % 1000003, " ".join(words)))
    return [*rows, (900001, None), (900002, ""), (900003, " \n"), (900004, "A b"), (900005, "a B")]


def grouped(rows: list[tuple[int, str | None]], size: int, percent: int) -> set[tuple[int, int, int]]:
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(str.maketrans(UPPER, LOWER)))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    up, holders = list(range(len(rows))), defaultdict(list)

    def root(i: int) -> int:
        while up[i] != i:
            i = up[i]
        return i

    for i, own in enumerate(sets):
        for j, n in Counter(j for x in own for j in holders[x]).items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                up[root(i)] = root(j)
        for x in own:
            holders[x].append(i)
    lowest: dict[int, int] = {}
    for i, (doc, _) in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), doc), doc)
    return {(doc, len(sets[i]), lowest[root(i)]) for i, (doc, _) in enumerate(rows)}


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"q{rng.randrange(500)}" for _ in range(rng.randrange(5, 60)))) for i in range(30)]
    docs = []
    for d in range(200):
        words = [f"q{rng.randrange(500)}" for _ in range(rng.choice([0, 3, 50, 2000]))]
        if d % 3 == 0:
            part = items[d % 30][1].upper().split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        docs.append((d, ", ".join(words)))
    runs = lambda t: {tuple(w[i : i + 5]) for w in [re.findall(r"[^\W_]+", t.lower())] for i in range(len(w) - 4)}
    want = {(d, i) for d, t in docs for i, x in items if len(runs(x) & runs(t)) >= 0.8 * len(runs(x))}
    found = decontaminate.find_contained(
        spark.createDataFrame([*docs, (None, "x"), (900, None)], "doc_id long, text string"),
        spark.createDataFrame([*items, items[0], (None, "x"), (900, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 20


def test_short_items_are_found_inside_longer_documents(spark):
    items = [(1, "Yes"), (2, "blue whale"), (3, "a b c d"), (4, "one two three four five")]
    docs = [(1, "The blue, WHALE sang: yes"), (2, "whale blue"), (3, "x a b c d"), (4, "a b c"), (5, "yes"), (6, "one two three four five a b c d"), (7, "")]
    found = decontaminate.find_contained(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0), (5, 1, 1.0), (6, 3, 1.0), (6, 4, 1.0)]


def test_url_verdicts(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
    cases = {
        None: ("", "", None), "x.org/es/": ("", "", None), "http://a.Org/x?y": ("a.org", "/x", "org/"),
        "http://a.example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1"), "https://EXAMPLE.org/es/#t": ("example.org", "/es/", "example.org/es/"),
        "http://notorg/": ("notorg", "/", None), "http://a.com/fr/1": ("a.com", "/fr/1", "com/fr/"), "http://b.com/de/5": ("b.com", "/de/5", "com/de/"),
        "http://b.net/de/7": ("b.net", "/de/7", None)}
    pages = spark.createDataFrame([(u, "kept", 1, None) for u in cases] * 2, "url string, best string, tokens int, rule int")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert {(r.best, r.tokens) for r in rows} == {("kept", 1)}
    assert len(rows) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == cases
    verdicts = {r.url: r.verdict for r in rows}
    assert verdicts["http://b.net/de/7"] == "block"  # mined from b.com/de/
    assert verdicts[None] == "allow" and verdicts["http://a.com/fr/1"] == "allow"
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_revisits_equal_brute_force(spark):
    rng, start, rows = random.Random(2), dt.datetime(2024, 1, 1), []
    for i in range(400):
        full = rng.random() < 0.4
        url = rng.choice(["http://www.A.org/x/", "https://a.org/x#top", "http://a.org:80/x?utm_source=f", "http://b.org/?q=1", None])
        headers = {"etag": rng.choice(['"1"', 'W/"1"', '"2"']), "date": str(i), "content-type": "a" if full else "b"}
        rows.append((i, "response" if full else "revisit", url, start + dt.timedelta(minutes=rng.randrange(3000)), 200 if full else 304, headers))
    schema = "record_id long, warc_type string, target_uri string, warc_date timestamp, status int, headers map<string,string>"
    name = lambda url: None if url is None else "b" if "b.org" in url else "a"
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == sum(r[1] == "revisit" for r in rows)
    for i, kind, url, at, _, headers in rows:
        if kind == "revisit":
            before = [(r[3], r[0], r[5]) for r in rows if r[1] == "response" and url and name(r[2]) == name(url) and r[3] < at]
            got = found[i]
            if not before:
                assert (got.outcome, got.response_id, got.headers) == ("missing", None, None)
                continue
            _, response, old = max(before, key=lambda r: r[:2])
            same = headers["etag"].removeprefix("W/") == old["etag"].removeprefix("W/")
            want = {**old, "etag": headers["etag"], "date": headers["date"]} if same else None
            assert (got.response_id, got.outcome, got.headers) == (response, "resolved" if same else "changed", want)


def test_pipeline_stages_keep_columns_and_only_remove(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).isEmpty() and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf_dir("sf0.001")).columns == ["doc_id", "token_ids", "n_tokens"]
