"""Byte-level encoding, token alignment and ranked search, against the libraries and brute force.

All texts are made up for the tests.
"""
from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, byte_pieces, ranked_search

from .test_texts import ODD, made_up_texts

SPACES = ["a\n b\n\n  c  ", " ", "   x", "\t \n x\x1c y\x85z\xa0 w", "x" * 3000, "a▁b c", "no\x00thing <0x0A> </s>", "٣ ՘a ౜1 ꟎s"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def code_points() -> list[str]:
    points = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    return ["".join(f"{c}s1{c}! {c}" for c in points[i : i + 4000]) for i in range(0, len(points), 4000)]


def test_byte_level_ids_equal_tiktoken(spark):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    texts = [*ODD, *SPACES, *made_up_texts(), *code_points()]
    want = tiktoken.Encoding("test", pat_str=byte_pieces.SPLIT, mergeable_ranks=byte_pieces.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = docs.select("i", byte_pieces.encode(F.col("text"), path).alias("ids"))
    found = rows.select("i", "ids", byte_pieces.decode(F.col("ids"), path).alias("data")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == want.encode_ordinary(texts[r.i] or ""), texts[r.i]
        assert bytes(r.data).decode() == (texts[r.i] or "")
    assert docs.limit(0).select(byte_pieces.encode(F.col("text"), path)).count() == 0


def test_tokens_that_merging_does_not_reach():
    """A whole part that is a token gets its id, as in the library."""
    tokens = [b"a", b"b", b"c", b"bc", b"ab", b"abc", b"abcabc"]
    model = byte_pieces.SentencePieceProcessor(model_proto=byte_pieces.serialized_model(tokens))
    assert model.encode(byte_pieces.characters(b"abcab")) == [5, 4]
    assert model.encode(byte_pieces.characters(b"abca")) == [5, 0]


@pytest.mark.parametrize(("a", "b"), [
    ([], []), ([3], [3]), ([1, 2, 3], [3]), ([1, 2, 5, 7], [2, 4, 7]), (list(range(1, 400)), list(range(3, 400, 4))), ([*range(1, 50), 99], [*range(50, 100)])])
def test_shared_groups_are_the_common_ends(a, b):
    ends = [(a.index(e) + 1, b.index(e) + 1) for e in sorted({*a} & {*b})]
    assert list(zip(*alignment.shared_groups(a, b))) == ends


def aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    """Whole texts encoded by both libraries, grouped at common ends, with counts over all texts."""
    byte_level, model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    of = {c: b for b, c in enumerate(alignment.byte_characters())}
    groups = []
    for text in texts:
        a, b = byte_level.encode(f" {text}", add_special_tokens=False), model.encode(text or "")
        data_a = [bytes(of[c] for c in t) for t in a.tokens]
        data_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        own = []
        if text and b"".join(data_a) == b"".join(data_b) == f" {text}".encode():
            left, right, size_a, size_b = [], [], 0, 0
            ia, ib = iter(zip(a.ids, data_a)), iter(zip(b, data_b))
            while size_a < len(f" {text}".encode()) or left:
                if size_a <= size_b and not (left and size_a == size_b):
                    i, data = next(ia)
                    left.append(i)
                    size_a += len(data)
                elif size_b < size_a:
                    i, data = next(ib)
                    right.append(i)
                    size_b += len(data)
                if left and right and size_a == size_b:
                    own.append((left, right))
                    left, right = [], []
        groups.append(own)
    links = [[(x, y) for left, right in own for x in left for y in right] for own in groups]
    count = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    rows = []
    for i, own in enumerate(groups):
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in own)
        rows.append((i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links[i]),
                     sum(count[p] == most[p[0]] for p in links[i]), sum(count[p] for p in links[i]), text))
    return rows


def test_alignment_equals_brute_force(spark, monkeypatch):
    texts = [*ODD, *SPACES, *made_up_texts(150), *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    found = alignment.align_tokens(F.col("text"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    columns = ["i", "x.n_a", "x.n_b", "x.n_groups", "x.n_links", "x.groups", "x.pairs", "x.times", "x.part"]
    rows = alignment.count_links(docs.select("i", found.alias("x")).select(columns))
    got = rows.select("i", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").orderBy("i").collect()
    for r, want in zip(got, aligned_by_hand(texts), strict=True):
        assert tuple(r) == want, texts[r.i]
    assert alignment.count_links(docs.limit(0).select("i", found.alias("x")).select(columns)).count() == 0


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {d: Counter(w.translate(small) for w in find(text or "")) for d, text in docs}
    size, total = sum(bool(w) for w in words.values()), sum(map(Counter.total, words.values()))
    df = Counter(t for w in words.values() for t in w)
    rows = []
    for item, text in items:
        asked = {w.translate(small) for w in find(text or "")}
        scores = []
        for d, w in words.items():
            long = 50 + 50 * w.total() * size // total if w else 0
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (1000000000 * w[t] // (1000 * w[t] + 20 * long)) for t in asked & w.keys())
            if score > 0:
                scores.append((-score, d))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("small_steps", [False, True])
def test_ranking_equals_brute_force(spark, monkeypatch, small_steps):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "of", "é" + "x" * rng.randrange(3), f"w{int(rng.paretovariate(0.5)) % 500}"])
    docs = [(d * 7 % 1009, " ".join(word() for _ in range(rng.choice([0, 1, 5, 40, 200])))) for d in range(1000)]
    docs += [(2000 + i, text) for i, text in enumerate([None, "", "!?", *["the w1 w2"] * 80])]
    items = [(i, ", ".join(word() for _ in range(rng.choice([1, 3, 30])))) for i in range(40)] + [(100, None), (101, ""), (102, "unknown-term"), (103, "the w1 w2")]
    if small_steps:  # many blocks and steps, so that later ones skip documents
        monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 150)
        monkeypatch.setattr(ranked_search, "STEP", 16)
        monkeypatch.setattr(ranked_search, "PASS_QUERIES", 30)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(table, asked, k=20)
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_hand(docs, items, 20)
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0


def test_best_of_block_skips_only_what_cannot_win():
    rng = random.Random(9)
    import numpy as np
    for _ in range(50):
        n, lists, total = 3000, [], Counter()
        for _ in range(rng.randrange(1, 12)):
            docs = sorted(rng.sample(range(n), rng.choice([3, 50, 900, 2900])))
            scores = [rng.randrange(1, rng.choice([3, 100])) for _ in docs]
            lists.append(ranked_search.Postings(np.array(docs), np.array(scores), max(scores)))
            total.update(dict(zip(docs, scores)))
        found = [(-int(s), int(d)) for docs, sums in ranked_search.best_of_block(lists, n, 10, 1) for d, s in zip(docs, sums)]
        assert sorted(found)[:10] == sorted((-s, d) for d, s in total.items())[:10]
