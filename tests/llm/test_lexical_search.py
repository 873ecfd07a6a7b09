"""Ranks against a plain scoring of every document for every search."""

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.texts import ROWS, documents
from tripyard.llm.lexical_search import best_in_block, search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(docs, searches, top=10):
    held = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(1 for _, c in held if c)
    n_terms = sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    out = []
    for item, text in searches:
        scored = []
        for doc_id, counts in held:
            score = 0
            for term in terms_of(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
                    norm = 25 + 75 * sum(counts.values()) * n_docs // n_terms
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(map(repr, out))


def found(spark, docs, searches, **options):
    items = spark.createDataFrame([(*s, 1) for s in searches], "item_id string, text string, rank int")
    return sorted(repr(tuple(r)) for r in search_documents(documents(spark, docs).repartition(3), items, **options).collect())


def test_ranks_equal_a_plain_scoring(spark):
    draw = random.Random(4)
    words = ["The", "the", "été", "漢字", "x1", "a_b", "it's"] + [f"w{k}" for k in range(200)]
    texts = [(k, " ".join(draw.choices(words, [200 // (i + 1) for i in range(len(words))], k=draw.randint(0, 80)))) for k in range(400)]
    texts += [(1000 + k, texts[7][1]) for k in range(30)] + [(None, texts[7][1]), (None, None)]
    searches = [(f"i{k}", " ".join(draw.choices(words, k=draw.randint(1, 120)))) for k in range(40)]
    searches += [("none", None), ("empty", " - "), (None, "w3 w4"), ("i1", "w5"), ("i1", "w5"), ("copies", texts[7][1])]
    expected = plain(texts, searches)
    assert found(spark, texts, searches) == expected
    assert found(spark, texts, searches, text_at_once=3000) == expected  # several passes


def test_odd_rows_and_no_rows(spark):
    searches = [("a", "quick brown fox word"), ("b", "LONG tail"), ("c", "one 漢字")]
    assert found(spark, ROWS, searches) == plain(ROWS, searches)
    assert found(spark, [], searches) == [] == found(spark, ROWS, [])


def test_blocks_are_merged_and_skipped_safely():
    draw = np.random.default_rng(5)
    best, everything = (np.zeros(0, np.int64),) * 2, []
    for block in range(6):
        ids = np.arange(block * 200, block * 200 + 200)[::-1]
        rows = [np.flatnonzero(draw.random(200) < p) for p in (0.9, 0.3, 0.02, 0, *[0.1] * 70)]
        gains = [draw.integers(0, 9, len(r)) for r in rows]
        score = np.zeros(200, np.int64)
        for r, g in zip(rows, gains, strict=True):
            score[r] += g
        everything += zip((-score).tolist(), ids.tolist(), strict=True)
        best = best_in_block(ids, rows, gains, 10, best)
        assert list(zip((-best[0]).tolist(), best[1].tolist(), strict=True)) == sorted(e for e in everything if e[0] < 0)[:10]
