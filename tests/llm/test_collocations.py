"""Phrases, counts and scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.texts import ROWS
from tripyard.llm import collocations, words
from tripyard.llm.collocations import rank_phrases


def plain(rows, least, top=2000):
    """Every phrase of every piece, counted one by one."""
    totals, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = []
    for phrase, a in candidates.items():
        lang, *parts = phrase
        cuts = [(counts[(lang, *parts[:k])], counts[(lang, *parts[k:])], k) for k in range(1, len(parts))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
        spans = [(q, n) for q, n in candidates.items() if q[0] == lang and len(q) > len(phrase)]
        if not any(100 * n >= 80 * a and f" {' '.join(parts)} " in f" {' '.join(q[1:])} " for q, n in spans):
            out.append((lang, -score, -a, " ".join(parts).encode(), left, right))
    ranked = []
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(o for o in out if o[0] == lang)[:top], 1):
            ranked.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(ranked)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, n int").repartition(3)
    return sorted(tuple(r) for r in rank_phrases(docs, **options).collect())


def made_up_texts(seed, n=150):
    draw = random.Random(seed)
    vocabulary = ["the", "of", "New", "new", "york", "city", "é", "in", "A", "a-b", "x" * 40, "漢字"] + [f"w{i}" for i in range(60)]
    weights = [8, 6, 5, 5, 5, 5, 4, 4, 3, 2, 2, 2] + [1] * 60
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ; "]
    texts = []
    for _ in range(n):
        parts = [w + draw.choice(gaps) for w in draw.choices(vocabulary, weights, k=draw.randint(0, 60))]
        if draw.random() < 0.3:
            parts.append("in New york city of the ")
        texts.append(("".join(parts), draw.choice(["en", "en", "de", None, "und"])))
    return texts


def test_phrases_equal_a_plain_count(spark):
    for seed, least in ((1, 3), (2, 8)):
        rows = made_up_texts(seed)
        expected = plain(rows, least)
        assert len(expected) > 10 and found(spark, rows, least=least) == expected


def test_long_texts_are_cut_at_gaps(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 50)
    texts = ["short", None, "one two. three four " * 40 + "end", "x" * 300, "", "a.b"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    joined = [b""] * len(texts)
    for rows, data, offsets in words.text_parts(batch, np.arange(256) == ord(".")):
        for row, begin, end in zip(rows.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            part = data[begin:end].tobytes()
            assert not joined[row] or part.startswith(b".")
            joined[row] += part
    assert joined == [(t or "").encode() for t in texts]


def test_small_filter_and_frequent_handing_on_change_nothing(spark, monkeypatch):
    rows = made_up_texts(3, 60) + [("one two three four. " * 300, "en")]
    assert found(spark, rows, least=3, top=7) == plain(rows, 3, top=7)
    monkeypatch.setattr(collocations, "_AT_ONCE", 10)
    monkeypatch.setattr(collocations, "_FILTER_BITS", 1 << 15)
    assert found(spark, rows, least=3) == plain(rows, 3)


def test_odd_rows_and_no_rows(spark):
    rows = [(text, None) for _, text in ROWS]
    assert found(spark, rows, least=2) == plain(rows, 2)
    assert found(spark, [], least=2) == [] == found(spark, [(None, None)], least=1)


def test_windows_come_added_up_and_without_rare_runs_of_four(spark):
    texts = ["a b c"] * 5 + ["b c d"] * 5 + ["a b c d"]
    docs = spark.createDataFrame([(t, "a lang") for t in texts], "text string, lang string").repartition(3)
    windows = collocations.count_windows(docs, 5).collect()
    assert sorted(tuple(r) for r in windows) == [
        ("a lang", "a", "b", "c", "", 6),
        ("a lang", "b", "c", "", "", 5),
        ("a lang", "b", "c", "d", "", 6),
        ("a lang", "c", "", "", "", 5),
        ("a lang", "c", "d", "", "", 6),
        ("a lang", "d", "", "", "", 6),
    ]
