import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import ROWS, documents
from tripyard.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    phrases = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(phrases)
    inside = {i + k for i, p in enumerate(phrases) if times[p] > 1 for k in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_counts_equal_a_plain_reading(spark):
    model = rules.learn_trees(np.zeros((1, 10)), np.ones(1), tuple(rules.FEATURES.values()), trees=1)
    got = {r["doc_id"]: r for r in rules.judge_documents(documents(spark).repartition(3), model).collect()}
    assert len(got) == len(ROWS)
    for doc_id, text in ROWS:
        row, want = got[doc_id], plain_counts(text)
        assert tuple(row[c] for c in rules.COUNTS) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_trees_follow_constraints_and_generalise():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    good = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)).astype(float)
    good = np.where(rng.random(4000) < 0.05, 1 - good, good)
    model = rules.learn_trees(x[:2000], good[:2000], (-1, 0, 0))
    right = (model.score(x[2000:]) > 0) == (good[2000:] > 0)
    assert right.mean() > 0.92
    line = np.repeat(rng.random((50, 3)), 101, axis=0)
    line[:, 0] = np.tile(np.linspace(0, 1, 101), 50)
    assert (np.diff(model.score(line).reshape(50, 101), axis=1) <= 1e-12).all()


def test_held_out_documents(spark, small):
    """Trees learned from half of the labels tell the other half's good from bad."""
    from tripyard.llm.tables import documents as read_documents
    from tripyard.sources.tables import read_table

    docs, labels = read_documents(spark, small), read_table(spark, small, "labels")
    model = rules.train(docs, labels.where("doc_id % 2 = 0"))
    judged = rules.judge_documents(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    rows = judged.where("NOT base_failed").select("kept", "quality").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.85


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_without_texts_or_labels(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert rules.judge_documents(docs, rules.train(docs, labels)).count() == len(rows)
