import re

import pytest

from tests.llm.texts import ROWS, documents
from tripyard.llm.decontamination import find_benchmark_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [
    (1, "Quick, brown fox jumps over the LAZY dog and runs home, again"),
    (2, "two three four"),
    (3, "déjà VU — naïve"),
    (4, None),
    (5, "..."),
    (6, "never found anywhere"),
    (2, "two three four"),
    (10, "word"),
]


def words_of(text):
    return WORD.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))


def plain(text):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in ITEMS:
        own = words_of(item_text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for k in range(len(words) - size + 1):
                if words[k : k + size] == own[i : i + size]:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r["doc_id"]: r for r in find_benchmark_passages(documents(spark), items).collect()}
    assert len(got) == len(ROWS)
    for doc_id, text in ROWS:
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == plain(text)
        parts = [(text or "").encode()[s["start"] : s["end"]].decode() for s in row["spans"]]
        assert sum(len(words_of(p)) for p in parts) == row["n_hit"]
    assert got[1]["spans"] and got[8]["item_ids"] == ["3"]


@pytest.mark.parametrize("group_bytes", [1, 1000, 1 << 20])
def test_many_small_automata_find_the_same(spark, group_bytes):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    order = lambda df: sorted(df.collect(), key=lambda r: r["doc_id"])
    got = find_benchmark_passages(documents(spark), items, automaton_chars=20, group_bytes=group_bytes)
    assert order(got) == order(find_benchmark_passages(documents(spark), items))


def test_empty_tables_and_size_bound(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = find_benchmark_passages(documents(spark), none).collect()
    assert all(r["n_hit"] == 0 and r["item_ids"] == [] for r in rows) and rows[0]["n_words"] > 0
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_passages(documents(spark, []), items).count() == 0
    with pytest.raises(ValueError):
        find_benchmark_passages(documents(spark), items, max_item_bytes=10)
