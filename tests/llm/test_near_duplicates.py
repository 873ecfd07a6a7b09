import random
import re

import numpy as np
import pytest

from tests.llm.texts import ROWS, documents
from tripyard.llm.components import connected_components
from tripyard.llm.near_duplicates import link_similar_documents, ngram_sets, part_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def plain(rows, size, percent):
    sets = {i: grams(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(seed):
    """Texts of 1 to 150 words from a small vocabulary, with copies that differ in some
    words, so that many pairs lie close to the threshold; all share one passage."""
    rng, rows = random.Random(seed), []
    passage = [f"p{k}" for k in range(12)]
    for _ in range(40):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 12, 40, 150]))]
        words += passage if len(words) > 30 else []
        for _ in range(rng.choice([1, 2, 5])):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(1000)}"
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    rows = ROWS + [(i + 100, t) for i, t in edited_copies(size)]
    result = link_similar_documents(documents(spark, rows).repartition(5), size, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result.collect()}
    want = plain(rows, size, percent)
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_large_groups_are_dealt_into_blocks(spark):
    """Copies that drift apart word by word link across many small blocks."""
    rng, rows = random.Random(3), []
    for _ in range(3):
        words = [f"w{rng.randrange(10_000)}" for _ in range(60)]
        for _ in range(60):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(60)] = f"e{rng.randrange(10_000)}"
    rng.shuffle(rows)
    got = link_similar_documents(documents(spark, rows), block_ngrams=700).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(rows, 5, 80)


def test_unrelated_short_texts_share_no_key():
    texts = [" ".join(f"t{i}x{k}" for k in range(10 + i % 9)).encode() for i in range(2000)]
    offsets = np.cumsum([0, *map(len, texts)])
    grams, at = ngram_sets(np.frombuffer(b"".join(texts), np.uint8), offsets, 5)
    count = np.diff(at)
    keys, owners = part_keys(grams, np.repeat(np.arange(len(texts)), count), count, 80)
    assert len({*keys.tolist()}) == len({*zip(keys.tolist(), owners.tolist(), strict=True)})


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    got = link_similar_documents(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (1, 1), (2, 2)]
    assert link_similar_documents(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 1400)] + [(9, 9)]
    random.Random(1).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["component"] for r in got if 100 <= r["node"] <= 400} == {100}
    assert {r["component"] for r in got if r["node"] >= 1000 or r["node"] == 7} == {7}
    assert len(got) == 301 + 401
