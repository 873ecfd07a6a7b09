import random
from collections import Counter

import pytest

from tests.llm.texts import ROWS, documents
from tripyard.llm.repeated_passages import remove_repeated_passages


def plain(rows, window=200):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(b[i : i + window] for b in texts for i in range(len(b) - window + 1))
    result = []
    for b in texts:
        drop = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if times[b[i : i + window]] > 1:
                drop[i : i + window] = b"\x01" * window
        kept = bytes(c for c, d in zip(b, drop, strict=True) if not d)
        result.append((len(b), sum(drop), len(bytes(drop).replace(b"\x00", b" ").split()), kept))
    return result


def shared_passages(seed):
    """Random letters with passages of 150 to 450 bytes in common, some edited in one place."""
    rng, rows = random.Random(seed), []
    letters = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    passages = [letters(n) for n in (150, 185, 199, 200, 201, 250, 400, 450)]
    for i in range(60):
        parts = [letters(rng.randrange(300))]
        for p in rng.sample(passages, 3):
            k = rng.randrange(len(p))
            parts += [p if rng.random() < 0.6 else p[:k] + "X" + p[k + 1 :], letters(rng.choice([0, 1, 90]))]
        rows.append((i + 100, "".join(parts)))
    return rows + [(500, passages[-1] * 3), (501, "é" * 400)]


@pytest.mark.parametrize("frequent", [50_000, 10])
def test_equals_brute_force(spark, frequent):
    rows = ROWS + shared_passages(3)
    cut = remove_repeated_passages(documents(spark, rows).repartition(4), frequent=frequent).collect()
    got = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in cut}
    assert got == dict(zip([i for i, _ in rows], plain(rows), strict=True))
    assert sum(r["n_removed"] > 0 for r in cut) > 40


def test_whole_characters_repeated_rows_and_empty_table(spark):
    rows = shared_passages(4)
    cut = remove_repeated_passages(documents(spark, rows), whole_characters=True).collect()
    texts = dict(rows)
    for r in cut:
        assert len(bytes(r["kept"]).decode()) <= len(texts[r["row"]["doc_id"]])
    twice = remove_repeated_passages(documents(spark, [(1, "ab" * 90 + "cd" * 90), (1, "ab" * 90 + "cd" * 90)])).collect()
    assert [r["n_removed"] for r in twice] == [360, 360]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
