import hashlib
import random

import pytest

from tripyard.llm.chat_trees import branch_paths, escape, format_branches, format_turns, formatted_conversations, read_turns, unescape


def test_escaping_is_reversible():
    rng = random.Random(1)
    pieces = ["<", "|", "<|", "|>", "\\", "<|end|>", "<|turn|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<s>", "n", "\n", "é", "😀"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))
        turns = [("user", text), (text, ""), ("assistant", text)]
        formatted, mask = format_turns(turns)
        assert read_turns(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in mask] == [text] + [""] * (text == "assistant")


def test_paths_and_ranks_equal_a_plain_walk(spark):
    rng = random.Random(3)
    parent = {i: None if i % 40 == 0 else rng.randrange(i - i % 40, i) for i in range(200)}
    parent |= {i: i - 1 for i in range(1001, 1100)} | {1000: None, 3000: 99_999}
    score = {i: rng.randrange(10) / 2 for i in parent}
    frame = spark.createDataFrame([(i, p, score[i]) for i, p in parent.items()], "id long, parent long, score double")
    got = {}
    for r in branch_paths(frame, branches=2).collect():
        got.setdefault((r["root"], r["branch_rank"]), []).append((r["distance"], r["id"]))
    trees = {}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] in parent:
            path.append(parent[path[-1]])
        trees.setdefault(path[-1], []).append((-sum(map(score.get, path)) / len(path), leaf, path))
    want = {(root, k + 1): list(enumerate(p[2])) for root, ps in trees.items() for k, p in enumerate(sorted(ps)[:2])}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_circle_is_an_error(spark):
    with pytest.raises(ValueError):
        branch_paths(spark.createDataFrame([(1, 2, 0.0), (2, 1, 0.0)], "id long, parent long, score double"), max_doublings=5)


def test_conversations(spark):
    # Made up for the test, with repeated and missing turn numbers, roles and texts.
    rows = [(1, 1, "assistant", "b <|end|>"), (1, 0, "user", "a"), (1, 1, "assistant", None), (2, None, None, "x"), (2, 0, "user", "")]
    rows += [(3, k, "assistant" if k % 2 else "user", f"turn {k} 😀") for k in range(300)] + [(4, 0, "user", "a"), (4, 0, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r["conv_id"]: r for r in formatted_conversations(frame).collect()}
    assert set(got) == {1, 2, 3, 4}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first = lambda value: (value is not None, value)
    for conv in got:
        turns = [(r or "", t or "") for _, _, r, t in sorted((r for r in rows if r[0] == conv), key=lambda r: [first(v) for v in r])]
        learned = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert row["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert row["loss_sha256"] == digest(learned)
    assert formatted_conversations(frame.limit(0)).count() == 0
    assert format_branches(frame.limit(0).selectExpr("conv_id id", "conv_id parent", "role", "text", "0.0 score")).count() == 0
