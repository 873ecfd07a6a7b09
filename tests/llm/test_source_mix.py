"""Targets against a plain resharing loop, and copies against the promises of the mix."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import ROWS
from tripyard.llm.source_mix import mixed_documents, plan_copies, source_targets, take_copies

SCHEMA = "doc_id long, text string, source string, size string, `a.b` int"


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, repeats=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, stopped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in stopped]
        left = total - sum(stopped.values())
        targets = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if targets[s] > repeats * sizes[s]]
        if not over:
            return stopped | targets
        stopped |= {s: repeats * sizes[s] for s in over}


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.one_of(st.none(), st.text("abzé\U0001f600", max_size=3)), st.integers(0, 1000), min_size=1, max_size=9))
def test_targets_equal_a_plain_resharing_loop(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(df).collect()}
    expected = plain_targets(sizes)
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in got)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    # A third of the documents comes from one source; every tenth text is up to 50 times as long as the others.
    rows = [(i, "word " * (1 + i % 50 + i % 1200 * (i % 10 == 0)), f"s{i % 3 and i % 11}", "x", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_copies(docs)
    taken: dict[str, list] = {}
    for r in plan.collect():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r["row"]["text"] or ""))
        assert r["size"] == words and r["copies"] <= 2
        taken.setdefault(r["row"]["source"], [0, r["target"]])[0] += words * r["copies"]
    assert all(abs(words - target) <= 0.01 * target for words, target in taken.values()), taken
    again = plan_copies(docs.repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, plan.collect()))
    copies = take_copies(plan)
    assert copies.count() == plan.agg({"copies": "sum"}).first()[0]
    assert copies.groupBy("row.doc_id", "copy").count().where("count > 1").count() == 0


def test_odd_rows_and_no_rows(spark):
    rows = [(i, text, None if i % 2 else "a", None, None) for i, text in ROWS] + [(None, None, None, None, None)] * 2
    plan = plan_copies(spark.createDataFrame(rows, SCHEMA))
    assert plan.count() == len(rows)
    assert plan_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert plan_copies(spark.createDataFrame([(1, None, "a", None, None)], SCHEMA)).first()["target"] == 0


def test_query_reads_back_what_was_written(spark, small):
    got = mixed_documents(spark, small).collect()
    assert len(got) == len({r["doc_id"] for r in got}) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    assert abs(sum(r["taken"] for r in got) / sum(r["size"] for r in got) - 1.5) < 0.1
