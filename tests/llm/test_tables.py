"""The queries over whole tables, on small tables against plain versions."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontamination, test_near_duplicates, test_repeated_passages
from tests.llm.texts import ROWS
from tripyard.llm import byte_bpe, decontamination, html_text, near_duplicates, repeated_passages, sharding, token_records, web_archive

#: Made up for the test; texts repeat, and a page has no id.
DOCUMENTS = [*ROWS, (20, "left over " * 40), (21, "x" + "left over " * 40), (22, "one word more than once more")]
PAGES = [(1, "<p>one"), (2, "<p>two"), (3, "<p>one"), (4, None), (5, ""), (None, "<p>without id"), (7, "<b>é</b>")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """documents, benchmark and pages, with a further column whose name has a dot."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, 0) for i, t in DOCUMENTS]
    spark.createDataFrame(rows, "doc_id long, text string, `a.b` int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = test_decontamination.ITEMS
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://host.example/{k}", html, 0) for k, (i, html) in enumerate(PAGES)]
    spark.createDataFrame(pages, "page_id long, url string, html string, `a.b` int").write.parquet(f"{folder}/pages.parquet")
    return folder


def by_id(df, *columns):
    rows = df.collect()
    assert len(rows) == len(DOCUMENTS)
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}


def test_archived_pages(spark, root):
    got = {r["page_id"]: r for r in web_archive.archived_pages(spark, root).collect()}
    assert len(got) == len(PAGES)
    last = {html or "": i for i, html in PAGES}
    for i, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = last[html or ""] == i
        want = (len(payload), digest, "response" if first else "revisit", None if first else last[html or ""])
        assert tuple(got[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == want


def test_visible_page_text(spark, root):
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.visible_page_text(spark, root).collect()}
    assert got == {1: ("one", 3), 2: ("two", 3), 3: ("one", 3), 4: ("", 0), 5: ("", 0), None: ("without id", 10), 7: ("é", 1)}


def test_documents_without_repeats(spark, root):
    got = by_id(repeated_passages.documents_without_repeats(spark, root), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    for (i, _), (*counts, kept) in zip(DOCUMENTS, test_repeated_passages.plain(DOCUMENTS), strict=True):
        assert got[i] == (*counts, hashlib.sha256(kept).hexdigest())


def test_contaminated_documents(spark, root):
    columns = "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    got = by_id(decontamination.contaminated_documents(spark, root), *columns)
    for i, text in DOCUMENTS:
        words, hit, items = test_decontamination.plain(text)
        assert got[i] == (words, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)


def test_near_duplicate_documents(spark, root):
    got = by_id(near_duplicates.near_duplicate_documents(spark, root), "n_shingles", "component_id")
    assert got == test_near_duplicates.plain(DOCUMENTS, 3, 90)


def test_sharded_documents(spark, root):
    got = by_id(sharding.sharded_documents(spark, root), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    for i, text in DOCUMENTS:
        data = (text or "").encode()
        assert got[i][:3] == (len(data) + 16, zlib.crc32(data), "rows")
    assert len({(shard, slot) for _, _, _, shard, slot, _ in got.values()}) == len(DOCUMENTS)
    assert {slot for *_, slot, _ in got.values()} == {0}  # fewer documents than shards


def test_encoded_and_tokenized_documents(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = by_id(byte_bpe.encoded_documents(spark, root), "n_tokens", "ids_sha256", "decoded_sha256")
    stored = by_id(token_records.tokenized_documents(spark, root), "start", "n_tokens", "ids_crc32")
    start = 0
    for i, text in DOCUMENTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes()
        assert encoded[i] == (len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert stored[i] == (start, len(ids) + 1, zlib.crc32(data + bytes(4)))
        start += len(ids) + 1
