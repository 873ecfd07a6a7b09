import hashlib
import os
import random

import numpy as np
import tiktoken

from tests.llm.texts import ROWS, documents
from tripyard.llm.byte_bpe import PATTERN, ByteBpe, default_ranks, encode_texts, read_ranks, token_digests


def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def test_equals_the_library_on_odd_texts():
    own, want, rng = ByteBpe(read_ranks(default_ranks())), library(), random.Random(2)
    pieces = ["the", " ", "  ", "\n", "\n\n", "\t", " it's", "we'll ", "12", "３", "é", "漢字", "😀", "...", "<|endoftext|>",
              "\xa0", "\x1c", "　", "'", "a", "x" * 7, " und", "\r\n", "\x00", "ß"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(20_000)]
    texts += [t or "" for _, t in ROWS] + ["ab" * 900, "z" * 1000, " " * 999 + "x", "qwerty漢" * 300]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == want.encode_ordinary(text), repr(text)
        assert own.decode(own.encode(text)) == text.encode()


def test_documents(spark):
    want = library()
    rows = token_digests(encode_texts(documents(spark), default_ranks()), default_ranks()).collect()
    assert len(rows) == len(ROWS)
    texts = dict(ROWS)
    for r in rows:
        ids = want.encode_ordinary(texts[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
    assert encode_texts(documents(spark, []), default_ranks()).count() == 0
