import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ROWS, documents
from tripyard.llm import token_records
from tripyard.llm.token_records import (
    Vocabulary,
    frame,
    index_token_records,
    read_frames,
    with_token_offsets,
    write_token_records,
)
from tripyard.session import fresh_work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def written(spark, rows):
    out = fresh_work_dir(spark, "test-records")
    write_token_records(documents(spark, rows).repartition(5), PATH, out)
    return with_token_offsets(index_token_records(spark, out))


def test_files_hold_what_the_library_encodes(spark):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    rows = ROWS + [(i, f"It's  text {i}\n\n and <|endoftext|> {i * 7} \n x") for i in range(20, 300)]
    got = {r["doc_id"]: r for r in written(spark, rows).collect()}
    assert len(got) == len(rows)
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = got[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_records_are_read_by_their_position(spark):
    row = written(spark, ROWS).where("doc_id = 8").first()
    with open(row["file"].removeprefix("file:"), "rb") as file:
        file.seek(row["position"])
        ((_, data),) = read_frames(memoryview(file.read(row["length"] + 17)))
    ids = np.frombuffer(data[8:], "<u2").tolist()
    tokenizer = Tokenizer.from_file(PATH)
    assert tokenizer.decode(ids[:-1], skip_special_tokens=False) == dict(ROWS)[8] and ids[-1] == 0


def test_repeated_and_missing_ids_and_no_rows(spark):
    got = written(spark, [(1, "a b"), (1, "a b"), (None, None)]).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in got] == [(-1, 0), (1, 1), (1, 4)]
    assert written(spark, []).count() == 0


def test_damage_is_noticed():
    record = frame(b"some data") + b"\n"
    assert [bytes(d) for _, d in read_frames(memoryview(record * 2))] == [b"some data"] * 2
    for at in (0, 9, 14, len(record) - 2):
        damaged = bytearray(record)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            list(read_frames(memoryview(bytes(damaged))))


def test_white_space_anywhere_is_encoded_as_the_library_does():
    # Random texts made up for the test.
    parts = ["a", "Bc", "it's", "\u6f22", "7", ".", "<|endoftext|>", " ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\u3000", "\x1c", "\x85", "\u0120"]
    rng = random.Random(1)
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000))]
    vocabulary = Vocabulary(PATH)
    expected = [[*vocabulary.tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert [np.frombuffer(t, "<u2").tolist() for t in vocabulary.encode_all(pa.array(texts), 0)] == expected


def test_looking_up_known_words_costs_little_more_than_cutting_the_texts():
    words = [f"w{i}" for i in range(50_000)]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(1000)]
    column, vocabulary = pa.array(texts), Vocabulary(PATH)
    vocabulary.encode_all(column, 0)

    def cpu_seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    cut = min(cpu_seconds(lambda: [t.split(" ") for t in texts]) for _ in range(5))
    assert min(cpu_seconds(lambda: vocabulary.encode_all(column, 0)) for _ in range(5)) < 4 * cut


def test_remembered_words_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(token_records, "MAX_BYTES", 20_000)
    vocabulary = Vocabulary(PATH)
    for i in range(50):
        text = " ".join(f"{i}{'long' * 100}{k}" for k in range(20))
        (tokens,) = vocabulary.encode_all(pa.array([text]), 0)
        assert np.frombuffer(tokens, "<u2").tolist() == [*vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert vocabulary.words.nbytes + vocabulary.ids.nbytes < 40_000
