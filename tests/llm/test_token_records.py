"""Record files of token ids: exact ids, framing and reads in any order."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from blotter.llm import jobs
from blotter.llm.checksums import crc32c, masked
from blotter.llm.token_records import read_token_records, write_token_records
from blotter.llm.word_tokens import WordTokens

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", " ", "  a  b ", "it's\n\n  indented\n next", "a\x1c b\x85 c　 d", "日本語 text 😀\t\r\n x", "end ", " \n end",
    "x<|endoftext|> y <|endoftext|>", "_a -b !", "é é", "word " * 3000, "y" * 5000, "a​ b  c",
]


def slow_crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_words_that_differ_after_a_null_character_keep_their_own_ids():
    texts = ["x a\0b a\0c", "a\0c a\0b"]
    ids, sizes = WordTokens(BYTE_LEVEL).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(BYTE_LEVEL).encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]


def test_checksum_equals_the_bitwise_one():
    rng = np.random.default_rng(1)
    strings = [rng.bytes(n) for n in (0, 1, 3, 4, 5, 251, 252, 253, 256, 3, 1500)]
    assert crc32c(strings).tolist() == [slow_crc32c(s) for s in strings]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283] and len(crc32c([])) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(spark, odd_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    library, words = Tokenizer.from_file(path), WordTokens(path)
    for batch in (ODD_TEXTS, texts, texts[:50] + ODD_TEXTS):
        ids, counts = words.encode(batch)
        found = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in batch]


def test_records_in_order_with_odd_rows(spark, tmp_path):
    texts = [*ODD_TEXTS, None]
    big = 2**60 + 1
    rows = [(big + k, t, "clash") for k, t in enumerate(texts)] + [(None, "no id", "x"), (7, "twice", "x"), (7, "twice", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    index = write_token_records(frame, BYTE_LEVEL, end_id=2, folder=str(tmp_path / "records"))
    got = read_token_records(index.orderBy("offset")).collect()
    library = Tokenizer.from_file(BYTE_LEVEL)
    wanted = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    assert len(got) == len(rows)
    start = 0
    for row in sorted(got, key=lambda r: r.start):
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == wanted[row.id]
        assert row.start == start and row.n_tokens == len(wanted[row.id])
        start += row.n_tokens
    assert [r.id for r in sorted(got, key=lambda r: r.start)] == [None, 7, 7, *range(big, big + len(texts))]

    # Any reader can go through a file from its start.
    file = got[0].file
    data, at, seen = open(file, "rb").read(), 0, 0
    while at < len(data):
        (size, check) = struct.unpack_from("<QI", data, at)
        payload = data[at + 12 : at + 12 + size]
        assert check == masked(crc32c([data[at : at + 8]]))[0]
        assert struct.unpack_from("<I", data, at + 12 + size)[0] == masked(crc32c([payload]))[0]
        at, seen = at + 16 + size, seen + 1
    assert seen == sum(r.file == file for r in got)

    with open(file, "r+b") as damaged:
        damaged.seek(13)
        damaged.write(b"\xff")
    with pytest.raises(PythonException, match="damaged record"):
        read_token_records(index).collect()
    assert read_token_records(write_token_records(frame.limit(0), BYTE_LEVEL)).isEmpty()


def test_token_stream_of_the_sample_documents(spark, odd_dir):
    library, start = Tokenizer.from_file(BYTE_LEVEL), 0
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = sorted(jobs.document_tokens(spark, odd_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(docs)
    for row in got:
        ids = [*library.encode(docs[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
