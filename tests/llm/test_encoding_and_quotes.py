"""Subword round trips and rebuilt conversations."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

from blotter.llm.merge_dropout import MergeEncoder, decode_documents, default_vocabulary, encode_with_dropout
from blotter.llm.quotations import link_quotations
from blotter.llm.word_arrays import mix


def test_encoding_without_dropout_equals_the_library_and_decodes(spark, odd_dir):
    vocabulary = default_vocabulary()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["", " a", "a  b", "日本語 text 😀\t\r\n", "aaaaaaa aaaa", "  ", "x￿￾", None, "y" * 3000]
    texts = odd + [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = decode_documents(encode_with_dropout(frame, vocabulary, dropout=0), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id]
        assert row.text == text and row.lossless
        assert row.ids == (None if text is None else library.encode(text)), text


def test_dropout_varies_repeats_and_stays_lossless(spark):
    text = "extraordinary segmentation of ▁marked▁ words " * 5
    frame = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    vocabulary = default_vocabulary()
    once = encode_with_dropout(frame, vocabulary, dropout=0.2, seed=3)
    first = {r.id: tuple(r.ids) for r in once.collect()}
    again = encode_with_dropout(frame.repartition(7), vocabulary, dropout=0.2, seed=3)
    assert first == {r.id: tuple(r.ids) for r in again.collect()}
    assert len(set(first.values())) == 40
    assert {r.text for r in decode_documents(once, vocabulary).collect()} == {text}
    assert encode_with_dropout(frame.limit(0), vocabulary).isEmpty()


def test_each_occurrence_of_a_word_draws_its_own_skips():
    encoder = MergeEncoder(default_vocabulary(), 0.1)
    words = ["extraordinary", "segmentation", "aaaaaaaaa", "of"] * 500
    ids, _ = encoder.encode([" ".join(words)], np.array([5]))
    ends = np.cumsum(encoder.lengths[ids])
    cuts = np.searchsorted(ends, np.cumsum([len(w) + 1 for w in words]), side="left") + 1
    found = [tuple(x) for x in np.split(ids, cuts[:-1])]
    assert len(set(found[::4])) > 20
    # Merging every occurrence with its own key gives the same pieces.
    key = mix(mix(np.full(len(words), 5, dtype=np.uint64)) + np.arange(len(words), dtype=np.uint64))
    whole, starts, _ = encoder._merge(np.array([" " + w for w in words], dtype=object), key)
    assert found == [tuple(x) for x in np.split(whole, starts[1:])]


def test_conversations_are_rebuilt_from_quotes(spark):
    # Messages made up for this test.
    rows = [
        (1, 0, "Shall we meet on Monday morning?\nBring the signed papers."),
        (1, 1, "> Shall we meet on monday morning?\nYes, that suits me well."),
        (1, 2, "An unrelated question about lunch"),
        (1, 3, "Fine, see you then at nine\n> Yes, that suits me well.\n>> Shall we meet on Monday morning?"),
        (1, 4, "> > Shall we meet on Monday morning?\n> words that nobody wrote here\nHow about Tuesday?"),
        (2, 0, "> Shall we meet on Monday morning?\nAnother mailbox"),
        (2, 1, None), (2, 2, ""), (None, 3, "> Another mailbox"), (2, None, "no number at all"),
    ]
    frame = spark.createDataFrame(rows, "box long, n long, text string").withColumnRenamed("box", "thread")
    got = {(r.message.thread, r.message.n): r for r in link_quotations(frame, "thread", "n").collect()}
    assert len(got) == len(rows)
    assert {k: r.reply_to for k, r in got.items() if r.reply_to is not None} == {(1, 1): 0, (1, 3): 1, (1, 4): 0}
    assert [got[1, n].conversation for n in range(5)] == [0, 0, 2, 0, 0]
    assert got[1, 3].own_text == "Fine, see you then at nine" and got[2, 1].own_text is None
    assert link_quotations(frame.limit(0), "thread", "n").isEmpty()
