"""Piece encoding: exact round trips, the best of all splits, and one result for both searches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from knightline.llm.piece_encoding import Encoder, decode_documents, encode_documents, load_vocabulary, make_vocabulary, viterbi
from tests.llm.rows import SCHEMA, odd_rows, sentence

PIECES = {"a": -1.0, "b": -2.0, "ab": -2.2, "bab": -2.4, "ba": -2.9, "▁": -1.0, "▁a": -1.5, "aaaa": -1.9}


@pytest.fixture(scope="module")
def small():
    return make_vocabulary({k: item for k, item in enumerate(PIECES.items())}, tuple(range(100, 356)), 356)


def _score(ids, vocabulary):
    known = {number: vocabulary.scores[piece] for piece, number in vocabulary.ids.items()}
    return sum(known.get(k, vocabulary.unknown) for k in ids)


def _best(text, vocabulary):
    best = [0.0]
    for end in range(1, len(text) + 1):
        known = [best[s] + vocabulary.scores[text[s:end]] for s in range(end) if text[s:end] in vocabulary.ids]
        best.append(max([best[end - 1] + vocabulary.unknown, *known]))
    return best[-1]


def test_both_searches_find_the_best_split(small):
    rnd, encoder = random.Random(1), Encoder(small)
    for _ in range(300):
        text = "".join(rnd.choices("aaabb x\n", k=rnd.randint(1, 200)))
        ids = viterbi(" " + text, small)
        assert _score(ids, small) == pytest.approx(_best(" " + text, small))
        assert encoder([text.encode()])[0].tolist() == ids


def test_any_bytes_come_back():
    encoder = Encoder(load_vocabulary())
    texts = ["", " ", "  two  spaces ", "▁ mark", "日本語 \U0001f600", "x" * 5000, "tab\tand\nline\x00", sentence(1, 2000)]
    raw = [text.encode() for text in texts] + [b"\xff\xfe cut \xe3\x81"]
    assert [encoder.decode(ids) for ids in encoder(raw)] == raw


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([row for row in odd_rows() if row[0] is not None], SCHEMA)
    vocabulary = load_vocabulary()
    encoded = encode_documents(docs, vocabulary)
    assert encoded.where("not restored or n_ids <> size(ids)").isEmpty()
    back = sorted(map(tuple, decode_documents(encoded, vocabulary).collect()))
    assert back == sorted((row["doc_id"], row["text"] or "") for row in docs.collect())
    assert np.all([row["n_ids"] > 0 for row in encoded.collect() if row["doc_id"] < 12])


def test_long_stretches_are_not_remembered(monkeypatch):
    encoder, rnd = Encoder(load_vocabulary()), random.Random(6)
    texts = [" ".join("".join(rnd.choices("日本語の文章です", k=length)) for length in (5, 300, 9000)).encode() for _ in range(6)]
    once = [encoder([text])[0].tolist() for text in texts]
    assert 0 < sum(map(len, encoder.known)) <= 6 * 64 and max(map(len, encoder.known)) <= 64
    assert [ids.tolist() for ids in encoder(texts)] == once
    assert [encoder.decode(np.array(ids)) for ids in once] == texts
