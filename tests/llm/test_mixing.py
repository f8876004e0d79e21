"""The source mix: targets, whole slots, even spread and the documents it returns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from knightline.llm import source_mixing
from knightline.llm.tables import with_row_keys
from tests.llm.rows import SCHEMA, odd_rows, sentence


def _targets(sizes, most=3):
    """Share the total by weight, cut at the limits and share again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: k % 3 + 1 for k, source in enumerate(order)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        share = sum(weight[s] for s in order if s not in capped) or 1
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / share for s in order}
        above = {s for s in order if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    made = [(k, sentence(k, rnd.randint(0, 90)), "en", rnd.choice("aaaaabc"), 1) for k in range(300, 900)]
    return [row for row in odd_rows() if row[0] is not None and row[0] != 8] + made + [(1000, "one two", "en", "tiny", 1)]


def test_words_taken_meet_the_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHELF_ROWS", 50)
    monkeypatch.setattr(source_mixing, "BLOCK_WORDS", 64)
    docs = with_row_keys(spark.createDataFrame(rows, SCHEMA))
    mix = source_mixing.Mix(docs)
    taken = {r["doc_id"]: r for r in mix.taken().collect()}
    source = {row[0]: row[3] for row in rows}
    size = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    sizes = Counter()
    for doc_id, count in size.items():
        sizes[source[doc_id]] += count
    target, words = _targets(dict(sizes)), Counter()
    assert taken.keys() == size.keys()
    for doc_id, row in taken.items():
        assert row["size"] == size[doc_id] and row["taken"] <= 3 * row["size"] and row["source_size"] == sizes[source[doc_id]]
        assert row["target"] == pytest.approx(target[source[doc_id]])
        words[source[doc_id]] += row["taken"]
    assert all(abs(words[s] - target[s]) <= 0.5 for s in sizes)

    slots = mix.slots().collect()
    length = Counter()
    for row in slots:
        length[row["slot"]] += row["to_word"] - row["from_word"]
    assert sorted(length) == list(range(len(length))) and max(length.values()) == 64
    first = Counter()
    for row in slots:
        if row["slot"] < len(length) // 4:
            first[row["source"]] += row["to_word"] - row["from_word"]
    off = {s: first[s] - target[s] / 4 for s in sizes}
    assert max(map(abs, off.values())) <= 4 * 64, off  # every stretch of the mix is balanced

    kept, early, passed = Counter(), Counter(), 0
    text = {row[0]: row[1] for row in rows}
    for row in mix.documents(docs).collect():
        words = len((row["text"] or "").encode().split())
        assert (row["text"] or "") in (text[row["doc_id"]] or "")
        kept[row["doc_id"]] += words
        passed += words
        if passed <= sum(sizes.values()) / 4:
            early[row["source"]] += words
    assert max(abs(early[s] - target[s] / 4) for s in sizes) <= 5 * 64, early  # the rows come in the order of the slots
    dealt = {(row["doc_id"], row["slot"]) for row in slots if row["to_word"] > row["from_word"]}
    assert dealt == {(k, slot) for k, r in taken.items() for slot in r["slots"] if r["taken"]}
    assert {k: v for k, v in kept.items() if v} == {k: r["taken"] for k, r in taken.items() if r["taken"]}


def test_runs_agree_however_the_rows_are_dealt(spark, rows):
    taken = [
        sorted(map(tuple, source_mixing.Mix(spark.createDataFrame(rows, SCHEMA).repartition(parts)).taken().collect())) for parts in (1, 7)
    ]
    assert taken[0] == taken[1]


def test_rows_without_an_id_are_taken_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHELF_ROWS", 20)
    rows = [(None if k % 4 else 5, sentence(k, 40), "en", "ab"[k % 2], 1) for k in range(200)]
    docs = with_row_keys(spark.createDataFrame(rows, SCHEMA))
    mix = source_mixing.Mix(docs)
    words = Counter()
    for row in mix.documents(docs).collect():
        words[row["source"]] += len(row["text"].split())
    target = _targets({"a": 4000, "b": 4000})
    assert all(abs(words[s] - target[s]) <= 0.5 for s in "ab")
    for ids in ("doc_id is null", "doc_id = 5"):
        assert mix.placed.where(ids).select("shelf").distinct().count() > 5
