"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from knightline.llm import word_variants
from knightline.llm.suffix_ranks import near_words
from tests.llm.rows import SCHEMA, odd_rows


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _words(seed, letters, count, longest=9):
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choices(letters, k=rnd.randint(1, longest))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(20))
def test_searches_find_every_near_word(seed):
    words = _words(seed, "abcé日"[: 1 + seed % 5], 150)
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if _near(a, b)}
    found = set()
    for written in (words, [word[::-1] for word in words]):
        found |= set(zip(*near_words(written, np.arange(len(words))).tolist()))
    assert found == expected


@pytest.mark.parametrize("tile", [1 << 15, 20])
def test_variants_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(word_variants, "TILE_WORDS", tile)
    rnd = random.Random(tile)
    counts = {word: rnd.choice([3, 3, 4, 7, 9, 20, 50]) for word in _words(1, "abcé", 400, 7)}
    expected = []
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        expected.append((word, form if form and counts[form] >= 2 * n else None, n, len(near)))
    forms = {word: form for word, form, _, _ in expected}

    def root(word):
        return root(forms[word]) if forms[word] else word

    found = word_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert sorted((r["word"], r["form"], r["n"], r["n_near"]) for r in found) == sorted(expected)
    assert all(r["root"] == root(r["word"]) and r["form_n"] == counts.get(r["form"]) for r in found)


def test_words_are_counted_whole(spark):
    rows = [(k, "Été abcdé-ABCDÉ ÀBCDE àbcde abcdefg×xyz x1y", "en", "s", 1) for k in range(3)] + odd_rows()[12:16]
    found = word_variants.count_words(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("abcdé", 3), ("abcdÉ", 3), ("Àbcde", 3), ("àbcde", 3), ("abcdefg×xyz", 3)}


def test_no_words(spark):
    assert word_variants.spelling_variants(word_variants.count_words(spark.createDataFrame([], SCHEMA))).collect() == []
