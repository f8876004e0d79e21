"""Exact and near duplicates against plain all-pairs versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from knightline.llm import exact_dedup, simhash
from knightline.llm.components import components
from tests.llm.rows import SCHEMA, odd_rows, sentence


def _normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (2, 3)], ids=["usual", "colliding"])
def test_exact_duplicates_match_grouping_by_text(spark, primes):
    # Fingerprints modulo 2 and 3 collide all the time, so the comparison has to tell the texts apart.
    rows = [row for row in odd_rows() if row[0] is not None]
    rows += [(200 + k, sentence(k % 4, 3), "en", "s", 1) for k in range(40)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), primes=primes).collect()
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault(_normal(row[1]), []).append(row[0])
    expected = sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    assert sorted(map(tuple, got)) == expected


def test_chunk_fingerprints_combine():
    hashed, data = exact_dedup.Fingerprinter(), sentence(1, 20_000).encode()
    for cut in (1, 4096, 50_001):
        joined = exact_dedup.combine(hashed(data[:cut]), hashed(data[cut:]), len(data) - cut)
        assert joined == hashed(data)


def test_white_space_becomes_one_space():
    for text in ("", " ", "a", " a", "a \n", "\t a\x0b\x0cb  ", "a\xa0b"):
        assert exact_dedup.one_space(text.encode()) == _normal(text).encode()


def _plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for text in ["", "one", "Two WORDS É", "a b c d", "a a a a a a", sentence(5, 300)]:
        assert simhash.simhash(text.encode(), 4) == _plain_simhash(text)


def _linked(values, radius):
    """Smallest reachable value place, over all pairs."""
    near = np.bitwise_count(values[:, None] ^ values[None]) <= radius
    label = np.arange(len(values))
    while True:
        low = np.where(near, label[None], len(values)).min(axis=1)
        if (low == label).all():
            return label
        label = low


def _clustered(rnd, count):
    """Fingerprints around few centres, so that many pairs lie near the radius."""
    flips = np.zeros(count, np.uint64)
    for _ in range(4):
        flips ^= np.where(rnd.random(count) < 0.7, np.uint64(1) << rnd.integers(0, 64, count, dtype=np.uint64), np.uint64(0))
    return np.unique(rnd.integers(0, 2**63, 9, dtype=np.uint64)[rnd.integers(0, 9, count)] ^ flips)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_what_all_pairs_find(radius):
    values = _clustered(np.random.default_rng(radius), 300)
    assert (simhash.linked(values, radius) == _linked(values, radius)).all()


@pytest.mark.parametrize("bands", [None, 6])
@pytest.mark.parametrize("tile", [4096, 50])
def test_links_reach_every_near_pair(spark, monkeypatch, bands, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    values = _clustered(np.random.default_rng(3), 600)
    rows = [(int(v), k) for k, v in enumerate(values.view(np.int64))]
    found = components(simhash.near_links(spark.createDataFrame(rows, "bits bigint, name bigint"), 4, bands))
    roots = {r["node"]: r["root"] for r in found.collect()}
    assert [roots.get(k, k) for k in range(len(values))] == _linked(values, 4).tolist()


def test_components_of_a_long_chain_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {101: 100, 102: 100}


@pytest.mark.parametrize("bands", [None, 5, 8])
def test_components_match_all_pairs_with_odd_ids(spark, bands):
    rnd = random.Random(12)
    rows = []
    for k in range(60):
        words = sentence(k // 6, 900).split()
        for _ in range(k % 6):
            words[rnd.randrange(900)] = rnd.choice(["one", "two"])
        rows.append((rnd.choice([None, k, k, k, 7]), " ".join(words)))
    rows += [(90, ""), (None, None), (91, "  ")]
    prints = [simhash.simhash((text or "").encode(), 4) for _, text in rows]
    label = _linked(np.array(prints, np.uint64), 4).tolist()
    least = {}
    for (doc_id, _), group in zip(rows, label):
        if doc_id is not None:
            least[group] = min(least.get(group, doc_id), doc_id)
    expected = sorted(((doc_id, f"{bits:016x}", least.get(group)) for (doc_id, _), bits, group in zip(rows, prints, label)), key=repr)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.near_duplicates(docs, 4, 4, bands).collect()), key=repr) == expected
    assert len(set(label)) < len(rows) - 10
