"""Token alignment against whole-text encodings and a plain walk over both token lists."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from knightline.llm import token_alignment
from knightline.llm.token_alignment import Aligner, align_documents, rate_links, read_tokenizers
from tests.llm.rows import SCHEMA, odd_rows, sentence


@pytest.fixture(scope="module")
def aligner():
    return Aligner(read_tokenizers())


def _plain(aligner, text):
    """Groups of ids that end at a common byte, and all overlapping pairs."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    sides = [[(k, table[k]) for k in ids] for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    if not text or any(b"".join(raw for _, raw in side) != (" " + text).encode() for side in sides):
        return "", Counter(), 0, 0
    spans = []
    for side in sides:
        end = 0
        spans.append([(k, end, end := end + len(raw)) for k, raw in side])
    shared = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(k) for k, s, e in side if start <= s and e <= end) for side in spans))
        start = end
    links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
    return ";".join(groups), links, len(a), len(b)


def test_stretches_give_what_whole_texts_give(aligner):
    rnd = random.Random(3)
    signs = "ab  \n\t.,'<|>é日᠎\x1c\x85　\xa0​1▁"
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 30))) for _ in range(2000)] + ["<|endoftext|> <s> a", sentence(1, 80)]
    assert aligner(texts)["groups"] == [_plain(aligner, text)[0] for text in texts]


def test_links_are_rated_over_all_documents(spark, aligner):
    rows = [row for row in odd_rows() if row[0] not in (None, 106)]
    plain = [(row[0], *_plain(aligner, row[1] or "")) for row in rows]
    counts = sum((links for _, _, links, _, _ in plain), Counter())
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    expected = []
    for doc_id, groups, links, n_a, n_b in plain:
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[1]])
        total = sum(n * counts[pair] for pair, n in links.items())
        expected.append((doc_id, n_a, n_b, len(groups.split(";")) if groups else 0, links.total(), groups, best, total))
    found = rate_links(align_documents(spark.createDataFrame(rows, SCHEMA), read_tokenizers()))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_texts_are_aligned_in_small_slices(spark, monkeypatch):
    """Aligning takes over a hundred times the memory of the text."""
    sizes = []
    map_texts = token_alignment.map_texts

    def measured(docs, id_col, text_col, handle, schema, *options):
        def size(part):
            total = sum(map(len, part.column("text").to_pylist()))
            return pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "bytes": [total] * part.num_rows})

        sizes.extend(row["bytes"] for row in map_texts(docs, id_col, text_col, size, "bytes bigint", *options).collect())

    monkeypatch.setattr(token_alignment, "map_texts", measured)
    align_documents(spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 40_000).alias("text")), read_tokenizers())
    assert len(sizes) == 40 and max(sizes) <= 2_200_000
