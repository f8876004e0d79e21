"""Quality models on documents kept apart from their fitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from knightline.llm import pu_quality, queries
from knightline.llm.boosting import fit_forest
from knightline.llm.document_statistics import counts
from tests.llm.rows import odd_rows, sentence


def test_scores_on_held_out_documents(spark, sf001):
    scored = queries.document_quality(spark, sf001).where("held_out")
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows)
    assert right >= 0.97 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_rules_on_labelled_documents(spark, sf001):
    judged = queries.document_quality_rules(spark, sf001)
    rows = judged.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in rows) >= 0.97 * len(rows) > 0


def test_prior_is_the_share_of_good_rows():
    rnd = np.random.default_rng(0)
    basis = lambda good: np.column_stack([np.ones(4000), np.where(good, 2.0, -2.0) + rnd.normal(size=4000)])
    prior = pu_quality.estimate_prior(basis(np.ones(4000, bool)), basis(rnd.random(4000) < 0.6))
    assert abs(prior - 0.6) < 0.06


def test_forest_keeps_its_direction():
    rnd = np.random.default_rng(1)
    rows = rnd.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) + 0.2 * rnd.random(2000) > 0.6).astype(int)
    forest = fit_forest(rows, labels, [1, 0])
    line = np.column_stack([np.linspace(0, 1, 500), np.full(500, 0.5)])
    assert (np.diff(forest.margin(line)) >= -1e-9).all()
    assert ((forest.probability(rows) > 0.5) == labels).mean() > 0.9


def _plain_counts(text):
    words = text.split()
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.split()]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_version():
    again = sentence(4, 12)
    texts = [row[1] for row in odd_rows() if row[0] != 106 and row[1] is not None]
    texts += [f"{again} x {again}\n{again}\n{again}", "a " * 30, "a b c d e f g h", "é#\n\né#\n \n "]
    c = counts(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(c[name].tolist() for name in names))) == [_plain_counts(text) for text in texts]
