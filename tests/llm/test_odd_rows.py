"""Every operator and stage gives each row of odd tables a result, and an empty table an empty one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from knightline.llm import (
    exact_dedup,
    licence_notices,
    loss_difference,
    personal_data,
    piece_encoding,
    pu_quality,
    quality_rules,
    simhash,
    source_mixing,
    token_alignment,
    url_globs,
)
from tests.llm.rows import CLASHING, SCHEMA, odd_rows, sentence


def _labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))


OPERATORS = {
    "pu_quality": lambda d: pu_quality.score_quality(d, pu_quality.fit_quality_model(d, d.where("doc_id < 9"))),
    "exact_dedup": exact_dedup.exact_duplicates,
    "loss_difference": lambda d: loss_difference.score_documents(d, loss_difference.fit_loss_models(d, d.where("doc_id < 9"))),
    "simhash": lambda d: simhash.near_duplicates(d, 4, 4),
    "licence_notices": licence_notices.find_licences,
    "personal_data": lambda d: personal_data.find_personal_data(d, personal_data.fit_span_model(d)),
    "source_mixing": lambda d: source_mixing.Mix(d).taken(),
    "piece_encoding": lambda d: piece_encoding.encode_documents(d, piece_encoding.load_vocabulary()),
    "quality_rules": lambda d: quality_rules.apply_quality_rules(d, quality_rules.fit_quality_rules(d, _labels(d))),
    "token_alignment": lambda d: token_alignment.rate_links(token_alignment.align_documents(d, token_alignment.read_tokenizers())),
    "url_globs": lambda d: url_globs.judge_urls(d, [("net/", "block")], id_col="doc_id", url_col="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    rows = odd_rows()
    docs = spark.createDataFrame([(*row, *[None] * 8) for row in rows], CLASHING)
    result = OPERATORS[name](docs).collect()
    id_name = "page_id" if name == "url_globs" else "doc_id"
    assert sorted(map(repr, (r[id_name] for r in result))) == sorted(repr(r[0]) for r in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, int(k % 4 > 0), 0) for k in range(12)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_stages_keep_the_columns(spark, folder, stage, rows):
    docs = spark.createDataFrame([(*row, *[None] * 8) for row in rows], CLASHING)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    found = result.collect()
    if stage != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == docs.columns
        assert {r["doc_id"] for r in found} <= {row[0] for row in rows}
    assert bool(found) == bool(rows)


def test_duplicate_stages_keep_one_of_each_group(spark, folder):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    exact = [(r["doc_id"], r["text"]) for r in stages["exact duplicates"](spark, docs, folder).collect()]
    # 100 and 101 repeat text 3, one null id repeats text 7, 8 is there twice, and 103 is as empty as 102.
    left = [row[:2] for row in odd_rows() if row[0] not in (100, 101, 103) and row[:2] != (None, odd_rows()[7][1])][:-1]
    assert sorted(exact, key=repr) == sorted(left, key=repr)
    near = [r["doc_id"] for r in stages["near duplicates"](spark, docs, folder).collect()]
    assert set(near) >= set(range(12)) and not set(near) & {100, 101, 103, 104}
    assert near.count(8) == near.count(None) == 1


@pytest.mark.parametrize("stage", ["exact duplicates", "near duplicates"])
def test_a_copy_does_not_take_another_text_of_its_id_along(spark, folder, stage):
    texts = [sentence(k, 50) for k in range(3)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame([(*row, "en", "s", 1) for row in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).collect()]
    assert sorted(kept, key=repr) == sorted([rows[0], rows[2], rows[3]], key=repr)
