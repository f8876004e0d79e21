"""Document quality rules: two fixed limits, then boosted trees over document statistics.

The trees may use each damaging statistic (symbols, shouting, repetition) in one
direction only, so that more of it never raises a document's verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.boosting import Forest, fit_forest
from knightline.llm.document_statistics import FEATURES, counts, features
from knightline.llm.samples import features_of, first_by_hash
from knightline.llm.texts import map_texts

LEAST_WORDS = 20
MOST_REPEAT_PERCENT = 30
LEAST_PROBABILITY = 0.3

# Statistics with which the verdict may only fall; the others are free.
FALLING = {
    "symbols_per_word",
    "bars_per_word",
    "exclamations_per_word",
    "upper_share",
    "repeat_share",
    "same_as_previous_share",
    "duplicate_line_share",
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> Forest:
    """Learn from ``labels`` (``doc_id, label``: 1 good, 0 bad), of which at most ``sample_rows`` are used.

    Rows with a null id or label teach nothing. Without any label the trees keep every document.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(F.col("label").isNotNull())
    rows, marks = features_of(docs, first_by_hash(known.distinct(), sample_rows), id_col, text_col)
    return fit_forest(rows, marks, [-1 if name in FALLING else 0 for name in FEATURES])


def apply_quality_rules(docs: DataFrame, rules: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, the trees' ``probability`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words, and those with
    over ``MOST_REPEAT_PERCENT`` of their words in repeated 8-word runs. Null texts
    count as empty and fail. ``kept`` needs a passed base and ``LEAST_PROBABILITY``.
    """

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        c = counts(part.column("text"))
        failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEAT_PERCENT * c["n_words"])
        chance = rules.probability(features(c))
        columns = [*(c[name].astype(np.int64) for name in _COUNTS), failed, ~failed & (chance >= LEAST_PROBABILITY), chance]
        names = ["doc_id", *_COUNTS, "base_failed", "kept", "probability"]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    numbers = ", ".join(f"{name} bigint" for name in _COUNTS)
    schema = f"{numbers}, base_failed boolean, kept boolean, probability double"
    return map_texts(docs, id_col, text_col, judge, schema)
