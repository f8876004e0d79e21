"""Quality scores learned from trusted good documents and unlabelled text.

No document has to be marked as bad. The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: the risk on unlabelled text, less
the part that its hidden good documents cause, which may never fall below zero.
The share of good documents among all text, the class prior, is itself estimated
from the two samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.boosting import logistic
from knightline.llm.document_statistics import counts, features
from knightline.llm.samples import features_of, first_by_hash
from knightline.llm.texts import map_texts, slices

GOOD, UNLABELLED = 1, 0

# The first and last feature tell how long a text is rather than how good.
WRITING = slice(1, -1)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over smooth steps of the standardised document features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return logistic(_basis(rows, self.centre, self.spread) @ self.weights)


def _basis(rows: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    z = np.clip((rows - centre) / spread, -5, 5)[:, WRITING]
    return np.column_stack([np.ones(len(z)), z / 4, np.tanh(z), np.tanh(z - 2), np.tanh(z + 2)])


def _descend(gradient, width: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Adam from zero weights."""
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        g = gradient(weights)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in unlabelled text.

    A classifier first learns to tell the two samples apart on one half of each.
    On the other half, the share of unlabelled rows above a score is at least the
    prior times the share of good rows above it, and near equal where hardly any
    bad document scores. The score with the tightest such bound is used.
    """
    train = np.vstack([good[::2], unlabelled[::2]])
    from_good = np.r_[np.ones(len(good[::2])), np.zeros(len(unlabelled[::2]))]
    weight = np.where(from_good > 0, 0.5 / max(len(good[::2]), 1), 0.5 / max(len(unlabelled[::2]), 1))
    weights = _descend(lambda w: train.T @ (weight * (logistic(train @ w) - from_good)) + 1e-4 * w, train.shape[1])
    high, mixed = np.sort(good[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    if not len(high) or not len(mixed):
        return 0.5
    cuts = np.quantile(high, np.linspace(0, 0.9, 91))
    above_good = 1 - np.searchsorted(high, cuts) / len(high)
    above_mixed = 1 - np.searchsorted(mixed, cuts) / len(mixed)
    doubt = np.sqrt(0.5) * (len(high) ** -0.5 + len(mixed) ** -0.5)  # no less than the standard errors of both shares
    best = int(np.argmin((above_mixed + doubt) / above_good))
    return float(np.clip(above_mixed[best] / above_good[best], 0.05, 0.99))


def fit(rows: np.ndarray, labels: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit on rows labelled ``GOOD`` or ``UNLABELLED``; without good rows every score is the prior, 0.5."""
    width = rows.shape[1]
    if not (labels == GOOD).any() or not (labels == UNLABELLED).any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(1 + 4 * (width - 2)), 0.5)
    centre, spread = rows[labels == GOOD].mean(0), rows.std(0) + 1e-6
    good, unlabelled = (_basis(rows[labels == kind], centre, spread) for kind in (GOOD, UNLABELLED))
    share = estimate_prior(good, unlabelled) if prior is None else prior

    def gradient(w: np.ndarray) -> np.ndarray:
        on_good, on_unlabelled = good @ w, unlabelled @ w
        bad_risk = np.logaddexp(0, on_unlabelled).mean() - share * np.logaddexp(0, on_good).mean()
        bad = unlabelled.T @ logistic(on_unlabelled) / len(unlabelled) - share * good.T @ logistic(on_good) / len(good)
        if bad_risk < 0:
            return -bad  # the estimate went below zero, which no true risk can: climb back
        return bad - share * good.T @ logistic(-on_good) / len(good) + 1e-3 * w

    return QualityModel(centre, spread, _descend(gradient, good.shape[1]), share)


def fit_quality_model(
    docs: DataFrame,
    good_ids: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Learn from documents named in ``good_ids`` (``doc_id``) and from unlabelled ones.

    Each of the two samples holds at most ``sample_rows`` documents, chosen by a
    hash of their ids. Null ids are never sampled.
    """
    good = first_by_hash(good_ids.select("doc_id").distinct(), sample_rows).withColumn("label", F.lit(GOOD))
    every = docs.select(F.col(id_col).alias("doc_id"))
    unlabelled = first_by_hash(every, sample_rows).withColumn("label", F.lit(UNLABELLED))
    return fit(*features_of(docs, good.unionByName(unlabelled), id_col, text_col), prior)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: how likely the whole text is good, from 0 to 1.

    A null or empty text is scored like any other, from its counts of zero.
    Repeated rows each get a row; an empty table gives an empty result.
    """

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        score = model.score(features(counts(part.column("text"))))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return map_texts(docs, id_col, text_col, measure, "score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, all columns unchanged and no row moved."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                score = model.score(features(counts(part.column(text_col))))
                yield part.filter(pa.array(score >= least))

    return docs.mapInArrow(run, docs.schema)
