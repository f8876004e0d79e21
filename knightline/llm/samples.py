"""Bounded, repeatable samples of documents on which the small models are fitted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.llm.document_statistics import FEATURES, counts, features
from knightline.llm.texts import map_texts


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def first_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, always the same ones: those whose hash is smallest."""
    named = ids.where(F.col("doc_id").isNotNull())
    return named.orderBy(F.xxhash64("doc_id"), *ids.columns).limit(rows)


def features_of(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the documents named in ``chosen`` (``doc_id, label``), on the driver.

    ``chosen`` is a bounded sample, so it is broadcast and the texts do not move.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = named.join(F.broadcast(chosen), "doc_id").select("label", "text")

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        table = features(counts(part.column("text")))
        columns = [part.column("doc_id"), *(pa.array(table[:, k]) for k in range(table.shape[1]))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *FEATURES])

    schema = ", ".join(f"{name} double" for name in FEATURES)
    rows = map_texts(sample, "label", "text", measure, schema).withColumnRenamed("doc_id", "label").toPandas()
    rows = rows.sort_values(["label", *FEATURES])  # the same fit whatever order the tasks end in
    return rows[list(FEATURES)].to_numpy(np.float64), rows["label"].to_numpy(np.int64)
