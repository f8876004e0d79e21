"""Whole texts in Arrow tasks: bounded slices, words as numbers, and word breaks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# Python's bytes.split() breaks at the same six characters.
WORD_BREAKS = b" \t\n\x0b\x0c\r"

# Text handled at once in a task; one longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text_column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose texts hold about ``slice_bytes`` together."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    handle: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``handle`` over bounded slices of two columns, which it finds as ``doc_id`` and ``text``.

    Only those are read, so other columns of ``df`` may have any name. The result
    starts with ``doc_id``, which keeps its type, followed by ``schema``.
    """
    chosen = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                yield handle(part)

    return chosen.mapInArrow(run, f"doc_id {kind}, {schema}")


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of a slice as numbers: (code of each word, text it stands in, distinct words).

    Equal words of a slice share a code. Words are the runs between ``WORD_BREAKS``.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words = split.flatten()
    owner = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        words, owner = words.filter(pa.array(filled)), owner[filled]
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), owner, encoded.dictionary


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone, the same in every task."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    joined = distinct.cast(pa.large_binary())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    spread = mixed((data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64))
    return mixed(np.add.reduceat(spread, starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)
