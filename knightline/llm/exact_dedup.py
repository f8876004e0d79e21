"""Exact duplicates by composable polynomial fingerprints, confirmed byte by byte.

A text's fingerprint is a polynomial in its bytes, taken modulo two primes. The
fingerprints of two neighbouring chunks combine into that of both by shifting
the left one by the length of the right one, so a huge text is hashed as many
chunks at once. Texts with equal fingerprints are compared chunk by chunk before
they count as equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.tables import small_side
from knightline.llm.texts import as_bytes, map_texts
from knightline.session import written_copy

# Two primes below 2**31 and a base for each. A chunk's sum of products stays
# under 2**53, so 64-bit floats hold it exactly.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (911_382_323, 972_663_749)
CHUNK_BYTES = 4096
CHUNKS_AT_ONCE = 256
COMPARED_BYTES = 1 << 16


def one_space(text: bytes) -> bytes:
    """Replace every run of white space by one space, at both ends too."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int, primes=PRIMES) -> tuple[int, ...]:
    """The fingerprint of two texts joined, from their fingerprints and the length of the second."""
    return tuple((a * pow(base, right_length, p) + b) % p for a, b, base, p in zip(left, right, BASES, primes))


def _powers(primes: tuple[int, ...]) -> np.ndarray:
    table = np.empty((CHUNK_BYTES, len(primes)))
    for k, (base, prime) in enumerate(zip(BASES, primes)):
        power = 1
        for place in range(CHUNK_BYTES - 1, -1, -1):
            table[place, k] = power
            power = power * base % prime
    return table


class Fingerprinter:
    """Hashes texts with a table of powers that is built once per task."""

    def __init__(self, primes: tuple[int, ...] = PRIMES) -> None:
        self.primes, self.powers = primes, _powers(primes)

    def __call__(self, text: bytes) -> tuple[int, ...]:
        data, total, step = np.frombuffer(text, np.uint8), (0,) * len(self.primes), CHUNK_BYTES * CHUNKS_AT_ONCE
        whole = len(data) - len(data) % CHUNK_BYTES
        for start in range(0, whole, step):
            rows = data[start : min(start + step, whole)].reshape(-1, CHUNK_BYTES)
            for chunk in ((rows + 1.0) @ self.powers).astype(np.int64).tolist():
                total = combine(total, tuple(chunk), CHUNK_BYTES, self.primes)
        rest = data[whole:]
        if len(rest):
            last = ((rest + 1.0) @ self.powers[-len(rest) :]).astype(np.int64).tolist()
            total = combine(total, tuple(last), len(rest), self.primes) if whole else tuple(x % p for x, p in zip(last, self.primes))
        return total


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes=PRIMES) -> DataFrame:
    """``doc_id, print_a, print_b, length, text_sha256`` of every normalised text."""

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        hashed = Fingerprinter(primes) if not made else made[0]
        made[:] = [hashed]
        texts = [one_space(text) for text in as_bytes(part.column("text"))]
        prints = np.array([hashed(text) for text in texts], np.int64).reshape(-1, 2)
        columns = [
            part.column("doc_id"), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
            pa.array([len(text) for text in texts], pa.int64()),
            pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "print_a", "print_b", "length", "text_sha256"])

    made: list[Fingerprinter] = []
    schema = "print_a bigint, print_b bigint, length bigint, text_sha256 string"
    return map_texts(docs, id_col, text_col, measure, schema)


def _chunks(texts: DataFrame) -> DataFrame:
    """The normalised texts of ``texts`` (``group_id, text``) as numbered chunks."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (group, start // COMPARED_BYTES, text[start : start + COMPARED_BYTES])
            for group, text in zip(part.column("doc_id").to_pylist(), map(one_space, as_bytes(part.column("text"))))
            for start in range(0, len(text), COMPARED_BYTES)
        ]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (part.column("doc_id").type, pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "place", "chunk"])

    return map_texts(texts, "group_id", "text", cut, "place bigint, chunk binary").withColumnRenamed("doc_id", "group_id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", primes=PRIMES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match byte for byte once each run of white space is
    one space; null counts as empty. Of equal texts the smallest id stays. A row
    that repeats an id and its text stands for the same document and shares its
    verdict. A null id stays only where no equal text has an id.
    """
    prints = written_copy(fingerprints(docs, id_col, text_col, primes), "fingerprints")
    key = ["print_a", "print_b", "length"]
    groups = prints.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copies = written_copy(
        groups.where("group_size > 1").withColumn("group_id", F.monotonically_increasing_id()), "copy-groups"
    )
    members = prints.join(small_side(copies.select(*key, "group_id")), key)
    members = written_copy(members.select(F.col("doc_id").alias("member_id"), "group_id").distinct(), "copy-members")
    texts = docs.join(small_side(members), docs[id_col].eqNullSafe(F.col("member_id")))
    # Copies merge into one smallest and one largest chunk before they leave a task,
    # so a group of any size costs a reducer a few rows.
    spans = _chunks(texts.select("group_id", F.col(text_col).alias("text"))).groupBy("group_id", "place")
    unequal = spans.agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high")
    unequal = written_copy(unequal.select("group_id").distinct(), "unequal-groups")
    if unequal.isEmpty():
        decided = prints.join(copies.drop("group_id"), key, "left")
    else:
        # Different texts share a fingerprint: tell the members of those groups apart by SHA-256 as well.
        mark = copies.join(unequal, "group_id", "left_semi").select(*key, F.lit(True).alias("unequal"))
        part = F.when(F.col("unequal"), F.col("text_sha256")).otherwise(F.lit(""))
        marked = written_copy(prints.join(mark, key, "left").withColumn("part", part).drop("unequal"), "split-groups")
        again = marked.groupBy(*key, "part").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        decided = marked.join(written_copy(again.where("group_size > 1"), "copy-groups"), [*key, "part"], "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return decided.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
