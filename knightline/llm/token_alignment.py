"""Tokens of two tokenizers over the same text, aligned by the bytes that they cover.

Both tokenizers cut a text into tokens without gaps. All tokens of both are sorted
by where they start; wherever a start reaches the furthest end so far, both have a
boundary and a group ends. Within a group every pair of overlapping tokens is a link.

Neither tokenizer joins a space to the character before it, unless that is white
space too. So a text is cut there into stretches, and every distinct stretch of a
slice of texts is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from knightline.llm.tables import small_side
from knightline.llm.texts import as_bytes, map_texts, runs
from knightline.session import written_copy

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# A space that begins a new stretch; one at the very end stays with what stands before it.
STRETCH_BREAK = re.compile(r"(?<=\S) (?!\Z)")

# Ids of so many stretches of at most so many characters are kept for the next texts: about 100 MB.
REMEMBERED = 300_000
SHORT_CHARS = 40

# Text aligned at once: its stretches, tokens and links take over a hundred times as much memory.
ALIGNED_BYTES = 2 << 20

LINKS = "array<struct<a: int, b: int, times: int>>"


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE file (tokens ``a``) and of a SentencePiece model (tokens ``b``)."""

    byte_bpe: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> TokenizerFiles:
    """Both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return TokenizerFiles(a.read(), b.read())


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two token sequences that cover the same bytes, given the size of each token.

    Returns the group of every token (those of ``a`` first, then those of ``b``), the
    order by group and side, and for every link the places of its two tokens.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    side = np.arange(len(starts)) >= len(a_sizes)
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(starts), np.int64)
    group[order[1:]] = np.cumsum(starts[order][1:] >= reached[:-1])
    first = np.searchsorted(b_ends, a_starts, side="right")
    linked = np.searchsorted(b_starts, a_ends, side="left") - first
    a_place = np.repeat(np.arange(len(a_sizes)), linked)
    b_place = np.arange(len(a_place)) - np.repeat(np.cumsum(linked) - linked - first, linked)
    return group, np.lexsort((side, group)), a_place, b_place


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, files: TokenizerFiles) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(files.byte_bpe)
        self.a.encode_special_tokens = True  # their strings inside a text are plain text
        self.known: dict[str, tuple[int, ...]] = {}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        # Printable bytes stand for themselves in the vocabulary; the others have the letters from U+0100 on, in order.
        letters = sorted(ByteLevel.alphabet())
        spare = iter([c for c in letters if ord(c) > 255])
        byte_of = {c: k for k in range(256) for c in [chr(k) if chr(k) in letters else next(spare)]}
        by_id = sorted((number, token) for token, number in self.a.get_vocab().items())
        self.a_bytes = [b""] * (by_id[-1][0] + 1)
        for number, token in by_id:
            self.a_bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(SPACE_MARK, " ").encode() for k, piece in enumerate(pieces)
        ]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.names = np.array([str(k) for k in range(max(len(self.a_bytes), len(self.b_bytes)))], object)

    def _encode_a(self, stretches: list[str]) -> list[tuple[int, ...]]:
        """Byte-level ids, which take by far the longest to find, so those of short stretches are remembered."""
        new = [stretch for stretch in stretches if stretch not in self.known]
        found = self.a.encode_batch_fast([" " + stretch for stretch in new], add_special_tokens=False)
        # Python's garbage collector passes over tuples of numbers, but not over lists.
        fresh = {stretch: tuple(encoded.ids) for stretch, encoded in zip(new, found)}
        ids = [fresh.get(stretch) or self.known[stretch] for stretch in stretches]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known = {}
        self.known |= {stretch: own for stretch, own in fresh.items() if len(stretch) <= SHORT_CHARS}
        return ids

    def _encode(self, stretches: list[str]) -> tuple[list[Sequence[int]], list[Sequence[int]], np.ndarray]:
        """Ids of both tokenizers for every stretch with a space before it, and whether both give back its bytes."""
        spaced = [" " + stretch for stretch in stretches]
        a = self._encode_a(stretches)
        b = self.b.encode(stretches, num_threads=1)

        def given_back(ids: list[Sequence[int]], table: list[bytes]) -> bytes:
            return b"".join(map(table.__getitem__, chain.from_iterable(ids)))

        exact = np.ones(len(stretches), bool)
        if not given_back(a, self.a_bytes) == "".join(spaced).encode() == given_back(b, self.b_bytes):
            for k, text in enumerate(spaced):
                exact[k] = given_back(a[k : k + 1], self.a_bytes) == text.encode() == given_back(b[k : k + 1], self.b_bytes)
                if not exact[k]:
                    a[k] = b[k] = []
        return a, b, exact

    def __call__(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """For every text: tokens, groups and links counted, the groups written out, and its distinct links."""
        split = [STRETCH_BREAK.split(text) if text else [] for text in texts]
        words = pa.array(list(chain.from_iterable(split)), pa.large_string()).dictionary_encode()
        code, owner = words.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), list(map(len, split)))
        a, b, exact = self._encode(words.dictionary.to_pylist())
        broken = np.bincount(owner[~exact[code]], minlength=len(texts)) > 0
        code, owner = code[~broken[owner]], owner[~broken[owner]]

        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b)]
        ids = [np.fromiter(chain.from_iterable(own), np.int64, count.sum()) for own, count in zip((a, b), counts)]
        group, order, a_place, b_place = coalesce(self.sizes[0][ids[0]], self.sizes[1][ids[1]])
        stretch = np.concatenate([np.repeat(np.arange(len(a)), count) for count in counts])
        groups = np.bincount(stretch[order[np.flatnonzero(np.diff(group[order], prepend=-1))]], minlength=len(a))
        written = self._written(np.concatenate(ids)[order], group[order], order >= len(ids[0]), stretch[order], len(a))

        of_link = stretch[a_place]
        pairs, pair = np.unique(ids[0][a_place] << 32 | ids[1][b_place], return_inverse=True)
        links = np.bincount(of_link, minlength=len(a))
        used, times = np.unique(owner * len(a) + code, return_counts=True) if len(a) else (code, code)
        text, word = np.divmod(used, max(len(a), 1))
        spread = pair[runs((np.cumsum(links) - links)[word], links[word])]
        keys, place = np.unique(np.repeat(text, links[word]) * max(len(pairs), 1) + spread, return_inverse=True)
        total = np.bincount(place, np.repeat(times, links[word]), len(keys)).astype(np.int32)
        text, pair = np.divmod(keys, max(len(pairs), 1))

        def add_up(per_stretch: np.ndarray) -> np.ndarray:
            return np.bincount(owner, per_stretch[code], len(texts)).astype(np.int64)

        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        code = code.tolist()
        return {
            "n_a": add_up(counts[0]),
            "n_b": add_up(counts[1]),
            "n_groups": add_up(groups),
            "n_links": add_up(links),
            "groups": [";".join(map(written.__getitem__, code[start:end])) for start, end in zip([0, *ends], ends)],
            "links": (np.bincount(text, minlength=len(texts)), pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, total),
        }

    def _written(self, ids: np.ndarray, group: np.ndarray, of_b: np.ndarray, stretch: np.ndarray, stretches: int) -> list[str]:
        """``a1,a2|b1;a3|b2`` for every stretch, from tokens in the order in which they are written."""
        parts = np.full(2 * len(ids), ",", object)
        parts[::2] = self.names[ids]
        parts[1:-1:2][of_b[1:] != of_b[:-1]] = "|"
        parts[1:-1:2][group[1:] != group[:-1]] = ";"
        ends = np.cumsum(np.bincount(stretch, minlength=stretches)) * 2
        parts = parts.tolist()
        return ["".join(parts[start : end - 1]) if end > start else "" for start, end in zip([0, *ends], ends)]


def align_documents(docs: DataFrame, files: TokenizerFiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every row of ``docs``.

    A space is put before each text. ``groups`` writes out the ids, ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds each distinct linked pair of ids and how often it occurs. Null, empty and
    undecodable texts, and texts that one of the tokenizers does not give back byte for byte,
    have no tokens. Repeated rows are aligned each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    held: list[Aligner] = []

    def decoded(raw: bytes) -> str:
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return ""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(Aligner(shared.value))
        found = held[0](list(map(decoded, as_bytes(part.column("text")))))
        counts, *columns = found.pop("links")
        ends = pa.array(np.cumsum([0, *counts]).astype(np.int32))
        links = pa.StructArray.from_arrays([pa.array(column.astype(np.int32)) for column in columns], ["a", "b", "times"])
        arrays = [part.column("doc_id"), *map(pa.array, found.values()), pa.ListArray.from_arrays(ends, links)]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", *found, "links"])

    schema = f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links {LINKS}"
    return map_texts(docs, id_col, text_col, run, schema, ALIGNED_BYTES)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are in all of ``aligned``: ``n_best, count_sum``.

    A pair's count is the number of links between its two ids anywhere. ``n_best`` is the
    number of a row's links whose count is the highest of all pairs with the same ``b``,
    ties included; ``count_sum`` adds up the counts of all its links.
    """
    kept = written_copy(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    links = kept.select("_row", F.inline("links"))
    counts = written_copy(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "link-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = written_copy(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "rated-links")
    found = links.join(small_side(rated), ["a", "b"])
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    joined = kept.drop("links").join(sums, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_best", "count_sum"])
