"""SentencePiece encoding by a streaming Viterbi search, and the way back.

The search reads a text once and keeps only the scores of the last few
positions, as far back as the longest piece reaches. Whenever the best paths to
all of them run through one boundary, everything before it is settled and its
ids are given out. Between two characters that stand side by side in no piece,
such as a letter and the space after it, every path has a boundary. What lies
between two such places is settled on its own and remembered for its next use.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knightline.llm.piece_search import BatchSearch
from knightline.llm.texts import as_bytes, map_texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Ids of so many stretches are kept for the next texts, each of at most ``SHORT_CHARS``: some 200 MB.
REMEMBERED = 800_000
SHORT_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, the ids of single bytes, and each id's bytes.

    ``scores`` also holds every ending of a piece, with a score that no path takes,
    so that a search backwards from a place can stop at the first text it lacks.
    ``neighbours`` are the pairs of characters that stand side by side in some piece.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    neighbours: frozenset[tuple[str, str]]
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]
    longest: int
    unknown: float


def make_vocabulary(scored: dict[int, tuple[str, float]], byte_ids: tuple[int, ...], size: int) -> Vocabulary:
    """Build from ``id: (piece, log-probability)``; pieces write a space as U+2581.

    Scores are rounded to binary fractions whose sums are exact, so equally likely
    splits are told apart in the same way wherever a search starts.
    """
    pieces = {piece.replace(SPACE_MARK, " "): (number, round(score * 2**20) / 2**20) for number, (piece, score) in scored.items()}
    texts = [b""] * size
    for piece, (number, _) in pieces.items():
        texts[number] = piece.encode()
    for value, number in enumerate(byte_ids):
        texts[number] = bytes([value])
    lowest = min((score for _, score in pieces.values()), default=0.0)
    endings = {piece[cut:]: -math.inf for piece in pieces for cut in range(1, len(piece))}
    return Vocabulary(
        ids={piece: number for piece, (number, _) in pieces.items()},
        scores=endings | {piece: score for piece, (_, score) in pieces.items()},
        neighbours=frozenset(pair for piece in pieces for pair in zip(piece, piece[1:])),
        byte_ids=byte_ids,
        texts=tuple(texts),
        longest=max(map(len, pieces), default=1),
        unknown=lowest - 10,
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces; by default the one in the folder TOKENIZER_DIR names.

    Models built by merging hold ranks instead of probabilities (0, -1, -2, ...).
    Those become log-probabilities by Zipf's law, so the ids maximise that
    likelihood and need not equal those of merging.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.get_piece_size()
    byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
    if len(byte_ids) < 256:
        raise ValueError("the model has no pieces for single bytes, so it cannot encode every text")
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):
        scores = {i: -math.log(2 - score) for i, score in scores.items()}
    scored = {i: (model.id_to_piece(i), score) for i, score in scores.items()}
    return make_vocabulary(scored, tuple(byte_ids[value] for value in range(256)), size)


def viterbi(text: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of the likeliest split of ``text``; characters without a piece become their bytes."""
    score_of, longest, unknown = vocabulary.scores.get, vocabulary.longest, vocabulary.unknown
    ids: list[int] = []
    settled = 0  # text before this place has its ids
    best, taken = [0.0], [0]  # from there on: best score up to each place, and the length of its last piece

    def give_out(end: int) -> None:
        ends = []
        while end:
            ends.append(end)
            end -= taken[end]
        for end in reversed(ends):
            piece = text[settled + end - taken[end] : settled + end]
            known = vocabulary.ids.get(piece)
            ids.extend([vocabulary.byte_ids[b] for b in piece.encode("utf-8", "surrogateescape")] if known is None else [known])

    for end in range(1, len(text) + 1):
        top, length, start = best[-1] + unknown, 1, end - 1
        while start >= settled:
            score = score_of(text[start:end])
            if score is None:
                break
            score += best[start - settled]
            if score > top:
                top, length = score, end - start
            start -= 1
        best.append(top)
        taken.append(length)
        if len(best) > 4 * longest and end % longest == 0:
            here = end - settled
            paths = set(range(here - longest + 1, here + 1))
            while len(paths) > 1:
                last = max(paths)
                paths.remove(last)
                paths.add(last - taken[last])
            meeting = paths.pop()
            if meeting:
                give_out(meeting)
                best, taken, settled = best[meeting:], taken[meeting:], settled + meeting
    give_out(len(text) - settled)
    return ids


class Encoder:
    """Encodes texts and remembers the ids of the stretches between spaces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known = vocabulary, {}
        spaced = any(after == " " != before for before, after in vocabulary.neighbours)
        self.stretches = re.compile(".+" if spaced else " *[^ ]+| +", re.DOTALL).findall
        self.bytes = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
        self.sizes = np.array([len(text) for text in vocabulary.texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.search = BatchSearch(vocabulary.ids, vocabulary.scores, vocabulary.neighbours, vocabulary.unknown, vocabulary.byte_ids)

    def _learn(self, stretches: set[str]) -> dict[str, bytes]:
        """Ids of stretches not met before: short ones together, long ones and rare characters one by one."""
        short = [s for s in stretches if len(s) <= SHORT_CHARS]
        found: dict[str, bytes] = {}
        if short:
            ids, counts = self.search(short)
            ends = np.cumsum(counts)
            plain = np.logical_and.reduceat(ids >= 0, ends - counts)
            joined = ids.tobytes()
            found = {s: joined[4 * (end - count) : 4 * end] for s, count, end, ok in zip(short, counts.tolist(), ends.tolist(), plain) if ok}
        for stretch in stretches - found.keys():
            found[stretch] = np.array(viterbi(stretch, self.vocabulary), np.int32).tobytes()
        return found

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, to which a leading space is added; an empty text has none."""
        split = [self.stretches(" " + text.decode("utf-8", "surrogateescape")) if text else [] for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set().union(*split)
        self.known |= self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in split]
        for long in [stretch for stretch in new if len(stretch) > SHORT_CHARS]:
            del self.known[long]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids``, without the leading space that encoding added."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()[1:]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, n_ids, restored`` for every row: the whole text's piece ids, and whether they give it back exactly.

    Null counts as empty and has no ids. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    held: list[Encoder] = []

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(Encoder(shared.value))
        texts = as_bytes(part.column("text"))
        ids = held[0](texts)
        restored = [held[0].decode(own) == text for own, text in zip(ids, texts)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        columns = [part.column("doc_id"), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(restored)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "restored"])

    return map_texts(docs, id_col, text_col, encode, "ids array<int>, n_ids bigint, restored boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null or empty ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = [encoder.decode(np.array(ids or [], np.int64)).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
