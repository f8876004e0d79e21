"""Scoring documents by the difference of two language models' losses.

A target model and a background model, both interpolated word-pair models over
one shared vocabulary, give every word a loss. A document whose words cost the
target model less than the background model resembles the target texts. Every
word and every word pair has its own exact count.

The uses of all words are shuffled once, packed, so that the uses of a word meet
in one place. There they are counted and rated, and only sums per text go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.llm.tables import small_side
from knightline.llm.texts import mixed, slices, word_codes, word_hashes
from knightline.session import written_copy

PAIR_WEIGHT = 8.0

# Texts handled at once, so that the place of one fits the 11 upper bits of a use.
PART_TEXTS = 2048
# Uses that one place counts and rates; the average never exceeds it.
PLACE_USES = 1 << 20
# Packed uses of a place, at two bytes each, that are unpacked at once; each then takes about a hundred bytes.
PIECE_BYTES = 1 << 18
# Tasks that share the places. The number is fixed, as each sends on its own sums of every text.
TASKS = 128
# Texts whose sums a task holds, at eight bytes each; beyond that it sends them on early.
HELD_TEXTS = 1 << 24
# A word used more often is dealt to the places by its pairs.
FREQUENT_USES = 1 << 17

# The lower bits of a use: first of its word, first of its pair, last in its text, and the group of the text.
NEW_WORD, NEW_PAIR, LAST = 16, 8, 4

# Uses of a word in each group of texts, and those at the end of a text; the fifth group is not counted by the models.
GROUPS = 5
USES = tuple(f"uses{k}" for k in range(GROUPS))
ENDS = tuple(f"ends{k}" for k in range(GROUPS))


def _fold(ids: np.ndarray) -> np.ndarray:
    """Half of the documents: each is scored by models that have not seen it."""
    return (mixed(ids.astype(np.uint64) + np.uint64(1)) & np.uint64(1)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded runs of texts that are all counted or all not, with each text's group: the fold it counts for, plus 2 in the target."""
    for batch in batches:
        for counted in (True, False):
            for part in slices(batch.filter(pc.equal(batch.column("counted"), counted)), "text"):
                for start in range(0, part.num_rows, PART_TEXTS):
                    some = part.slice(start, PART_TEXTS)
                    in_target = some.column("is_target").to_numpy(zero_copy_only=False).astype(np.int64)
                    yield some, 1 - _fold(some.column("number").to_numpy()) + 2 * in_target


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``codes`` of all words, the hash of each code, the text each word stands in, and whether it is the last there.

    Words are 64-bit hashes, and so are pairs: among a billion of them, two share
    a hash about once in forty corpora. No word has the hash zero.
    """
    codes, owner, distinct = word_codes(column)
    return codes, np.maximum(word_hashes(distinct), np.uint64(1)), owner, np.r_[owner[1:] != owner[:-1], True][: len(owner)]


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ word


@dataclass(frozen=True)
class Vocabulary:
    """Counts over all texts; columns are the four groups that the models count."""

    words: int
    uses: np.ndarray
    texts: np.ndarray
    frequent: np.ndarray
    frequent_uses: np.ndarray
    frequent_ends: np.ndarray
    places: int

    def place(self, codes: np.ndarray, hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where each use is counted: with all uses of its word, or of its pair if the word is frequent."""
        word, frequent = hashes[codes], np.isin(hashes, self.frequent)[codes]
        return (mixed(np.where(frequent, _pair(before, word), word)) % np.uint64(self.places)).astype(np.int64)


def _count_words(texts: DataFrame) -> Vocabulary:
    """Count every word; only the frequent ones and the sums over all others reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, group in _parts(batches):
            codes, hashes, owner, last = _words(part.column("text"))
            column = group[owner] if part.column("counted")[0].as_py() else np.full(len(owner), GROUPS - 1)
            key = GROUPS * codes + column
            found = [np.bincount(chosen, minlength=GROUPS * len(hashes)).reshape(-1, GROUPS).T for chosen in (key, key[last])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes.view(np.int64), *found[0], *found[1])], ["word", *USES, *ENDS])

    counts = texts.mapInArrow(count, "word bigint, " + ", ".join(f"{name} bigint" for name in USES + ENDS))
    sums = [F.sum(name).alias(name) for name in USES + ENDS]
    frequent = F.when(sum(F.col(name) for name in USES) >= FREQUENT_USES, F.col("word")).alias("frequent")
    rows = counts.groupBy("word").agg(*sums).groupBy(frequent).agg(F.count(F.lit(1)).alias("words"), *sums).collect()
    rows.sort(key=lambda row: (row["frequent"] is not None, row["frequent"]))
    uses, ends = (np.array([[row[name] for name in names] for row in rows], np.int64).reshape(-1, GROUPS) for names in (USES, ENDS))
    named = np.array([row["frequent"] is not None for row in rows], bool)
    return Vocabulary(
        words=sum(row["words"] for row in rows),
        uses=uses.sum(axis=0)[:4],
        texts=ends.sum(axis=0)[:4],
        frequent=np.array([row["frequent"] for row in rows if row["frequent"] is not None], np.int64).view(np.uint64),
        frequent_uses=uses[named, :4],
        frequent_ends=ends[named, :4],
        places=TASKS * (1 + int(uses.sum()) // (TASKS * PLACE_USES)),
    )


def _deal(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the uses of words in each part of the texts by the place that counts them.

    A packed row lists its distinct words, the word before each of its distinct
    pairs, and all uses in that order. One more row of each part has the ids and
    lengths of its texts.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, group in _parts(batches):
            codes, hashes, owner, last = _words(part.column("text"))
            word = hashes[codes]
            before = np.r_[np.zeros(1, np.uint64), word[:-1]][: len(word)]
            before[np.r_[True, last[:-1]][: len(word)]] = 0
            place = vocabulary.place(codes, hashes, before)
            order = np.lexsort((before, codes, place))
            word, before, place = word[order], before[order], place[order]
            new_place = np.r_[True, place[1:] != place[:-1]][: len(word)]
            new_word = new_place | np.r_[True, word[1:] != word[:-1]][: len(word)]
            new_pair = new_word | np.r_[True, before[1:] != before[:-1]][: len(word)]
            use = owner[order] << 5 | new_word * NEW_WORD | new_pair * NEW_PAIR | last[order] * LAST | group[owner[order]]
            starts = np.flatnonzero(new_place)

            def packed(values: np.ndarray, kept: np.ndarray) -> list[bytes]:
                ends = np.r_[np.cumsum(kept)[starts[1:] - 1], kept.sum()] if len(starts) else starts
                return [values[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)]

            number, counted, scored = (part.column(name)[0].as_py() for name in ("row", "counted", "scored"))
            rows = len(starts) + 1
            columns = {
                "place": pa.array(np.r_[place[starts], number % vocabulary.places]),
                "part": pa.array([number if scored else None] * rows, pa.int64()),
                "texts": pa.array([part.num_rows] * rows, pa.int64()),
                "counted": pa.array([counted] * rows),
                "words": pa.array([*packed(word[new_word], new_word), b""], pa.binary()),
                "befores": pa.array([*packed(before[new_pair], new_pair), b""], pa.binary()),
                "uses": pa.array([*packed(use.astype(np.uint16), np.ones(len(use), np.int64)), b""], pa.binary()),
                "ids": pa.array([None] * (rows - 1) + [part.column("doc_id").to_pylist()], pa.list_(part.column("doc_id").type)),
                "lengths": pa.array([None] * (rows - 1) + [np.bincount(owner, minlength=part.num_rows).tobytes()], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return deal


class _Uses:
    """The unpacked uses of some packed rows, with the number of the word, the pair and the row of each."""

    def __init__(self, rows: pa.RecordBatch):
        packed = {name: rows.column(name).to_pylist() for name in ("words", "befores", "uses")}
        use = np.frombuffer(b"".join(packed["uses"]), np.uint16)
        self.words = np.frombuffer(b"".join(packed["words"]), np.uint64)
        self.row = np.repeat(np.arange(rows.num_rows), [len(uses) // 2 for uses in packed["uses"]])
        self.text, self.group, self.last = (use >> 5).astype(np.int64), (use & 3).astype(np.int64), use & LAST > 0
        self.word = np.cumsum(use & NEW_WORD > 0) - 1
        self.pair = np.cumsum(use & NEW_PAIR > 0) - 1
        self.word_of_pair = self.word[use & NEW_PAIR > 0]
        self.befores = np.frombuffer(b"".join(packed["befores"]), np.uint64)
        self.pairs = _pair(self.befores, self.words[self.word_of_pair])
        self.counted = rows.column("counted").to_numpy(zero_copy_only=False)[self.row]

    def count(self, of: np.ndarray, size: int, chosen: np.ndarray) -> np.ndarray:
        return np.bincount((4 * of + self.group)[chosen & self.counted], minlength=4 * size).reshape(-1, 4).astype(np.int32)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    return key[starts], np.add.reduceat(count[order], starts, dtype=np.int64) if len(starts) else count


def _by_model(counts: np.ndarray) -> np.ndarray:
    """Counts of the four groups as those of the target and the background, for either fold."""
    target = counts[..., 2:]
    return np.stack([target, target + counts[..., :2]], axis=-2).astype(np.float64)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The packed rows of one place after another, in pieces of bounded size; ``batches`` are in order of places."""
    held, last = [], None
    for batch in batches:
        place = batch.column("place").to_numpy()
        cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True][: len(place) + 1]) if len(place) else place
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if held and place[start] != last:
                yield held
                held = []
            last = place[start]
            held.extend(slices(batch.slice(start, stop - start), "uses", PIECE_BYTES))
    if held:
        yield held


def _rated(vocabulary: Vocabulary, held: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Uses, np.ndarray]]:
    """Count the words and pairs of one place; then, piece by piece, the losses of each use by the target and the background.

    A very common pair has many uses in one place: they stay packed, two bytes each, and are unpacked in turn.
    """
    words, word_counts, pairs, pair_counts = [], [], [], []
    for uses in map(_Uses, held):
        every = np.ones(len(uses.word), bool)
        words.append(uses.words)
        word_counts.append(np.hstack([uses.count(uses.word, len(uses.words), chosen) for chosen in (every, uses.last)]))
        pairs.append(uses.pairs)
        pair_counts.append(uses.count(uses.pair, len(uses.pairs), every))
    words, word_counts = _summed(words, word_counts)
    pairs, pair_counts = _summed(pairs, pair_counts)
    _, here, known = np.intersect1d(words, vocabulary.frequent, assume_unique=True, return_indices=True)
    word_counts[here] = np.hstack([vocabulary.frequent_uses, vocabulary.frequent_ends])[known]
    single = (_by_model(word_counts[:, :4]) + 1.0) / (_by_model(vocabulary.uses) + vocabulary.words)
    # What a word adds to the loss of the one after it, and what the start of a text adds.
    following = np.log(_by_model(word_counts[:, :4] - word_counts[:, 4:]) + PAIR_WEIGHT)
    start = np.log(_by_model(vocabulary.texts) + PAIR_WEIGHT)
    for rows in held:
        uses = _Uses(rows)
        word = np.searchsorted(words, uses.words)
        own = _by_model(pair_counts[np.searchsorted(pairs, uses.pairs)])
        loss = (uses.befores == 0)[:, None, None] * start - np.log(own + PAIR_WEIGHT * single[word[uses.word_of_pair]])
        fold = 1 - uses.group % 2
        yield rows, uses, np.stack([loss[uses.pair, k, fold] + ~uses.last * following[word[uses.word], k, fold] for k in (0, 1)])


def _rate(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the losses of each text over all places of a task."""

    def sent(sums: dict[int, np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        losses = pa.array([found.tobytes() for found in sums.values()], pa.binary())
        columns = [pa.array(list(sums), pa.int64()), pa.nulls(len(sums), kind), pa.nulls(len(sums), pa.binary()), losses]
        return pa.RecordBatch.from_arrays(columns, ["part", "ids", "lengths", "losses"])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts, kind = {}, 0, None
        for held in _places(batches):
            for rows, uses, losses in _rated(vocabulary, held):
                kind = rows.column("ids").type
                named = rows.filter(pc.and_(rows.column("ids").is_valid(), rows.column("part").is_valid()))
                yield pa.RecordBatch.from_arrays(
                    [*(named.column(name) for name in ("part", "ids", "lengths")), pa.nulls(named.num_rows, pa.binary())],
                    ["part", "ids", "lengths", "losses"],
                )
                ends = np.searchsorted(uses.row, np.arange(rows.num_rows + 1))
                for number, size, start, end in zip(rows.column("part").to_pylist(), rows.column("texts").to_pylist(), ends[:-1], ends[1:]):
                    if number is None or start == end:
                        continue
                    if number not in sums:
                        sums[number] = np.zeros((2, size), np.float32)
                        texts += size
                    for k in (0, 1):
                        sums[number][k] += np.bincount(uses.text[start:end], losses[k, start:end], size)
                if texts > HELD_TEXTS:
                    yield sent(sums, kind)
                    sums, texts = {}, 0
        if sums:
            yield sent(sums, kind)

    return rate


def _means(part: pa.Table) -> pa.Table:
    """The mean losses of the texts of one part, from the sums of all tasks."""
    named = part.filter(part.column("ids").is_valid())
    length = np.frombuffer(named.column("lengths")[0].as_py(), np.int64)
    sums = np.zeros((2, len(length)))
    for losses in part.column("losses").drop_null().to_pylist():
        sums += np.frombuffer(losses, np.float32).reshape(2, -1)
    target, background = sums / np.maximum(length, 1)
    columns = [pc.list_flatten(named.column("ids")), *map(pa.array, (length, target, background, target - background))]
    return pa.Table.from_arrays(columns, ["doc_id", "n_words", "target_loss", "background_loss", "loss_difference"])


@dataclass(frozen=True)
class LossModels:
    """The texts that the models count, told apart by ``is_target``. Their words are counted where they are rated."""

    docs: DataFrame
    texts: DataFrame


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _number() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("number")


def fit_loss_models(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LossModels:
    """Models of the whole corpus and of the documents in ``target_ids`` (``doc_id``), which also make the target."""
    target = small_side(written_copy(target_ids.select(F.col("doc_id").alias("target_id")).distinct(), "target-ids"))
    marked = _texts(docs, id_col, text_col).join(target, F.col("doc_id") == F.col("target_id"), "left")
    return LossModels(docs.select(id_col, text_col), marked.select("doc_id", _number(), "text", F.col("target_id").isNotNull().alias("is_target")))


def score_documents(docs: DataFrame, models: LossModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, loss_difference`` for every row.

    Losses are means per word in nats. A lower difference means closer to the
    target. Texts without words, null ones too, have losses and a difference of zero.
    """
    if docs.select(id_col, text_col).sameSemantics(models.docs):
        texts = models.texts.withColumns({"counted": F.lit(True), "scored": F.lit(True)})
    else:
        # Other documents may hold words that were never counted; the models learn that these exist.
        others = _texts(docs, id_col, text_col).select("doc_id", _number(), "text", F.lit(False).alias("is_target"), F.lit(False).alias("counted"), F.lit(True).alias("scored"))
        known = models.texts.withColumns({"doc_id": F.lit(None).cast(others.schema["doc_id"].dataType), "counted": F.lit(True), "scored": F.lit(False)})
        texts = others.unionByName(known)
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    vocabulary = _count_words(texts)
    kind = texts.schema["doc_id"].dataType.simpleString()
    packed = texts.mapInArrow(
        _deal(vocabulary),
        "place bigint, part bigint, texts bigint, counted boolean, words binary, befores binary, uses binary, "
        f"ids array<{kind}>, lengths binary",
    )
    placed = packed.repartition(TASKS, "place").sortWithinPartitions("place")
    sums = placed.mapInArrow(_rate(vocabulary), f"part bigint, ids array<{kind}>, lengths binary, losses binary")
    return sums.groupBy("part").applyInArrow(
        _means, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double, loss_difference double"
    )
