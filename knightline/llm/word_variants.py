"""Spelling variants: rare words grouped under the frequent word that they differ from by one letter.

One insertion, deletion or replacement leaves either the first or the last half of a
word as it was. So words are sent to where the others with the same half are, indexed
there by suffix ranks, and found by matching that half exactly and going on through the
other half with one error. Searches for an unchanged first half run on reversed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.suffix_ranks import near_words
from knightline.llm.tables import small_side
from knightline.session import written_copy

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words indexed at once. More words with the same half are cut into tiles that meet in pairs.
TILE_WORDS = 1 << 15


def count_words(docs: DataFrame, least_chars: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, A to Z in lower case, of some length and frequency."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").count()
    lower = F.translate("word", CAPITALS, CAPITALS.lower())
    return words.groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


def _by_half(words: DataFrame) -> DataFrame:
    """``backwards, half, tile, written, n, asks``: every word beside all that may be near it.

    A word is searched for at its own half length. It also stands at the half length of
    words with one letter more or less, to be found there.
    """
    forms = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("written")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("written")),
    )
    size = F.char_length("word")
    halves = F.array_distinct(F.array(*(F.floor((size + k) / 2).cast("int") for k in (-1, 0, 1))))
    spread = words.select("n", F.floor(size / 2).alias("own"), F.explode(halves).alias("chars"), forms.alias("forms"))
    rows = spread.select("n", (F.col("own") == F.col("chars")).alias("asks"), "chars", F.inline("forms"))
    rows = rows.select("backwards", F.expr("right(written, chars)").alias("half"), "written", "n", "asks")
    crowded = rows.groupBy("backwards", "half").count().where(F.col("count") > TILE_WORDS)
    crowded = crowded.select("backwards", "half", F.ceil(F.col("count") / TILE_WORDS).alias("tiles"))
    tiled = rows.join(small_side(written_copy(crowded, "crowded-halves")), ["backwards", "half"], "left")
    own = F.pmod(F.xxhash64("written"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1), lambda tile: tile != own)
    pairs = F.transform(others, lambda tile: F.least(tile, own) * F.col("tiles") + F.greatest(tile, own))
    tiles = F.when(F.col("tiles").isNull(), F.array(F.lit(-1).cast("bigint"))).otherwise(pairs)
    return tiled.select("backwards", "half", F.explode(tiles).alias("tile"), "written", "n", "asks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches into blocks of whole tiles, of about ``TILE_WORDS`` rows or one tile each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if rest.num_rows < 2 * TILE_WORDS:
            continue
        keys = rest.select(["backwards", "half", "tile"]).combine_chunks()
        changed = np.zeros(rest.num_rows - 1, bool)
        for name in keys.column_names:
            codes = keys.column(name).dictionary_encode().combine_chunks().indices.to_numpy()
            changed |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(changed) + 1
        if len(starts):
            end = int(starts[max(np.searchsorted(starts, TILE_WORDS, side="right") - 1, 0)])
            yield rest.slice(0, end)
            rest = rest.slice(end)
    if rest is not None and rest.num_rows:
        yield rest


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` holds distinct ``word`` with its count ``n``.
    """
    beside = _by_half(words).repartition("backwards", "half", "tile").sortWithinPartitions("backwards", "half", "tile")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            table = block.select(["backwards", "written", "n", "asks"]).to_pandas()
            for backwards, rows in table.groupby("backwards"):
                distinct = rows.groupby("written", sort=False).agg({"n": "first", "asks": "any"})
                asked, near = near_words(distinct.index.to_list(), np.flatnonzero(distinct["asks"]))
                names = np.array([word[::-1] if backwards else word for word in distinct.index], object)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[asked], pa.string()), pa.array(names[near], pa.string()), pa.array(distinct["n"].to_numpy()[near])],
                    ["word", "near", "near_n"],
                )

    return beside.mapInArrow(search, "word string, near string, near_n bigint").distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word`` with its count ``n``).

    ``form`` is the most frequent near word (the first in code-point order of several) if
    it is at least ``times`` as frequent as the word itself. ``root`` follows the forms to
    the last one, and is the word itself where there is none.
    """
    words = written_copy(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    nearest = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(nearest, "word", "left")
    has_form = -F.col("best.order") >= times * F.col("n")
    found = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    )
    found = written_copy(found, "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = written_copy(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
