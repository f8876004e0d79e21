"""Near duplicates by SimHash, compared many at a time on vertical bit planes.

Every text gets a 64-bit fingerprint; texts are linked when their fingerprints
differ in few bits. Two such fingerprints agree on at least one of a few bands
of bits, so only fingerprints that share a band are compared. Within a band the
fingerprints are stored as bit planes: one machine word holds the same bit of 64
fingerprints, and carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.llm.components import components
from knightline.llm.tables import small_side
from knightline.llm.texts import as_bytes, map_texts
from knightline.session import written_copy

BITS = 64
HASH_SEED = 42

# Bands with more fingerprints are cut into tiles that meet in pairs.
TILE_ROWS = 4096
# Neighbouring small bands are compared together up to this many rows.
BLOCK_ROWS = 512
QUERIES_AT_ONCE = 128
# Up to so many distinct fingerprints the fewest bands are used.
FEW_PRINTS = 10**8
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The majority bits of the hashes of all word shingles, repeats included; without words zero."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - words_per_shingle + 1, 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        stop = min(start + SHINGLES_AT_ONCE, count)
        near = words[start : stop + words_per_shingle - 1]
        runs = zip(*(near[k:] for k in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), "<u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: each text's fingerprint as a signed 64-bit number."""

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        values = [simhash(text, words_per_shingle) for text in as_bytes(part.column("text"))]
        signed = np.array(values, np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(signed)], ["doc_id", "bits"])

    return map_texts(docs, id_col, text_col, measure, "bits bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of every value, 64 values to a word; the last word is filled with the last value."""
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % 64)]).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter stands above ``radius``."""
    above, level = over.copy(), ~over
    for place in range(len(counters) - 1, -1, -1):
        if radius >> place & 1:
            level &= counters[place]
        else:
            above |= level & counters[place]
            level &= ~counters[place]
    return above


def within_radius(values: np.ndarray, queries: np.ndarray, planes: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query place: the earlier places whose values differ from it in at most ``radius`` bits."""
    alive = queries
    later = np.arange(64 * planes.shape[1]) >= queries[:, None]
    over = np.packbits(later, axis=1, bitorder="little").view("<u8")  # closed from the start
    counters = [np.zeros_like(over) for _ in range(max(radius.bit_length(), 1))]
    for plane in range(0, BITS, 2):
        sides = [-(values[alive] >> np.uint64(k) & np.uint64(1)) for k in (plane, plane + 1)]
        first, second = (planes[plane + k] ^ sides[k][:, None] for k in (0, 1))
        either = first ^ second
        carry = first & second | counters[0] & either
        counters[0] ^= either
        for place in range(1, len(counters)):
            counters[place], carry = counters[place] ^ carry, counters[place] & carry
        over |= carry
        if plane % 16 == 14:
            open_rows = ~(_beyond(counters, over, radius) == np.uint64(2**64 - 1)).all(axis=1)
            if not open_rows.any():
                return
            if not open_rows.all():
                alive, over = alive[open_rows], over[open_rows]
                counters = [counter[open_rows] for counter in counters]
    near = np.unpackbits((~_beyond(counters, over, radius)).view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    for query, lanes in zip(alive, near):
        yield int(query), np.flatnonzero(lanes)


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first place of its linked group, links running over any number of steps."""
    parent = np.arange(len(values))

    def roots(places: np.ndarray) -> np.ndarray:
        found = parent[places]
        while (parent[found] != found).any():
            found = parent[found]
        return found

    planes = bit_planes(values)
    for start in range(0, len(values), QUERIES_AT_ONCE):
        queries = np.arange(start, min(start + QUERIES_AT_ONCE, len(values)))
        for query, near in within_radius(values, queries, planes, radius):
            if len(near):
                group = np.append(near, query)
                tops = roots(group)
                parent[tops] = parent[group] = tops.min()
    return roots(np.arange(len(values)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches into blocks of whole bands (``band, tile``)."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = np.column_stack([rest.column(name).to_numpy() for name in ("mask", "band", "tile")])
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        begun = 0
        while (ready := starts[starts > begun]).size:
            full = ready[ready <= begun + BLOCK_ROWS]
            end = int(full[-1] if full.size else ready[0])
            if end == starts[-1] and end - begun < BLOCK_ROWS:
                break
            yield rest.slice(begun, end - begun)
            begun = end
        rest = rest.slice(begun).combine_chunks()
    if rest is not None and rest.num_rows:
        yield rest


def near_links(prints: DataFrame, radius: int, bands: int | None = None) -> DataFrame:
    """``a, b``: links that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct ``bits`` with a ``name`` each. The 64 bits are cut
    into ``bands`` stretches, ``radius + 1`` by default. Two fingerprints within
    the radius agree on some choice of ``bands - radius`` stretches, and only rows
    that agree on one are compared. More stretches mean more copies of each row
    but far fewer comparisons: 5 suit up to about 10**8 fingerprints at radius 4,
    8 suit 10**10.
    """
    bands = bands or radius + 1
    edges = [round(k * BITS / bands) for k in range(bands + 1)]
    stretches = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(stretches, bands - radius)]
    signed = [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]
    keyed = [F.struct(F.lit(k).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("band")) for k, m in enumerate(signed)]
    rows = prints.select("bits", "name", F.inline(F.array(*keyed)))
    crowded = rows.groupBy("mask", "band").count().where(F.col("count") > TILE_ROWS)
    crowded = written_copy(crowded.select("mask", "band", F.ceil(F.col("count") / TILE_ROWS).alias("tiles")), "crowded-bands")
    tiled = rows.join(small_side(crowded), ["mask", "band"], "left")
    own = F.pmod(F.xxhash64("bits"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1), lambda tile: tile != own)
    pairs = F.transform(others, lambda tile: F.least(tile, own) * F.col("tiles") + F.greatest(tile, own))
    tiles = F.when(F.col("tiles").isNull(), F.array(F.lit(-1).cast("bigint"))).otherwise(pairs)
    spread = tiled.select("mask", "band", F.explode(tiles).alias("tile"), "bits", "name")
    together = spread.repartition("mask", "band", "tile").sortWithinPartitions("mask", "band", "tile", "name")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            names = block.column("name").to_numpy()
            first = linked(block.column("bits").to_numpy().view(np.uint64), radius)
            moved = np.flatnonzero(first != np.arange(len(first)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[first[moved]])], ["a", "b"])

    return together.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words_per_shingle: int, radius: int, bands: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Texts without words, null ones too, share the fingerprint zero and
    are linked like any other. Rows with a null id link others as well; their component
    is null only if no row in it has an id. Many fingerprints are compared in more
    ``bands`` than few, with the same result.
    """
    prints = written_copy(fingerprints(docs, words_per_shingle, id_col, text_col), "simhash")
    distinct = written_copy(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-simhash")
    if bands is None:
        bands = radius + (1 if distinct.count() <= FEW_PRINTS else 4)
    roots = components(near_links(distinct.select("bits", F.col("bits").alias("name")), radius, bands))
    group = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    group = written_copy(group, "simhash-groups")
    least = group.groupBy("root").agg(F.min("least").alias("component_id"))
    named = written_copy(group.join(least, "root").select("bits", "component_id"), "simhash-components")
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
