"""Mixing sources to target weights by a low-discrepancy schedule, in DataFrame operations only.

Each source's documents, in a shuffled order, form one long stream of words that
is cut into blocks of equal length. The mix is a sequence of slots, one block
each. Slot ``k`` of ``K`` takes the point ``k * step mod K``, where ``step`` is
close to ``K`` over the golden ratio and shares no factor with it: the points
visit every place once and are spread evenly over any run of slots. The point
falls into one source's stretch of the cumulative weights, and its rank in that
stretch names the source's block. Every part of the mix therefore holds the
sources close to their weights, and the whole holds them exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.llm.tables import ROW_KEY, small_side
from knightline.session import written_copy

BLOCK_WORDS = 1024
MOST_REPEATS = 3

# Documents whose running word count one task works out at a time, on average.
SHELF_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weight the sources 1, 2, ... ``cycle`` and again, by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source, source_size, weight``), one row per source.

    The targets share the total size by weight. None may pass ``most_repeats``
    times its source's size; what is cut off goes to the other sources by weight.
    So every target is the smaller of its limit and one common level times its
    weight, and that level follows from running sums over the sources by limit
    per weight. The windows hold one row per source.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source"))
    total = F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("_limit", limit).withColumn("_level", (total - before) / open_weight)
    fits = F.when(F.col("_level") * F.col("weight") <= F.col("_limit") * (1 + 1e-12), F.col("_level"))
    level = F.coalesce(F.max(fits).over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least("_limit", level * F.col("weight"))).drop("_limit", "_level")


def golden_step(points: int) -> int:
    """A step near ``points`` over the golden ratio that visits every point once.

    Of the nearby steps without a common factor it is the one whose continued
    fraction has the smallest terms, which spreads every run of points evenly.
    """

    def largest_term(step: int) -> int:
        above, below, most = points, step, 0
        while below:
            most, above, below = max(most, above // below), below, above % below
        return most

    near = max(1, int(points / ((1 + math.sqrt(5)) / 2)))
    return min((step for step in range(near, near + 64) if math.gcd(step, points) == 1), key=largest_term, default=1)


class Mix:
    """The decisions of one mix: every document's stretch in its source's stream, and the sources' targets.

    ``placed`` has one row per row of the input: ``row, doc_id, source, size,
    shelf, mark, start``. ``sources`` has one row per source: ``source,
    source_size, target, taken_size, first_point``.
    """

    def __init__(self, docs: DataFrame, weigh=cycling_weights, seed: int = 7, most_repeats: int = MOST_REPEATS) -> None:
        """``docs`` needs ``doc_id, text, source``; null is a source of its own. ``documents`` needs row keys too."""
        row = F.col(ROW_KEY) if ROW_KEY in docs.columns else F.monotonically_increasing_id()
        sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row.alias("row"), F.xxhash64("text").alias("print"))
        # Rows that share an id, or have none, take places of their own in the shuffled order.
        own = F.when(F.col("doc_id").isNull(), F.col("row")).otherwise(F.col("print"))
        sized = sized.select("doc_id", "source", "size", "row", F.xxhash64(F.lit(seed), F.col("doc_id"), own).alias("mark"))
        sized = written_copy(sized, "document-sizes")
        self.shelves, self.most_repeats = max(1, math.ceil(sized.count() / SHELF_ROWS)), most_repeats
        shelved = sized.withColumn("shelf", F.pmod("mark", F.lit(self.shelves))).withColumn("mark", F.xxhash64("mark"))
        totals = written_copy(shelved.groupBy("source", "shelf").agg(F.sum("size").alias("shelf_size")), "shelf-sizes")
        sizes = weigh(totals.groupBy("source").agg(F.sum("shelf_size").alias("source_size")))
        taken = F.round("target").cast("bigint")
        blocks = F.ceil(F.col("taken_size") / BLOCK_WORDS)
        earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        sources = source_targets(sizes, most_repeats).withColumn("taken_size", taken).withColumn("blocks", blocks)
        first_point = F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).cast("bigint")
        self.sources = written_copy(sources.withColumn("first_point", first_point), "source-targets")
        before = Window.partitionBy("source").orderBy("shelf").rowsBetween(Window.unboundedPreceding, -1)
        shelf_start = F.coalesce(F.sum("shelf_size").over(before), F.lit(0))
        starts = totals.select(F.col("source").alias("_source"), F.col("shelf").alias("_shelf"), shelf_start.alias("shelf_start"))
        within = Window.partitionBy("source", "shelf").orderBy("mark", "doc_id", "size", "row")
        running = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shelf") == F.col("_shelf"))
        lined = shelved.withColumn("running", running).join(small_side(written_copy(starts, "shelf-starts")), same)
        lined = lined.withColumn("start", F.col("shelf_start") + F.col("running"))
        self.placed = written_copy(lined.drop("_source", "_shelf", "shelf_start", "running"), "document-places")

    def _with_sources(self, rows: DataFrame) -> DataFrame:
        sources = self.sources.select(F.col("source").alias("_source"), "source_size", "target", "taken_size", "first_point")
        return rows.join(small_side(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def slots(self) -> DataFrame:
        """The mix itself: ``slot, place, source, doc_id, row, size, from_word, to_word``, in the order of ``slot, place``.

        A slot holds the words of one block, which may come from several documents
        and start or end inside one. A document taken again has rows in later blocks.
        Documents without words stand between those around them.
        """
        points = self.sources.agg(F.sum("blocks")).first()[0] or 1
        step = golden_step(points)
        back = pow(step, -1, points) if points > 1 else 0
        rounds = F.sequence(F.lit(0), F.lit(self.most_repeats - 1))
        lines = self._with_sources(self.placed).withColumn("again", F.explode(rounds))
        begin = F.col("start") + F.col("again") * F.col("source_size")
        lines = lines.withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), "taken_size"))
        first = F.floor(F.col("begin") / BLOCK_WORDS)
        last = F.greatest(first, F.floor((F.col("end") - 1) / BLOCK_WORDS))
        pieces = lines.where("begin < taken_size").withColumn("block", F.explode(F.sequence(first, last)))
        point = (F.col("first_point") + F.col("block")).cast("decimal(19,0)")
        slot = ((point * F.lit(back).cast("decimal(19,0)")) % F.lit(points).cast("decimal(19,0)")).cast("bigint")
        start = F.greatest("begin", F.col("block") * BLOCK_WORDS)
        return pieces.select(
            slot.alias("slot"), (start - F.col("block") * BLOCK_WORDS).alias("place"), "source", "doc_id", "row", "size",
            (start - F.col("begin")).alias("from_word"),
            (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("begin")).alias("to_word"),
        )

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, slots`` for every row of the input.

        ``taken`` counts the document's words in the mix, repeats included; it is at
        most ``most_repeats`` times ``size``, and adds up to the rounded target per source.
        ``slots`` names the slots that hold them, in order.
        """
        words = self.slots().groupBy("row").agg(
            F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.array_sort(F.collect_set("slot")).alias("slots")
        )
        every = self._with_sources(self.placed).join(words, "row", "left")
        return every.select(
            "doc_id", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
            F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mix as text, with the columns of ``docs``: partitioned by ranges of slots and sorted by slot.

        ``docs`` are the rows given to the mix, with their row keys. A document that
        runs over the end of a block goes on in that block's successor, so it has a
        row in each of their slots; put together, these give its text, white space included.
        """
        piece = F.struct("slot", "place", "from_word", "to_word", "size")
        pieces = written_copy(self.slots().groupBy("row").agg(F.collect_list(piece).alias("_pieces")), "document-slots")
        matched = docs.join(small_side(pieces.withColumnRenamed("row", ROW_KEY)), ROW_KEY)
        lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
        words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

        def cut(split: Column, piece: Column) -> Column:
            """White space before the first word goes with it."""
            begin = F.when(piece["from_word"] > 0, piece["from_word"] + F.col("_lead")).otherwise(0)
            run = F.slice(split, (begin + 1).cast("int"), (piece["to_word"] + F.col("_lead") - begin).cast("int"))
            whole = (piece["from_word"] == 0) & (piece["to_word"] == piece["size"])
            return F.struct(piece["slot"].alias("slot"), piece["place"].alias("place"), F.when(whole, F.col("text")).otherwise(F.array_join(run, "")).alias("text"))

        # The split text is bound once as the only element of an array, not worked out again for every piece.
        cuts = F.flatten(F.transform(F.array(words), lambda split: F.transform("_pieces", lambda piece: cut(split, piece))))
        others = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", ROW_KEY)]
        dealt = matched.withColumn("_lead", lead).select(*others, ROW_KEY, F.explode(cuts).alias("_cut"))
        placed = dealt.repartitionByRange("_cut.slot").sortWithinPartitions("_cut.slot", "_cut.place", ROW_KEY)
        return placed.select(*(F.col("_cut.text").alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns if name != ROW_KEY))
