"""Conversations for training, taken from trees of messages that answer each other.

Every path from a first message to one without replies is a branch. Self-joins that
double their reach each time, 1, 2, 4, ... messages up, find the length and score of
every branch, and then the messages of the chosen ones. Only ids move in them; the
texts are shuffled when the branches are put together. All of it is DataFrame
operations.

A formatted turn is ``<|role|>``, a line feed, the text, ``<|end|>`` and a line feed.
Where a text holds ``<|`` itself, a backslash goes in between, one more if there are
some already, so that the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.llm.tables import small_side
from knightline.session import written_copy

TURN_END = "<|end|>\n"


def chain_turns(
    turns: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Messages and their links, as ``format_branches`` takes them, of conversations in which every turn answers the one before it.

    Turns without a number come first. Different messages with the same number follow each
    other in a fixed order; equal ones share one place, where all of them are kept.
    """
    own = F.xxhash64(F.col(turn), F.col(role), F.col(text))
    rows = turns.select(
        F.col(thread).alias("thread"), own.alias("message"), F.col(turn).alias("place"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    places = rows.select("thread", "message", "place").distinct()
    before = F.lag("message").over(Window.partitionBy("thread").orderBy("place", "message"))
    links = written_copy(places.select("thread", "message", before.alias("parent")), "turn-links")
    return rows, links.withColumn("score", F.lit(0.0))


def _doubled(reach: DataFrame) -> DataFrame:
    """Let every message look twice as far up; those that have seen their first message stay as they are."""
    above = reach.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("further"))
    seen = reach.where("up is null")
    further = reach.where("up is not null").join(above, "up", "left")
    return seen.unionByName(
        further.select(
            "node",
            F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"),
        )
    )


def best_branches(links: DataFrame, branches: int = 1) -> DataFrame:
    """``thread, branch, node, place`` of every message on the best branches of each thread.

    ``links`` has one row per message: ``thread, message, parent, score``. A branch's
    score is the mean of its messages'; the longer branch wins a tie, then the smaller
    id of its last message. ``branch`` counts from 1, the best, and ``place`` from 0, the
    last message, upwards. A message whose parent is not there begins a branch. Messages
    whose parents form a loop have no beginning, and neither they nor replies to them
    are on a branch.
    """
    node = F.struct("thread", "message").alias("node")
    up = F.when(F.col("parent").isNotNull(), F.struct("thread", F.col("parent").alias("message")))
    reach = links.select(node, up.alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("length"))
    hops, left = [], None
    while True:
        reach = written_copy(reach, "reply-reach")
        still = reach.where("up is not null").count()
        if still in (0, left):
            break
        hops.append(reach)
        left, reach = still, _doubled(reach)
    answered = links.where("parent is not null").select(F.struct("thread", F.col("parent").alias("message")).alias("node")).distinct()
    leaves = reach.where("up is null").join(answered, "node", "left_anti")
    ranked = Window.partitionBy("node.thread").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "node.message")
    chosen = leaves.withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= branches)
    found = written_copy(chosen.select("branch", "node", F.lit(0).alias("place")), "branch-messages")
    for k, hop in enumerate(hops):
        higher = found.join(hop.where("up is not null").select("node", "up"), "node")
        moved = higher.select("branch", F.col("up").alias("node"), (F.col("place") + 2**k).alias("place"))
        found = written_copy(found.unionByName(moved), "branch-messages")
    return found.select("node.thread", "branch", "node", "place")


def _guarded(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unguarded(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _guarded_role(role: Column) -> Column:
    return F.regexp_replace(_guarded(role), r"\|(\\*)>", r"|\\$1>")


def _unguarded_role(role: Column) -> Column:
    return _unguarded(F.regexp_replace(role, r"\|\\(\\*)>", r"|$1>"))


def format_branches(messages: DataFrame, links: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """``thread, branch, segments``: each of the best branches as one formatted conversation.

    ``messages`` has ``thread, message, role, text``; ``links`` is described at
    ``best_branches``. ``segments`` is a list of ``text, learned`` pieces that joined make up
    the conversation; those to learn from are the texts of ``learned_role`` and nothing else.
    Null texts and roles count as empty. Rows that repeat an id all stand at its place.
    """
    paths = small_side(written_copy(best_branches(links, branches).select("node", "branch", "place"), "branches"))
    words = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = messages.select("thread", F.struct("thread", "message").alias("node"), *words)
    turn = F.struct((-F.col("place")).alias("place"), "role", "text")
    turns = rows.join(paths, "node").groupBy("thread", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit("<|"), _guarded_role(turn["role"]), F.lit("|>\n"))
        return F.array(
            piece(head, F.lit(False)), piece(_guarded(turn["text"]), turn["role"] == learned_role), piece(F.lit(TURN_END), F.lit(False))
        )

    return turns.select("thread", "branch", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learned_text(segments: Column) -> Column:
    """What a model learns from, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment["learned"]), lambda segment: _unguarded(segment["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The ``role, text`` turns of a formatted conversation."""
    ended = F.split(conversation, r"<\|end\|>\n")
    turns = F.slice(ended, 1, F.size(ended) - 1)

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "|>\n", 1)
        text = F.substring(written, F.char_length(role) + 4, F.char_length(written))
        return F.struct(_unguarded_role(F.substring(role, 3, F.char_length(role))).alias("role"), _unguarded(text).alias("text"))

    return F.transform(turns, turn)
