"""Moves one by one, with the clock times and engine evaluations written beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.functions import moves
from knightline.functions.numbers import floor_div
from knightline.operators import curate

# The value of a won position in pawns; evaluations are limited to it.
WON = 10.0


def annotated_moves(records: DataFrame) -> DataFrame:
    """Every main-line move of the kept games with its ply, notes, and the game's pool and ratings.

    The rows stay partitioned by ``record_id``, as the removal of repeated
    records leaves them.
    """
    kept = curate.curate_games(records, keep=("record_id", "pgn"))
    game = ["record_id", "Rating_Type", "White_Elo", "Black_Elo"]
    parsed = curate.with_tags(kept.select("pgn", *game))
    entries = parsed.select(*game, F.posexplode(moves.annotated_mainline(F.col("_lines"), F.col("_start"))).alias("pos", "entry"))
    notes = entries.select(
        *game,
        (F.col("pos") + 1).alias("ply"),
        moves.written_move(F.col("entry")).alias("move"),
        moves.last_note(F.col("entry"), "clk").alias("_clock"),
        moves.last_note(F.col("entry"), "eval").alias("_eval"),
    )
    return notes.select(
        *game,
        "ply",
        "move",
        moves.clock_seconds(F.col("_clock")).alias("clock_seconds"),
        moves.pawns(F.col("_eval")).alias("eval"),
        moves.mate_in(F.col("_eval")).alias("mate"),
    )


def move_table(records: DataFrame) -> DataFrame:
    """``record_id, ply, move, clock_seconds, eval, mate``, plies counted from 1."""
    return annotated_moves(records).select("record_id", "ply", "move", "clock_seconds", "eval", "mate")


def position_value() -> Column:
    """White's advantage after a ply in pawns, a mate counting as won; null when unknown."""
    limited = F.greatest(F.lit(-WON), F.least(F.lit(WON), F.col("eval")))
    mated = F.when(F.col("mate") > 0, F.lit(WON)).otherwise(F.lit(-WON))
    return F.when(F.col("mate").isNotNull(), mated).when(F.col("eval").isNotNull(), limited)


def move_loss_by_rating(annotated: DataFrame, width: int = 200) -> DataFrame:
    """Mean evaluation given away per move, by pool and the mover's rating band.

    Losses are added up per game first, where the rows already are, so single
    moves are not shuffled.
    """
    white = F.col("ply") % 2 == 1
    elo = F.when(white, F.col("White_Elo")).otherwise(F.col("Black_Elo")).cast("bigint")
    before = F.lag("value").over(Window.partitionBy("record_id").orderBy("ply"))
    gained = (F.col("value") - before) * F.when(white, 1).otherwise(-1)
    moved = annotated.withColumn("value", position_value()).select(
        "record_id", "Rating_Type", (floor_div(elo, width) * width).cast("int").alias("band"), gained.alias("gained")
    )
    known = moved.filter(F.col("band").isNotNull() & F.col("gained").isNotNull())
    lost = F.sum(F.greatest(-F.col("gained"), F.lit(0.0))).alias("lost")
    per_game = known.groupBy("record_id", "Rating_Type", "band").agg(F.count(F.lit(1)).alias("n"), lost)
    return per_game.groupBy("Rating_Type", "band").agg(
        F.count(F.lit(1)).alias("games"), F.sum("n").alias("moves"), (F.sum("lost") / F.sum("n")).alias("avg_loss")
    )
