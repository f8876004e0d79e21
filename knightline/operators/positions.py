"""Chess positions that stored games reach, whatever the move order that led to them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.functions.board import Board


def replay(moves: list[str]) -> tuple[list[str], int | None]:
    """The distinct positions of a game, the first one included, and the ply of the first move that can't be played."""
    board = Board()
    reached = {board.position(): None}
    for ply, move in enumerate(moves, 1):
        if not board.play(move or ""):
            return list(reached), ply
        reached[board.position()] = None
    return list(reached), None


def replay_games(games: DataFrame) -> DataFrame:
    """``games`` with ``positions``, ``bad_ply`` and ``bad_move``: each game replayed from the usual start.

    A position is the first four fields of its FEN record and listed once per game. The
    replay ends before the first entry of ``Moves`` that can't be played; ``bad_ply``
    and ``bad_move`` name it and are null if there is none.
    """

    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for moves in columns:
            yield pd.DataFrame(map(replay, moves), columns=["positions", "bad_ply"]).astype({"bad_ply": "Int32"})

    replayed = F.pandas_udf(run, "positions array<string>, bad_ply int")
    found = games.withColumn("_replay", replayed("Moves"))
    bad_ply = F.col("_replay.bad_ply")
    return found.select("*", "_replay.positions", bad_ply.alias("bad_ply"), F.get("Moves", bad_ply - 1).alias("bad_move")).drop("_replay")


def positions_reached(replayed: DataFrame) -> DataFrame:
    """``position, games``: in how many games each position occurs."""
    return replayed.select(F.explode("positions").alias("position")).groupBy("position").agg(F.count(F.lit(1)).alias("games"))


def unplayable_moves(replayed: DataFrame) -> DataFrame:
    """The games that can't be replayed to their end, with the entry at fault and its ply."""
    return replayed.where("bad_ply is not null").drop("positions")
