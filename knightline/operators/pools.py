"""Summaries of the stored games per rating pool, time control, player and partition."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightline.functions.numbers import floor_div
from knightline.operators.openings import RESULTS, distinct_games, rated, white_score
from knightline.schema import STORED_COLUMNS


def time_control_mix_by_pool(games: DataFrame) -> DataFrame:
    """Games per pool and time control, with the share of the pool."""
    counts = distinct_games(games).groupBy("Rating_Type", "Time_Control").agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )
    share = F.col("games") / F.sum("games").over(Window.partitionBy("Rating_Type"))
    return counts.withColumn("share", F.round(share, 6))


def game_length_by_time_control(games: DataFrame) -> DataFrame:
    """Mean plies and exact quartiles of ``Move_Count`` per pool and time control.

    ``percentile_disc`` keeps a count per distinct value, so its memory is bound
    by the number of distinct game lengths, not by the group size.
    """
    return (
        distinct_games(games)
        .groupBy("Rating_Type", "Time_Control")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.avg("Move_Count").alias("avg_plies"),
            F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY Move_Count)").cast("int").alias("p25"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY Move_Count)").cast("int").alias("p50"),
            F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY Move_Count)").cast("int").alias("p75"),
        )
    )


def with_copies(games: DataFrame) -> DataFrame:
    """One row per distinct stored row with ``copies``, how often it occurs."""
    return games.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def store_partition_summary(games: DataFrame) -> DataFrame:
    """Rows, distinct rows and pools per (year, month); null is a value of its own."""
    return (
        with_copies(games)
        .groupBy("year", "month")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.countDistinct("Rating_Type").cast("int").alias("pools"),
        )
    )


def dedupe_stored_games(games: DataFrame) -> DataFrame:
    """Each distinct stored row once, with ``copies``; rows differing in any column stay apart."""
    return with_copies(games).select(*STORED_COLUMNS, "copies")


def score_by_rating_gap(games: DataFrame, step: int = 50) -> DataFrame:
    """White's mean score per pool and rating difference, in steps of ``step`` rounded down."""
    used = distinct_games(games).filter(rated() & F.col("Result").isin(*RESULTS))
    gap = (floor_div(F.col("White_Elo").cast("bigint") - F.col("Black_Elo"), step) * step).cast("int")
    return used.groupBy("Rating_Type", gap.alias("gap")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.round(F.avg(white_score()), 6).alias("white_score"),
    )


def games_per_player(games: DataFrame) -> DataFrame:
    """Games, games as White, wins, draws, losses and mean opponent rating per pool and player.

    Each game is turned into one row per side (one only when both names are the
    same) and aggregated by player with partial aggregation, so a player with a
    great many games is still merged from many tasks.
    """
    g = distinct_games(games)
    r = F.col("Result")
    white = F.struct(
        F.col("White_Player").alias("player"),
        F.lit(True).alias("as_white"),
        F.when(r == "1-0", 1).when(r == "1/2-1/2", 0).when(r == "0-1", -1).alias("outcome"),
        F.col("Black_Elo").alias("opponent_elo"),
    )
    black = F.struct(
        F.col("Black_Player").alias("player"),
        F.lit(False).alias("as_white"),
        F.when(r == "0-1", 1).when(r == "1/2-1/2", 0).when(r == "1-0", -1).alias("outcome"),
        F.col("White_Elo").alias("opponent_elo"),
    )
    sides = F.when(
        F.col("White_Player").eqNullSafe(F.col("Black_Player")), F.array(white)
    ).otherwise(F.array(white, black))
    rows = g.select("Rating_Type", F.inline(sides))
    return rows.groupBy("Rating_Type", "player").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("as_white")).cast("bigint").alias("as_white"),
        F.count_if(F.col("outcome") == 1).cast("bigint").alias("wins"),
        F.count_if(F.col("outcome") == 0).cast("bigint").alias("draws"),
        F.count_if(F.col("outcome") == -1).cast("bigint").alias("losses"),
        F.avg("opponent_elo").alias("avg_opponent_elo"),
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Results per (White, Black) pair; colours are told apart."""
    r = F.col("Result")
    return (
        distinct_games(games)
        .groupBy("White_Player", "Black_Player")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.count_if(r == "1-0").cast("bigint").alias("white_wins"),
            F.count_if(r == "1/2-1/2").cast("bigint").alias("draws"),
            F.count_if(r == "0-1").cast("bigint").alias("black_wins"),
        )
    )


def name_key_text(name: str | None) -> str | None:
    """NFKC form, case-folded, trimmed, inner white space runs made one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`name_key_text`; Spark has no Unicode normal-form function."""
    return names.map(name_key_text)


def player_name_variants(games: DataFrame) -> DataFrame:
    """Player names written in more than one way that differ only in case, spacing or Unicode form.

    Names are counted first, so the Python normaliser sees each distinct name
    once, not once per game.
    """
    names = games.select(F.explode(F.array("White_Player", "Black_Player")).alias("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    counts = names.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    keyed = counts.withColumn("name_key", name_key("name"))
    spelled = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return keyed.withColumn("_spellings", spelled).filter(F.col("_spellings") >= 2).select("name_key", "name", "games")


# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.

TIME_CONTROL_MIX_BY_POOL_SQL = """
WITH counts AS (
  SELECT Rating_Type, Time_Control, CAST(count(*) AS BIGINT) AS games FROM (SELECT DISTINCT * FROM game_store) GROUP BY ALL
)
SELECT Rating_Type, Time_Control, games, round(games / sum(games) OVER (PARTITION BY Rating_Type), 6) AS share
FROM counts
"""

GAME_LENGTH_BY_TIME_CONTROL_SQL = """
SELECT Rating_Type, Time_Control, CAST(count(*) AS BIGINT) AS games, avg(Move_Count) AS avg_plies,
       CAST(quantile_disc(Move_Count, 0.25) AS INTEGER) AS p25,
       CAST(quantile_disc(Move_Count, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(Move_Count, 0.75) AS INTEGER) AS p75
FROM (SELECT DISTINCT * FROM game_store) GROUP BY ALL
"""

STORE_PARTITION_SUMMARY_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM game_store GROUP BY ALL)
SELECT year, month, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT Rating_Type) AS INTEGER) AS pools
FROM copies GROUP BY year, month
"""

DEDUPE_STORED_GAMES_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM game_store GROUP BY ALL
"""

SCORE_BY_RATING_GAP_SQL = """
SELECT Rating_Type,
       CAST(floor((White_Elo - Black_Elo) / 50.0) * 50 AS INTEGER) AS gap,
       CAST(count(*) AS BIGINT) AS games,
       round(avg(CASE Result WHEN '1-0' THEN 1.0 WHEN '1/2-1/2' THEN 0.5 ELSE 0.0 END), 6) AS white_score
FROM (SELECT DISTINCT * FROM game_store)
WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND Result IN ('1-0', '0-1', '1/2-1/2')
GROUP BY ALL
"""

GAMES_PER_PLAYER_SQL = """
WITH g AS (SELECT * FROM (SELECT DISTINCT * FROM game_store)),
sides AS (
  SELECT Rating_Type, White_Player AS player, TRUE AS as_white,
         CASE Result WHEN '1-0' THEN 1 WHEN '1/2-1/2' THEN 0 WHEN '0-1' THEN -1 END AS outcome,
         Black_Elo AS opponent_elo
  FROM g
  UNION ALL
  SELECT Rating_Type, Black_Player, FALSE,
         CASE Result WHEN '0-1' THEN 1 WHEN '1/2-1/2' THEN 0 WHEN '1-0' THEN -1 END,
         White_Elo
  FROM g WHERE White_Player IS DISTINCT FROM Black_Player
)
SELECT Rating_Type, player, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE as_white) AS BIGINT) AS as_white,
       CAST(count(*) FILTER (WHERE outcome = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE outcome = 0) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE outcome = -1) AS BIGINT) AS losses,
       avg(opponent_elo) AS avg_opponent_elo
FROM sides GROUP BY Rating_Type, player
"""

HEAD_TO_HEAD_RECORDS_SQL = """
SELECT White_Player, Black_Player, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE Result = '1-0') AS BIGINT) AS white_wins,
       CAST(count(*) FILTER (WHERE Result = '1/2-1/2') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE Result = '0-1') AS BIGINT) AS black_wins
FROM (SELECT DISTINCT * FROM game_store) GROUP BY White_Player, Black_Player
"""
