"""Players over time and in tournaments: rating histories and final standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.functions.dates import game_day
from knightline.operators.openings import RESULTS, distinct_games, white_score

# What a Round tag holds for games outside a tournament.
NO_ROUND = ("", "-", "?")


def player_rating_history(games: DataFrame) -> DataFrame:
    """Each player's last rating of every month, per pool, and its change since the month before.

    The month before is the player's preceding month with a rating, however long
    ago; ``change`` is null in the first.
    """
    dated = distinct_games(games).filter(game_day().isNotNull())
    sides = [F.struct(F.col(f"{side}_Player").alias("player"), F.col(f"{side}_Elo").alias("elo")) for side in ("White", "Black")]
    rated = dated.select("Rating_Type", "UTC_Date", "UTC_Time", F.inline(F.array(*sides))).filter(F.col("elo").isNotNull())
    months = rated.groupBy("Rating_Type", "player", F.substring("UTC_Date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"),
        F.max(F.struct("UTC_Date", "UTC_Time", "elo"))["elo"].alias("rating"),
    )
    before = F.lag("rating").over(Window.partitionBy("Rating_Type", "player").orderBy("month"))
    return months.withColumn("change", F.col("rating").cast("bigint") - before)


def in_tournament() -> Column:
    """True for decided and drawn games of a tournament between two different players."""
    in_round = (F.col("Event") != "") & ~F.col("Round").isin(*NO_ROUND)
    return F.col("Result").isin(*RESULTS) & in_round & (F.col("White_Player") != F.col("Black_Player"))


def event_standings(games: DataFrame) -> DataFrame:
    """Games, points and place of every player of every tournament."""
    sides = F.array(
        F.struct(F.col("White_Player").alias("player"), white_score().alias("score")),
        F.struct(F.col("Black_Player").alias("player"), (1 - white_score()).alias("score")),
    )
    listed = distinct_games(games).filter(in_tournament()).select("Event", F.inline(sides)).filter(F.col("player") != "")
    totals = listed.groupBy("Event", "player").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"), F.sum("score").alias("points")
    )
    return with_places(totals)


def with_places(totals: DataFrame) -> DataFrame:
    """``Event, player, games, points`` with each player's place.

    Places come from the number of players on each score, so a tournament with
    very many players is never ranked in one task.
    """
    above = Window.partitionBy("Event").orderBy(F.col("points").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scores = totals.groupBy("Event", "points").agg(F.count(F.lit(1)).alias("_players"))
    places = scores.select("Event", "points", (F.coalesce(F.sum("_players").over(above), F.lit(0)) + 1).cast("int").alias("place"))
    return totals.join(places, ["Event", "points"]).select("Event", "player", "games", "points", "place")


# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.

PLAYER_RATING_HISTORY_SQL = """
WITH dated AS (
  SELECT * FROM (SELECT DISTINCT * FROM game_store)
  WHERE regexp_full_match(UTC_Date, '[0-9]{4}[.][0-9]{2}[.][0-9]{2}') AND try_strptime(UTC_Date, '%Y.%m.%d') IS NOT NULL
), ratings AS (
  SELECT Rating_Type, White_Player AS player, White_Elo AS elo, UTC_Date, UTC_Time FROM dated
  UNION ALL SELECT Rating_Type, Black_Player, Black_Elo, UTC_Date, UTC_Time FROM dated
), placed AS (
  SELECT *, UTC_Date[1:7] AS month, count(*) OVER (PARTITION BY Rating_Type, player, UTC_Date[1:7]) AS ratings,
    row_number() OVER (PARTITION BY Rating_Type, player, UTC_Date[1:7] ORDER BY UTC_Date DESC, UTC_Time DESC NULLS LAST, elo DESC) AS n
  FROM ratings WHERE elo IS NOT NULL
)
SELECT Rating_Type, player, month, ratings, elo AS rating,
       elo - lag(elo) OVER (PARTITION BY Rating_Type, player ORDER BY month) AS change
FROM placed WHERE n = 1
"""

EVENT_STANDINGS_SQL = """
WITH played AS (
  SELECT *, CASE Result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END AS white FROM (SELECT DISTINCT * FROM game_store)
  WHERE Result IN ('1-0', '0-1', '1/2-1/2') AND Event <> '' AND Round NOT IN ('', '-', '?') AND White_Player <> Black_Player
), sides AS (
  SELECT Event, White_Player AS player, white AS score FROM played
  UNION ALL SELECT Event, Black_Player, 1 - white FROM played
)
SELECT Event, player, count(*) AS games, CAST(sum(score) AS DOUBLE) AS points,
       rank() OVER (PARTITION BY Event ORDER BY sum(score) DESC) AS place
FROM sides WHERE player <> '' GROUP BY Event, player
"""
