"""Approximate statistics in one bounded-memory pass, and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.operators.openings import distinct_games, has_opening, opening_code


def approx_distinct_players_by_month(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per (year, month), relative error ``rsd``."""
    players = games.select("year", "month", F.explode(F.array("White_Player", "Black_Player")).alias("player"))
    players = players.filter(F.col("player").isNotNull() & (F.col("player") != ""))
    all_months = games.select("year", "month").distinct()
    est = players.groupBy("year", "month").agg(F.approx_count_distinct("player", rsd).cast("double").alias("players"))
    joined = all_months.join(est, [all_months.year.eqNullSafe(est.year), all_months.month.eqNullSafe(est.month)], "left")
    return joined.select(all_months.year, all_months.month, F.coalesce(est.players, F.lit(0.0)).alias("players"))


def approx_rating_quantiles_by_pool(games: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """``p10``, ``p50``, ``p90`` of all ratings of a pool, each within ``rank_error`` of its rank.

    Ratings are counted per distinct value (a table bound by the rating range,
    not by the number of games), summed in rating order per pool, and each
    quantile takes the first rating whose running count reaches
    ``(q - rank_error) * n``: the value closest to the wanted rank from below
    that the tolerance allows, and always a rating of the pool.
    """
    g = distinct_games(games)
    ratings = g.select("Rating_Type", F.explode(F.array("White_Elo", "Black_Elo")).alias("elo")).filter(
        F.col("elo").isNotNull()
    )
    counts = ratings.groupBy("Rating_Type", "elo").agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy("Rating_Type").orderBy("elo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_k").over(upto)).withColumn(
        "_n", F.sum("_k").over(Window.partitionBy("Rating_Type"))
    )

    def pick(q: float) -> Column:
        return F.min(F.when(F.col("_cum") >= (q - rank_error) * F.col("_n"), F.col("elo"))).cast("int")

    return ranked.groupBy("Rating_Type").agg(
        F.first("_n").cast("bigint").alias("n"), pick(0.1).alias("p10"), pick(0.5).alias("p50"), pick(0.9).alias("p90")
    )


def approx_top_openings(games: DataFrame, support: float = 0.0075) -> DataFrame:
    """Openings played in more than ``support`` of a pool's games, with their counts.

    The count per (pool, opening) is an exact partial aggregation, whose memory
    is bound by the number of distinct three-character codes; the estimates are
    therefore exact and the threshold sits between the 0.5% that must be left
    out and the 1% that must be reported.
    """
    used = games.filter(has_opening()).select("Rating_Type", opening_code().alias("opening"))
    counts = used.groupBy("Rating_Type", "opening").agg(F.count(F.lit(1)).alias("games_estimate"))
    pool = F.sum("games_estimate").over(Window.partitionBy("Rating_Type"))
    return (
        counts.withColumn("_n", pool)
        .filter(F.col("games_estimate") > F.col("_n") * support)
        .select("Rating_Type", "opening", F.col("games_estimate").cast("bigint"))
    )


def sample_games_by_pool(games: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed and files give the same rows.

    ``games`` must read files: a row is chosen by a hash of the seed, its file's
    name and its place in that file, however the file is split between tasks.

    The same fraction applies to every pool, so a Bernoulli filter samples each
    pool at that rate without knowing the pools in advance.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return games.filter(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))
