"""Months in which the popularity of an opening changed for good."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightline.functions.dates import game_day
from knightline.operators.openings import distinct_games, has_opening, opening_code

CUTS = "array<struct<at: int, share_before: double, share_after: double>>"


def run_cost(games: int, chosen: int) -> float:
    """How badly one constant share explains a run of months: the negative log-likelihood."""
    share = chosen / games
    return -sum(count * math.log(part) for count, part in ((chosen, share), (games - chosen, 1 - share)) if count)


def cut_months(games: list[int], chosen: list[int], cut_cost: float) -> list[tuple[int, float, float]]:
    """The cheapest way to cut a series into runs of constant share: (first month after the cut, share before, share after).

    Of equally cheap ways the one with fewest cuts is taken, then the one with the earliest.
    """
    total = [(0, 0)]
    for n, k in zip(games, chosen):
        total.append((total[-1][0] + n, total[-1][1] + k))
    best: list[tuple[float, int, tuple[int, ...]]] = [(-cut_cost, -1, ())]
    for end in range(1, len(total)):
        ways = []
        for start in range(end):
            cost, cuts, places = best[start]
            run = run_cost(total[end][0] - total[start][0], total[end][1] - total[start][1])
            # Rounded, so that ways of the same cost are seen to be equal.
            ways.append((round(cost + run + cut_cost, 9), cuts + 1, (*places, start)))
        best.append(min(ways))
    starts = [*best[-1][2], len(games)]
    shares = [(total[b][1] - total[a][1]) / (total[b][0] - total[a][0]) for a, b in zip(starts, starts[1:])]
    return list(zip(starts[1:-1], shares, shares[1:]))


def opening_trend_breaks(games: DataFrame, cut_cost: float = 10.0) -> DataFrame:
    """``Rating_Type, opening, month, share_before, share_after``: where an opening's share of its pool's games changed.

    The months with games are cut into runs of constant share. Each cut costs
    ``cut_cost``, so that chance ups and downs make none. ``month`` is the first of the
    new run. Games are counted per month first; what is cut has a number per month.
    """
    dated = distinct_games(games).where(game_day().isNotNull() & has_opening())
    counts = dated.groupBy("Rating_Type", opening_code().alias("opening"), F.substring("UTC_Date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    months = counts.groupBy("Rating_Type", "month").agg(F.sum("n").alias("games"))
    months = months.withColumn("place", F.row_number().over(Window.partitionBy("Rating_Type").orderBy("month")) - 1)
    pools = months.groupBy("Rating_Type").agg(F.sort_array(F.collect_list(F.struct("month", "games"))).alias("months"))
    placed = counts.join(months.select("Rating_Type", "month", "place"), ["Rating_Type", "month"])
    series = placed.groupBy("Rating_Type", "opening").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("chosen"))

    @F.pandas_udf(CUTS)
    def cuts(games: pd.Series, chosen: pd.Series) -> pd.Series:
        return pd.Series([cut_months(list(n), list(k), cut_cost) for n, k in zip(games, chosen)])

    joined = series.join(F.broadcast(pools), "Rating_Type")  # one row per rating pool
    filled = F.transform("months", lambda _, place: F.coalesce(F.try_element_at("chosen", place), F.lit(0).cast("bigint")))
    found = joined.select("Rating_Type", "opening", "months", F.inline(cuts(F.col("months.games"), filled)))
    return found.select("Rating_Type", "opening", F.get("months.month", F.col("at")).alias("month"), "share_before", "share_after")
