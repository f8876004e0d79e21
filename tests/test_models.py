"""Fitted models cover every player and end at the fit they converge to; samples do not depend on file splits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from knightline import session
from knightline.operators.opening_effect import opening_effect_on_score
from knightline.operators.openings import RESULTS
from knightline.plans import catalog

SCORES = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}


def _games(spark, folder):
    return catalog.read_games(spark, folder).distinct().collect()


def test_strengths_are_the_converged_fit(spark, sf001):
    pools: dict[str, list] = {}
    for g in _games(spark, sf001):
        if g["Result"] in RESULTS and g["White_Player"] != g["Black_Player"]:
            pools.setdefault(g["Rating_Type"], []).append((g["White_Player"], g["Black_Player"], SCORES[g["Result"]]))
    expected = {}
    for pool, games in pools.items():
        names = sorted({name for game in games for name in game[:2]})
        place = {name: k for k, name in enumerate(names)}
        white, black = (np.array([place[g[side]] for g in games]) for side in (0, 1))
        score, size = np.array([g[2] for g in games]), len(names)
        wins = np.bincount(white, score, size) + np.bincount(black, 1 - score, size)
        s = np.ones(size)
        for _ in range(3000):
            share = 1 / (s[white] + s[black])
            s = (wins + 1) / (np.bincount(white, share, size) + np.bincount(black, share, size) + 2 / (s + 1))
            s /= np.exp(np.log(s).mean())
        expected |= {(pool, name): 1500 + 400 * math.log10(s[k]) for name, k in place.items()}
    got = {(r["Rating_Type"], r["player"]): r["rating"] for r in catalog.player_strength_fit(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[key] - expected[key]) for key in got) < 2


def test_every_player_with_an_opening_has_a_cluster(spark, sf001):
    players = set()
    for g in _games(spark, sf001):
        if g["ECO"] and g["ECO"][0] in "ABCDE" and g["ECO"][1:2].isdigit():
            players |= {(g["Rating_Type"], g["White_Player"]), (g["Rating_Type"], g["Black_Player"])}
    rows = catalog.player_opening_clusters(spark, sf001).collect()
    assert len(rows) == len(players) and {(r["Rating_Type"], r["player"]) for r in rows} == players
    assert all(r["style"] and 0 <= r["cluster"] < 4 for r in rows)


def test_samples_do_not_depend_on_splits(spark, sf001):
    drawn = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(map(str, catalog.sample_games_by_pool(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1] and drawn[0]


def test_lookups_return_matching_rows(spark, sf001):
    stored = list(map(str, catalog.read_games(spark, sf001).collect()))
    rules = {
        "find_long_games": lambda g: g["Move_Count"] > 100,
        "find_white_rated_above": lambda g: g["White_Elo"] > 2000,
        "find_black_rated_below": lambda g: g["Black_Elo"] < 2000,
        "find_by_rating_type": lambda g: g["Rating_Type"] == "otb",
        "find_with_time_control": lambda g: g["Time_Control"] is not None,
        "preview_games": lambda g: True,
    }
    for name, fits in rules.items():
        rows = getattr(catalog, name)(spark, sf001).collect()
        assert len(rows) == 5 and all(map(fits, rows)) and all(str(row) in stored for row in rows), name


def test_dated_games_without_a_year_are_found(spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    lost = catalog.read_games(spark, folder).where("UTC_Date is not null and (year is null or month is null)").collect()
    assert lost
    for g in lost[:3]:
        found = catalog.find_by_players_and_date(spark, folder, g["White_Player"], g["Black_Player"], g["UTC_Date"]).collect()
        assert [(r["White_Player"], r["Black_Player"], r["UTC_Date"]) for r in found] == [(g["White_Player"], g["Black_Player"], g["UTC_Date"])]


@pytest.mark.parametrize("fit", [opening_effect_on_score])
def test_large_fits_send_no_tables_through_the_driver(spark, monkeypatch, fit):
    """With shuffled joins a fit gives the same values, and asks for no broadcast of what grows with the players."""
    # Made-up results of four players.
    rows = [("otb", "abcd"[k % 4], "abcd"[(k // 4) % 4], ("1-0", "0-1", "1/2-1/2")[k % 3], f"B0{k % 2}", k) for k in range(40)]
    games = spark.createDataFrame(rows, "Rating_Type string, White_Player string, Black_Player string, Result string, ECO string, Move_Count int")
    games = games.withColumn("Moves", F.array(F.lit("e4")))
    small = {tuple(r)[:2]: tuple(r)[-1] for r in fit(games).collect()}
    asked = []
    monkeypatch.setattr(session, "STEP_BROADCAST_ROWS", 0)
    monkeypatch.setattr(session.F, "broadcast", lambda df: (asked.append(df.columns), df)[1])
    large = {tuple(r)[:2]: tuple(r)[-1] for r in fit(games).collect()}
    assert large == pytest.approx(small) and len(small) in (2, 4)
    assert all("mean" in columns for columns in asked)
    joined = spark.range(9).join(session.step_side(spark.range(9), 1), "id")
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
