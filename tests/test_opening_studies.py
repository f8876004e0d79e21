"""Missing openings, opening effects and positions, against plain versions on small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from knightline.operators import missing_openings, opening_effect, positions
from knightline.plans import studies
from knightline.sources import store, tables
from tests.conftest import data_root

CODED = "record_id bigint, ECO string, Moves array<string>"


def _opening_games(seed, count):
    """Made-up games whose first moves decide the opening, some without a usable code, some repeating a whole game."""
    rnd = random.Random(seed)
    rows = []
    for k in range(count):
        moves = [rnd.choice("abc"[: 1 + rnd.randint(1, 2)]) for _ in range(rnd.randint(0, 40))] if rnd.random() < 0.8 else ["a"] * 30
        family = "ABCDE"[sum(map(ord, moves[:3])) % 5]
        code = rnd.choice([None, "", "?", "F00", "b12"]) if rnd.random() < 0.2 else f"{family}{len(moves[:3])}{rnd.randint(0, 1)}k"
        rows.append((k, code, moves))
    return rows


def _plain_inference(rows, min_games):
    coded = [(eco[:3], moves) for _, eco, moves in rows if re.match("[A-E][0-9]{2}", eco or "")]
    found = {}
    for record, eco, moves in rows:
        if re.match("[A-E][0-9]{2}", eco or ""):
            continue
        sharing, plies = coded, 0
        while plies < len(moves):
            closer = [game for game in sharing if game[1][: plies + 1] == moves[: plies + 1]]
            if len(closer) < min_games:
                break
            sharing, plies = closer, plies + 1
        counts = Counter(opening for opening, _ in sharing)
        best = min(counts, key=lambda opening: (-counts[opening], opening), default=None)
        found[record] = (best, plies, len(sharing), counts[best] / len(sharing) if sharing else None)
    return found


@pytest.mark.parametrize("min_games", [1, 5, 10_000])
def test_missing_openings_match_a_plain_search(spark, min_games):
    rows = _opening_games(min_games, 400)
    found = missing_openings.infer_missing_openings(spark.createDataFrame(rows, CODED), min_games, first_plies=3).collect()
    assert {r["record_id"]: tuple(r)[1:] for r in found} == _plain_inference(rows, min_games)


def test_no_coded_games(spark):
    found = missing_openings.infer_missing_openings(spark.createDataFrame([(1, None, ["e4"]), (2, "?", [])], CODED)).collect()
    assert sorted(map(tuple, found)) == [(1, None, 0, 0, None), (2, None, 0, 0, None)]


def test_hidden_codes_are_found_again(spark):
    lines = {f"{letter}{k}0": [letter, str(k), "x", "y"] for letter in "ABCDE" for k in range(4)}
    rows = [(k, code, moves + [str(k)]) for k, (code, moves) in enumerate(list(lines.items()) * 30)]
    report = missing_openings.hidden_opening_recovery(spark.createDataFrame(rows, CODED)).first()
    assert report["hidden"] > 30 and report["share"] == 1.0


def test_filled_games_are_written(spark, tmp_path):
    games = tables.game_store(spark, os.path.join(data_root(), "sf0.001")).selectExpr("monotonically_increasing_id() record_id", "*")
    inferred = {r["record_id"]: r["opening"] for r in studies.fill_missing_openings(games, str(tmp_path)).collect()}
    written = store.read_games(spark, f"{tmp_path}/games").collect()
    assert len(written) == games.count() and inferred
    assert sum(not re.match("[A-E][0-9]{2}", r["ECO"] or "") for r in written) == 0
    assert spark.read.parquet(f"{tmp_path}/recovery").first()["hidden"] > 0


def _dense_fit(rows):
    """The least-squares solution with one column per opening and player."""
    openings = sorted({r["ECO"][:3] for r in rows})
    names = sorted({r[side] for r in rows for side in ("White_Player", "Black_Player")})
    table, score = np.zeros((len(rows) + len(names), len(openings) + len(names))), np.zeros(len(rows) + len(names))
    for k, r in enumerate(rows):
        table[k, openings.index(r["ECO"][:3])] = 1
        table[k, len(openings) + names.index(r["White_Player"])] = 1
        table[k, len(openings) + names.index(r["Black_Player"])] = -1
        score[k] = {"1-0": 1, "0-1": 0, "1/2-1/2": 0.5}[r["Result"]]
    table[len(rows) :, len(openings) :] = np.eye(len(names))
    return dict(zip(openings, np.linalg.lstsq(table, score, rcond=None)[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_opening_effects_match_a_dense_fit(spark, folder):
    games = tables.game_store(spark, os.path.join(data_root(), folder))
    found = opening_effect.opening_effect_on_score(games).collect()
    rows = [r for r in games.distinct().collect() if len(r["ECO"] or "") >= 3 and r["Result"] in ("1-0", "0-1", "1/2-1/2")]
    rows = [r for r in rows if r["White_Player"] != r["Black_Player"]]
    expected = {}
    for pool in {r["Rating_Type"] for r in rows}:
        expected |= {(pool, opening): value for opening, value in _dense_fit([r for r in rows if r["Rating_Type"] == pool]).items()}
    assert {(r["Rating_Type"], r["opening"]) for r in found} == expected.keys()
    assert max(abs(r["adjusted_score"] - expected[r["Rating_Type"], r["opening"]]) for r in found) < 2e-5
    assert sum(r["games"] for r in found) == len(rows)


def test_a_fit_that_does_not_settle_fails(spark, monkeypatch):
    monkeypatch.setattr(opening_effect, "MOST_STEPS", 1)
    with pytest.raises(ArithmeticError):
        opening_effect.opening_effect_on_score(tables.game_store(spark, os.path.join(data_root(), "sf0.001")))
