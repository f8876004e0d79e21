"""Players' ratings, sittings, openings and names against plain versions, on stored and on made-up games."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import defaultdict

import pytest

from knightline.operators import earlier_ratings, identities, player_games, trend_breaks
from knightline.operators.curate import curate_games
from knightline.plans import studies
from knightline.schema import STORED_SCHEMA
from knightline.sources import player_lookup, store, tables
from tests.conftest import data_root

SCORES = {"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}


def _moment(game):
    """Start of a game: (moment, whether its time is known), or None without a valid date."""
    clock = game["UTC_Time"] if re.fullmatch("([01][0-9]|2[0-3])(:[0-5][0-9]){2}", game["UTC_Time"] or "") else None
    try:
        return dt.datetime.strptime(f"{game['UTC_Date']} {clock or '00:00:00'}", "%Y.%m.%d %H:%M:%S"), clock is not None
    except ValueError:
        return None


def _made_up_games(spark, seed, count, days=3):
    """Games of few players in few days, with gaps and ties of every kind."""
    rnd = random.Random(seed)
    start = dt.datetime(2026, 1, 30, 22)
    rows = []
    for _ in range(count):
        at = start + dt.timedelta(seconds=rnd.choice([60, 3599, 3600]) * rnd.randint(0, days * 24))
        date = rnd.choice([at.strftime("%Y.%m.%d")] * 20 + [None, "2026.??.??", "2026.02.30"])
        white, black = rnd.choices(["a", "b", "c", "d", "e", "f", ""], k=2)
        rows.append(
            ("e", date, rnd.choice([at.strftime("%H:%M:%S")] * 20 + [None, "25:00:00"]), "3+0", white, black)
            + tuple(rnd.choice([None, rnd.randint(1000, 1400)]) for _ in range(2))
            + (rnd.choice([*SCORES, "*"]), ["e4"], 1, rnd.choice(["A00", "A01x", "B10", "B20", "C30", "C3", None]), None)
            + (rnd.choice(["lichess", "lichess", "online", "otb"]), None, None)
        )
    return spark.createDataFrame(rows + rows[:5], STORED_SCHEMA)


def _tables(spark):
    yield _made_up_games(spark, 1, 400)
    for folder in ("sf0.01", "odd"):
        yield tables.game_store(spark, os.path.join(data_root(), folder))


def test_missing_ratings_come_from_the_latest_earlier_game(spark, tmp_path):
    for k, folder in enumerate(("sf0.01", None)):
        if folder:
            games = curate_games(tables.records(spark, os.path.join(data_root(), folder)), date_fallback=True)
        else:
            games = _made_up_games(spark, 2, 500).selectExpr("monotonically_increasing_id() record_id", "*")
        found = {r["record_id"]: r for r in studies.fill_missing_ratings(games, str(tmp_path / str(k))).collect()}
        rows = games.collect()
        known = defaultdict(list)
        for game in rows:
            for colour in ("White", "Black"):
                if _moment(game) and game[f"{colour}_Elo"] is not None:
                    known[game["Rating_Type"], game[f"{colour}_Player"]].append((_moment(game)[0], game[f"{colour}_Elo"]))
        for game in rows:
            for colour in ("White", "Black"):
                expected = game[f"{colour}_Elo"], None
                name = game[f"{colour}_Player"]
                if expected[0] is None and _moment(game) and name:
                    earlier = [entry for entry in known[game["Rating_Type"], name] if entry[0] < _moment(game)[0]]
                    expected = max(earlier, default=(None, None))[::-1]
                row = found[game["record_id"]]
                assert (row[f"{colour.lower()}_rating"], row[f"{colour.lower()}_from"]) == expected
        written = store.read_games(spark, str(tmp_path / str(k)))
        assert len(rows) == len(found) == written.count()
        assert written.where("White_Elo is null").count() == sum(r["white_rating"] is None for r in found.values())


def test_sittings_end_after_an_hour_without_a_game(spark):
    for games in _tables(spark):
        starts = defaultdict(list)
        for game in {tuple(r): r for r in map(lambda r: r, games.selectExpr("* except (Moves)", "to_json(struct(Moves)) Moves").collect())}.values():
            at = _moment(game)
            if game["Rating_Type"] != "otb" and game["Result"] in SCORES and at and at[1] and game["White_Player"] != game["Black_Player"]:
                score = SCORES[game["Result"]]
                for name, points in ((game["White_Player"], score), (game["Black_Player"], 1 - score)):
                    if name:
                        starts[game["Rating_Type"], name].append((at[0], points))
        expected = set()
        for who, played in starts.items():
            played.sort()
            breaks = [k for k in range(1, len(played)) if played[k][0] - played[k - 1][0] >= dt.timedelta(hours=1)]
            for a, b in zip([0, *breaks], [*breaks, len(played)]):
                own = played[a:b]
                middle = own[0][0] + (own[-1][0] - own[0][0]) / 2
                early, late = ([points for at, points in own if (at < middle) == side] for side in (True, False))
                lasted = own[0][0] < own[-1][0]
                means = [round(sum(part) / len(part), 9) if lasted else None for part in (early or [0], late)]
                expected.add((*who, own[0][0], own[-1][0], len(own), sum(points for _, points in own), *means))
        found = player_games.online_playing_sessions(games).collect()
        assert {(*tuple(r)[:6], *(None if v is None else round(v, 9) for v in tuple(r)[6:])) for r in found} == expected


def test_preparation_adds_up(spark):
    for games in _tables(spark):
        expected = defaultdict(lambda: [0, 0.0, 0, 0.0, 0.0, None])
        for game in games.distinct().collect():
            white, black = game["White_Player"], game["Black_Player"]
            if len(game["ECO"] or "") < 3 or game["Result"] not in SCORES or white == black:
                continue
            for name, colour, score, own, other in (
                (white, "white", SCORES[game["Result"]], game["White_Elo"], game["Black_Elo"]),
                (black, "black", 1 - SCORES[game["Result"]], game["Black_Elo"], game["White_Elo"]),
            ):
                entry = expected[game["Rating_Type"], name, colour, game["ECO"][:3]]
                entry[0] += 1
                entry[1] += score
                if own is not None and other is not None:
                    entry[2] += 1
                    entry[3] += score
                    entry[4] += 1 / (1 + 10 ** ((other - own) / 400))
                day = _moment(game)[0].date() if _moment(game) else None
                entry[5] = max(filter(None, (entry[5], day)), default=None)
        found = {tuple(r)[:4]: tuple(r)[4:] for r in player_games.opponent_preparation(games).collect()}
        assert found.keys() == {key for key in expected if key[1]}
        assert all(found[key] == pytest.approx(tuple(expected[key])) if expected[key][5] is None else found[key][:5] == pytest.approx(tuple(expected[key][:5])) and found[key][5] == expected[key][5] for key in found)


@pytest.mark.parametrize("least_players, least_share", [(2, 0.0), (3, 0.5)])
def test_repertoires_match_all_sequences(spark, least_players, least_share):
    games = _made_up_games(spark, 5, 60)
    taken = defaultdict(dict)
    for game in games.collect():
        at = _moment(game)
        if len(game["ECO"] or "") >= 3 and at and at[1]:
            for name in {game["White_Player"], game["Black_Player"]} - {""}:
                own = taken[game["Rating_Type"], name]
                own[game["ECO"][:3]] = min(own.get(game["ECO"][:3], at[0]), at[0])
    expected = {}
    for pool in {pool for pool, _ in taken}:
        players = [own for (where, _), own in taken.items() if where == pool]
        openings = sorted(set().union(*players))
        for length in range(1, len(openings) + 1):
            for chosen in itertools.permutations(openings, length):
                count = sum(all(o in own for o in chosen) and all(own[a] < own[b] for a, b in zip(chosen, chosen[1:])) for own in players)
                if count >= max(least_players, least_share * len(players)):
                    expected[pool, " ".join(chosen), length] = count
    found = player_games.repertoire_sequences(games, least_players, least_share).collect()
    assert {tuple(r)[:3]: r["players"] for r in found} == expected and max(key[2] for key in expected) > 1


def test_cuts_are_the_cheapest_of_all():
    rnd = random.Random(3)
    for _ in range(60):
        games = [rnd.choice([5, 40, 200]) for _ in range(rnd.randint(1, 8))]
        chosen = [rnd.randint(0, n) if rnd.random() < 0.3 else n // 5 for n in games]
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(games)), k) for k in range(len(games))):
            edges = [0, *cuts, len(games)]
            cost = sum(trend_breaks.run_cost(sum(games[a:b]), sum(chosen[a:b])) for a, b in zip(edges, edges[1:]))
            ways.append((round(cost + 10 * len(cuts), 6), len(cuts), cuts))
        found = trend_breaks.cut_months(games, chosen, 10)
        assert tuple(at for at, *_ in found) == min(ways)[2]


def test_planted_trends_are_found_and_flat_openings_left_alone(spark):
    rows = []
    for month in range(1, 13):
        for k in range(200):
            opening = "B00" if k < (20 if month < 7 else 80) else "C00" if k < 100 else "D00"
            rows.append((f"e{k}", f"2025.{month:02}.01", None, "3+0", "a", "b", None, None, "1-0", ["e4"], 1, opening, None, "lichess", None, None))
    found = trend_breaks.opening_trend_breaks(spark.createDataFrame(rows, STORED_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("lichess", "B00", "2025.07", 0.1, 0.4), ("lichess", "C00", "2025.07", 0.4, 0.1)]


def test_names_that_mean_one_player_are_linked(spark):
    # Made-up names.
    same = [["Kalov, Miten", "Miten Kalov", "KALOV,  Mitén", "Kalov, M", "kalov, m."], ["Van Dorp, Jan", "Jan Van Dorp", "van dorp, j"], ["Orwes, Ada", "Ada Orwes"], ["Orwes, Ana"], ["Orwes, A"], ["solo"]]
    names = [name for group in same for name in group]
    rows = [("e", None, None, "3+0", name, "", None, None, "1-0", ["e4"], 1, None, None, "otb", None, None) for name in names]
    found = {r["name"]: r for r in identities.link_player_identities(spark.createDataFrame(rows, STORED_SCHEMA)).collect()}
    for (i, a), (j, b) in itertools.combinations([(k, name) for k, group in enumerate(same) for name in group], 2):
        assert (found[a]["identity"] == found[b]["identity"]) == (i == j), (a, b)
    assert found[""]["identity"] is None and found[""]["games"] == len(names)


def _rows_read(df):
    """Rows that the scan of a collected DataFrame gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookups_read_only_what_may_hold_the_name(spark, tmp_path):
    games = tables.game_store(spark, os.path.join(data_root(), "sf0.1"))
    path = str(tmp_path / "lookup")
    whole = studies.build_player_lookup(games, path)
    assert whole.count() == 2 * games.count()
    name = games.groupBy("White_Player").count().orderBy("count").first()["White_Player"]
    own = player_lookup.games_of_player(spark, path, name)
    expected = games.where((games.White_Player == name) | (games.Black_Player == name))
    assert own.count() == expected.where(games.White_Player != games.Black_Player).count() + 2 * expected.where(games.White_Player == games.Black_Player).count()
    for unknown in ("Nobody, At All", name[:-1] + "\x01"):
        assert _rows_read(player_lookup.games_of_player(spark, path, unknown)) == 0
