"""Annotated moves, evaluation loss, merged copies and reconciliation on small worked cases."""

from __future__ import annotations

import tempfile

import pytest

from knightline.operators import copies, plies
from knightline.plans import catalog, jobs
from knightline.sources import store
from tests.compare import multiset, rows_of

FILLER = " ".join(["Nf3 Nf6 Ng1 Ng8"] * 3)


def _record(movetext: str, white: str = "Ann", time: str | None = "300+0", **tags: str) -> str:
    """A made-up game for the test."""
    head = {"Event": "Club", "White": white, "Black": "Bo", "Result": "1-0", "UTCDate": "2025.03.04", **tags}
    if time:
        head["TimeControl"] = time
    return "".join(f'[{k} "{v}"]\n' for k, v in head.items()) + "\n" + movetext + "\n\n"


def _records(spark, *rows):
    return spark.createDataFrame(list(rows), "record_id long, archive string, pgn string")


@pytest.mark.parametrize(
    "movetext, expected",
    [
        ("1. e4 { [%eval 0.17] [%clk 0:03:00] } 1... e5", [("e4", 180.0, 0.17, None), ("e5", None, None, None)]),
        ("{ [%clk 0:09:00] } 1. e4 e5", [("e4", None, None, None), ("e5", None, None, None)]),
        ("1. e4 {[%eval #-3]} ( 1. d4 {[%eval 2.0]} ) {[%clk 1:00:01.5]} e5", [("e4", 3601.5, None, -3), ("e5", None, None, None)]),
        ("1. e4 {a ( b [%eval 0.5]} {[%eval -1]} 1...e5 {) [%clk soon]}", [("e4", None, -1.0, None), ("e5", None, None, None)]),
        ("1. e4{[%eval #2]}e5 $1 {\n[%eval\n1.25] }", [("e4", None, None, 2), ("e5", None, 1.25, None)]),
    ],
)
def test_notes_belong_to_their_move(spark, movetext, expected):
    table = plies.move_table(_records(spark, (1, "a", _record(f"{movetext} {FILLER} 1-0"))))
    rows = [tuple(r)[1:] for r in table.orderBy("ply").collect()]
    assert [r[1:] for r in rows[:2]] == expected
    assert [r[0] for r in rows] == list(range(1, 15))


def test_move_table_holds_the_mainline_moves(spark, sf001):
    kept = catalog.curate_games(spark, sf001).select("record_id")
    moves = catalog.extract_mainline_moves(spark, sf001).join(kept, "record_id").selectExpr("record_id", "posexplode(Moves) as (pos, move)")
    table = catalog.build_move_table(spark, sf001)
    wanted = rows_of(moves.selectExpr("record_id", "pos + 1 as ply", "move"))
    assert multiset(rows_of(table), ["record_id", "ply", "move"]) == multiset(wanted, ["record_id", "ply", "move"])


def test_loss_counts_against_the_mover(spark):
    text = "1. e4 {[%eval 0.5]} e5 {[%eval 1.5]} 2. d4 {[%eval -20]} d5 {[%eval #4]} 3. c4 c5 {[%eval 0]} " + FILLER
    records = _records(spark, (1, "a", _record(text, WhiteElo="1650", BlackElo="1450")))
    rows = {r["band"]: r for r in plies.move_loss_by_rating(plies.annotated_moves(records)).collect()}
    assert (rows[1600]["games"], rows[1600]["moves"], rows[1600]["avg_loss"]) == (1, 1, 11.5)
    assert (rows[1400]["games"], rows[1400]["moves"], rows[1400]["avg_loss"]) == (1, 2, (1.0 + 20.0) / 2)


def test_copies_fill_each_others_gaps(spark):
    records = _records(
        spark,
        (7, "b/x.pgn", _record("1. e4 e5 " + FILLER, time="300+0", ECO="C20")),
        (3, "a/y.pgn", _record("1.e4 {x} e5 " + FILLER, white=" ANN ", time=None)),
        (3, "a/y.pgn", _record("1.e4 {x} e5 " + FILLER, white=" ANN ", time=None)),
        (9, "a/y.pgn", _record("1. d4 d5 " + FILLER, time=None)),
    )
    (game,) = copies.merge_game_copies(records).collect()
    assert (game["game_id"], game["copies"], game["archives"]) == (3, 2, ["a/y.pgn", "b/x.pgn"])
    assert (game["White_Player"], game["Time_Control"], game["ECO"], game["year"], game["month"]) == (" ANN ", "5+0", "C20", "2025", "03")


def test_reconciliation_accounts_for_every_row(spark, sf001):
    games = catalog.curate_games(spark, sf001).drop("record_id")
    known = games.filter("month <> '05' or month is null")
    stored = known.unionAll(known.filter("Rating_Type = 'otb'")).unionAll(games.limit(1).selectExpr("'made up' as Event", "* except (Event)"))
    path = tempfile.mkdtemp(prefix="knightline-missing-") + "/games"
    rows = jobs.reconcile_stored_games(games, stored, path).collect()
    assert all(r["stored"] == r["expected"] - r["missing"] + r["doubled"] + r["unexplained"] for r in rows)
    assert sum(r["unexplained"] for r in rows) == 1
    assert sum(r["doubled"] for r in rows) == known.filter("Rating_Type = 'otb'").count() > 0
    missing = games.filter("month = '05'")
    assert multiset(rows_of(store.read_games(spark, path)), games.columns) == multiset(rows_of(missing), games.columns) != []
