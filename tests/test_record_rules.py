"""Worked cases of the record rules: what each tag, move list and time control is read as."""

from __future__ import annotations

import pytest

from knightline.functions.timecontrol import normalize_time_control
from knightline.operators import curate
from pyspark.sql import functions as F

ELEVEN = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1"


def record(tags: str = "", moves: str = f"{ELEVEN} 1-0", **replaced: str | None) -> str:
    """A complete online game; ``replaced`` changes tags, None leaves one out."""
    usual = {"Event": "Rated game", "White": "ann", "Black": "bob", "Result": "1-0", "UTCDate": "2025.03.04", "TimeControl": "180+2"}
    lines = [f'[{name} "{value}"]' for name, value in {**usual, **replaced}.items() if value is not None]
    return "\n".join([*lines, *filter(None, [tags]), "", moves, ""])


def _parsed(spark, cases: list[str], **options) -> list[dict]:
    records = spark.createDataFrame(list(enumerate(cases)), "record_id bigint, pgn string")
    games = curate.add_year_month(curate.project_games(records, **options))
    return [row.asDict() for row in games.withColumn("status", curate.curation_status(games)).orderBy("record_id").collect()]


def test_tags(spark):
    cases = {
        '[Event "A \\"b\\" c"]': {"Event": "A \\"},
        '[Event "first"]\r\n[Event "second"]\r\n': {"Event": "second"},
        '[Event ""]\n[Site]\n[ECO B12]': {"Event": "", "Site]": None, "ECO": None},
        '﻿[Event "x"]\nplain text "y"': {"Event": "x"},
        "no tags": {},
    }
    records = spark.createDataFrame(list(enumerate(cases)), "record_id bigint, pgn string")
    rows = curate.with_tags(records).orderBy("record_id").collect()
    assert [dict(row["_tags"]) for row in rows] == list(cases.values())


MOVES = {
    "1. e4 { [%clk 0:03:00] } e5 2. Nf3 1-0": (["e4", "e5", "Nf3"], ["e4", "e5", "Nf3"]),
    "1. e4 $1 (1. d4 d5) 1... e5 *": (["e4", "$1", "(1.", "d4", "d5)", "e5"], ["e4", "e5"]),
    "1.e4 c5 2.0-0 Nc6 1/2-1/2": (["c5", "Nc6"], ["e4", "c5", "O-O", "Nc6"]),
    "1. e4{a}e5\n2. Nf3": (["e4e5", "Nf3"], ["e4", "e5", "Nf3"]),
    "*": ([], []),
}


def test_moves(spark):
    cases = [record(moves=moves) for moves in MOVES]
    for mainline in (False, True):
        found = [row["Moves"] for row in _parsed(spark, cases, mainline_only=mainline)]
        assert found == [expected[mainline] for expected in MOVES.values()]


TIME_CONTROLS = [
    # as written, by default, base in minutes
    ("180+2", "3+2", "180+2"),
    ("90+30", "1+30", "90+30"),
    ("600", "10+0", "10+0"),
    ("40/6000:1800", "100+0", "100+0"),
    ("40/x", None, None),
    ("45 minutes", "45+0", "45+0"),
    ("3 Min 10 sec", "3+10", "3+10"),
    ("180+", None, None),
    ("75 D5", None, None),
    ("-", None, None),
    ("?", None, None),
    ("", None, None),
    (None, None, None),
]


def test_time_controls(spark):
    rows = spark.createDataFrame([(k, raw) for k, (raw, *_) in enumerate(TIME_CONTROLS)], "k int, raw string")
    found = rows.select("k", normalize_time_control(F.col("raw")), normalize_time_control(F.col("raw"), "minutes")).orderBy("k")
    assert [tuple(row)[1:] for row in found.collect()] == [case[1:] for case in TIME_CONTROLS]


def test_rating_pools(spark):
    cases = [
        (record(), "otb", "otb"),
        (record(Event="Titled ONLINE cup"), "online", "online"),
        (record(Site="https://LiChess.org/x", Event="online"), "lichess", "lichess"),
        (record(moves="1. e4 { [%clk 0:01:00] } e5"), "lichess", "otb"),
    ]
    for place, clock in ((1, True), (2, False)):
        rows = _parsed(spark, [case[0] for case in cases], clock_means_lichess=clock)
        assert [row["Rating_Type"] for row in rows] == [case[place] for case in cases]


def test_ratings_and_status(spark):
    low, high = "-5", "2147483647"
    cases = [
        (record(), (None, None), "kept"),
        (record(WhiteElo="1500", BlackElo=" 1799 "), (1500, 1799), "kept"),
        (record(WhiteElo="1500", BlackElo="1800"), (1500, 1800), "rating_gap"),
        (record(WhiteElo=high, BlackElo=low), (2147483647, -5), "rating_gap"),
        (record(WhiteElo="-2147483648", BlackElo=high), (-2147483648, 2147483647), "rating_gap"),
        (record(WhiteElo="2147483648", BlackElo="2100.0"), (None, None), "kept"),
        (record(moves="1. e4 e5 1-0"), (None, None), "short"),
        (record(moves="*"), (None, None), "incomplete"),
        (record(Black=None), (None, None), "incomplete"),
        (record(Black=""), (None, None), "kept"),
        (record(TimeControl="-"), (None, None), "incomplete"),
    ]
    rows = _parsed(spark, [case[0] for case in cases])
    assert [((row["White_Elo"], row["Black_Elo"]), row["status"]) for row in rows] == [case[1:] for case in cases]


@pytest.mark.parametrize("fallback", [False, True])
def test_dates(spark, fallback):
    cases = [record(), record(UTCDate=None, Date="2024.??.??"), record(UTCDate="2025"), record(UTCDate="")]
    expected = [("2025.03.04", "2025", "03"), ("2024.??.??", "2024", "??") if fallback else (None, None, None), ("2025", "2025", None), ("", "", None)]
    rows = _parsed(spark, cases, date_fallback=fallback)
    assert [(row["UTC_Date"], row["year"], row["month"]) for row in rows] == expected
