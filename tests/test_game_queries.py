"""Queries over records and stored games, checked against plain-Python versions and error bounds."""

from __future__ import annotations

import re
import unicodedata
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from knightline.operators import curate, export, openings
from knightline.plans import catalog
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _distinct_records(folder):
    return {r["record_id"]: r for r in _table(folder, "pgn_records")}


def _expected_pgn(g):
    def tag(name, value):
        return f'[{name} "{value}"]'

    lines = [
        tag("Event", g["Event"] if g["Event"] is not None else "?"),
        tag("Site", "?"),
        tag("Date", g["UTC_Date"] if g["UTC_Date"] is not None else "????.??.??"),
        tag("Round", g["Round"] if g["Round"] is not None else "?"),
        tag("White", g["White_Player"] if g["White_Player"] is not None else "?"),
        tag("Black", g["Black_Player"] if g["Black_Player"] is not None else "?"),
        tag("Result", g["Result"] if g["Result"] is not None else "*"),
    ]
    if g["White_Elo"] is not None:
        lines.append(tag("WhiteElo", g["White_Elo"]))
    if g["Black_Elo"] is not None:
        lines.append(tag("BlackElo", g["Black_Elo"]))
    if g["ECO"]:
        lines.append(tag("ECO", g["ECO"]))
    if g["Time_Control"]:
        lines.append(tag("TimeControl", g["Time_Control"]))
    result = g["Result"] if g["Result"] is not None else "*"
    parts = []
    for i, m in enumerate(g["Moves"]):
        parts.append(f"{i // 2 + 1}. {m}" if i % 2 == 0 else m)
    movetext = " ".join(parts) + " " + result if parts else result
    return "\n".join(lines + ["", movetext])


def test_export_pgn(spark, folder):
    got = Counter(r["pgn"] for r in catalog.export_pgn(spark, folder).collect())
    assert got == Counter(_expected_pgn(g) for g in _table(folder, "game_store"))


def _year_month(date):
    year, month, *_ = [*(date or "").split("."), None]
    return (year, month) if date is not None else (None, None)


def test_export_roundtrip_law(spark, folder):
    games = catalog.read_games(spark, folder)
    numbered = games.withColumn("record_id", F.monotonically_increasing_id()).cache()
    joined = numbered.withColumn("pgn", export.roundtrip_pgn_text())
    back = curate.curate_games(joined.select("record_id", "pgn"), dedupe_key=None)
    originals = {r["record_id"]: r for r in joined.collect()}
    curated = {r["record_id"]: r for r in back.collect()}
    for rid, orig in originals.items():
        online = "online" in (orig["Event"] or "").lower()
        pool_follows = orig["Rating_Type"] == "lichess" or (orig["Rating_Type"] == "online") == online
        consistent = pool_follows and (orig["year"], orig["month"]) == _year_month(orig["UTC_Date"])
        passes = consistent and (
            orig["Time_Control"] is not None and orig["White_Player"] is not None and orig["Black_Player"] is not None
            and orig["Result"] is not None and orig["Move_Count"] > 10
            and (orig["White_Elo"] is None or orig["Black_Elo"] is None or abs(orig["White_Elo"] - orig["Black_Elo"]) < 300)
        )
        if not passes:
            continue
        assert rid in curated, rid
        for col in ("Event", "UTC_Date", "UTC_Time", "Time_Control", "White_Player", "Black_Player", "White_Elo",
                    "Black_Elo", "Result", "Move_Count", "ECO", "Round", "Rating_Type", "year", "month"):
            assert curated[rid][col] == orig[col], (col, curated[rid][col], orig[col])
        assert list(curated[rid]["Moves"]) == list(orig["Moves"])


def test_trim_to_byte_budget(spark, folder):
    recs = _distinct_records(folder)
    per = defaultdict(list)
    for r in recs.values():
        per[r["archive"]].append(r)
    expected = {}
    for archive, rs in per.items():
        rs.sort(key=lambda r: r["byte_offset"])
        stored = sum(len(r["pgn"].encode()) for r in rs)
        stem = archive.rsplit("/", 1)[-1][: -len(".pgn")] if archive.endswith(".pgn") else archive
        trimmed = stored > 1_000_000 and not stem.endswith("_reduced")
        total = 0
        for r in rs:
            total += len(r["pgn"].replace("\r", "").encode())
            if trimmed and total > 1_000_000:
                break
            expected[r["record_id"]] = total
    got = {r["record_id"]: r["cum_bytes"] for r in catalog.trim_to_byte_budget(spark, folder).collect()}
    assert got == expected


def test_cross_archive_duplicates(spark, folder):
    groups = defaultdict(set)
    recs = _distinct_records(folder)
    for rid, r in recs.items():
        text = r["pgn"].replace("\r", "")
        text = text[1:] if text.startswith("﻿") else text
        groups[text].add(rid)
    expected = {
        rid: (min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2 for rid in ids
    }
    got = {r["record_id"]: (r["first_record_id"], r["group_size"]) for r in catalog.cross_archive_duplicate_games(spark, folder).collect()}
    assert got == expected


def test_late_landed_records(spark, folder):
    import datetime as dt

    expected = {}
    for rid, r in _distinct_records(folder).items():
        dates = re.findall(r'^\[UTCDate "([^"\n]*)', r["pgn"], re.MULTILINE)
        d = dates[-1] if dates else None
        if d is None or not re.fullmatch(r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}", d):
            continue
        try:
            day = dt.datetime.strptime(d, "%Y.%m.%d").date()
        except ValueError:
            continue
        landed = r["landed_at"].astimezone(dt.timezone.utc)
        deadline = dt.datetime.combine(day + dt.timedelta(days=31), dt.time(), dt.timezone.utc)
        if landed > deadline:
            expected[rid] = (day, (landed.date() - day).days)
    got = {r["record_id"]: (r["game_date"], r["delay_days"]) for r in catalog.late_landed_records(spark, folder).collect()}
    assert got == expected


def test_player_name_variants(spark, folder):
    names = Counter()
    for g in _table(folder, "game_store"):
        for n in (g["White_Player"], g["Black_Player"]):
            if n:
                names[n] += 1
    keys = defaultdict(set)
    for n in names:
        keys[" ".join(unicodedata.normalize("NFKC", n).casefold().split())].add(n)
    expected = {(k, n, names[n]) for k, ns in keys.items() if len(ns) >= 2 for n in ns}
    got = {(r["name_key"], r["name"], r["games"]) for r in catalog.player_name_variants(spark, folder).collect()}
    assert got == expected


def test_approx_bounds(spark, folder):
    games = _table(folder, "game_store")
    exact = defaultdict(set)
    for g in games:
        for n in (g["White_Player"], g["Black_Player"]):
            if n:
                exact[(g["year"], g["month"])].add(n)
    months = {(g["year"], g["month"]) for g in games}
    got = {(r["year"], r["month"]): r["players"] for r in catalog.approx_distinct_players_by_month(spark, folder).collect()}
    assert set(got) == months
    for k in months:
        assert abs(got[k] - len(exact[k])) <= 0.05 * len(exact[k]) + 1e-9, k

    distinct = {tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in g.items()) for g in games}
    ratings = defaultdict(list)
    for g in map(dict, distinct):
        for e in (g["White_Elo"], g["Black_Elo"]):
            if e is not None:
                ratings[g["Rating_Type"]].append(e)
    for r in catalog.approx_rating_quantiles_by_pool(spark, folder).collect():
        vals = sorted(ratings[r["Rating_Type"]])
        assert r["n"] == len(vals)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            below = sum(x <= v for x in vals)
            assert (q - 0.01) * len(vals) <= below <= (q + 0.01) * len(vals) + 1, (q, v)

    counts = defaultdict(Counter)
    for g in games:
        if g["ECO"] and len(g["ECO"]) >= 3:
            counts[g["Rating_Type"]][g["ECO"][:3]] += 1
    top = {(r["Rating_Type"], r["opening"]): r["games_estimate"] for r in catalog.approx_top_openings(spark, folder).collect()}
    for pool, c in counts.items():
        n = sum(c.values())
        for opening, k in c.items():
            if k > 0.01 * n:
                assert (pool, opening) in top
            if k < 0.005 * n:
                assert (pool, opening) not in top
            if (pool, opening) in top:
                assert abs(top[(pool, opening)] - k) <= 0.001 * n


def test_sample_games_by_pool(spark, folder):
    games = _table(folder, "game_store")
    sizes = Counter(g["Rating_Type"] for g in games)
    first = catalog.sample_games_by_pool(spark, folder).collect()
    again = catalog.sample_games_by_pool(spark, folder).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    got = Counter(r["Rating_Type"] for r in first)
    for pool, n in sizes.items():
        assert abs(got[pool] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_result_model_matches_newton(spark, folder):
    games = {tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in g.items()) for g in _table(folder, "game_store")}
    data = defaultdict(list)
    for g in map(dict, games):
        if g["White_Elo"] is None or g["Black_Elo"] is None or g["Result"] not in ("1-0", "0-1", "1/2-1/2"):
            continue
        y = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}[g["Result"]]
        data[g["Rating_Type"]].append(((g["White_Elo"] - g["Black_Elo"]) / 100.0, y))
    got = {r["Rating_Type"]: r for r in catalog.result_model_from_ratings(spark, folder).collect()}
    assert set(got) == {p for p, rows in data.items() if len(rows) >= 100}
    for pool, row in got.items():
        d = np.array([x for x, _ in data[pool]])
        y = np.array([t for _, t in data[pool]])
        beta = np.zeros(2)
        X = np.column_stack([np.ones_like(d), d])
        for _ in range(100):
            p = 1 / (1 + np.exp(-X @ beta))
            beta += np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        assert row["rows"] == len(d)
        assert abs(row["a"] - beta[0]) < 1e-5 and abs(row["b"] - beta[1]) < 1e-5


def test_export_player_games_order(spark, folder):
    games = _table(folder, "game_store")
    rows = catalog.export_player_games(spark, folder).collect()
    assert [r["ordinal"] for r in sorted(rows, key=lambda r: r["ordinal"])] == list(range(1, len(rows) + 1))


def test_period_elo_ratings_match_replay(spark, folder):
    games = {tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in g.items()) for g in _table(folder, "game_store")}
    by_period = defaultdict(list)
    for g in map(dict, games):
        if not re.match(r"[0-9]{4}\.[0-9]{2}", g["UTC_Date"] or "") or g["Result"] not in ("1-0", "0-1", "1/2-1/2"):
            continue
        s = {"1-0": 1.0, "1/2-1/2": 0.5, "0-1": 0.0}[g["Result"]]
        by_period[g["UTC_Date"][:7]].append((g["Rating_Type"], g["White_Player"], g["Black_Player"], s))
    rating, count = {}, Counter()
    for period in sorted(by_period):
        delta = Counter()
        for pool, w, b, s in by_period[period]:
            rw, rb = rating.get((pool, w), 1500.0), rating.get((pool, b), 1500.0)
            d = 20.0 * (s - 1.0 / (1.0 + 10 ** ((rb - rw) / 400.0)))
            delta[(pool, w)] += d
            delta[(pool, b)] -= d
            count[(pool, w)] += 1
            count[(pool, b)] += 1
        for key, d in delta.items():
            rating[key] = rating.get(key, 1500.0) + d
    got = {(r["Rating_Type"], r["player"]): (r["games"], r["rating"]) for r in catalog.period_elo_ratings(spark, folder).collect()}
    assert set(got) == set(rating)
    for key, r in rating.items():
        assert got[key][0] == count[key]
        assert abs(got[key][1] - r) < 1e-6, key


def test_move_tree_goes_as_deep_as_asked(spark):
    moves = ["e4", "e5", "Nf3", "Nc6", "Bb5", "a6"]
    games = spark.createDataFrame([("otb", moves, 6)], "Rating_Type string, Moves array<string>, Move_Count int")
    found = {r["depth"]: r["prefix"] for r in openings.opening_move_tree(games, depth=6).collect()}
    assert found == {depth: " ".join(moves[:depth]) for depth in range(1, 7)}
