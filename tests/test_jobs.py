"""Jobs that write: what they wrote is read back and compared with what they were given."""

from __future__ import annotations

import json
import logging
import os

import pytest

from knightline import __main__ as command
from knightline.operators import records
from knightline.plans import catalog, jobs, studies
from knightline.schema import STORED_COLUMNS
from knightline.sources import store, tables
from tests.conftest import data_root
from tests.test_landing import _setup


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _plain(rows):
    return sorted((json.dumps({c: r[c] for c in STORED_COLUMNS}) for r in rows), key=str)


@pytest.mark.parametrize("name", ["publish_documents", "publish_game_documents"])
@pytest.mark.parametrize("tables_of", ["sf0.001", "odd"])
def test_every_stored_game_is_published_once(spark, name, tables_of):
    folder = os.path.join(data_root(), tables_of)
    written = getattr(catalog, name)(spark, folder)
    documents = [json.loads(r["document"]) for r in written.collect()]
    assert all(list(document) == STORED_COLUMNS for document in documents)
    assert _plain(documents) == _plain(tables.game_store(spark, folder).collect())
    assert len(written.inputFiles()) == 8


def test_publishing_twice_appends(spark, folder, tmp_path):
    games = tables.game_store(spark, folder)
    first = jobs.publish_and_read(games, str(tmp_path / "documents")).count()
    assert jobs.publish_and_read(games, str(tmp_path / "documents")).count() == 2 * first == 2 * games.count()


def test_the_whole_run_publishes_what_it_landed(spark, tmp_path):
    disk, listing, log, sources = _setup(spark)
    # Made-up games; those of one archive are too short to be kept.
    moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0"
    game = '[Event "{}"]\n[White "a"]\n[Black "b"]\n[Result "1-0"]\n[TimeControl "300"]\n\n{}\n\n'
    with open(f"{disk}/lichess/m2.pgn", "w") as out:
        out.write("".join(game.format(k, moves) for k in range(4)))
    written = jobs.ingest_curate_publish(spark, listing, log, sources, disk, str(tmp_path))
    assert sorted((r["archive"], r["seq"], r["Event"]) for r in written.collect()) == [("lichess/m2.pgn", k + 1, str(k)) for k in range(4)]
    documents = [json.loads(r["value"]) for r in spark.read.text(f"{tmp_path}/documents").collect()]
    assert _plain(documents) == _plain(written.collect())


def test_smoke_checks_show_the_games_asked_for(spark, folder):
    shown: dict = {}
    for r in catalog.store_smoke_checks(spark, folder).collect():
        shown.setdefault(r["check"], []).append((r["item"], r["text"]))
    games = tables.game_store(spark, folder).collect()
    assert shown.pop("count_games") == [(1, str(len(games)))]
    probe = catalog.probe_game(tables.game_store(spark, folder))
    for name in ("find_by_event_and_players", "find_by_players", "find_by_players_and_date"):
        ((_, text),) = shown.pop(name)
        assert f'[White "{probe["White_Player"]}"]' in text and f'[Black "{probe["Black_Player"]}"]' in text
    matching = {
        "preview_games": games,
        "find_long_games": [g for g in games if g["Move_Count"] > 100],
        "find_white_rated_above": [g for g in games if (g["White_Elo"] or 0) > 2000],
        "find_black_rated_below": [g for g in games if (g["Black_Elo"] or 9999) < 2000],
        "find_by_rating_type": [g for g in games if g["Rating_Type"] == "otb"],
        "find_with_time_control": games,
    }
    assert shown.keys() == {name for name, found in matching.items() if found}
    for name, texts in shown.items():
        assert [item for item, _ in texts] == list(range(1, min(5, len(matching[name])) + 1))
        movetexts = {" ".join(g["Moves"][-2:]) for g in matching[name]}
        assert all(any(moves.split(" ")[-1] in text for moves in movetexts) for _, text in texts)


def test_new_text_is_not_shuffled_without_records_left_behind(spark):
    new = spark.createDataFrame([("a.pgn", k, "text") for k in range(4)], "archive string, seq bigint, pgn string")
    none, some = (new.where(f"seq < {k}").select("archive", "seq") for k in (0, 2))
    assert "Join" not in jobs.without_landed(new, none)._jdf.queryExecution().executedPlan().toString()
    plan = jobs.without_landed(new, some)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r["seq"] for r in jobs.without_landed(new, some).collect()) == [2, 3]


def test_records_are_traced_field_by_field(spark, caplog):
    # Made-up records: one to be kept, one too short and with odd ratings, one without tags.
    moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0"
    good = f'[Event "x"]\n[White "a"]\n[Black "b"]\n[Result "1-0"]\n[TimeControl "180+2"]\n[WhiteElo " 1500 "]\n\n{moves}\n'
    short = good.replace(moves, "1. e4 1-0").replace(" 1500 ", "2100.0")
    rows = [(1, "s/a.pgn", good), (2, "s/a.pgn", short), (2, "s/a.pgn", short), (3, "s/b.pgn", "nothing")]
    landed = spark.createDataFrame(rows, "record_id bigint, archive string, pgn string")
    with caplog.at_level(logging.INFO):
        traced = studies.trace_records(landed).collect()
    found = {(r["record_id"], r["field"]): (r["raw"], r["value"], r["status"]) for r in traced}
    assert len(traced) == len(found) == 33
    assert found[1, "TimeControl"] == ("180+2", "3+2", "kept") and found[1, "WhiteElo"] == (" 1500 ", "1500", "kept")
    assert found[2, "WhiteElo"] == ("2100.0", None, "short") and found[2, "BlackElo"] == (None, None, "short")
    assert found[3, "Event"] == (None, None, "incomplete")
    assert "record 2 of s/a.pgn: short" in caplog.text and "'2100.0' -> nothing" in caplog.text


def test_traces_agree_with_tags_and_games(spark):
    folder = os.path.join(data_root(), "odd")
    found = {(r["record_id"], r["field"]): (r["raw"], r["value"]) for r in catalog.trace_records(spark, folder).collect()}
    tags = {r["record_id"]: r["tags"] for r in catalog.extract_tags(spark, folder).collect()}
    games = {r["record_id"]: r for r in catalog.project_games(spark, folder).collect()}
    assert len(found) == 11 * len(tags)
    for (record, field), (raw, value) in found.items():
        stored = games[record][records.TRACED[field][0]]
        assert (raw, value) == (tags[record].get(field), None if stored is None else str(stored))


def test_archives_of_another_encoding_are_reported_and_left_out(spark, tmp_path, caplog):
    # Made-up archives; the second holds one letter in ISO 8859-1.
    moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0"
    game = f'[Event "x"]\n[White "É�"]\n[Black "b"]\n[Result "1-0"]\n[TimeControl "300"]\n\n{moves}\n\n'
    files = {"s/good.pgn": ("﻿" + game * 50).encode(), "s/bad.pgn": (game * 40).encode() + b'[Event "\xc9"]\n', "s/empty.pgn": b"", "t/cut.pgn": b"a\n\xe2\x82"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(tmp_path / "raw" / name), exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997b")
    try:
        report = jobs.curate_readable_archives(spark, str(tmp_path / "raw"), str(tmp_path / "games")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bad_lines = {"s/good.pgn": None, "s/bad.pgn": 40 * game.count("\n") + 1, "t/cut.pgn": 2}
    assert {tuple(r) for r in report} == {(k, k[0], len(files[k]), line is None, line) for k, line in bad_lines.items()}
    assert "s/bad.pgn is not valid UTF-8" in caplog.text and "good" not in caplog.text
    stored = store.read_games(spark, str(tmp_path / "games"), jobs.ARCHIVE_KEY).collect()
    assert [r["archive"] for r in stored] == ["s/good.pgn"] * 50


def test_jobs_run_from_the_command_line(spark, folder, tmp_path):
    disk, *_ = _setup(spark)
    games = tables.game_store(spark, folder)
    store.write_games(games, str(tmp_path / "games"))
    command.main(["publish", f"{tmp_path}/games", f"{tmp_path}/documents", "--option", "compression=gzip"])
    assert spark.read.text(f"{tmp_path}/documents").count() == games.count()
    command.main(["export", f"{tmp_path}/games", f"{tmp_path}/pgn"])
    assert spark.read.text(f"{tmp_path}/pgn").where("value like '[Event %'").count() == games.count()
    command.main(["curate", disk, f"{tmp_path}/curated", "--funnel", f"{tmp_path}/funnel", "--check-encoding"])
    assert spark.read.parquet(f"{tmp_path}/funnel").where("stage = 'records'").first()["rows"] == 9
    command.main(["land", folder, disk, f"{tmp_path}/raw", f"{tmp_path}/log"])
    assert spark.read.parquet(f"{tmp_path}/log").count() > 0
    command.main(["query", "count_games", folder, f"{tmp_path}/count"])
    assert spark.read.parquet(f"{tmp_path}/count").first()["games"] == games.count()
    for wrong in (["query", "scratch_path", folder, "x"], ["fly"]):
        with pytest.raises(SystemExit):
            command.main(wrong)


def test_many_archives_take_few_commits(spark, tmp_path, monkeypatch):
    # Made-up archives of one game each.
    moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0"
    names = [f"s/{k:02}.pgn" for k in range(12)]
    os.makedirs(tmp_path / "raw" / "s")
    for name in names:
        (tmp_path / "raw" / name).write_text(f'[Event "{name}"]\n[White "a"]\n[Black "b"]\n[Result "1-0"]\n[TimeControl "300"]\n\n{moves}\n')
    root, path, commits, write = str(tmp_path / "raw"), str(tmp_path / "games"), [], store.write_games
    jobs.curate_archives_resumable(spark, root, path, archives_per_commit=1, stop_after=1)
    # A run stopped before it listed its archives as finished.
    left = store.read_games(spark, path, jobs.ARCHIVE_KEY).limit(1).collect()[0].asDict() | {"archive": names[5]}
    write(spark.createDataFrame([left], store.stored_schema(jobs.ARCHIVE_KEY)), path)
    monkeypatch.setattr(store, "write_games", lambda *args: (commits.append(1), write(*args)))
    done = jobs.curate_archives_resumable(spark, root, path, archives_per_commit=1)
    assert sorted((r["archive"], r["seq"]) for r in done.collect()) == [(name, 1) for name in names]
    assert len(commits) == 4
