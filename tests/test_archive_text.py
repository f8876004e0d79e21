"""Archive files read as lines and game records: exact, in order, for any split size."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from knightline.operators import funnel
from knightline.plans import jobs
from knightline.sources import archive_text

# Made-up archives for the test; the last one ends inside its tags.
GAME_A = '[Event "Rated Blitz"]\n[Site "https://lichess.example/a"]\n[White "x"]\n[Black "y"]\n[Result "1-0"]\n[UTCDate "2026.03.01"]\n[WhiteElo "1500"]\n[BlackElo "1510"]\n[TimeControl "180+2"]\n\n1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0\n\n'
GAME_B = '[Event "City Open"]\n[EventDate "2025.01.01"]\n[White "Ölçer, Ada"]\n[Black "b"]\n[Result "0-1"]\n[TimeControl "90 min + 30 sec"]\n\n1. d4 { [%clk 0:01:00] } d5 2. c4 e6\n3. Nc3 Nf6 4. Bg5 Be7 5. e3 O-O 6. Nf3 h6 0-1\n\n'
JUNK = "; exported from a desktop database\n\n"
CUT = '[Event "Unfinished"]\n[Site "?"]\n[Wh'

FILES = {
    "lichess/2026/a b.pgn": GAME_A + GAME_B + GAME_A,
    "OTB_databases/x.pgn": JUNK + GAME_B + GAME_A + CUT,
    "online_events/crlf.pgn": ("﻿" + GAME_A + GAME_B).replace("\n", "\r\n"),
    "online_events/empty.pgn": "",
    "online_events/notes.txt": GAME_A,
}

# The complete games of at least eleven plies, by file and place in it.
KEPT = {
    ("lichess/2026/a b.pgn", 1),
    ("lichess/2026/a b.pgn", 2),
    ("lichess/2026/a b.pgn", 3),
    ("OTB_databases/x.pgn", 2),
    ("OTB_databases/x.pgn", 3),
    ("online_events/crlf.pgn", 1),
    ("online_events/crlf.pgn", 2),
}


def expected_records(text: str) -> list[str]:
    text = text[1:] if text.startswith("﻿") else text
    text = text.replace("\r\n", "\n")
    if text == "":
        return []
    out, current = [], []
    for line in text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"):
        if line.startswith("[Event ") and current:
            out.append(current)
            current = []
        current.append(line)
    if current:
        out.append(current)
    records = ["\n".join(r) + "\n" for r in out]
    if records and not text.endswith("\n"):
        records[-1] = records[-1][:-1]
    return records


def expected_lines(text: str) -> list[str]:
    text = text[1:] if text.startswith("﻿") else text
    if text == "":
        return []
    parts = text.split("\n")
    if text.endswith("\n"):
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


@pytest.fixture(scope="module")
def root():
    base = tempfile.mkdtemp(prefix="knightline-archives-")
    for rel, text in FILES.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    return base


@pytest.fixture(params=["64", "997", "134217728"])
def split_spark(spark: SparkSession, request):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield spark
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.set("spark.sql.files.openCostInBytes", old_cost)


def test_split_games_exact(split_spark, root):
    rows = archive_text.split_games(split_spark, root).collect()
    got: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        got.setdefault(r["archive"], []).append((r["seq"], r["pgn"]))
    pgn_files = {k: v for k, v in FILES.items() if k.endswith(".pgn") and v}
    assert set(got) == set(pgn_files)
    for rel, text in pgn_files.items():
        ordered = sorted(got[rel])
        assert [s for s, _ in ordered] == list(range(1, len(ordered) + 1))
        assert [p for _, p in ordered] == expected_records(text), rel


def test_scan_archives_exact(split_spark, root):
    rows = archive_text.scan_archives(split_spark, root).collect()
    got: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        got.setdefault(r["archive"], []).append((r["line_no"], r["value"]))
    for rel, text in FILES.items():
        if not rel.endswith(".pgn"):
            assert rel not in got
            continue
        lines = [v for _, v in sorted(got.get(rel, []))]
        assert lines == expected_lines(text), rel


def test_funnel_one_read(split_spark, root):
    counts = {r["stage"]: r["rows"] for r in funnel.curation_funnel(split_spark, root).collect()}
    pgn_files = {k: v for k, v in FILES.items() if k.endswith(".pgn")}
    records = [rec for text in pgn_files.values() for rec in expected_records(text)]
    assert counts["lines"] == sum(len(expected_lines(t)) for t in pgn_files.values())
    assert counts["records"] == len(records)
    assert {counts[stage] for stage in ("parsed", "typed", "long_enough", "rating_ok", "final")} == {len(KEPT)}


def test_curate_archives_and_resume(spark, root):
    work = tempfile.mkdtemp(prefix="knightline-curate-")
    whole = jobs.curate_archives(spark, root, f"{work}/games", f"{work}/funnel")
    assert sorted((r["archive"], r["seq"]) for r in whole.collect()) == sorted(KEPT)
    funnel_rows = {r["stage"]: r["rows"] for r in spark.read.parquet(f"{work}/funnel").collect()}
    assert funnel_rows["final"] == len(KEPT)

    store = f"{work}/resumed"
    jobs.curate_archives_resumable(spark, root, store, archives_per_commit=1, stop_after=1)
    partial = jobs.curate_archives_resumable(spark, root, store, archives_per_commit=1, stop_after=1).count()
    assert partial < len(KEPT)
    final = jobs.curate_archives_resumable(spark, root, store, archives_per_commit=1)
    keys = [(r["archive"], r["seq"]) for r in final.collect()]
    assert sorted(keys) == sorted(KEPT)


def test_consolidate_archive_sources_and_write_pgn(spark, root):
    per_source = {}
    for rel in FILES:
        per_source.setdefault(rel.split("/")[0], os.path.join(root, rel.split("/")[0]))
    merged = jobs.consolidate_archive_sources(spark, per_source)
    whole = jobs.curate_archives(spark, root, tempfile.mkdtemp(prefix="knightline-c-") + "/games")
    assert merged.count() == whole.count()
    out = tempfile.mkdtemp(prefix="knightline-pgn-") + "/pgn"
    jobs.write_pgn(whole.drop("archive", "seq"), out, roundtrip=True)
    texts = spark.read.text(out, wholetext=False).count()
    assert texts > 0
