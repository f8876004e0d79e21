"""Standings that are kept while records arrive equal those of all games at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from knightline.operators import curate, players
from knightline.schema import RECORD_SCHEMA, STORED_COLUMNS
from knightline.sources import tables
from knightline.streaming.standings import live_event_standings
from tests.conftest import data_root


def test_restarted_stream_equals_the_batch_standings(spark, tmp_path):
    records = tables.records(spark, os.path.join(data_root(), "sf0.01"))
    first, second = records.select(F.unix_micros("landed_at").alias("at")).approxQuantile("at", [0.4, 0.7], 0.0)
    at = F.unix_micros("landed_at")
    parts = [records.where(at <= first), records.where((at > first) & (at <= second)), records.where(at > second)]
    source, changes, checkpoint = (str(tmp_path / name) for name in ("incoming", "changes", "checkpoint"))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        found = live_event_standings(spark, source, changes, checkpoint).collect()
    landed = curate.curate_games(records, keep=("record_id", "landed_at")).groupBy(*STORED_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    expected = {(r["Event"], r["player"]): tuple(r)[2:] for r in players.event_standings(landed.select(*STORED_COLUMNS)).collect()}
    assert {(r["Event"], r["player"]): (r["games"], r["points"], r["place"]) for r in found} == expected
    last = {r["Event"]: r["last"] for r in landed.where(players.in_tournament()).groupBy("Event").agg(F.max("landed_at").alias("last")).collect()}
    now = records.agg(F.max("landed_at")).first()[0]
    assert all(r["last_landed"] == last[r["Event"]] for r in found)
    assert all(r["closed"] == (now > last[r["Event"]] + dt.timedelta(days=30)) for r in found)


@pytest.fixture
def feed(tmp_path, spark):
    """Add one made-up game of an event to the stream, landed on a given day."""

    def add(number, day, result="1-0", event="Open"):
        moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 b5 1-0"
        pgn = f'[Event "{event}"]\n[Round "{number}"]\n[White "a"]\n[Black "b"]\n[Result "{result}"]\n[TimeControl "300"]\n\n{moves}\n'
        row = (number, "s/a.pgn", "s", number, pgn, dt.datetime(2026, 1, 1) + dt.timedelta(days=day))
        spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "incoming"))

    return add


def test_quiet_events_close_and_open_again(spark, tmp_path, feed):
    def run():
        rows = live_event_standings(spark, *(str(tmp_path / name) for name in ("incoming", "changes", "checkpoint"))).collect()
        return {(r["Event"], r["player"]): (r["games"], r["points"], r["place"], r["closed"]) for r in rows}

    def final():
        return {tuple(r) for r in spark.read.parquet(str(tmp_path / "changes")).where("final").select("Event", "player", "games", "points").collect()}

    feed(1, 0)
    feed(2, 1, "1/2-1/2")
    assert run() == {("Open", "a"): (2, 1.5, 1, False), ("Open", "b"): (2, 0.5, 2, False)} and not final()
    feed(3, 60, event="Later")
    feed(4, 61, event="Later")
    assert run()["Open", "a"] == (2, 1.5, 1, True) and not run()["Later", "a"][3]
    assert final() == {("Open", "a", 2, 1.5), ("Open", "b", 2, 0.5)}
    feed(5, 62, "0-1")
    assert run()["Open", "b"] == (3, 1.5, 1, False)
