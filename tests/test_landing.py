"""Landing: a second run lands nothing new; a refresh replaces one source and keeps the others."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from knightline.operators import archives, curate
from knightline.plans import jobs
from knightline.sources import archive_text, store
from knightline.schema import LANDING_LOG_SCHEMA, LISTING_SCHEMA, SOURCES_SCHEMA, STORED_SCHEMA

# Made-up game text for the test.
GAME = '[Event "Club game"]\n[White "a"]\n[Black "b"]\n[Result "1-0"]\n[TimeControl "300"]\n\n1. e4 e5 1-0\n\n'


def _setup(spark):
    disk = tempfile.mkdtemp(prefix="knightline-disk-")
    for rel in ["lichess/m1.pgn", "lichess/m2.pgn", "OTB_databases/db.pgn"]:
        os.makedirs(os.path.dirname(os.path.join(disk, rel)), exist_ok=True)
        with open(os.path.join(disk, rel), "w") as fh:
            fh.write(GAME * 3)
    t = dt.datetime(2026, 1, 1)
    listing = spark.createDataFrame(
        [
            ("lichess/m1.pgn", "lichess", 100, t, t),
            ("lichess/m2.pgn", "lichess", 100, t, t),
            ("lichess/m2.pgn", "lichess", 150, t, t + dt.timedelta(hours=1)),
            ("lichess/missing.pgn", "lichess", 10, t, t),
            ("OTB_databases/db.pgn", "OTB_databases", 100, t, t),
            ("OTB_databases/readme.txt", "OTB_databases", 5, t, t),
        ],
        LISTING_SCHEMA,
    )
    log = spark.createDataFrame([("lichess/m1.pgn", "lichess", t, 1, "ok")], LANDING_LOG_SCHEMA)
    sources = spark.createDataFrame(
        [("lichess", "/raw/lichess", "append", 1000000), ("OTB_databases", "/raw/otb", "replace", 1000000)], SOURCES_SCHEMA
    )
    return disk, listing, log, sources


def test_landing_plan_and_second_run(spark):
    disk, listing, log, sources = _setup(spark)
    plan = {r["archive"]: (r["action"], r["bytes"]) for r in archives.plan_landing(listing, log, sources).collect()}
    assert plan == {
        "lichess/m2.pgn": ("new", 150),
        "lichess/missing.pgn": ("new", 10),
        "OTB_databases/db.pgn": ("replace", 100),
    }
    work = tempfile.mkdtemp(prefix="knightline-land-")
    jobs.land_archives(spark, listing, log, sources, disk, f"{work}/raw", f"{work}/log")
    written_log = spark.read.parquet(f"{work}/log")
    statuses = {r["archive"]: r["status"] for r in written_log.collect()}
    assert statuses["lichess/m2.pgn"] == "ok" and statuses["lichess/missing.pgn"] != "ok"
    raw = jobs.read_raw_records(spark, f"{work}/raw")
    assert {r["archive"] for r in raw.collect()} == {"lichess/m2.pgn", "OTB_databases/db.pgn"}
    both = log.unionByName(written_log)
    again = {r["archive"]: r["action"] for r in archives.plan_landing(listing, both, sources).collect()}
    assert "lichess/m2.pgn" not in again
    assert again["OTB_databases/db.pgn"] == "replace"
    jobs.land_archives(spark, listing, both, sources, disk, f"{work}/raw", f"{work}/log")
    counts = {r["archive"]: r["count"] for r in jobs.read_raw_records(spark, f"{work}/raw").groupBy("archive").count().collect()}
    assert counts == {"lichess/m2.pgn": 3, "OTB_databases/db.pgn": 3}


def test_refresh_source(spark):
    _, listing, log, _ = _setup(spark)
    state = {r["archive"]: (r["source"], r["state"]) for r in archives.refresh_source(listing, log).collect()}
    assert state == {"OTB_databases/db.pgn": ("OTB_databases", "replaced"), "lichess/m1.pgn": ("lichess", "kept")}
    empty = listing.filter(F.col("source") != "OTB_databases")
    state = {r["archive"] for r in archives.refresh_source(empty, log).collect()}
    assert state == {"lichess/m1.pgn"}


def test_trim_oversize_archives_writes_leading_games(spark):
    import glob

    rows, offset = [], 0
    texts = [f'[Event "g{i}"]\r\n\r\n1. e4 e5 *\r\n\r\n' for i in range(6)]
    for i, text in enumerate(texts):
        rows.append((i, "lichess/big.pgn", "lichess", offset, text, dt.datetime(2026, 1, 1)))
        offset += len(text)
    rows.append((10, "lichess/big_reduced.pgn", "lichess", 0, texts[0] * 9, dt.datetime(2026, 1, 1)))
    recs = spark.createDataFrame(rows, "record_id long, archive string, source string, byte_offset long, pgn string, landed_at timestamp")
    sources = spark.createDataFrame([("lichess", "/raw/lichess", "append", 100)], SOURCES_SCHEMA)
    out = tempfile.mkdtemp(prefix="knightline-trim-") + "/reduced"
    summary = {r["archive"]: r for r in jobs.trim_oversize_archives(recs, sources, out).collect()}
    size = len(texts[0].replace("\r", ""))
    assert set(summary) == {"lichess/big.pgn"}
    assert summary["lichess/big.pgn"]["reduced"] == "lichess/big_reduced.pgn"
    assert summary["lichess/big.pgn"]["records_kept"] == 100 // size
    assert summary["lichess/big.pgn"]["bytes_kept"] == (100 // size) * size
    assert sorted(glob.glob(f"{out}/**/*.pgn", recursive=True)) == [f"{out}/lichess/big_reduced.pgn"]
    with open(f"{out}/lichess/big_reduced.pgn") as fh:
        assert fh.read() == "".join(t.replace("\r", "") for t in texts[: 100 // size])


def test_trimmed_archives_of_one_name_stay_apart(spark):
    names = ["s/2025/big.pgn", "s/2026/big.pgn"]
    rows = [
        (10 * k + i, archive, "s", i, f'[Event "{archive} {i}"]\n\n1. e4 *\n\n', dt.datetime(2026, 1, 1))
        for k, archive in enumerate(names)
        for i in range(6)
    ]
    recs = spark.createDataFrame(rows, "record_id long, archive string, source string, byte_offset long, pgn string, landed_at timestamp")
    out = tempfile.mkdtemp(prefix="knightline-trim-") + "/reduced"
    jobs.trim_oversize_archives(recs, spark.createDataFrame([("s", "/raw/s", "append", 120)], SOURCES_SCHEMA), out)
    found = archive_text.split_games(spark, out).orderBy("archive", "seq").collect()
    assert [(r["archive"], r["pgn"].split('"')[1]) for r in found] == [
        (archive.replace("big", "big_reduced"), f"{archive} {i}") for archive in names for i in range(3)
    ]


def test_stream_curation_with_bounded_state(spark, sf001):
    from knightline.plans import catalog
    from knightline.streaming import streams

    work = tempfile.mkdtemp(prefix="knightline-stream-")
    spark.read.parquet(os.path.join(sf001, "pgn_records.parquet")).orderBy("landed_at").coalesce(1).write.parquet(f"{work}/in")
    got = streams.stream_curate_records(spark, f"{work}/in", f"{work}/games", f"{work}/cp", copies_within="1 day")
    batch = catalog.curate_games(spark, sf001)
    assert sorted(r["record_id"] for r in got.collect()) == sorted(r["record_id"] for r in batch.collect())


def test_write_games_modes(spark, sf001):
    from knightline.sources import tables

    games = curate.curate_games(tables.records(spark, sf001))
    path = tempfile.mkdtemp(prefix="knightline-write-") + "/games"
    store.write_games(games, path)
    once = store.read_games(spark, path, jobs.RECORD_KEY)
    n = games.count()
    assert once.count() == n
    assert dict(once.dtypes)["month"] == "string" and dict(once.dtypes)["year"] == "string"
    assert sorted(map(str, once.collect())) == sorted(map(str, games.collect()))
    store.write_games(games, path, "append")
    assert store.read_games(spark, path, jobs.RECORD_KEY).count() == 2 * n
    store.write_games(games, path, "overwrite")
    assert store.read_games(spark, path, jobs.RECORD_KEY).count() == n


def _keys(df) -> list[tuple]:
    return sorted((r["archive"], r["seq"]) for r in df.collect())


def test_landing_again_without_its_log_doubles_nothing(spark):
    disk, listing, log, sources = _setup(spark)
    raw = tempfile.mkdtemp(prefix="knightline-land-") + "/raw"
    for attempt in ("stopped", "again"):  # the first run's log is never read, as if it had not been written
        jobs.land_archives(spark, listing, log, sources, disk, raw, f"{raw}-log-{attempt}")
    landed = [("OTB_databases/db.pgn", k) for k in (1, 2, 3)] + [("lichess/m2.pgn", k) for k in (1, 2, 3)]
    assert _keys(jobs.read_raw_records(spark, raw)) == landed


def test_ingest_lands_new_archives_once(spark):
    disk, listing, log, _ = _setup(spark)
    work = tempfile.mkdtemp(prefix="knightline-ingest-")
    first = jobs.ingest_new_archives(spark, listing, log, disk, f"{work}/raw", f"{work}/log")
    assert {r["archive"] for r in first.collect()} == {"lichess/m2.pgn", "lichess/missing.pgn", "OTB_databases/db.pgn"}
    assert {key[0] for key in _keys(jobs.read_raw_records(spark, f"{work}/raw"))} == {"lichess/m2.pgn", "OTB_databases/db.pgn"}
    both = log.unionByName(spark.read.parquet(f"{work}/log"))
    again = jobs.ingest_new_archives(spark, listing, both, disk, f"{work}/raw", f"{work}/log2")
    assert [r["archive"] for r in again.collect()] == ["lichess/missing.pgn"]


def test_refresh_replaces_one_source(spark):
    disk, listing, log, _ = _setup(spark)
    work = tempfile.mkdtemp(prefix="knightline-refresh-")
    old = [("lichess/m1.pgn", 1, "kept", "lichess"), ("OTB_databases/gone.pgn", 1, "dropped", "OTB_databases")]
    spark.createDataFrame(old, jobs.RAW_RECORD_SCHEMA).write.partitionBy("source").parquet(f"{work}/raw")
    jobs.refresh_source(spark, listing, log, disk, f"{work}/raw", f"{work}/log")
    assert _keys(jobs.read_raw_records(spark, f"{work}/raw")) == [("OTB_databases/db.pgn", k) for k in (1, 2, 3)] + [("lichess/m1.pgn", 1)]


def test_curation_completes_a_half_written_commit(spark):
    disk = tempfile.mkdtemp(prefix="knightline-disk-")
    moves = "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6 4. Ba4 Nf6 5. O-O Be7 6. Re1 1-0"
    for name in ("a", "b"):
        with open(f"{disk}/{name}.pgn", "w") as fh:
            fh.write(GAME.replace("1. e4 e5 1-0", moves) * 6)
    path = tempfile.mkdtemp(prefix="knightline-store-") + "/games"
    # Two games of a stopped write are stored; the archive is not in the progress table.
    recs = archive_text.split_games(spark, disk).where("archive = 'a.pgn' and seq in (2, 5)")
    store.write_games(curate.curate_games(recs, keep=("archive", "seq"), dedupe_key=None), path)
    done = jobs.curate_archives_resumable(spark, disk, path, archives_per_commit=1)
    assert _keys(done) == [(f"{name}.pgn", k) for name in "ab" for k in range(1, 7)]


def test_an_empty_year_is_not_null(spark):
    rows = [(None,) * 14 + pair for pair in (("", ""), (None, None), ("2025", ""), ("2025", "03"))]
    path = tempfile.mkdtemp(prefix="knightline-write-") + "/games"
    store.write_games(spark.createDataFrame(rows, STORED_SCHEMA), path)
    assert {(r["year"], r["month"]) for r in store.read_games(spark, path).collect()} == {row[14:] for row in rows}


def test_quarantine_keeps_the_text_of_rejected_records(spark, sf001):
    from knightline.sources import tables

    work = tempfile.mkdtemp(prefix="knightline-quarantine-")
    records = tables.records(spark, sf001)
    statuses = {r["record_id"]: r["status"] for r in jobs.curate_quarantine(records, f"{work}/games", f"{work}/bad").collect()}
    texts = {r["record_id"]: r["pgn"] for r in records.collect()}
    rejected = {r["record_id"]: (r["reason"], r["pgn"]) for r in spark.read.parquet(f"{work}/bad").collect()}
    assert rejected == {k: (status, texts[k]) for k, status in statuses.items() if status != "kept"}
    kept = store.read_games(spark, f"{work}/games", jobs.RECORD_KEY).select("record_id").collect()
    assert sorted(r["record_id"] for r in kept) == sorted(k for k, status in statuses.items() if status == "kept")


def test_stream_lands_each_archive_once(spark):
    from knightline.streaming import streams

    disk, listing, log, _ = _setup(spark)
    work = tempfile.mkdtemp(prefix="knightline-stream-land-")
    paths = (f"{work}/in", log, disk, f"{work}/raw", f"{work}/log")
    expected = {"lichess/m2.pgn", "lichess/missing.pgn", "OTB_databases/db.pgn"}
    listing.coalesce(1).write.parquet(f"{work}/in")
    for checkpoint in ("first", "first", "lost"):  # a restart, then one that sees every listing again
        landed = streams.stream_land_new_archives(spark, *paths, f"{work}/{checkpoint}")
        assert {r["archive"] for r in landed.collect()} == expected
        raw = jobs.read_raw_records(spark, f"{work}/raw").groupBy("archive").count().collect()
        assert {r["archive"]: r["count"] for r in raw} == {"lichess/m2.pgn": 3, "OTB_databases/db.pgn": 3}
        attempts = [(r["archive"], r["status"] == "ok") for r in spark.read.parquet(f"{work}/log").collect()]
        assert sorted(attempts) == sorted((a, "missing" not in a) for a in expected)
