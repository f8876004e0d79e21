"""Properties: export round trip on generated games, byte budgets keep the longest fitting prefix."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from knightline.operators import curate, export, trim
from knightline.schema import STORED_SCHEMA

SAN = st.sampled_from(["e4", "e5", "Nf3", "Nc6", "Bxc6+", "dxc6", "O-O", "e1=Q#", "Qh5", "a6", "Kxf7", "c8=N"])
NAME = st.text(alphabet=st.characters(blacklist_characters='"\n\r[]{}', blacklist_categories=("Cs", "Zs", "Cc", "Zl", "Zp")), min_size=1, max_size=12)


@st.composite
def stored_game(draw):
    moves = draw(st.lists(SAN, min_size=11, max_size=40))
    white_elo = draw(st.one_of(st.none(), st.integers(800, 2800)))
    black_elo = draw(st.one_of(st.none(), st.integers(800, 2800)))
    if white_elo is not None and black_elo is not None and abs(white_elo - black_elo) >= 300:
        black_elo = white_elo
    pool = draw(st.sampled_from(["lichess", "online", "otb"]))
    event = draw(NAME)
    if pool == "online":
        event = event + " online"
    else:
        event = event.replace("online", "").replace("ONLINE", "") or "Open"
        if "online" in event.lower():
            event = "Open"
    dated = draw(st.booleans())
    date = f"{draw(st.integers(2025, 2026))}.{draw(st.integers(1, 12)):02d}.{draw(st.integers(1, 28)):02d}" if dated else None
    return {
        "Event": event,
        "UTC_Date": date,
        "UTC_Time": "12:00:00" if dated else None,
        "Time_Control": f"{draw(st.integers(0, 90))}+{draw(st.integers(0, 30))}",
        "White_Player": draw(NAME),
        "Black_Player": draw(NAME),
        "White_Elo": white_elo,
        "Black_Elo": black_elo,
        "Result": draw(st.sampled_from(["1-0", "0-1", "1/2-1/2", "*"])),
        "Moves": moves,
        "Move_Count": len(moves),
        "ECO": draw(st.one_of(st.none(), st.sampled_from(["B12", "C00k", "", "?"]))),
        "Round": draw(st.one_of(st.none(), st.sampled_from(["1", "6.20", "-"]))),
        "Rating_Type": pool,
        "year": date.split(".")[0] if date else None,
        "month": date.split(".")[1] if date else None,
    }


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stored_game(), min_size=1, max_size=25))
def test_roundtrip_export_curates_back(spark, games):
    df = spark.createDataFrame(games, STORED_SCHEMA).withColumn("record_id", F.monotonically_increasing_id())
    text = df.select("record_id", export.roundtrip_pgn_text().alias("pgn"))
    back = curate.curate_games(text).collect()
    originals = {r["record_id"]: r for r in df.collect()}
    assert len(back) == len(originals)
    for row in back:
        orig = originals[row["record_id"]]
        for col in STORED_SCHEMA.fieldNames():
            assert row[col] == orig[col], (col, row[col], orig[col])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(1, 120), min_size=1, max_size=30), st.integers(1, 1500))
def test_trim_keeps_longest_fitting_prefix(spark, sizes, budget):
    rows, offset = [], 0
    for i, n in enumerate(sizes):
        rows.append((i, "src/a.pgn", "src", offset, "x" * (n - 1) + "\n"))
        offset += n
    recs = spark.createDataFrame(rows, "record_id long, archive string, source string, byte_offset long, pgn string")
    kept = sorted(r["record_id"] for r in trim.trim_to_byte_budget(recs, max_bytes=budget).collect())
    if sum(sizes) <= budget:
        assert kept == list(range(len(sizes)))
    else:
        total, expected = 0, []
        for i, n in enumerate(sizes):
            total += n
            if total > budget:
                break
            expected.append(i)
        assert kept == expected
