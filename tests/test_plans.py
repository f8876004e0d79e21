"""Physical plans: no Python in the parse, one shuffle in curation, pruning for date lookups."""

from __future__ import annotations

import os
import tempfile

from knightline.operators import curate, lookup
from knightline.plans import catalog
from knightline.sources import store, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_and_one_shuffle(spark, sf001):
    recs = tables.records(spark, sf001)
    plan = _plan(curate.curate_games(recs))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1, plan
    assert "Generate" in plan


def test_parse_runs_once_per_record(spark, sf001):
    plan = _plan(curate.curate_games(tables.records(spark, sf001)))
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert all("regexp" not in f and "transform" not in f for f in filters), filters


def test_date_lookup_prunes_partitions(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="knightline-store-"), "games")
    store.write_games(tables.game_store(spark, sf001), path, "overwrite")
    games = store.read_games(spark, path)
    probe = catalog.probe_game(games)
    found = lookup.find_by_players_and_date(games, probe["White_Player"], probe["Black_Player"], probe["UTC_Date"])
    plan = _plan(found)
    year, month = lookup.date_partition(probe["UTC_Date"])
    assert "PartitionFilters" in plan and f"year#" in plan
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "year" in scan.split("PartitionFilters")[1].split("]")[0], scan
    assert found.count() == 1


def test_columns_are_pruned_at_the_scan(spark, sf001):
    plan = _plan(catalog.count_games(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<>" in scan, scan


def test_lookups_stop_early_and_sort_nothing(spark, sf001):
    for name in ("find_by_players", "find_by_event_and_players", "find_long_games", "find_by_rating_type", "preview_games"):
        plan = _plan(getattr(catalog, name)(spark, sf001))
        assert "Limit" in plan and "Sort" not in plan and "TakeOrdered" not in plan, plan


def test_statistics_do_not_shuffle_move_lists(spark, sf001):
    plan = catalog.opening_frequency_by_rating(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Aggregate", 2)[2].split("\n", 1)[0]
    assert "_moves" in below and "Moves#" not in below, below
