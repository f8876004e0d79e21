"""Opening codes for games that lack one, from coded games with the same first moves.

The coded games form a tree of first moves. Only branches that enough of them share
are kept, and a longer run of moves can only be shared if the shorter one is. So the
tree grows a stretch of plies at a time, and each stretch looks only at the games that
are still on a kept branch. Runs of moves are compared by their SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.session import broadcast_if_small, written_copy

OPENING_CODE = "^[A-E][0-9]{2}"


def coded_opening() -> Column:
    """The three characters of an opening code that starts ``ECO``, else null."""
    return F.when(F.col("ECO").rlike(OPENING_CODE), F.substring("ECO", 1, 3))


def _first_moves(plies: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(F.slice("Moves", 1, plies).alias("m"))), 256))


def _most_frequent(counts: DataFrame, *keys: str) -> DataFrame:
    """``games, opening, agreement`` per key from ``opening, n``; the smaller code wins a tie."""
    best = F.min(F.struct((-F.col("n")).alias("less"), "opening"))
    found = counts.groupBy(*keys).agg(F.sum("n").alias("games"), best.alias("best"))
    return found.select(*keys, "games", F.col("best.opening").alias("opening"), (-F.col("best.less") / F.col("games")).alias("agreement"))


def infer_missing_openings(games: DataFrame, min_games: int = 10, first_plies: int = 8) -> DataFrame:
    """``record_id, opening, plies, games, agreement`` for every game without an opening code.

    ``plies`` is the length of the longest run of first moves that the game shares with
    at least ``min_games`` coded games; ``games`` is their number, ``opening`` their most
    frequent opening and ``agreement`` its share of them. A game that shares no first
    move with so many is compared with all coded games. Each step of the search takes
    in twice as many plies as the one before, beginning with ``first_plies``.
    """
    left = written_copy(games.select("record_id", coded_opening().alias("opening"), "Moves"), "opening-games")
    missing = left.where("opening is null").select("record_id")
    everywhere = _most_frequent(left.where("opening is not null").groupBy("opening").agg(F.count(F.lit(1)).alias("n")))
    found = missing.join(F.broadcast(everywhere), how="left").select("record_id", F.lit(0).alias("plies"), "games", "opening", "agreement")
    done = 0
    while True:
        last = F.least(F.size("Moves"), F.lit(done + first_plies))
        depths = F.when(last > done, F.sequence(F.lit(done + 1), last))
        runs = left.select("record_id", "opening", F.explode(depths).alias("plies"), "Moves")
        runs = runs.select("record_id", "opening", "plies", _first_moves(F.col("plies")).alias("run"))
        counts = runs.where("opening is not null").groupBy("plies", "run", "opening").agg(F.count(F.lit(1)).alias("n"))
        branches = written_copy(_most_frequent(counts, "plies", "run").where(F.col("games") >= min_games), "opening-branches")
        if branches.isEmpty():
            break
        shared = broadcast_if_small(branches)
        matched = runs.where("opening is null").drop("opening").join(shared, ["plies", "run"])
        found = found.unionByName(written_copy(matched.select(*found.columns), "opening-matches"))
        done += first_plies
        first_plies = done
        on_branch = left.where(F.size("Moves") > done).withColumn("run", _first_moves(F.lit(done)))
        left = written_copy(on_branch.join(shared.where(F.col("plies") == done), "run", "left_semi").drop("run"), "opening-games")
    longest = F.max(F.struct("plies", "games", "opening", "agreement")).alias("best")
    best = found.groupBy("record_id").agg(longest)
    return best.select(
        "record_id", "best.opening", "best.plies", F.coalesce("best.games", F.lit(0)).cast("bigint").alias("games"), "best.agreement"
    )


def fill_openings(games: DataFrame, inferred: DataFrame) -> DataFrame:
    """``games`` with the inferred opening as ``ECO`` where there was no code."""
    known = inferred.select("record_id", F.col("opening").alias("_inferred"))
    filled = games.join(known, "record_id", "left").withColumn("ECO", F.coalesce("_inferred", "ECO"))
    return filled.select(*games.columns)


def hidden_opening_recovery(games: DataFrame, one_in: int = 10, min_games: int = 10) -> DataFrame:
    """``hidden, found_again, share``: how often the opening of a coded game is inferred when its code is hidden.

    One in ``one_in`` coded games, chosen by a hash of ``record_id``, loses its code.
    """
    coded = games.where(coded_opening().isNotNull())
    chosen = F.pmod(F.xxhash64("record_id"), F.lit(one_in)) == 0
    inferred = infer_missing_openings(coded.withColumn("ECO", F.when(~chosen, F.col("ECO"))), min_games)
    truth = coded.where(chosen).select("record_id", coded_opening().alias("truth"))
    again = F.count_if(F.col("truth") == F.col("opening"))
    compared = truth.join(inferred, "record_id").agg(F.count(F.lit(1)).alias("hidden"), again.alias("found_again"))
    return compared.withColumn("share", F.try_divide("found_again", "hidden"))
