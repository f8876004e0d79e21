"""Games as each player saw them: sittings of online play, openings by colour, openings taken up over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.functions.dates import game_day
from knightline.operators.earlier_ratings import CLOCK, game_moment
from knightline.operators.openings import RESULTS, distinct_games, has_opening, opening_code, rated, white_score
from knightline.session import broadcast_if_small, written_copy

PLAYER = ["Rating_Type", "player"]


def _sides(*extra: tuple[str, Column, Column]) -> Column:
    """A player's side of each game, for ``inline``: ``player`` and the ``extra`` columns as (name, White's, Black's)."""
    columns = (("player", F.col("White_Player"), F.col("Black_Player")), *extra)
    return F.array(*(F.struct(*(own[side].alias(name) for name, *own in columns)) for side in (0, 1)))


def online_playing_sessions(games: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """``Rating_Type, player, started_at, last_start, games, points, early_score, late_score`` per sitting.

    A sitting goes on while each game starts less than ``gap_minutes`` after the one
    before. The early score is the mean result of the games that start before the middle
    between the first and the last start, the late score that of the others; both are
    null if all start at once. Identical stored rows count once.
    """
    used = distinct_games(games).where(
        F.col("Rating_Type").isin("lichess", "online")
        & F.col("Result").isin(*RESULTS)
        & F.col("UTC_Time").rlike(CLOCK)
        & game_day().isNotNull()
        & (F.col("White_Player") != F.col("Black_Player"))
    )
    sides = _sides(("points", white_score(), 1 - white_score()))
    starts = written_copy(used.select("Rating_Type", game_moment().alias("start"), F.inline(sides)).where("player <> ''"), "online-starts")
    # Spark joins sessions that touch; times are whole seconds.
    sitting = F.session_window("start", f"{gap_minutes * 60 - 1} seconds")
    sittings = starts.groupBy(sitting, *PLAYER).agg(F.min("start").alias("started_at"), F.max("start").alias("last_start"))
    days = F.explode(F.sequence(F.to_date("started_at"), F.to_date("last_start"))).alias("day")
    by_day = sittings.select(*PLAYER, "started_at", "last_start", days)
    # A day holds few sittings of a player, so each game meets few.
    placed = starts.withColumn("day", F.to_date("start")).join(by_day, [*PLAYER, "day"]).where("start between started_at and last_start")
    middle = (F.unix_micros("started_at") + F.unix_micros("last_start")) / 2
    early = F.unix_micros("start") < middle
    lasted = F.col("started_at") < F.col("last_start")
    return placed.groupBy(*PLAYER, "started_at", "last_start").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points").alias("points"),
        F.avg(F.when(lasted & early, F.col("points"))).alias("early_score"),
        F.avg(F.when(lasted & ~early, F.col("points"))).alias("late_score"),
    )


def opponent_preparation(games: DataFrame) -> DataFrame:
    """What every player plays with each colour, the points from it, and what the ratings lead one to expect.

    ``expected_points`` adds up ``1 / (1 + 10^((opponent - own) / 400))`` over the games
    with both ratings, whose results are in ``rated_points``. Identical stored rows count once.
    """
    used = distinct_games(games).where(has_opening() & F.col("Result").isin(*RESULTS) & (F.col("White_Player") != F.col("Black_Player")))
    lead = F.when(rated(), F.col("White_Elo").cast("double") - F.col("Black_Elo"))
    sides = _sides(
        ("colour", F.lit("white"), F.lit("black")), ("points", white_score(), 1 - white_score()), ("lead", lead, -lead)
    )
    played = used.select("Rating_Type", opening_code().alias("opening"), game_day().alias("day"), F.inline(sides)).where("player <> ''")
    expected = 1 / (1 + F.pow(F.lit(10.0), -F.col("lead") / 400))
    return played.groupBy(*PLAYER, "colour", "opening").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points").alias("points"),
        F.count("lead").alias("rated_games"),
        F.coalesce(F.sum(F.when(F.col("lead").isNotNull(), F.col("points"))), F.lit(0.0)).alias("rated_points"),
        F.coalesce(F.sum(expected), F.lit(0.0)).alias("expected_points"),
        F.max("day").alias("last_played"),
    )


def repertoire_sequences(games: DataFrame, least_players: int = 5, least_share: float = 0.005) -> DataFrame:
    """``Rating_Type, sequence, length, players``: orders in which many players take up openings.

    A player takes up an opening with the first game that has it, in either colour, and
    follows a sequence if each of its openings was taken up later than the one before;
    others may lie between. Sequences that at least ``least_players`` players and
    ``least_share`` of the pool's players follow are listed.

    A sequence can only be that common if the one without its last opening is. So every
    round takes the players of the common sequences one opening further.
    """
    used = distinct_games(games).where(has_opening() & game_day().isNotNull() & F.col("UTC_Time").rlike(CLOCK))
    sides = used.select("Rating_Type", opening_code().alias("opening"), game_moment().alias("start"), F.inline(_sides()))
    taken = written_copy(sides.where("player <> ''").groupBy(*PLAYER, "opening").agg(F.min("start").alias("start")), "openings-taken-up")
    pools = taken.select(*PLAYER).distinct().groupBy("Rating_Type").agg((F.count(F.lit(1)) * F.lit(least_share)).alias("least"))
    pools = F.broadcast(written_copy(pools, "pool-players"))  # one row per rating pool
    followed, common = taken.withColumnRenamed("opening", "sequence"), None
    length = 1
    while True:
        followed = written_copy(followed, "followed-sequences")
        counts = followed.groupBy("Rating_Type", "sequence").agg(F.count(F.lit(1)).alias("players"))
        enough = (F.col("players") >= least_players) & (F.col("players") >= F.col("least"))
        found = written_copy(counts.join(pools, "Rating_Type").where(enough).drop("least").withColumn("length", F.lit(length)), "common-sequences")
        common = found if common is None else common.unionByName(found)
        if found.isEmpty():
            return common.select("Rating_Type", "sequence", "length", "players")
        going = followed.join(broadcast_if_small(found.select("Rating_Type", "sequence")), ["Rating_Type", "sequence"], "left_semi")
        if length == 1:
            # Only openings that are common themselves can continue a sequence.
            taken = written_copy(going.withColumnRenamed("sequence", "opening"), "common-openings")
        later = taken.select(*PLAYER, "opening", F.col("start").alias("next"))
        followed = going.join(later, PLAYER).where("next > start").select(
            *PLAYER, F.concat_ws(" ", "sequence", "opening").alias("sequence"), F.col("next").alias("start")
        )
        length += 1
