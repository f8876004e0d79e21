"""Missing ratings filled with what the same player was rated before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.functions.dates import calendar_date
from knightline.session import written_copy

PLAYER = ["Rating_Type", "player"]
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def game_moment() -> Column:
    """``UTC_Date`` at ``UTC_Time``, at midnight if that is no time; null without a valid date."""
    day = calendar_date(F.col("UTC_Date"))
    clock = F.when(F.col("UTC_Time").rlike(CLOCK), F.col("UTC_Time")).otherwise("00:00:00")
    return F.when(day.isNotNull(), F.to_timestamp(F.concat_ws(" ", day.cast("string"), clock), "yyyy-MM-dd HH:mm:ss"))


def _latest_before(*order: str) -> Column:
    """The latest ``known`` of earlier rows of a player, in ``order``; rows of the same day only if it starts with the moment."""
    keys = PLAYER if order == ("day",) else [*PLAYER, "day"]
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last("known", ignorenulls=True).over(earlier)


def rating_at_game(games: DataFrame) -> DataFrame:
    """``record_id, white_rating, black_rating, white_from, black_from`` for every game.

    A rating that a game has stays. A missing one becomes the rating that the player had
    in the same pool in the latest game before, in either colour (the highest, if several
    games share that moment), and ``_from`` says when that was. Without an earlier rating,
    a date or a name it stays null.

    A player's games are looked through day by day, and the days by their last ratings, so
    a player with very many games is spread over many tasks.
    """
    sides = F.array(
        *(F.struct(F.lit(c).alias("colour"), F.col(f"{c}_Player").alias("player"), F.col(f"{c}_Elo").alias("elo")) for c in ("White", "Black"))
    )
    listed = games.select("record_id", "Rating_Type", game_moment().alias("moment"), F.inline(sides))
    listed = written_copy(listed, "rated-sides")
    dated = listed.where("moment is not null and player <> ''").withColumn("day", F.to_date("moment"))
    known = F.when(F.max("elo").isNotNull(), F.struct(F.col("moment"), F.max("elo").alias("elo")))
    moments = dated.groupBy(*PLAYER, "day", "moment").agg(known.alias("known"))
    days = moments.groupBy(*PLAYER, "day").agg(F.max("known").alias("known")).select(*PLAYER, "day", _latest_before("day").alias("days_before"))
    same_day = moments.select(*PLAYER, "day", "moment", _latest_before("moment").alias("same_day"))
    before = same_day.join(days, [*PLAYER, "day"]).select(*PLAYER, "moment", F.coalesce("same_day", "days_before").alias("before"))
    found = listed.where("elo is null").join(before.where("before is not null"), [*PLAYER, "moment"])
    filled = found.groupBy("record_id").agg(*(F.max(F.when(F.col("colour") == c, F.col("before"))).alias(c) for c in ("White", "Black")))
    joined = games.select("record_id", "White_Elo", "Black_Elo").join(filled, "record_id", "left")
    return joined.select(
        "record_id",
        *(F.coalesce(f"{c}_Elo", f"{c}.elo").alias(f"{c.lower()}_rating") for c in ("White", "Black")),
        *(F.when(F.col(f"{c}_Elo").isNull(), F.col(f"{c}.moment")).alias(f"{c.lower()}_from") for c in ("White", "Black")),
    )
