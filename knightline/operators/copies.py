"""One row per real game from archives that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.operators import curate
from knightline.operators.pools import name_key
from knightline.schema import GAME_COLUMNS, STORED_COLUMNS


def merge_game_copies(records: DataFrame) -> DataFrame:
    """Merge the records of each game, then clean up: a gap in one copy is filled from the others.

    Records are copies when their main-line moves, year and both players' names
    agree, names compared without regard to case, spacing and Unicode form. Every
    column takes its first value in ``record_id`` order. The merge is a chain of
    minima, merged map-side, so a game with very many copies stays spread out.
    """
    games = curate.project_games(records, keep=("record_id", "archive"), mainline_only=True, date_fallback=True)
    named = games.filter(F.col("White_Player").isNotNull() & F.col("Black_Player").isNotNull() & (F.col("Move_Count") > 0))
    single = curate.add_year_month(curate.one_per_record(named))
    keyed = single.select(
        "record_id",
        "archive",
        *GAME_COLUMNS,
        F.sha2(F.to_json(F.struct("Moves")), 256).alias("_moves"),
        F.col("year").alias("_year"),
        name_key("White_Player").alias("_white"),
        name_key("Black_Player").alias("_black"),
    )
    merged = keyed.groupBy("_moves", "_year", "_white", "_black").agg(
        F.min("record_id").alias("game_id"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.array_sort(F.collect_set("archive")).alias("archives"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("record_id"))).alias(c) for c in GAME_COLUMNS],
    )
    kept = curate.filter_rating_gap(curate.filter_short_games(curate.filter_complete(merged)))
    return curate.add_year_month(kept).select("game_id", "copies", "archives", *STORED_COLUMNS)
