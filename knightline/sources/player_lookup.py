"""A copy of the game table made for finding all games of one player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightline.schema import STORED_COLUMNS, STORED_SCHEMA

# Small row groups, so that a lookup reads little beside what it asks for.
ROW_GROUP_BYTES = 8 << 20
# Distinct names that the filter of a row group is made for.
NAMES_PER_GROUP = 50_000


def write_player_lookup(games: DataFrame, path: str) -> None:
    """Write every game twice, once per colour, as ``player, colour`` and the stored columns, ordered by player.

    Row groups hold a narrow range of names each, with a Bloom filter of the names in
    it, so a lookup skips those that can't hold its name. A player with very many games
    is spread over several files.
    """
    sides = F.array(*(F.struct(F.col(f"{c}_Player").alias("player"), F.lit(c.lower()).alias("colour")) for c in ("White", "Black")))
    rows = games.select(F.inline(sides), *STORED_COLUMNS)
    spread = rows.repartitionByRange("player", F.xxhash64("Event", "UTC_Date", "UTC_Time", "White_Player", "Black_Player", "Move_Count"))
    (
        spread.sortWithinPartitions("player")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.bloom.filter.enabled#player", "true")
        .option("parquet.bloom.filter.expected.ndv#player", NAMES_PER_GROUP)
        .parquet(path)
    )


def read_player_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The whole lookup table."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in STORED_SCHEMA.fields)
    return spark.read.schema(f"player string, colour string, {columns}").parquet(path)


def games_of_player(spark: SparkSession, path: str, player: str) -> DataFrame:
    """All games of one player by exact name, in either colour."""
    return read_player_lookup(spark, path).where(F.col("player") == player)
