"""The stored game table: Parquet partitioned by ``year`` and ``month``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightline.schema import PARTITION_COLUMNS, STORED_SCHEMA

WRITE_MODES = ("append", "overwrite")

# A folder name cannot hold an empty value, which would come back as null.
EMPTY_PARTITION = "(empty)"


def with_partition_names(games: DataFrame) -> DataFrame:
    """Games with an empty ``year`` or ``month`` replaced by the name of its folder."""
    return games.withColumns({c: F.when(F.col(c) == "", EMPTY_PARTITION).otherwise(F.col(c)) for c in PARTITION_COLUMNS})


def write_games(games: DataFrame, path: str, mode: str = "append") -> None:
    """Write games partitioned by year then month.

    Rows are rebalanced by partition value first: a month that holds a tenth
    of all games is split over several writers instead of landing on one task,
    while each task still writes few files.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    (
        with_partition_names(games)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def stored_schema(extra: T.StructType | None = None) -> T.StructType:
    """The stored schema with optional leading columns (such as ``record_id``)."""
    if extra is None:
        return STORED_SCHEMA
    return T.StructType(list(extra.fields) + list(STORED_SCHEMA.fields))


def read_games(spark: SparkSession, path: str, extra: T.StructType | None = None) -> DataFrame:
    """Read a stored game table with its declared types.

    ``year`` and ``month`` stay strings (``03`` is not read as 3) and an
    all-null partition reads back as null, not as an empty type.
    """
    games = spark.read.schema(stored_schema(extra)).parquet(path)
    return games.withColumns({c: F.when(F.col(c) == EMPTY_PARTITION, "").otherwise(F.col(c)) for c in PARTITION_COLUMNS})
