"""Column lists and Spark schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen columns of a curated game, in stored order.
GAME_COLUMNS = [
    "Event",
    "UTC_Date",
    "UTC_Time",
    "Time_Control",
    "White_Player",
    "Black_Player",
    "White_Elo",
    "Black_Elo",
    "Result",
    "Moves",
    "Move_Count",
    "ECO",
    "Round",
    "Rating_Type",
]

PARTITION_COLUMNS = ["year", "month"]

# The sixteen columns of the stored game table: the game plus its partition values.
STORED_COLUMNS = GAME_COLUMNS + PARTITION_COLUMNS

GAME_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("UTC_Date", T.StringType()),
        T.StructField("UTC_Time", T.StringType()),
        T.StructField("Time_Control", T.StringType()),
        T.StructField("White_Player", T.StringType()),
        T.StructField("Black_Player", T.StringType()),
        T.StructField("White_Elo", T.IntegerType()),
        T.StructField("Black_Elo", T.IntegerType()),
        T.StructField("Result", T.StringType()),
        T.StructField("Moves", T.ArrayType(T.StringType())),
        T.StructField("Move_Count", T.IntegerType()),
        T.StructField("ECO", T.StringType()),
        T.StructField("Round", T.StringType()),
        T.StructField("Rating_Type", T.StringType()),
    ]
)

STORED_SCHEMA = T.StructType(
    GAME_SCHEMA.fields
    + [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("pgn", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

LANDING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("on_refresh", T.StringType()),
        T.StructField("max_bytes", T.LongType()),
    ]
)
