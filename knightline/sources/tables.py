"""Named input tables: one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knightline.schema import LANDING_LOG_SCHEMA, LISTING_SCHEMA, RECORD_SCHEMA, SOURCES_SCHEMA, STORED_SCHEMA

_SCHEMAS = {
    "pgn_records": RECORD_SCHEMA,
    "archive_files": LISTING_SCHEMA,
    "landing_log": LANDING_LOG_SCHEMA,
    "archive_sources": SOURCES_SCHEMA,
    "game_store": STORED_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of the named table inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, so that no type is inferred."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed PGN records, repeats included."""
    return read_table(spark, folder, "pgn_records")


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """File listings of the raw root."""
    return read_table(spark, folder, "archive_files")


def landing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Landing attempts."""
    return read_table(spark, folder, "landing_log")


def archive_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Configured archive sources."""
    return read_table(spark, folder, "archive_sources")


def game_store(spark: SparkSession, folder: str) -> DataFrame:
    """Curated games written by earlier loads."""
    return read_table(spark, folder, "game_store")
