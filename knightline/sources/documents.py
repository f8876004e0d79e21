"""Game documents: one JSON object per stored game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.schema import STORED_COLUMNS

DEFAULT_WRITERS = 8


def document(columns: list[str] | None = None) -> Column:
    """The row as one JSON object; null fields are written as JSON null."""
    names = columns or STORED_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def game_documents(games: DataFrame) -> DataFrame:
    """``document`` per game: the sixteen stored fields under their stored names."""
    return games.select(document().alias("document"))


def publish_documents(
    games: DataFrame,
    target: str,
    format: str = "json",
    options: dict[str, str] | None = None,
    writers: int = DEFAULT_WRITERS,
) -> None:
    """Spread the games over ``writers`` tasks and append one document per game.

    With ``format='json'`` the target is a folder of JSON-lines files, one per
    writer; any other Spark sink format (a document-store connector, for one) is
    passed its ``options`` and receives the same rows.
    """
    spread = games.repartition(writers)
    writer = spread.write.mode("append").format(format)
    if format == "json":
        writer = writer.option("ignoreNullFields", "false")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(target)
