"""Run the jobs from a shell: ``python -m knightline JOB ...``, or ``spark-submit`` with this file.

Paths may be anything Spark can reach. Settings of the session, such as its master and
``spark.checkpoint.dir``, come from ``spark-submit`` or Spark's configuration files.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from knightline.plans import catalog, jobs
from knightline.sources import store, tables
from knightline.sources.documents import publish_documents


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="knightline", description="Jobs over chess game archives.")
    add = parser.add_subparsers(dest="job", required=True).add_parser

    land = add("land", help="bring new archive files into the raw record table")
    land.add_argument("tables", help="folder with the tables archive_files, landing_log and archive_sources")
    land.add_argument("archives", help="folder of the archive files")
    land.add_argument("raw", help="raw record table to write to")
    land.add_argument("log", help="landing log to append to")

    curate = add("curate", help="turn archive files into games and append them to the game table")
    curate.add_argument("archives", help="folder of the archive files")
    curate.add_argument("games", help="game table to append to")
    curate.add_argument("--funnel", help="where to write how many records each step kept")
    curate.add_argument("--check-encoding", action="store_true", help="leave out archives that are not valid UTF-8, with a warning")

    publish = add("publish", help="append one document per stored game to a collection")
    publish.add_argument("games", help="game table to read")
    publish.add_argument("target", help="folder or collection to append to")
    publish.add_argument("--format", default="json", help="Spark sink format (default: json)")
    publish.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the sink; may be repeated")

    export = add("export", help="write stored games as PGN text")
    export.add_argument("games", help="game table to read")
    export.add_argument("target", help="folder to write to")
    export.add_argument("--readable-again", action="store_true", help="write what curation reads back into the same rows")

    query = add("query", help="run a query of knightline.plans.catalog and write its result as Parquet")
    query.add_argument("name", help="name of the query, such as opening_frequency_by_rating")
    query.add_argument("tables", help="folder with the named tables")
    query.add_argument("target", help="folder to write to")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _parser()
    given = parser.parse_args(arguments)
    if given.job == "query" and (given.name.startswith("_") or getattr(getattr(catalog, given.name, None), "__module__", "") != catalog.__name__):
        parser.error(f"there is no query named {given.name}")
    spark = SparkSession.builder.appName(f"knightline {given.job}").getOrCreate()
    if given.job == "land":
        listed = (read(spark, given.tables) for read in (tables.listings, tables.landing_log, tables.archive_sources))
        jobs.land_archives(spark, *listed, given.archives, given.raw, given.log)
    elif given.job == "curate" and given.check_encoding:
        jobs.curate_readable_archives(spark, given.archives, given.games, given.funnel)
    elif given.job == "curate":
        jobs.curate_archives(spark, given.archives, given.games, given.funnel)
    elif given.job == "publish":
        options = dict(option.split("=", 1) for option in given.option)
        publish_documents(store.read_games(spark, given.games), given.target, given.format, options)
    elif given.job == "export":
        jobs.write_pgn(store.read_games(spark, given.games), given.target, given.readable_again)
    else:
        getattr(catalog, given.name)(spark, given.tables).write.parquet(given.target)


if __name__ == "__main__":
    main()
