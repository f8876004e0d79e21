"""End-to-end jobs: landing, curation, publishing, trimming and store maintenance.

Each job takes its inputs as DataFrames or paths and writes with Spark's own
commit protocol, so a task lost on an executor is simply re-run and a job that
fails leaves no committed output behind. Jobs that can be stopped and started
again derive their progress from what they have committed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightline.operators import archives, curate, funnel, lookup, plies, reconcile, trim
from knightline.operators.export import pgn_text
from knightline.schema import STORED_COLUMNS
from knightline.session import broadcast_if_small, checkpointed, written_copy
from knightline.functions.text import newline_count
from knightline.sources import archive_text, store
from knightline.sources.documents import DEFAULT_WRITERS, publish_documents

logger = logging.getLogger(__name__)

ARCHIVE_KEY = T.StructType([T.StructField("archive", T.StringType()), T.StructField("seq", T.LongType())])
RECORD_KEY = T.StructType([T.StructField("record_id", T.LongType())])
# Small tables counted before a join are broadcast up to this many rows.
BROADCAST_ROWS = 100_000

RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pgn", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)


# Writing and publishing ------------------------------------------------------------


def write_and_read_games(games: DataFrame, path: str, mode: str = "append", extra: T.StructType | None = None) -> DataFrame:
    """Write games partitioned by year and month, and return the table as read back."""
    store.write_games(games, path, mode)
    return store.read_games(games.sparkSession, path, extra)


def publish_and_read(games: DataFrame, target: str, writers: int = DEFAULT_WRITERS) -> DataFrame:
    """Publish one JSON document per game to ``target`` and return the published documents.

    The documents are read back as plain text lines, exactly as written.
    """
    publish_documents(games, target, writers=writers)
    return games.sparkSession.read.text(target).select(F.col("value").alias("document"))


def curate_with_funnel(records: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, Callable[[], dict]]:
    """Classified records filtered to kept games, and the funnel counts, observed as they pass.

    ``records`` must carry ``pgn`` and ``_newlines`` (the lines the record
    adds to its file). The returned function gives the counts once an action has
    run. Spark loses them if no game was kept at all; then the records are counted again.
    """
    obs = Observation("curation_funnel")
    classified = curate.classify_records(records, keep=[*keep, "_newlines"])
    s = F.col("status")
    counts = (
        F.coalesce(F.sum("_newlines"), F.lit(0)).alias("lines"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(s != "incomplete").alias("parsed"),
        F.count_if(s != "incomplete").alias("typed"),
        F.count_if(s.isin("rating_gap", "kept")).alias("long_enough"),
        F.count_if(s == "kept").alias("rating_ok"),
        F.count_if(s == "kept").alias("final"),
    )
    kept = curate.add_year_month(classified.observe(obs, *counts).filter(s == "kept")).select(*keep, *STORED_COLUMNS)

    def observed() -> dict:
        try:
            return obs.get
        except Py4JJavaError:
            return classified.agg(*counts).first().asDict()

    return kept, observed


def _line_count(pgn: Column) -> Column:
    """Lines a record adds to its file: its newlines, plus one for an unterminated last line."""
    newlines = newline_count(pgn)
    open_end = (pgn != "") & ~pgn.endswith("\n")
    return newlines + F.when(open_end, 1).otherwise(0)


def save_funnel(spark: SparkSession, counts: dict, path: str) -> DataFrame:
    """Write the funnel counts as a seven-row table and return it."""
    row = spark.createDataFrame([{name: int(counts.get(name) or 0) for name in funnel.STAGES}])
    rows = funnel.funnel_rows(row)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def curate_archives(
    spark: SparkSession, root: str, store_path: str, funnel_path: str | None = None, left_out: DataFrame | None = None
) -> DataFrame:
    """The processing job: split every archive file under ``root``, curate, append to the store.

    Rows are identified by ``archive`` and ``seq``. The seven funnel counts
    are observed during the write, without a second pass, and saved to
    ``funnel_path`` when given. Archives in ``left_out`` (``archive``, read from a
    written table) are skipped. Returns the stored table as read back.
    """
    recs = archive_text.split_games(spark, root)
    if left_out is not None and not left_out.isEmpty():
        recs = recs.join(broadcast_if_small(left_out.select("archive")), "archive", "left_anti")
    recs = recs.withColumn("_newlines", _line_count(F.col("pgn")))
    kept, counts = curate_with_funnel(recs, ("archive", "seq"))
    store.write_games(kept, store_path, "append")
    if funnel_path:
        save_funnel(spark, counts(), funnel_path)
    return store.read_games(spark, store_path, ARCHIVE_KEY)


def curate_readable_archives(spark: SparkSession, root: str, store_path: str, funnel_path: str | None = None) -> DataFrame:
    """Curate the archives that are valid UTF-8, warn of each of the others, and report on all of them."""
    report = written_copy(archive_text.report_undecodable_archives(spark, root), "archive-encodings")
    undecodable = report.where("not readable")
    for row in undecodable.toLocalIterator():
        logger.warning("%s is not valid UTF-8: see line %d", row["archive"], row["bad_line"])
    curate_archives(spark, root, store_path, funnel_path, left_out=undecodable)
    return report


def curate_quarantine(records: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Write kept games to the store and every rejected record, with reason and text, to quarantine.

    Both tables come from one classification of each record.
    """
    classified = curate.classify_records(records, keep=("record_id", "archive", "pgn"))
    # Only rejected records need their text from here on.
    texts = F.when(F.col("status") != "kept", F.col("pgn"))
    fixed = checkpointed(curate.one_per_record(classified.withColumn("pgn", texts)))
    kept = curate.add_year_month(fixed.filter(F.col("status") == "kept")).select("record_id", *STORED_COLUMNS)
    store.write_games(kept, store_path, "append")
    rejected = fixed.filter(F.col("status") != "kept").select(
        "record_id", "archive", F.col("status").alias("reason"), "pgn"
    )
    rejected.write.mode("append").partitionBy("reason").parquet(quarantine_path)
    return fixed.select("record_id", "archive", "status")


def rewrite_without_copies(games: DataFrame, path: str) -> DataFrame:
    """Write the stored games once each (no appended copies) to ``path``, with their copy counts."""
    from knightline.operators.pools import dedupe_stored_games

    deduped = checkpointed(dedupe_stored_games(games))
    store.write_games(deduped.select(*STORED_COLUMNS), path, "overwrite")
    return deduped


def replace_store_months(new_games: DataFrame, store_path: str) -> DataFrame:
    """Merge new games into a stored table, replacing exactly the (year, month) partitions they touch.

    Dynamic partition overwrite rewrites only the partitions present in the
    new rows; untouched partitions keep their files. Running it twice with the
    same rows gives the same table.
    """
    (
        store.with_partition_names(new_games.select(*STORED_COLUMNS))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(store_path)
    )
    return store.read_games(new_games.sparkSession, store_path)


# Landing --------------------------------------------------------------------------


def disk_files(spark: SparkSession, disk_root: str) -> DataFrame:
    """``.pgn`` files present under ``disk_root``, listed without reading their content."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.pgn")
        .load(disk_root)
        .select("path")
    )
    prefix = archive_text.qualified_root(spark, disk_root) + "/"
    bare = F.regexp_replace(F.url_decode(F.regexp_replace("path", r"\+", "%2B")), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    bare_prefix = F.regexp_replace(F.lit(prefix), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    return listed.select(F.substring(bare, F.length(bare_prefix) + 1, 1 << 30).alias("archive"))


def land_archives(
    spark: SparkSession,
    listings: DataFrame,
    log: DataFrame,
    sources: DataFrame,
    disk_root: str,
    raw_path: str,
    log_path: str,
) -> DataFrame:
    """The upload job: refresh the replace sources, land new archives of the others, log every attempt.

    Returns the plan: ``archive, source, bytes, action``.
    """
    replaced = [r["source"] for r in sources.filter(F.col("on_refresh") == "replace").select("source").collect()]
    return land_planned(spark, archives.plan_landing(listings, log, sources), replaced, log, disk_root, raw_path, log_path)


def ingest_new_archives(
    spark: SparkSession, listings: DataFrame, log: DataFrame, disk_root: str, raw_path: str, log_path: str
) -> DataFrame:
    """Land every current archive that has never landed: ``archive, source, bytes``."""
    return land_planned(spark, archives.ingest_new_archives(listings, log), [], log, disk_root, raw_path, log_path)


def refresh_source(
    spark: SparkSession, listings: DataFrame, log: DataFrame, disk_root: str, raw_path: str, log_path: str, source: str = "OTB_databases"
) -> DataFrame:
    """Replace one source's landed records with its current archives; the landed archives afterwards."""
    state = checkpointed(archives.refresh_source(listings, log, source))
    land_planned(spark, state.filter(F.col("source") == source), [source], log, disk_root, raw_path, log_path)
    return state


def land_planned(
    spark: SparkSession, plan: DataFrame, replaced: Sequence[str], log: DataFrame, disk_root: str, raw_path: str, log_path: str
) -> DataFrame:
    """Land the archives of ``plan`` (``archive, source``) and log every attempt.

    Each source in ``replaced`` is written with a static overwrite of its
    partition of the raw record table, so an empty listing clears it. The other
    archives are appended, without the records that a run stopped before writing
    its log has landed already. One landing-log row per archive is appended:
    ``ok`` when its file was found on disk, an error otherwise.
    """
    plan = checkpointed(plan)
    on_disk = disk_files(spark, disk_root).withColumn("_found", F.lit(True))
    planned = checkpointed(plan.join(on_disk, "archive", "left"))
    found = [(r["source"], r["archive"]) for r in planned.filter(F.col("_found")).select("source", "archive").collect()]
    for source in replaced:
        part = _split_files(spark, disk_root, [archive for own, archive in found if own == source])
        part.select("archive", "seq", "pgn").write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/source={source}")
    others = _split_files(spark, disk_root, [archive for own, archive in found if own not in replaced])
    if _exists(spark, raw_path):
        there = read_raw_records(spark, raw_path).join(planned, "archive", "left_semi").select("archive", "seq")
        others = without_landed(others, written_copy(there, "landed-before"))
    others.write.mode("append").partitionBy("source").parquet(raw_path)
    previous = log.groupBy("archive").agg(F.max("attempt").alias("_prev"))
    entries = planned.join(previous, "archive", "left").select(
        "archive",
        "source",
        F.current_timestamp().alias("landed_at"),
        (F.coalesce(F.col("_prev"), F.lit(0)) + 1).cast("int").alias("attempt"),
        F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("error: file not found")).alias("status"),
    )
    entries.write.mode("append").parquet(log_path)
    return plan


def without_landed(records: DataFrame, landed: DataFrame) -> DataFrame:
    """``records`` without those that a stopped run has landed (``archive, seq``, read from a written table).

    Usually there are none, and the records pass as they are; a few are broadcast. So new
    text is shuffled only after a run that stopped with much of its work done.
    """
    count = landed.count()
    if not count:
        return records
    return records.join(F.broadcast(landed) if count <= BROADCAST_ROWS else landed, ["archive", "seq"], "left_anti")


def _split_files(spark: SparkSession, disk_root: str, archives_found: list[str]) -> DataFrame:
    """Records of the given archive files, relative to ``disk_root``; empty when none."""
    if not archives_found:
        return spark.createDataFrame([], RAW_RECORD_SCHEMA)
    base = disk_root.rstrip("/")
    paths = [f"{base}/{a}" for a in archives_found]
    raw = (
        spark.read.option("lineSep", archive_text.RECORD_SEPARATOR)
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            "value",
        )
    )
    prefix = archive_text.qualified_root(spark, disk_root) + "/"
    bare = F.regexp_replace(F.url_decode(F.regexp_replace("_path", r"\+", "%2B")), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    bare_prefix = F.regexp_replace(F.lit(prefix), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    archive = F.substring(bare, F.length(bare_prefix) + 1, 1 << 30)
    positioned = raw.select(
        archive.alias("archive"), F.get(F.split(archive, "/"), 0).alias("source"), "_block", "_pos", "value"
    )
    ordered = archive_text.with_file_order(positioned, "seq")
    pgn = archive_text.record_text(F.col("seq"), F.col("value"), F.col("_last"))
    return ordered.select("archive", "seq", pgn.alias("pgn"), "source")


def read_raw_records(spark: SparkSession, raw_path: str) -> DataFrame:
    """The landed raw record table: ``archive, seq, pgn, source``."""
    return spark.read.schema(RAW_RECORD_SCHEMA).parquet(raw_path)


def ingest_curate_publish(
    spark: SparkSession,
    listings: DataFrame,
    log: DataFrame,
    sources: DataFrame,
    disk_root: str,
    work: str,
) -> DataFrame:
    """The whole run: land, curate what was landed, write the game table, publish it.

    Steps run in order and an exception in one stops the run, so documents
    are published only from a fully written table. Paths are under ``work``.
    """
    raw_path, log_path = f"{work}/raw", f"{work}/landing_log"
    store_path, docs_path = f"{work}/games", f"{work}/documents"
    land_archives(spark, listings, log, sources, disk_root, raw_path, log_path)
    landed = read_raw_records(spark, raw_path).withColumn("_newlines", _line_count(F.col("pgn")))
    kept, counts = curate_with_funnel(landed, ("archive", "seq"))
    store.write_games(kept, store_path, "append")
    save_funnel(spark, counts(), f"{work}/funnel")
    written = store.read_games(spark, store_path, ARCHIVE_KEY)
    publish_documents(written.select(*STORED_COLUMNS), docs_path)
    return written


# Moves and reconciliation -------------------------------------------------------------


def write_move_table(records: DataFrame, path: str) -> DataFrame:
    """Write one row per move of every kept game to ``path`` and return the table as read back."""
    moves = plies.move_table(records)
    moves.write.mode("append").parquet(path)
    return records.sparkSession.read.schema(moves.schema).parquet(path)


def reconcile_stored_games(expected: DataFrame, stored: DataFrame, missing_path: str) -> DataFrame:
    """Compare a stored game table with the games it should hold, month by month.

    Missing games, each as often as it is missing, are written to
    ``missing_path``, ready to be appended to the store.
    """
    counted = written_copy(reconcile.row_counts(expected, stored), "reconciled")
    store.write_games(reconcile.missing_games(counted), missing_path, "append")
    return reconcile.summary(counted)


# Restartable and incremental curation --------------------------------------------


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _progress_path(store_path: str) -> str:
    """Where a restartable job lists the archives whose games are all stored."""
    return f"{store_path.rstrip('/')}_curated_archives"


def _append_missing(games: DataFrame, store_path: str, key: T.StructType) -> None:
    """Append the games whose ``key`` is not stored yet.

    A write that was stopped part-way may have left some of its files behind,
    so the rows stored for these archives are left out before writing.
    """
    spark = games.sparkSession
    if _exists(spark, store_path):
        stored = checkpointed(store.read_games(spark, store_path, key).select(*key.fieldNames()))
        games = games.join(stored, key.fieldNames(), "left_anti")
    store.write_games(games, store_path, "append")


def curate_archives_resumable(
    spark: SparkSession,
    root: str,
    store_path: str,
    archives_per_commit: int = 64,
    stop_after: int | None = None,
) -> DataFrame:
    """Curate archive files in commits; safe to stop at any point and restart.

    The first commit takes ``archives_per_commit`` files and each further one twice as
    many as the one before, so that any number of archives needs few commits, and a stop
    costs little more work than the run had finished. An archive counts as finished once it is listed in
    the progress table beside the store, which is written after its games. A restart works
    on all others again and appends only the games that are not stored yet, so none is lost
    or stored twice. ``stop_after`` ends the run after that many commits.
    """
    progress = _progress_path(store_path)
    finished = _read_progress(spark, progress)
    todo = sorted(r["archive"] for r in disk_files(spark, root).join(finished, "archive", "left_anti").collect())
    # Only a write that was stopped part-way leaves games of unfinished archives behind.
    left = None
    if todo and _exists(spark, store_path):
        stored = store.read_games(spark, store_path, ARCHIVE_KEY).select(*ARCHIVE_KEY.fieldNames())
        left = written_copy(stored.join(finished, "archive", "left_anti"), "stored-before")
    start, size, commits = 0, archives_per_commit, 0
    while start < len(todo) and commits != stop_after:
        batch = todo[start : start + size]
        games = curate.curate_games(_split_files(spark, root, batch), keep=("archive", "seq"), dedupe_key=None)
        store.write_games(games if left is None else without_landed(games, left), store_path, "append")
        spark.createDataFrame([(archive,) for archive in batch], "archive string").write.mode("append").parquet(progress)
        start, size, commits = start + size, 2 * size, commits + 1
    return store.read_games(spark, store_path, ARCHIVE_KEY)


def curate_new_archives(records: DataFrame, store_path: str, cutoff: datetime) -> int:
    """One incremental run: curate, whole, every archive with a record landed by ``cutoff``
    that no earlier run finished, and append its games. Returns the number of archives curated.

    Progress is kept as in :func:`curate_archives_resumable`, so a run that was
    cut short is completed by the next one.
    """
    spark, progress = records.sparkSession, _progress_path(store_path)
    arrived = records.filter(F.col("landed_at") <= F.lit(cutoff)).select("archive").distinct()
    todo = checkpointed(arrived.join(_read_progress(spark, progress), "archive", "left_anti"))
    count = todo.count()
    if not count:
        return 0
    chosen = records.join(F.broadcast(todo) if count <= BROADCAST_ROWS else todo, "archive", "left_semi")
    key = T.StructType(RECORD_KEY.fields + [T.StructField("archive", T.StringType())])
    _append_missing(curate.curate_games(chosen, keep=("record_id", "archive")), store_path, key)
    todo.write.mode("append").parquet(progress)
    return count


def _read_progress(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], "archive string")
    return spark.read.schema("archive string").parquet(path)


def incremental_runs(records: DataFrame, store_path: str, runs: int = 4) -> DataFrame:
    """Run :func:`curate_new_archives` at ``runs`` increasing cut-offs spread over the landing
    times, the last at the latest landing, plus one more run that finds nothing new."""
    bounds = records.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark_empty_store(records.sparkSession)
    cutoffs = [lo + (hi - lo) * (i + 1) / runs for i in range(runs)] + [hi]
    for cutoff in cutoffs:
        curate_new_archives(records, store_path, cutoff)
    key = T.StructType(RECORD_KEY.fields + [T.StructField("archive", T.StringType())])
    return store.read_games(records.sparkSession, store_path, key).drop("archive")


def spark_empty_store(spark: SparkSession) -> DataFrame:
    """An empty stored-game table with ``record_id``."""
    return spark.createDataFrame([], store.stored_schema(RECORD_KEY))


# Trimming -------------------------------------------------------------------------


def trim_oversize_archives(records: DataFrame, sources: DataFrame, out_root: str) -> DataFrame:
    """Write a reduced copy of each archive over its source's byte budget.

    A reduced copy holds the archive's leading whole games that fit, in order, as
    one file under ``out_root`` at the archive's own path, ending in
    ``_reduced.pgn``; the input is never changed. Returns one row per trimmed
    archive. An archive whose first game is over the budget gets no file.
    """
    spark = records.sparkSession
    summary = checkpointed(trim.trimmed_archives(records, sources))
    # One row per trimmed archive; broadcast only while that stays small.
    names = summary.select("archive", "reduced")
    names = F.broadcast(names) if summary.count() <= BROADCAST_ROWS else names
    oversize = records.join(names, "archive")
    kept = trim.trim_to_byte_budget(records.join(names, "archive", "left_semi"), budgets=sources).filter(F.col("trimmed"))
    texts = oversize.select("record_id", "reduced", "pgn").dropDuplicates(["record_id"])
    line = F.regexp_replace(F.regexp_replace(F.col("pgn"), "\r", ""), "\n\\z", "")
    files = kept.select("record_id", "byte_offset").join(texts, "record_id").select("reduced", "byte_offset", line.alias("value"))
    parts = f"{out_root.rstrip('/')}/_parts"
    (
        files.repartition("reduced")
        .sortWithinPartitions("reduced", "byte_offset")
        .select("reduced", "value")
        .write.mode("errorifexists")
        .partitionBy("reduced")
        .text(parts)
    )
    _name_files(spark, parts, out_root, "reduced")
    return summary


def _name_files(spark: SparkSession, parts: str, out_root: str, column: str) -> None:
    """Move the one file of each partition folder to the path that the partition names, and drop ``parts``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    fs = hadoop.Path(parts).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in fs.globStatus(hadoop.Path(f"{parts}/{column}=*/part-*")):
        folder = found.getPath().getParent().getName()
        target = hadoop.Path(f"{out_root.rstrip('/')}/{unescape(folder.split('=', 1)[1])}")
        fs.mkdirs(target.getParent())
        if not fs.rename(found.getPath(), target):
            raise OSError(f"could not write {target}")
    fs.delete(hadoop.Path(parts), True)


def consolidate_archive_sources(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Curate the archive files of several sources, each under its own root, into one table.

    Each source's files are split as they lie under its root and the records
    are put together by name, so a game found in two sources or archives is
    kept in each. Columns: ``source, archive, seq`` and the stored game columns.
    """
    parts = [
        archive_text.split_games(spark, root).withColumn("source", F.lit(source)) for source, root in roots.items()
    ]
    if not parts:
        return spark.createDataFrame([], store.stored_schema(T.StructType(
            [T.StructField("source", T.StringType())] + list(ARCHIVE_KEY.fields))))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    return curate.curate_games(records, keep=("source", "archive", "seq"), dedupe_key=None)


def write_pgn(games: DataFrame, path: str, roundtrip: bool = False) -> None:
    """Write games as PGN text files under ``path``, one game per record, blank line between games."""
    from knightline.operators.export import roundtrip_pgn_text

    text = roundtrip_pgn_text() if roundtrip else F.concat(pgn_text(), F.lit("\n"))
    games.select(text.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


# Checks for a person to read --------------------------------------------------------


def store_smoke_checks(games: DataFrame, probe: dict) -> DataFrame:
    """The check script as a table: traced lookups, a count, a preview and five filtered samples.

    One row per printed item: ``check``, ``item`` (1-based) and ``text`` (a
    game as PGN, or the count).
    """
    order = lookup.game_order()
    parts: list[tuple[str, DataFrame]] = [
        ("find_by_event_and_players", lookup.find_by_event_and_players(games, probe["Event"], probe["White_Player"], probe["Black_Player"], order)),
        ("find_by_players", lookup.find_by_players(games, probe["White_Player"], probe["Black_Player"], order)),
        ("find_by_players_and_date", lookup.find_by_players_and_date(games, probe["White_Player"], probe["Black_Player"], probe["UTC_Date"], order)),
        ("preview_games", lookup.preview_games(games, 5, order)),
        ("find_long_games", lookup.find_long_games(games, order_by=order)),
        ("find_white_rated_above", lookup.find_white_rated_above(games, order_by=order)),
        ("find_black_rated_below", lookup.find_black_rated_below(games, order_by=order)),
        ("find_by_rating_type", lookup.find_by_rating_type(games, order_by=order)),
        ("find_with_time_control", lookup.find_with_time_control(games, order_by=order)),
    ]
    rendered = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("check"), F.lit(0).alias("item"), pgn_text().alias("text"), *[F.col(c) for c in ("UTC_Date", "UTC_Time", "Event", "White_Player", "Black_Player", "Round")])
        rendered = one if rendered is None else rendered.unionByName(one)
    from pyspark.sql import Window

    w = Window.partitionBy("check").orderBy(*[F.col(c).asc_nulls_last() for c in ("UTC_Date", "UTC_Time", "Event", "White_Player", "Black_Player", "Round", "text")])
    numbered = rendered.withColumn("item", F.row_number().over(w)).select("check", "item", "text")
    count = lookup.count_games(games).select(
        F.lit("count_games").alias("check"), F.lit(1).alias("item"), F.col("games").cast("string").alias("text")
    )
    return count.unionByName(numbered)
