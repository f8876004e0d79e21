"""Structured Streaming jobs over landed records and file listings.

Every job reads a folder of Parquet files as a stream (files are taken in
arrival order), keeps its progress in a checkpoint folder, and writes with an
exactly-once sink: the Parquet file sink, or ``foreachBatch`` writes that are
safe to repeat when a batch is replayed after a restart. Each function runs
until the available input is processed (``availableNow``) and returns the
result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightline.functions.dates import game_day
from knightline.operators import curate
from knightline.operators.archives import ARCHIVE_SUFFIX
from knightline.plans import jobs
from knightline.schema import LANDING_LOG_SCHEMA, LISTING_SCHEMA, RECORD_SCHEMA
from knightline.sources import store
from knightline.streaming.state import read_or_empty

RECORD_KEY = T.StructType([T.StructField("record_id", T.LongType())])


def record_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Landed records arriving as Parquet files in ``source``."""
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def listing_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """File listings arriving as Parquet files in ``source``."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, spark: SparkSession) -> None:
    """Run until the available input is processed, with state kept on disk rather than in executor memory.

    A stream that already has a checkpoint keeps the state store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def kept_once(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Curated games of a record stream, each record id once.

    By default every kept record id stays in the state store, so a copy that
    arrives at any later point adds nothing. Copies of a record are identical,
    ``landed_at`` included; with ``copies_within`` (a delay such as ``"1 day"``)
    the state is bounded instead, by a watermark on ``landed_at``, and only
    copies arriving within that delay of the stream's progress are recognised.
    """
    if copies_within is None:
        return curate.curate_games(stream)
    kept = curate.curate_games(stream.withWatermark("landed_at", copies_within), keep=("record_id", "landed_at"), dedupe_key=None)
    return kept.dropDuplicatesWithinWatermark(["record_id"]).drop("landed_at")


def stream_curate_records(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    copies_within: str | None = None,
) -> DataFrame:
    """Curate a record stream into the partitioned game table, each record once.

    A record id seen earlier in the stream adds nothing (see :func:`kept_once`
    for the state this keeps). The file sink commits each batch once, so a
    restart neither loses nor repeats a record.
    """
    kept = kept_once(record_stream(spark, source, files_per_batch), copies_within)
    writer = (
        kept.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", store_path)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    run_available(writer, spark)
    return store.read_games(spark, store_path, RECORD_KEY)


def stream_daily_game_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Per-day counts of kept games by pool, updated as records arrive.

    Late records update their day's count: the count state is kept per day
    and pool, which grows with the calendar, not with the data, so no
    watermark drops them. Each batch appends its updated counts tagged with
    the batch id; the current count of a day is its latest update.
    """
    kept = curate.curate_games(record_stream(spark, source, files_per_batch))
    counts = (
        kept.select(game_day().alias("game_day"), "Rating_Type")
        .filter(F.col("game_day").isNotNull())
        .groupBy("game_day", "Rating_Type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_path)

    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert), spark)
    return latest_counts(spark, out_path)


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The most recent update of each (game_day, Rating_Type) in a count change log."""
    schema = "game_day date, Rating_Type string, games bigint, batch_id bigint"
    log = read_or_empty(spark, out_path, schema)
    latest = Window.partitionBy("game_day", "Rating_Type").orderBy(F.col("batch_id").desc())
    return (
        log.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select("game_day", "Rating_Type", "games")
    )


def stream_funnel_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Running record-level funnel counts over a record stream, each record id once."""
    statuses = curate.classify_records(record_stream(spark, source, files_per_batch), keep=("record_id",)).select(
        "record_id", "status"
    )
    once = statuses.dropDuplicates(["record_id"])
    s = F.col("status")
    totals = once.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(s != "incomplete").alias("parsed"),
        F.count_if(s != "incomplete").alias("typed"),
        F.count_if(s.isin("rating_gap", "kept")).alias("long_enough"),
        F.count_if(s == "kept").alias("rating_ok"),
    )

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_path)

    run_available(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(snapshot), spark)
    schema = "records bigint, parsed bigint, typed bigint, long_enough bigint, rating_ok bigint, batch_id bigint"
    log = read_or_empty(spark, out_path, schema)
    last = log.orderBy(F.col("batch_id").desc()).limit(1)
    stages = ["records", "parsed", "typed", "long_enough", "rating_ok"]
    pairs = ", ".join(f"{i + 2}, '{name}', cast({name} as bigint)" for i, name in enumerate(stages))
    return last.selectExpr(f"stack({len(stages)}, {pairs}) as (step, stage, rows)").select(
        F.col("step").cast("int"), "stage", "rows"
    )


def stream_land_new_archives(
    spark: SparkSession, source: str, log: DataFrame, disk_root: str, raw_path: str, log_path: str, checkpoint: str
) -> DataFrame:
    """Land archives as their listings arrive: each ``.pgn`` path once, at its first listing.

    Records go to the raw record table at ``raw_path`` and one row per attempt
    to ``log_path``, which also tells what the stream has dealt with: a batch
    replayed after a stop adds only the records and log rows still missing. A
    file not on disk when first listed is logged as an error and left to
    :func:`knightline.plans.jobs.ingest_new_archives`.

    Returns ``archive, source, first_listed_at`` for every path attempted.
    """
    ok = log.filter(F.col("status") == "ok").select("archive").distinct()

    def attempted() -> DataFrame:
        return read_or_empty(spark, log_path, LANDING_LOG_SCHEMA).select("archive").distinct()

    def land(batch: DataFrame, batch_id: int) -> None:
        new = _first_listings(batch).join(ok, "archive", "left_anti").join(attempted(), "archive", "left_anti")
        jobs.land_planned(spark, new, [], log, disk_root, raw_path, log_path)

    run_available(listing_stream(spark, source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(land), spark)
    return _first_listings(read_or_empty(spark, source, LISTING_SCHEMA)).join(attempted(), "archive", "left_semi")


def _first_listings(listings: DataFrame) -> DataFrame:
    """``archive, source, first_listed_at`` of every ``.pgn`` path."""
    listed = listings.filter(F.col("archive").endswith(ARCHIVE_SUFFIX))
    return listed.groupBy("archive").agg(F.min_by("source", "listed_at").alias("source"), F.min("listed_at").alias("first_listed_at"))
