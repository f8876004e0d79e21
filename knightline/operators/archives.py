"""Archive listings and landing: what is on disk, what is landed, what to land next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".pgn"
REDUCED_SUFFIX = "_reduced"


def archive_stem() -> Column:
    """File name without folders and without ``.pgn``."""
    return F.regexp_extract(F.col("archive"), r"([^/]*)\.pgn$", 1)


def current_archives(listings: DataFrame) -> DataFrame:
    """The latest listing of every ``.pgn`` path: ``archive, source, bytes, listed_at``.

    The latest ``listed_at`` wins, then the larger size; the pick is a grouped
    ``max`` over a struct, merged map-side.
    """
    pgn = listings.filter(F.col("archive").endswith(ARCHIVE_SUFFIX))
    latest = pgn.groupBy("archive").agg(
        F.max(F.struct("listed_at", "bytes", "source")).alias("_latest"),
        F.min("listed_at").alias("first_listed_at"),
    )
    return latest.select(
        "archive",
        F.col("_latest.source").alias("source"),
        F.col("_latest.bytes").alias("bytes"),
        F.col("_latest.listed_at").alias("listed_at"),
        "first_listed_at",
    )


def archive_manifest(listings: DataFrame, sources: DataFrame) -> DataFrame:
    """Current archives with ``needs_trim``: over their source's byte budget and not a reduced copy."""
    current = current_archives(listings)
    budgets = sources.select("source", "max_bytes")
    joined = current.join(F.broadcast(budgets), "source", "left")
    over = F.coalesce(F.col("bytes") > F.col("max_bytes"), F.lit(False))
    needs_trim = over & ~archive_stem().endswith(REDUCED_SUFFIX)
    return joined.select("archive", "source", "bytes", needs_trim.alias("needs_trim"))


def landed_archives(log: DataFrame) -> DataFrame:
    """Paths with an ``ok`` landing: ``archive, source, last_landed_at``."""
    ok = log.filter(F.col("status") == "ok")
    return ok.groupBy("archive").agg(F.first("source").alias("source"), F.max("landed_at").alias("last_landed_at"))


def ingest_new_archives(listings: DataFrame, log: DataFrame) -> DataFrame:
    """Current archives that have never landed: ``archive, source, bytes``."""
    current = current_archives(listings)
    new = current.join(landed_archives(log).select("archive"), "archive", "left_anti")
    return new.select("archive", "source", "bytes")


def refresh_source(listings: DataFrame, log: DataFrame, source: str = "OTB_databases") -> DataFrame:
    """Landed archives after replacing one source with what is on disk now.

    The refreshed source holds exactly its current archives (``replaced``);
    every other source keeps its landed archives (``kept``).
    """
    replaced = current_archives(listings).filter(F.col("source") == source)
    replaced = replaced.select("archive", "source", F.lit("replaced").alias("state"))
    kept = landed_archives(log).filter(F.col("source") != source)
    kept = kept.select("archive", "source", F.lit("kept").alias("state"))
    return replaced.unionByName(kept)


def plan_landing(listings: DataFrame, log: DataFrame, sources: DataFrame) -> DataFrame:
    """Archives the upload job lands: ``archive, source, bytes, action``.

    Sources whose ``on_refresh`` is ``replace`` land all their current archives
    again (``replace``); other sources land only paths never landed (``new``).
    """
    current = current_archives(listings)
    policy = sources.select("source", "on_refresh")
    with_policy = current.join(F.broadcast(policy), "source", "left")
    replace = with_policy.filter(F.col("on_refresh") == "replace").select(
        "archive", "source", "bytes", F.lit("replace").alias("action")
    )
    others = with_policy.filter(F.col("on_refresh").isNull() | (F.col("on_refresh") != "replace"))
    new = others.join(landed_archives(log).select("archive"), "archive", "left_anti").select(
        "archive", "source", "bytes", F.lit("new").alias("action")
    )
    return replace.unionByName(new)


def landing_retry_report(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Per archive: attempts, failures, whether and when it last landed, and whether it is listed now."""
    attempts = (
        log.distinct()
        .groupBy("archive")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.count_if(F.col("status") != "ok").cast("bigint").alias("failures"),
            F.max(F.when(F.col("status") == "ok", F.col("landed_at"))).alias("last_landed_at"),
        )
    )
    listed = current_archives(listings).select("archive", F.lit(True).alias("listed"))
    joined = attempts.join(listed, "archive", "full_outer")
    return joined.select(
        "archive",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.col("last_landed_at").isNotNull().alias("landed"),
        "last_landed_at",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.

ARCHIVE_MANIFEST_SQL = """
SELECT c.archive, c.source, c.bytes,
       coalesce(c.bytes > s.max_bytes, FALSE)
         AND NOT suffix(regexp_extract(c.archive, '([^/]*)[.]pgn$', 1), '_reduced') AS needs_trim
FROM (SELECT archive, arg_max(source, (listed_at, bytes)) AS source, arg_max(bytes, (listed_at, bytes)) AS bytes
  FROM archive_files WHERE suffix(archive, '.pgn') GROUP BY archive) c LEFT JOIN archive_sources s USING (source)
"""

INGEST_NEW_ARCHIVES_SQL = """
SELECT archive, source, bytes FROM (SELECT archive, arg_max(source, (listed_at, bytes)) AS source, arg_max(bytes, (listed_at, bytes)) AS bytes
  FROM archive_files WHERE suffix(archive, '.pgn') GROUP BY archive) c
WHERE NOT EXISTS (SELECT 1 FROM landing_log l WHERE l.archive = c.archive AND l.status = 'ok')
"""

REFRESH_SOURCE_SQL = """
SELECT archive, source, 'replaced' AS state FROM (SELECT archive, arg_max(source, (listed_at, bytes)) AS source, arg_max(bytes, (listed_at, bytes)) AS bytes
  FROM archive_files WHERE suffix(archive, '.pgn') GROUP BY archive) WHERE source = 'OTB_databases'
UNION ALL
SELECT archive, first(source) AS source, 'kept' AS state FROM landing_log
WHERE status = 'ok' AND source <> 'OTB_databases' GROUP BY archive
"""

LANDING_RETRY_REPORT_SQL = """
WITH a AS (
  SELECT archive, CAST(count(*) AS BIGINT) AS attempts,
         CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS failures,
         max(landed_at) FILTER (WHERE status = 'ok') AS last_landed_at
  FROM (SELECT DISTINCT * FROM landing_log) GROUP BY archive
)
SELECT coalesce(a.archive, c.archive) AS archive, coalesce(attempts, 0) AS attempts, coalesce(failures, 0) AS failures,
       last_landed_at IS NOT NULL AS landed, last_landed_at, c.archive IS NOT NULL AS listed
FROM a FULL OUTER JOIN (SELECT archive, arg_max(source, (listed_at, bytes)) AS source, arg_max(bytes, (listed_at, bytes)) AS bytes
  FROM archive_files WHERE suffix(archive, '.pgn') GROUP BY archive) c ON a.archive = c.archive
"""
