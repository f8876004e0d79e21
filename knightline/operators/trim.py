"""Byte budgets: keep the leading whole games of an archive that fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knightline.functions.text import drop_every_cr, utf8_length
from knightline.operators.archives import REDUCED_SUFFIX, archive_stem
from knightline.operators.curate import one_per_record
from knightline.session import checkpointed

# Records are summed in slices of this many bytes of archive offset, so that
# no window holds more than one slice of an archive, however large the archive.
SLICE_BYTES = 1 << 26


def running_bytes(records: DataFrame) -> DataFrame:
    """Distinct records with ``cum_bytes``, the running UTF-8 size (CRs removed) in offset order,
    and ``archive_bytes``, the archive's size as stored.

    Each record is sized once into a small checkpointed table. The running sum
    is taken within offset slices, the slice totals are summed in order on a
    table with one row per slice, and the two are joined.
    """
    recs = checkpointed(one_per_record(
        records.select(
            "record_id",
            "archive",
            "source",
            "byte_offset",
            utf8_length(drop_every_cr(F.col("pgn"))).alias("_size"),
            utf8_length(F.col("pgn")).alias("_stored"),
        )
    ).withColumn("_slice", F.floor(F.col("byte_offset") / SLICE_BYTES).cast("bigint")))
    within = (
        Window.partitionBy("archive", "_slice")
        .orderBy("byte_offset", "record_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = recs.withColumn("_local", F.sum("_size").over(within))
    slices = recs.groupBy("archive", "_slice").agg(
        F.sum("_size").alias("_slice_bytes"), F.sum("_stored").alias("_slice_stored")
    )
    earlier = Window.partitionBy("archive").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "archive",
        "_slice",
        F.coalesce(F.sum("_slice_bytes").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_slice_stored").over(Window.partitionBy("archive")).alias("archive_bytes"),
    )
    joined = local.join(slices, ["archive", "_slice"])
    return joined.select(
        "record_id",
        "archive",
        "source",
        "byte_offset",
        (F.col("_before") + F.col("_local")).cast("bigint").alias("cum_bytes"),
        F.col("archive_bytes").cast("bigint"),
    )


def trim_to_byte_budget(records: DataFrame, max_bytes: int = 1_000_000, budgets: DataFrame | None = None) -> DataFrame:
    """Kept records with their running size: every record of an archive within budget, and the
    longest run of leading records that fits for an archive over it.

    Reduced copies (``*_reduced.pgn``) are never trimmed. ``budgets`` (``source,
    max_bytes``) overrides the budget per source.
    """
    sized = running_bytes(records)
    if budgets is not None:
        sized = sized.join(F.broadcast(budgets.select("source", F.col("max_bytes").alias("_budget"))), "source", "left")
        budget = F.coalesce(F.col("_budget"), F.lit(max_bytes))
    else:
        budget = F.lit(max_bytes)
    trimmed = (F.col("archive_bytes") > budget) & ~archive_stem().endswith(REDUCED_SUFFIX)
    flagged = sized.withColumn("trimmed", trimmed)
    kept = flagged.filter(~F.col("trimmed") | (F.col("cum_bytes") <= budget))
    return kept.select("record_id", "archive", "byte_offset", "cum_bytes", "trimmed")


def trimmed_archives(records: DataFrame, budgets: DataFrame, max_bytes: int = 1_000_000) -> DataFrame:
    """One row per archive that needs trimming: its reduced name, records and bytes kept."""
    sized = running_bytes(records).join(
        F.broadcast(budgets.select("source", F.col("max_bytes").alias("_budget"))), "source", "left"
    )
    budget = F.coalesce(F.col("_budget"), F.lit(max_bytes))
    over = sized.filter((F.col("archive_bytes") > budget) & ~archive_stem().endswith(REDUCED_SUFFIX))
    summary = over.groupBy("archive").agg(
        F.count_if(F.col("cum_bytes") <= budget).cast("bigint").alias("records_kept"),
        F.coalesce(F.max(F.when(F.col("cum_bytes") <= budget, F.col("cum_bytes"))), F.lit(0))
        .cast("bigint")
        .alias("bytes_kept"),
    )
    reduced = F.regexp_replace(F.col("archive"), r"\.pgn$", REDUCED_SUFFIX + ".pgn")
    return summary.select("archive", reduced.alias("reduced"), "records_kept", "bytes_kept")


# Reference SQL (DuckDB) for trim_to_byte_budget with the default budget.
TRIM_TO_BYTE_BUDGET_SQL = """
WITH recs AS (
  SELECT record_id, any_value(archive) AS archive, any_value(byte_offset) AS byte_offset, any_value(pgn) AS pgn
  FROM pgn_records GROUP BY record_id
), sized AS (
  SELECT *,
    sum(octet_length(encode(replace(pgn, chr(13), '')))) OVER (PARTITION BY archive ORDER BY byte_offset, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_bytes,
    sum(octet_length(encode(pgn))) OVER (PARTITION BY archive) AS archive_bytes
  FROM recs
)
SELECT record_id, archive, byte_offset, CAST(cum_bytes AS BIGINT) AS cum_bytes FROM sized
WHERE NOT (archive_bytes > 1000000 AND NOT suffix(regexp_extract(archive, '([^/]*)[.]pgn$', 1), '_reduced'))
   OR cum_bytes <= 1000000
"""

# Reference SQL (DuckDB) for trimmed_archives with each source's budget from archive_sources.
TRIMMED_ARCHIVES_SQL = """
WITH recs AS (
  SELECT record_id, any_value(archive) AS archive, any_value(source) AS source,
         any_value(byte_offset) AS byte_offset, any_value(pgn) AS pgn
  FROM pgn_records GROUP BY record_id
), sized AS (
  SELECT r.*, coalesce(s.max_bytes, 1000000) AS budget,
    sum(octet_length(encode(replace(pgn, chr(13), '')))) OVER (PARTITION BY archive ORDER BY byte_offset, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_bytes,
    sum(octet_length(encode(pgn))) OVER (PARTITION BY archive) AS archive_bytes
  FROM recs r LEFT JOIN archive_sources s USING (source)
)
SELECT archive, regexp_replace(archive, '[.]pgn$', '_reduced.pgn') AS reduced,
       CAST(count(*) FILTER (WHERE cum_bytes <= budget) AS BIGINT) AS records_kept,
       CAST(coalesce(max(cum_bytes) FILTER (WHERE cum_bytes <= budget), 0) AS BIGINT) AS bytes_kept
FROM sized
WHERE archive_bytes > budget AND NOT suffix(regexp_extract(archive, '([^/]*)[.]pgn$', 1), '_reduced')
GROUP BY archive
"""

