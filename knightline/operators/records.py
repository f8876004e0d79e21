"""Checks over landed records: what curation keeps and drops, duplicates, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.functions.dates import calendar_date
from knightline.functions.tags import tag
from knightline.functions.text import drop_byte_order_mark, drop_every_cr, utf8_length
from knightline.operators.curate import PARSED_RECORDS_SQL, classify_records, fence, one_per_record, with_tags
from knightline.session import checkpointed

REJECTIONS = ("incomplete", "short", "rating_gap")
MICROS_PER_DAY = 86_400_000_000


def record_statuses(records: DataFrame, **parse_options) -> DataFrame:
    """``record_id, archive, source, status`` once per record."""
    classified = classify_records(records, keep=("record_id", "archive", "source"), **parse_options)
    return one_per_record(classified.select("record_id", "archive", "source", "status"))


def curate_with_quarantine(records: DataFrame) -> DataFrame:
    """Every record with ``archive`` and its status: a rejection reason, or ``kept``."""
    return record_statuses(records).select("record_id", "archive", "status")


def rejected_records_by_reason(records: DataFrame) -> DataFrame:
    """Records dropped by the clean-up per archive and reason."""
    rejected = record_statuses(records).filter(F.col("status").isin(*REJECTIONS))
    return rejected.groupBy("archive", F.col("status").alias("reason")).agg(
        F.first("source").alias("source"), F.count(F.lit(1)).cast("bigint").alias("records")
    )


def archive_source_summary(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: archives, records, bytes, records kept by curation, and whether it is configured.

    Each record is classified and sized once; de-duplication and the counts run
    on those small rows, never on the text.
    """
    classified = classify_records(records, keep=("record_id", "archive", "source", "pgn"))
    sized = one_per_record(
        classified.select(
            "record_id", "archive", "source", utf8_length(F.col("pgn")).alias("bytes"), "status"
        )
    )
    per = sized.groupBy("source").agg(
        F.countDistinct("archive").cast("bigint").alias("archives"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("status") == "kept").cast("bigint").alias("kept"),
    )
    configured = sources.select("source", F.lit(True).alias("configured")).distinct()
    joined = per.join(F.broadcast(configured), "source", "left")
    return joined.select(
        "source", "archives", "records", "bytes", "kept", F.coalesce("configured", F.lit(False)).alias("configured")
    )


def cross_archive_duplicate_games(records: DataFrame) -> DataFrame:
    """Records whose text, without CRs and a leading byte-order mark, equals another record's.

    Texts are grouped by their SHA-256 digest, so only 32 bytes per record are
    shuffled, and the small digest table is checkpointed so the text is hashed
    once although the digests are used twice. A group that holds a large share of all records is merged from
    partial counts, and its join back is split by adaptive skew handling.
    """
    normalized = drop_every_cr(drop_byte_order_mark(F.col("pgn")))
    keyed = checkpointed(one_per_record(records.select("record_id", "archive", F.sha2(normalized, 256).alias("_digest"))))
    groups = (
        keyed.groupBy("_digest")
        .agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).cast("bigint").alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "_digest").select("record_id", "archive", "first_record_id", "group_size")


def late_landed_records(records: DataFrame, days: int = 30) -> DataFrame:
    """Records landed more than ``days`` days after the end of their game's UTC date.

    Day arithmetic is done on microseconds since the epoch, so the result does
    not depend on the session time zone.
    """
    tags = with_tags(records).select("record_id", "archive", "landed_at", "_tags")
    raw_date = tag(F.col("_tags"), "UTCDate")
    dated = fence(
        tags.select(
            "record_id",
            "archive",
            "landed_at",
            calendar_date(raw_date).alias("game_date"),
        )
    ).filter(F.col("game_date").isNotNull())
    landed_micros = F.unix_micros("landed_at")
    game_day = F.unix_date("game_date").cast("bigint")
    deadline = (game_day + 1 + days) * MICROS_PER_DAY
    landed_day = F.floor(landed_micros / MICROS_PER_DAY).cast("bigint")
    late = dated.filter(landed_micros > deadline).select(
        "record_id",
        "archive",
        "game_date",
        "landed_at",
        (landed_day - game_day).cast("int").alias("delay_days"),
    )
    return one_per_record(late)


# Each traced tag with the column it is stored in, and the column that holds it as written.
TRACED = {
    "Event": ("Event", "Event"),
    "UTCDate": ("UTC_Date", "UTC_Date"),
    "UTCTime": ("UTC_Time", "UTC_Time"),
    "TimeControl": ("Time_Control", "_time_control"),
    "White": ("White_Player", "White_Player"),
    "Black": ("Black_Player", "Black_Player"),
    "WhiteElo": ("White_Elo", "_white_elo"),
    "BlackElo": ("Black_Elo", "_black_elo"),
    "Result": ("Result", "Result"),
    "ECO": ("ECO", "ECO"),
    "Round": ("Round", "Round"),
}


def trace_records(records: DataFrame) -> DataFrame:
    """``record_id, field, archive, raw, value, status``: what each record said in each field and what became of it.

    Every distinct record has one row per field, dropped records too. ``raw`` is the
    tag as written, ``value`` what the game table stores, both null where there is none;
    ``status`` is ``kept`` or the reason for which the record was dropped.
    """
    classified = classify_records(records, keep=("record_id", "archive"), raw_values=True)
    fields = [
        F.struct(F.lit(field).alias("field"), F.col(raw).alias("raw"), F.col(stored).cast("string").alias("value"))
        for field, (stored, raw) in TRACED.items()
    ]
    traced = one_per_record(classified.select("record_id", "archive", "status", F.array(*fields).alias("fields")))
    return traced.select("record_id", "archive", "status", F.inline("fields")).select(
        "record_id", "field", "archive", "raw", "value", "status"
    )


def readable_trace(traced: DataFrame, record_id: int) -> DataFrame:
    """``text``: the trace of one record as lines to read, its outcome first."""
    one = traced.where(F.col("record_id") == record_id)
    shown = [F.coalesce(F.concat(F.lit("'"), name, F.lit("'")), F.lit("nothing")) for name in ("raw", "value")]
    became = F.when(F.col("raw").eqNullSafe(F.col("value")), F.lit("")).otherwise(F.concat(F.lit(" -> "), shown[1]))
    line = F.concat(F.rpad("field", 12, " "), shown[0], became)
    head = F.concat(F.lit("record "), F.col("record_id"), F.lit(" of "), F.col("archive"), F.lit(": "), F.col("status"))
    return one.groupBy(head.alias("head")).agg(F.sort_array(F.collect_list(line)).alias("lines")).select(
        F.concat_ws("\n", "head", "lines").alias("text")
    )


# Reference SQL (DuckDB) for the checks above, on the record parse of the curation module.

CURATE_WITH_QUARANTINE_SQL = PARSED_RECORDS_SQL + "SELECT record_id, archive, status FROM statuses"

REJECTED_RECORDS_BY_REASON_SQL = PARSED_RECORDS_SQL + """
SELECT archive, status AS reason, any_value(source) AS source, CAST(count(*) AS BIGINT) AS records
FROM statuses WHERE status <> 'kept' GROUP BY archive, status
"""

ARCHIVE_SOURCE_SUMMARY_SQL = PARSED_RECORDS_SQL + """
SELECT source, CAST(count(DISTINCT archive) AS BIGINT) AS archives, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(octet_length(encode(pgn))) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE status = 'kept') AS BIGINT) AS kept,
       source IN (SELECT source FROM archive_sources) AS configured
FROM statuses GROUP BY source
"""

CROSS_ARCHIVE_DUPLICATE_GAMES_SQL = """
WITH recs AS (
  SELECT record_id, any_value(archive) AS archive,
         replace(CASE WHEN starts_with(any_value(pgn), chr(65279)) THEN substr(any_value(pgn), 2) ELSE any_value(pgn) END, chr(13), '') AS text
  FROM pgn_records GROUP BY record_id
), groups AS (
  SELECT text, min(record_id) AS first_record_id, CAST(count(*) AS BIGINT) AS group_size
  FROM recs GROUP BY text HAVING count(*) >= 2
)
SELECT record_id, archive, first_record_id, group_size FROM recs JOIN groups USING (text)
"""

LATE_LANDED_RECORDS_SQL = PARSED_RECORDS_SQL + """
, dated AS (
  SELECT record_id, archive, landed_at,
         CASE WHEN regexp_full_match(UTC_Date, '[0-9]{4}[.][0-9]{2}[.][0-9]{2}') THEN CAST(try_strptime(UTC_Date, '%Y.%m.%d') AS DATE) END AS game_date
  FROM statuses
)
SELECT record_id, archive, game_date, landed_at,
       CAST(datediff('day', game_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS delay_days
FROM dated
WHERE game_date IS NOT NULL AND landed_at > (CAST(game_date + INTERVAL 31 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')
"""

