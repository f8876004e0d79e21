"""How well landed records fill the fields of a game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.functions.dates import calendar_date
from knightline.functions.numbers import parse_int
from knightline.functions.tags import tag
from knightline.functions.text import NOT_WHITESPACE
from knightline.functions.timecontrol import normalize_time_control
from knightline.operators.curate import PARSED_RECORDS_SQL, one_per_record, with_tags

FIELDS = ("Event", "UTCDate", "UTCTime", "TimeControl", "White", "Black", "WhiteElo", "BlackElo", "Result", "ECO", "Round")
OUTCOMES = ("absent", "empty", "unusable", "usable")


def _readable(field: str, value: Column) -> Column:
    """Whether a value that is neither empty nor ``?`` can be used for its field."""
    if field == "UTCDate":
        return calendar_date(value).isNotNull()
    if field == "UTCTime":
        return value.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    if field == "TimeControl":
        return normalize_time_control(value).isNotNull()
    if field in ("WhiteElo", "BlackElo"):
        return parse_int(value).isNotNull()
    if field == "Result":
        return value.isin("1-0", "0-1", "1/2-1/2", "*")
    if field == "ECO":
        return value.rlike("^[A-E][0-9]{2}")
    return F.lit(True)


def _outcome(field: str) -> Column:
    value = F.col(field)
    return (
        F.when(value.isNull(), "absent")
        .when(~value.rlike(NOT_WHITESPACE), "empty")
        .when((value != "?") & _readable(field, value), "usable")
        .otherwise("unusable")
    )


def landed_data_quality(records: DataFrame) -> DataFrame:
    """Per source and field, how many distinct records lack it, leave it empty, or hold an unusable or usable value."""
    tagged = with_tags(records).select("record_id", "source", *[tag(F.col("_tags"), f).alias(f) for f in FIELDS])
    judged = one_per_record(tagged.select("record_id", "source", *[_outcome(f).alias(f) for f in FIELDS]))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("outcome")) for f in FIELDS])
    counts = [F.count_if(F.col("outcome") == name).cast("bigint").alias(name) for name in OUTCOMES]
    return judged.select("source", F.inline(pairs)).groupBy("source", "field").agg(*counts)


# Reference SQL (DuckDB, over views named like the tables) stating what the query above returns.

LANDED_DATA_QUALITY_SQL = PARSED_RECORDS_SQL + r"""
, vals AS (
  SELECT source, unnest([
    {'field': 'Event', 'v': Event, 'ok': true},
    {'field': 'UTCDate', 'v': UTC_Date, 'ok': regexp_full_match(UTC_Date, '[0-9]{4}[.][0-9]{2}[.][0-9]{2}') AND try_strptime(UTC_Date, '%Y.%m.%d') IS NOT NULL},
    {'field': 'UTCTime', 'v': UTC_Time, 'ok': regexp_full_match(UTC_Time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(UTC_Time, '%H:%M:%S') IS NOT NULL},
    {'field': 'TimeControl', 'v': raw_tc, 'ok': Time_Control IS NOT NULL},
    {'field': 'White', 'v': White_Player, 'ok': true}, {'field': 'Black', 'v': Black_Player, 'ok': true},
    {'field': 'WhiteElo', 'v': raw_white_elo, 'ok': White_Elo IS NOT NULL},
    {'field': 'BlackElo', 'v': raw_black_elo, 'ok': Black_Elo IS NOT NULL},
    {'field': 'Result', 'v': Result, 'ok': Result IN ('1-0', '0-1', '1/2-1/2', '*')},
    {'field': 'ECO', 'v': ECO, 'ok': regexp_matches(ECO, '^[A-E][0-9][0-9]')},
    {'field': 'Round', 'v': Round, 'ok': true}]) AS f
  FROM statuses
), judged AS (
  SELECT source, f.field AS field,
    CASE WHEN f.v IS NULL THEN 'absent' WHEN trim(f.v) = '' THEN 'empty' WHEN f.v <> '?' AND f.ok THEN 'usable' ELSE 'unusable' END AS outcome
  FROM vals
)
SELECT source, field, count(*) FILTER (WHERE outcome = 'absent') AS absent, count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome = 'unusable') AS unusable, count(*) FILTER (WHERE outcome = 'usable') AS usable
FROM judged GROUP BY ALL
"""
