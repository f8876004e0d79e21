"""Curation: records to typed, validated games.

The whole clean-up is a chain of projections and filters with no shuffle
except the final de-duplication of repeated records, which runs on the small
projected rows rather than on the raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightline.functions.cache import per_application
from knightline.functions.moves import mainline_tokens, move_tokens, movetext_start
from knightline.functions.numbers import parse_int
from knightline.functions.pools import has_clock_comment, rating_type
from knightline.functions.tags import has_tag, sorted_entries, tag, tag_entries, tags_from_sorted
from knightline.functions.text import record_lines
from knightline.functions.timecontrol import normalize_time_control
from knightline.schema import GAME_COLUMNS, STORED_COLUMNS

DEFAULT_REQUIRED = ("Time_Control", "White_Player", "Black_Player", "Result")
# The tags that are converted, as written.
RAW_COLUMNS = ("_time_control", "_white_elo", "_black_elo")
STATUSES = ("incomplete", "short", "rating_gap", "kept")


def fence(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pass rows through a generator so later filters are not pushed below it.

    Catalyst pushes a filter on a derived column down by copying the column's
    expression into the filter. For the parsed game columns that would run the
    tag and move parsing once more per condition; the generator keeps it at one.
    ``keep`` columns pass beside the generator unchanged, so a partitioning on
    them (such as by ``record_id``) is still known after it.
    """
    keep = list(keep)
    others = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in others]))))


@per_application
def _tag_columns(pgn: str) -> tuple[Column, Column, Column, Column]:
    return (
        record_lines(F.col(pgn)).alias("_lines"),
        sorted_entries(tag_entries(F.col("_lines"))).alias("_sorted"),
        movetext_start(F.col("_lines")).alias("_start"),
        tags_from_sorted(F.col("_sorted")).alias("_tags"),
    )


def with_tags(records: DataFrame, pgn: str = "pgn") -> DataFrame:
    """Add ``_lines`` (normalised lines), ``_start`` (movetext start) and ``_tags`` (tag map)."""
    lines, ordered, start, tags = _tag_columns(pgn)
    staged = records.select("*", lines).select("*", ordered, start)
    kept = [c for c in staged.columns if c != "_sorted"]
    return staged.select(*kept, tags)


@per_application
def _game_columns(
    pgn: str, mainline_only: bool, base_unit: str, date_fallback: bool, clock_means_lichess: bool
) -> tuple[list[Column], list, list]:
    lines, start = F.col("_lines"), F.col("_start")
    moves = mainline_tokens(lines, start) if mainline_only else move_tokens(lines, start)
    staged = [has_clock_comment(F.col(pgn)).alias("_clock"), F.col("_tags"), moves.alias("Moves")]

    def t(name: str) -> Column:
        return tag(F.col("_tags"), name)

    utc_date = F.coalesce(t("UTCDate"), t("Date")) if date_fallback else t("UTCDate")
    raw = [
        "_clock",
        "Moves",
        t("Event").alias("Event"),
        utc_date.alias("UTC_Date"),
        t("UTCTime").alias("UTC_Time"),
        t("TimeControl").alias("_time_control"),
        has_tag(F.col("_tags"), "UTCDate").alias("_has_utc_date"),
        t("White").alias("White_Player"),
        t("Black").alias("Black_Player"),
        t("WhiteElo").alias("_white_elo"),
        t("BlackElo").alias("_black_elo"),
        t("Result").alias("Result"),
        t("ECO").alias("ECO"),
        t("Round").alias("Round"),
        t("Site").alias("_site"),
    ]
    clock = F.col("_clock") if clock_means_lichess else F.lit(False)
    games = [
        "Event",
        "UTC_Date",
        "UTC_Time",
        normalize_time_control(F.col("_time_control"), base_unit, F.col("_has_utc_date")).alias("Time_Control"),
        "White_Player",
        "Black_Player",
        parse_int(F.col("_white_elo")).alias("White_Elo"),
        parse_int(F.col("_black_elo")).alias("Black_Elo"),
        "Result",
        "Moves",
        F.size("Moves").cast("int").alias("Move_Count"),
        "ECO",
        "Round",
        rating_type(clock, F.col("_site"), F.col("Event")).alias("Rating_Type"),
    ]
    return staged, raw, games


def project_games(
    records: DataFrame,
    *,
    keep: Sequence[str] = ("record_id",),
    pgn: str = "pgn",
    mainline_only: bool = False,
    base_unit: str = "seconds",
    date_fallback: bool = False,
    clock_means_lichess: bool = True,
    raw_values: bool = False,
) -> DataFrame:
    """Map each record's tags and moves onto the fourteen typed game columns.

    No row is filtered. The options switch on the fixes of known quirks:
    ``mainline_only`` reads only the main line, ``base_unit`` changes how
    ``B+I`` time controls are read, ``date_fallback`` takes ``Date`` when
    ``UTCDate`` is missing, and ``clock_means_lichess=False`` stops a clock
    comment alone from marking a game as lichess play. ``raw_values`` adds what the
    converted tags said (``RAW_COLUMNS``). The parse runs once per
    record; the output is fenced so that filters on it do not repeat it.
    """
    keep = list(keep)
    staged_cols, raw_cols, game_cols = _game_columns(pgn, mainline_only, base_unit, date_fallback, clock_means_lichess)
    staged = with_tags(records, pgn).select(*keep, *staged_cols)
    games = staged.select(*keep, *raw_cols).select(*keep, *game_cols, *(RAW_COLUMNS if raw_values else ()))
    return fence(games, keep)


def add_year_month(games: DataFrame, date: str = "UTC_Date") -> DataFrame:
    """Add ``year`` and ``month``: the first two dot-separated parts of the date text."""
    parts = F.split(F.col(date), r"\.", -1)
    return games.withColumns({"year": F.get(parts, 0), "month": F.get(parts, 1)})


def complete_condition(required: Sequence[str] = DEFAULT_REQUIRED) -> Column:
    """True for a game with every required column present and at least one move."""
    cond = F.col("Move_Count") > 0
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def rating_gap_condition(less_than: int = 300) -> Column:
    """True when a rating is missing or the two ratings differ by less than ``less_than``."""
    return (
        F.col("White_Elo").isNull()
        | F.col("Black_Elo").isNull()
        | (F.abs(F.col("White_Elo").cast("bigint") - F.col("Black_Elo")) < less_than)
    )


def filter_complete(games: DataFrame, required: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """Keep games with a time control, both players, a result and at least one move."""
    return games.filter(complete_condition(required))


def filter_short_games(games: DataFrame, more_than: int = 10) -> DataFrame:
    """Keep games with more than ``more_than`` plies."""
    return games.filter(F.col("Move_Count") > more_than)


def filter_rating_gap(games: DataFrame, less_than: int = 300) -> DataFrame:
    """Drop lopsided games; a game with a missing rating is kept."""
    return games.filter(rating_gap_condition(less_than))


def one_per_record(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Collapse repeated landings of a record (identical rows under one id) to one row."""
    return df.dropDuplicates([key])


def curate_games(
    records: DataFrame,
    *,
    keep: Sequence[str] = ("record_id",),
    more_than: int = 10,
    less_than: int = 300,
    required: Sequence[str] = DEFAULT_REQUIRED,
    dedupe_key: str | None = "record_id",
    **parse_options,
) -> DataFrame:
    """The clean-up job as one plan: parse, validate, add partition values.

    Returns ``keep`` columns followed by the sixteen stored columns. With
    ``dedupe_key`` set, repeated landings of a record are collapsed after the
    filters, so only kept games are shuffled.
    """
    games = project_games(records, keep=keep, **parse_options)
    valid = complete_condition(required) & (F.col("Move_Count") > more_than) & rating_gap_condition(less_than)
    staged = add_year_month(games.filter(valid)).select(*keep, *STORED_COLUMNS)
    return one_per_record(staged, dedupe_key) if dedupe_key else staged


def curation_status(
    games: DataFrame,
    more_than: int = 10,
    less_than: int = 300,
    required: Sequence[str] = DEFAULT_REQUIRED,
) -> Column:
    """The first failed check decides: ``incomplete``, ``short``, ``rating_gap``; else ``kept``."""
    return (
        F.when(~complete_condition(required), F.lit("incomplete"))
        .when(F.col("Move_Count") <= more_than, F.lit("short"))
        .when(~rating_gap_condition(less_than), F.lit("rating_gap"))
        .otherwise(F.lit("kept"))
    )


def classify_records(records: DataFrame, keep: Sequence[str] = ("record_id", "archive"), **parse_options) -> DataFrame:
    """Every record with its curation status and its parsed game columns (no filter)."""
    games = project_games(records, keep=keep, **parse_options)
    return games.withColumn("status", curation_status(games))



# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.
# PARSED_RECORDS_SQL parses every distinct record with DuckDB's own list and regular-expression
# functions; the statements below select from its last step, ``statuses``.

PARSED_RECORDS_SQL = r"""
WITH recs AS (
  SELECT record_id, any_value(archive) AS archive, any_value(source) AS source,
         any_value(pgn) AS pgn, any_value(byte_offset) AS byte_offset, any_value(landed_at) AS landed_at
  FROM pgn_records GROUP BY record_id
), split AS (
  SELECT *, string_split(replace(CASE WHEN starts_with(pgn, chr(65279)) THEN substr(pgn, 2) ELSE pgn END, chr(13) || chr(10), chr(10)), chr(10)) AS lines
  FROM recs
), entries AS (
  SELECT *,
    list_transform(list_filter(lines, lambda l: starts_with(l, '[')),
      lambda l: {'k': regexp_extract(l, '^\[([^ ]*)', 1),
            'v': CASE WHEN contains(l, '"') THEN regexp_extract(l, '^[^"]*"([^"]*)', 1) END}) AS tag_list,
    list_position(list_transform(lines, lambda l: NOT starts_with(l, '[') AND regexp_matches(l, '[^\s\x0b\x1c-\x1f]')), true) AS mstart
  FROM split
), tagged AS (
  SELECT *,
    regexp_split_to_array(
      regexp_replace(CASE WHEN mstart > 0 THEN array_to_string(lines[mstart:], ' ') ELSE '' END, '\{[^}]*\}', '', 'g'),
      '[\s\x0b\x1c-\x1f]+') AS tokens
  FROM entries
), fields AS (
  SELECT record_id, archive, source, pgn, byte_offset, landed_at, tag_list,
    list_filter(tokens, lambda t: t <> '' AND NOT regexp_matches(t, '^[0-9{}]') AND NOT contains(t, '[%clk')
                          AND t NOT IN ('1-0', '0-1', '1/2-1/2', '*')) AS Moves,
    list_filter(tag_list, lambda e: e.k = 'Event')[-1].v AS Event,
    list_filter(tag_list, lambda e: e.k = 'UTCDate')[-1].v AS UTC_Date,
    list_filter(tag_list, lambda e: e.k = 'UTCTime')[-1].v AS UTC_Time,
    list_filter(tag_list, lambda e: e.k = 'TimeControl')[-1].v AS raw_tc,
    list_filter(tag_list, lambda e: e.k = 'White')[-1].v AS White_Player,
    list_filter(tag_list, lambda e: e.k = 'Black')[-1].v AS Black_Player,
    list_filter(tag_list, lambda e: e.k = 'WhiteElo')[-1].v AS raw_white_elo,
    list_filter(tag_list, lambda e: e.k = 'BlackElo')[-1].v AS raw_black_elo,
    list_filter(tag_list, lambda e: e.k = 'Result')[-1].v AS Result,
    list_filter(tag_list, lambda e: e.k = 'ECO')[-1].v AS ECO,
    list_filter(tag_list, lambda e: e.k = 'Round')[-1].v AS Round,
    list_filter(tag_list, lambda e: e.k = 'Site')[-1].v AS Site,
    list_filter(tag_list, lambda e: e.k = 'Date')[-1].v AS Date_tag
  FROM tagged
), games AS (
  SELECT *,
    CASE
      WHEN raw_tc IS NULL OR lower(raw_tc) IN ('', '-', '?') THEN NULL
      WHEN contains(lower(raw_tc), '+') AND NOT contains(lower(raw_tc), '/') AND regexp_full_match(replace(lower(raw_tc), '+', ''), '[0-9]+') THEN
        CASE WHEN len(string_split(lower(raw_tc), '+')) = 2 AND string_split(lower(raw_tc), '+')[1] <> '' AND string_split(lower(raw_tc), '+')[2] <> ''
             THEN CAST(CAST(string_split(lower(raw_tc), '+')[1] AS HUGEINT) // 60 AS VARCHAR) || '+' || CAST(CAST(string_split(lower(raw_tc), '+')[2] AS HUGEINT) AS VARCHAR) END
      WHEN contains(lower(raw_tc), '/') THEN
        CASE WHEN regexp_full_match(coalesce(string_split(string_split(lower(raw_tc), ':')[1], '/')[2], ''), '\s*[+-]?[0-9]+\s*')
             THEN CAST(floor(CAST(trim(string_split(string_split(lower(raw_tc), ':')[1], '/')[2]) AS HUGEINT) / 60) AS BIGINT)::VARCHAR || '+0' END
      WHEN regexp_matches(lower(raw_tc), '[0-9]+\s*min') THEN
        CAST(CAST(regexp_extract(lower(raw_tc), '([0-9]+)\s*min', 1) AS HUGEINT) AS VARCHAR) || '+' ||
        CASE WHEN regexp_matches(lower(raw_tc), '[0-9]+\s*sec') THEN CAST(CAST(regexp_extract(lower(raw_tc), '([0-9]+)\s*sec', 1) AS HUGEINT) AS VARCHAR) ELSE '0' END
      WHEN regexp_full_match(lower(raw_tc), '[0-9]+') THEN CAST(CAST(lower(raw_tc) AS HUGEINT) // 60 AS VARCHAR) || '+0'
    END AS Time_Control,
    CASE WHEN regexp_full_match(raw_white_elo, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(raw_white_elo) AS INTEGER) END AS White_Elo,
    CASE WHEN regexp_full_match(raw_black_elo, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(raw_black_elo) AS INTEGER) END AS Black_Elo,
    CAST(len(Moves) AS INTEGER) AS Move_Count,
    CASE WHEN contains(pgn, '[%clk') OR coalesce(contains(lower(Site), 'lichess'), false) THEN 'lichess'
         WHEN coalesce(contains(lower(Event), 'online'), false) THEN 'online' ELSE 'otb' END AS Rating_Type,
    CASE WHEN coalesce(contains(lower(Site), 'lichess'), false) THEN 'lichess'
         WHEN coalesce(contains(lower(Event), 'online'), false) THEN 'online' ELSE 'otb' END AS Rating_Type_site_event
  FROM fields
), statuses AS (
  SELECT *,
    CASE WHEN NOT (Time_Control IS NOT NULL AND White_Player IS NOT NULL AND Black_Player IS NOT NULL AND Result IS NOT NULL AND Move_Count > 0) THEN 'incomplete'
         WHEN Move_Count <= 10 THEN 'short'
         WHEN White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND abs(White_Elo - Black_Elo) >= 300 THEN 'rating_gap'
         ELSE 'kept' END AS status,
    string_split(UTC_Date, '.')[1] AS year,
    string_split(UTC_Date, '.')[2] AS month
  FROM games
)
"""

_GAME = ("Event, UTC_Date, UTC_Time, Time_Control, White_Player, Black_Player, White_Elo, Black_Elo, "
         "Result, Moves, Move_Count, ECO, Round, Rating_Type")

EXTRACT_TAGS_SQL = PARSED_RECORDS_SQL + """
SELECT record_id,
       map_from_entries(list_filter(tag_list, lambda e, i: NOT list_contains(list_transform(tag_list[i + 1:], lambda x: x.k), e.k))) AS tags
FROM statuses
"""

EXTRACT_MOVES_SQL = PARSED_RECORDS_SQL + "SELECT record_id, Moves, Move_Count FROM statuses"

NORMALIZE_TIME_CONTROLS_SQL = PARSED_RECORDS_SQL + "SELECT record_id, raw_tc AS raw_time_control, Time_Control FROM statuses"

CLASSIFY_RATING_TYPE_SQL = PARSED_RECORDS_SQL + "SELECT record_id, Rating_Type FROM statuses"

CLASSIFY_RATING_TYPE_WITHOUT_CLOCK_RULE_SQL = (
    PARSED_RECORDS_SQL + "SELECT record_id, Rating_Type_site_event AS Rating_Type FROM statuses"
)

PROJECT_GAMES_SQL = PARSED_RECORDS_SQL + f"SELECT record_id, {_GAME} FROM statuses"

ADD_YEAR_MONTH_SQL = PARSED_RECORDS_SQL + "SELECT record_id, UTC_Date, year, month FROM statuses"

FILTER_COMPLETE_SQL = PARSED_RECORDS_SQL + "SELECT record_id FROM statuses WHERE status <> 'incomplete'"

FILTER_SHORT_GAMES_SQL = PARSED_RECORDS_SQL + "SELECT record_id, Move_Count FROM statuses WHERE Move_Count > 10"

FILTER_RATING_GAP_SQL = PARSED_RECORDS_SQL + """
SELECT record_id, White_Elo, Black_Elo FROM statuses
WHERE White_Elo IS NULL OR Black_Elo IS NULL OR abs(White_Elo - Black_Elo) < 300
"""

CURATE_GAMES_SQL = PARSED_RECORDS_SQL + f"SELECT record_id, {_GAME}, year, month FROM statuses WHERE status = 'kept'"

CURATE_GAMES_WITH_DATE_FALLBACK_SQL = PARSED_RECORDS_SQL + """
SELECT record_id, coalesce(UTC_Date, Date_tag) AS UTC_Date,
       string_split(coalesce(UTC_Date, Date_tag), '.')[1] AS year,
       string_split(coalesce(UTC_Date, Date_tag), '.')[2] AS month
FROM statuses WHERE status = 'kept'
"""

CONSOLIDATE_SOURCES_SQL = PARSED_RECORDS_SQL + f"""
SELECT record_id, source, {_GAME}, year, month FROM statuses
WHERE status = 'kept' AND source IN (SELECT source FROM archive_sources)
"""

NORMALIZE_TIME_CONTROLS_MINUTES_SQL = PARSED_RECORDS_SQL + r"""
, pieces AS (
  SELECT record_id, Time_Control AS by_seconds, lower(raw_tc) AS tc,
         len(list_filter(tag_list, lambda e: e.k = 'UTCDate')) > 0 AS has_utc_date,
         raw_tc IS NOT NULL AND lower(raw_tc) NOT IN ('', '-', '?') AND contains(lower(raw_tc), '+')
           AND NOT contains(lower(raw_tc), '/') AND regexp_full_match(replace(lower(raw_tc), '+', ''), '[0-9]+') AS plus_rule
  FROM statuses
), units AS (
  SELECT *, u.base_unit FROM pieces, (VALUES ('minutes'), ('auto')) u(base_unit)
)
SELECT record_id, base_unit,
  CASE WHEN NOT plus_rule THEN by_seconds
       WHEN len(string_split(tc, '+')) <> 2 OR string_split(tc, '+')[1] = '' OR string_split(tc, '+')[2] = '' THEN NULL
       WHEN base_unit = 'minutes' OR (NOT has_utc_date AND CAST(string_split(tc, '+')[1] AS HUGEINT) < 180)
         THEN CAST(CAST(string_split(tc, '+')[1] AS HUGEINT) AS VARCHAR) || '+' || CAST(CAST(string_split(tc, '+')[2] AS HUGEINT) AS VARCHAR)
       ELSE by_seconds END AS Time_Control
FROM units
"""

CURATED_OPENING_FREQUENCY_SQL = PARSED_RECORDS_SQL + f"""
, used AS (
  SELECT Rating_Type,
         CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
         substr(ECO, 1, 3) AS opening
  FROM (SELECT DISTINCT {_GAME}, year, month FROM statuses WHERE status = 'kept')
  WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND length(ECO) >= 3
), counts AS (
  SELECT Rating_Type, band, opening, CAST(count(*) AS BIGINT) AS games FROM used GROUP BY ALL
)
SELECT Rating_Type, band, opening, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, band), 6) AS share
FROM counts
"""

EXTRACT_MAINLINE_MOVES_SQL = PARSED_RECORDS_SQL + r"""
, main AS (
  SELECT e.record_id,
    list_filter(
      regexp_split_to_array(
        regexp_replace(regexp_replace(
          regexp_replace(CASE WHEN e.mstart > 0 THEN array_to_string(e.lines[e.mstart:], ' ') ELSE '' END, '\{[^}]*\}', ' ', 'g'),
          '\(', ' ( ', 'g'), '\)', ' ) ', 'g'),
        '[\s\x0b\x1c-\x1f]+'),
      lambda t: t <> '') AS toks
  FROM entries e
), folded AS (
  SELECT record_id,
    list_reduce(toks, lambda acc, t:
      CASE WHEN t = '(' THEN {'depth': acc.depth + 1, 'kept': acc.kept}
           WHEN t = ')' THEN {'depth': greatest(acc.depth - 1, 0), 'kept': acc.kept}
           WHEN acc.depth = 0 THEN {'depth': acc.depth, 'kept': list_append(acc.kept, t)}
           ELSE acc END,
      {'depth': 0, 'kept': []::VARCHAR[]}).kept AS kept
  FROM main
), cleaned AS (
  SELECT record_id,
    list_filter(
      list_transform(coalesce(kept, []::VARCHAR[]), lambda t: regexp_replace(regexp_replace(regexp_replace(t, '^[0-9]+\.+', ''), '^0-0-0', 'O-O-O'), '^0-0', 'O-O')),
      lambda t: t <> '' AND NOT regexp_full_match(t, '\$[0-9]+') AND NOT regexp_full_match(t, '[0-9]+\.*') AND t NOT IN ('1-0', '0-1', '1/2-1/2', '*')
    ) AS Moves
  FROM folded
)
SELECT record_id, Moves, CAST(len(Moves) AS INTEGER) AS Move_Count FROM cleaned
"""
