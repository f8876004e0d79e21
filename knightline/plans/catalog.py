"""Queries over a folder of named tables, each a function of ``(spark, folder)``.

Every function reads the tables it needs from ``folder`` (``<name>.parquet``
inside it) and returns a lazy DataFrame; nothing is collected. Lookup
parameters that the caller does not give are taken from the earliest dated game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightline.operators import (
    approx,
    archives,
    copies,
    curate,
    export,
    field_quality,
    lookup,
    opening_effect,
    openings,
    player_games,
    players,
    plies,
    pools,
    ratings,
    records,
    trim,
)
from knightline.operators.curate import fence, one_per_record
from knightline.sources import tables
from knightline.plans import jobs, studies
from knightline.session import scratch_path
from knightline.schema import STORED_COLUMNS


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.records(spark, folder)


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return tables.game_store(spark, folder)


# Records to games -----------------------------------------------------------


def extract_tags(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, tags``: each record's header tags as a map."""
    recs = _records(spark, folder)
    parsed = curate.with_tags(recs).select("record_id", F.col("_tags").alias("tags"))
    return one_per_record(parsed)


def extract_moves(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, Moves, Move_Count`` by the default token rules."""
    games = curate.project_games(_records(spark, folder))
    return one_per_record(games.select("record_id", "Moves", "Move_Count"))


def extract_mainline_moves(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, Moves, Move_Count`` reading only the main line."""
    games = curate.project_games(_records(spark, folder), mainline_only=True)
    return one_per_record(games.select("record_id", "Moves", "Move_Count"))


def normalize_time_controls(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, raw_time_control, Time_Control``."""
    recs = _records(spark, folder)
    from knightline.functions.tags import tag
    from knightline.functions.timecontrol import normalize_time_control

    raw = curate.with_tags(recs).select("record_id", tag(F.col("_tags"), "TimeControl").alias("raw_time_control"))
    out = fence(raw).select(
        "record_id", "raw_time_control", normalize_time_control(F.col("raw_time_control")).alias("Time_Control")
    )
    return one_per_record(out)


def normalize_time_controls_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, base_unit, Time_Control`` for base units ``minutes`` and ``auto``."""
    recs = _records(spark, folder)
    from knightline.functions.tags import has_tag, tag
    from knightline.functions.timecontrol import normalize_time_control

    raw = fence(
        curate.with_tags(recs).select(
            "record_id",
            tag(F.col("_tags"), "TimeControl").alias("_tc"),
            has_tag(F.col("_tags"), "UTCDate").alias("_dated"),
        )
    )
    tc, dated = F.col("_tc"), F.col("_dated")
    both = raw.select(
        "record_id",
        F.inline(
            F.array(
                F.struct(F.lit("minutes").alias("base_unit"), normalize_time_control(tc, "minutes").alias("Time_Control")),
                F.struct(F.lit("auto").alias("base_unit"), normalize_time_control(tc, "auto", dated).alias("Time_Control")),
            )
        ),
    )
    return both.dropDuplicates(["record_id", "base_unit"])


def classify_rating_type(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, Rating_Type``."""
    games = curate.project_games(_records(spark, folder))
    return one_per_record(games.select("record_id", "Rating_Type"))


def classify_rating_type_without_clock_rule(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, Rating_Type`` judged by site and event only."""
    games = curate.project_games(_records(spark, folder), clock_means_lichess=False)
    return one_per_record(games.select("record_id", "Rating_Type"))


def project_games(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id`` and the fourteen game columns of every record, unfiltered."""
    return one_per_record(curate.project_games(_records(spark, folder)))


def add_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, UTC_Date, year, month``."""
    games = curate.add_year_month(curate.project_games(_records(spark, folder)))
    return one_per_record(games.select("record_id", "UTC_Date", "year", "month"))


def filter_complete(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id`` of every complete record."""
    games = curate.filter_complete(curate.project_games(_records(spark, folder)))
    return one_per_record(games.select("record_id"))


def filter_short_games(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, Move_Count`` of records with more than ten plies."""
    games = curate.filter_short_games(curate.project_games(_records(spark, folder)))
    return one_per_record(games.select("record_id", "Move_Count"))


def filter_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, White_Elo, Black_Elo`` of records within the rating gap."""
    games = curate.filter_rating_gap(curate.project_games(_records(spark, folder)))
    return one_per_record(games.select("record_id", "White_Elo", "Black_Elo"))


def curate_games(spark: SparkSession, folder: str) -> DataFrame:
    """The curated game table with ``record_id``."""
    return curate.curate_games(_records(spark, folder))


def curate_games_with_date_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, UTC_Date, year, month`` when the Date tag stands in for UTCDate."""
    games = curate.curate_games(_records(spark, folder), date_fallback=True)
    return games.select("record_id", "UTC_Date", "year", "month")


def consolidate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Curated games of every configured source, with ``source``."""
    recs = _records(spark, folder)
    listed = tables.archive_sources(spark, folder).select("source").distinct()
    configured = recs.join(F.broadcast(listed), "source", "left_semi")
    return curate.curate_games(configured, keep=("record_id", "source"))


def curate_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, archive, status`` for every record."""
    return records.curate_with_quarantine(_records(spark, folder))


def rejected_records_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per archive and reason."""
    return records.rejected_records_by_reason(_records(spark, folder))


def archive_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Archives, records, bytes and kept games per source."""
    return records.archive_source_summary(_records(spark, folder), tables.archive_sources(spark, folder))


def cross_archive_duplicate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose normalised text equals another record's."""
    return records.cross_archive_duplicate_games(_records(spark, folder))


def late_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records landed more than 30 days after their game's day."""
    return records.late_landed_records(_records(spark, folder))


def trim_to_byte_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept under the one-million-byte budget, with their running size."""
    kept = trim.trim_to_byte_budget(_records(spark, folder))
    return kept.select("record_id", "archive", "byte_offset", "cum_bytes")


# Listings and landing ---------------------------------------------------------


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Current archives with size and whether they need trimming."""
    return archives.archive_manifest(tables.listings(spark, folder), tables.archive_sources(spark, folder))


def landing_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing attempts, failures and state per archive."""
    return archives.landing_retry_report(tables.landing_log(spark, folder), tables.listings(spark, folder))


# The stored game table ---------------------------------------------------------


def read_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored game with its declared types."""
    return _games(spark, folder).select(*STORED_COLUMNS)


def count_games(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored games."""
    return lookup.count_games(_games(spark, folder))


def preview_games(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored games, whichever are read first."""
    return lookup.preview_games(_games(spark, folder), 5)


def probe_game(games: DataFrame) -> dict:
    """Search values for the traced lookups: the earliest dated game with both players and an event.

    A smallest-row aggregate over the five short columns; nothing is sorted.
    """
    last = F.coalesce("UTC_Time", F.lit("\uffff"))
    order = F.struct("UTC_Date", last.alias("_time"), "Event", "White_Player", "Black_Player")
    row = games.dropna(subset=["UTC_Date", "Event", "White_Player", "Black_Player"]).agg(F.min(order).alias("game")).first()
    if row["game"] is None:
        return {"Event": "", "White_Player": "", "Black_Player": "", "UTC_Date": "0000.00.00"}
    return row["game"].asDict()


def find_by_event_and_players(
    spark: SparkSession, folder: str, event: str | None = None, white: str | None = None, black: str | None = None
) -> DataFrame:
    """One stored game by event and players."""
    games = _games(spark, folder)
    if None in (event, white, black):
        event, white, black = (probe_game(games)[c] for c in ("Event", "White_Player", "Black_Player"))
    return lookup.find_by_event_and_players(games, event, white, black)


def find_by_players(spark: SparkSession, folder: str, white: str | None = None, black: str | None = None) -> DataFrame:
    """One stored game by White and Black."""
    games = _games(spark, folder)
    if None in (white, black):
        white, black = (probe_game(games)[c] for c in ("White_Player", "Black_Player"))
    return lookup.find_by_players(games, white, black)


def find_by_players_and_date(
    spark: SparkSession, folder: str, white: str | None = None, black: str | None = None, date: str | None = None
) -> DataFrame:
    """One stored game by players and UTC date."""
    games = _games(spark, folder)
    if None in (white, black, date):
        white, black, date = (probe_game(games)[c] for c in ("White_Player", "Black_Player", "UTC_Date"))
    return lookup.find_by_players_and_date(games, white, black, date)


def find_long_games(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored games longer than 100 plies."""
    return lookup.find_long_games(_games(spark, folder))


def find_white_rated_above(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored games with White above 2000."""
    return lookup.find_white_rated_above(_games(spark, folder))


def find_black_rated_below(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored games with Black below 2000."""
    return lookup.find_black_rated_below(_games(spark, folder))


def find_by_rating_type(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored OTB games."""
    return lookup.find_by_rating_type(_games(spark, folder))


def find_with_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Five stored games with a time control."""
    return lookup.find_with_time_control(_games(spark, folder))


def opening_frequency_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Opening counts and shares per pool and rating band."""
    return openings.opening_frequency_by_rating(_games(spark, folder))


def opening_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of band and opening share per pool."""
    return openings.opening_rating_correlation(_games(spark, folder))


def opening_frequency_by_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Opening counts and shares per pool and time control."""
    return openings.opening_frequency_by_time_control(_games(spark, folder))


def opening_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Opening shares per pool and month."""
    return openings.opening_share_by_month(_games(spark, folder))


def white_score_by_opening_and_band(spark: SparkSession, folder: str) -> DataFrame:
    """White's score per opening, band and pool."""
    return openings.white_score_by_opening_and_band(_games(spark, folder))


def top_openings_per_band(spark: SparkSession, folder: str) -> DataFrame:
    """The three most played openings per band and pool."""
    return openings.top_openings_per_band(_games(spark, folder))


def opening_move_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Move prefixes up to four plies per pool."""
    return openings.opening_move_tree(_games(spark, folder))


def first_move_frequency_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """White's first move per band and pool."""
    return openings.first_move_frequency_by_band(_games(spark, folder))


def rating_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Games per rating band and pool."""
    return openings.rating_band_histogram(_games(spark, folder))


def time_control_mix_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Time controls per pool."""
    return pools.time_control_mix_by_pool(_games(spark, folder))


def game_length_by_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Game length per pool and time control."""
    return pools.game_length_by_time_control(_games(spark, folder))


def store_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored year and month."""
    return pools.store_partition_summary(_games(spark, folder))


def dedupe_stored_games(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored rows with their copy counts."""
    return pools.dedupe_stored_games(_games(spark, folder))


def score_by_rating_gap(spark: SparkSession, folder: str) -> DataFrame:
    """White's score by rating difference per pool."""
    return pools.score_by_rating_gap(_games(spark, folder))


def games_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Games and results per player and pool."""
    return pools.games_per_player(_games(spark, folder))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """Results per pair of players."""
    return pools.head_to_head_records(_games(spark, folder))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names written in more than one way."""
    return pools.player_name_variants(_games(spark, folder))


def approx_distinct_players_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct players per stored month."""
    return approx.approx_distinct_players_by_month(_games(spark, folder))


def approx_rating_quantiles_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rating quantiles per pool."""
    return approx.approx_rating_quantiles_by_pool(_games(spark, folder))


def approx_top_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Heavily played openings per pool."""
    return approx.approx_top_openings(_games(spark, folder))


def sample_games_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of stored games."""
    return approx.sample_games_by_pool(_games(spark, folder))


def export_pgn(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games as PGN text."""
    return export.export_pgn(_games(spark, folder))


def export_pgn_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games as PGN that curation reads back into the same rows."""
    return export.export_pgn_roundtrip(_games(spark, folder))


def export_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """All games of the traced player as PGN in date order."""
    games = _games(spark, folder)
    return export.export_player_games(games, probe_game(games)["White_Player"])


def publish_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per stored game, published over eight writers; the documents as written."""
    return jobs.publish_and_read(read_games(spark, folder), scratch_path(spark, "documents"))


def publish_game_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The publishing job: read the store, append one document per game to the collection."""
    return jobs.publish_and_read(read_games(spark, folder), scratch_path(spark, "collection"))


# Jobs that write -------------------------------------------------------------------


def write_games(spark: SparkSession, folder: str) -> DataFrame:
    """Curated games written partitioned by year and month, as read back."""
    games = curate.curate_games(_records(spark, folder))
    return jobs.write_and_read_games(games, scratch_path(spark, "games"), "append", jobs.RECORD_KEY)


def curate_with_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept games to the store, rejected records with reason and text to quarantine; the statuses."""
    work = scratch_path(spark, "quarantine")
    return jobs.curate_quarantine(_records(spark, folder), f"{work}/games", f"{work}/quarantine")


def dedupe_stored_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored table without copies; each distinct row with its copy count."""
    return jobs.rewrite_without_copies(_games(spark, folder), scratch_path(spark, "deduped"))


def trim_oversize_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Reduced copies of the archives over their source's budget; one row per trimmed archive."""
    recs = _records(spark, folder)
    return jobs.trim_oversize_archives(recs, tables.archive_sources(spark, folder), scratch_path(spark, "reduced"))


def incremental_curate_new_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The store after incremental runs at increasing landing cut-offs."""
    return jobs.incremental_runs(_records(spark, folder), scratch_path(spark, "incremental") + "/games")


def store_smoke_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Traced lookups, a count, a preview and five samples, as rows to read."""
    games = _games(spark, folder)
    return jobs.store_smoke_checks(games, probe_game(games))


# Models -----------------------------------------------------------------------------


def result_model_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of White's score against the rating difference, per pool."""
    return ratings.result_model_from_ratings(_games(spark, folder))


def player_strength_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Bradley-Terry strength per player and pool."""
    return ratings.player_strength_fit(_games(spark, folder))


def period_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo ratings per pool and player, updated once per calendar month."""
    return ratings.period_elo_ratings(_games(spark, folder))


def player_opening_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Opening-style clusters of players per pool."""
    return ratings.player_opening_clusters(_games(spark, folder))


def curated_opening_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Openings per rating band of freshly curated games: landed records to the project's question."""
    games = curate.curate_games(_records(spark, folder)).drop("record_id")
    return openings.opening_frequency_by_rating(games)


# Moves, players and overlapping archives --------------------------------------


def build_move_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per move of every kept game, written as a table and read back."""
    return jobs.write_move_table(_records(spark, folder), scratch_path(spark, "moves"))


def move_loss_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean evaluation given away per move in each pool and rating band."""
    return plies.move_loss_by_rating(plies.annotated_moves(_records(spark, folder)))


def merge_game_copies(spark: SparkSession, folder: str) -> DataFrame:
    """One curated row per real game, its copies in several archives merged."""
    return copies.merge_game_copies(_records(spark, folder))


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's last rating of every month and its change."""
    return players.player_rating_history(_games(spark, folder))


def event_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Final standings of every tournament in the store."""
    return players.event_standings(_games(spark, folder))


def landed_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well each source fills every field of a game."""
    return field_quality.landed_data_quality(_records(spark, folder))


# Openings and positions --------------------------------------------------------


def infer_missing_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The likely opening of every curated game without a code, from games with the same first moves."""
    return studies.fill_missing_openings(curate.curate_games(_records(spark, folder)), scratch_path(spark, "filled-openings"))


def opening_effect_on_score(spark: SparkSession, folder: str) -> DataFrame:
    """White's score with each opening, plain and with the players' strengths taken out."""
    return opening_effect.opening_effect_on_score(_games(spark, folder))


def trace_records(spark: SparkSession, folder: str) -> DataFrame:
    """What every record said in each field, what is stored of it, and where the record was dropped."""
    return studies.trace_records(_records(spark, folder))


# Players ------------------------------------------------------------------------


def rating_at_game(spark: SparkSession, folder: str) -> DataFrame:
    """Both ratings of every curated game, a missing one taken from the player's latest earlier game."""
    return studies.fill_missing_ratings(curate.curate_games(_records(spark, folder), date_fallback=True), scratch_path(spark, "rated-games"))


def player_lookup_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored games once per player, written for lookups by name."""
    return studies.build_player_lookup(_games(spark, folder), scratch_path(spark, "player-lookup"))


def online_playing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's sittings of online play, with the results early and late in each."""
    return player_games.online_playing_sessions(_games(spark, folder))


def opponent_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """What every player plays with each colour, and with what success."""
    return player_games.opponent_preparation(_games(spark, folder))


def repertoire_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The orders in which many players take up openings."""
    return player_games.repertoire_sequences(_games(spark, folder))
