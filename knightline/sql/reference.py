"""Reference SQL gathered by query name; each statement lives beside the code of its query."""

from knightline.operators import archives, curate, export, field_quality, lookup, openings, players, pools, records, trim

REFERENCE_SQL = {
    "opening_frequency_by_rating": openings.OPENING_FREQUENCY_BY_RATING_SQL,
    "opening_share_by_month": openings.OPENING_SHARE_BY_MONTH_SQL,
    "opening_rating_correlation": openings.OPENING_RATING_CORRELATION_SQL,
    "white_score_by_opening_and_band": openings.WHITE_SCORE_BY_OPENING_AND_BAND_SQL,
    "top_openings_per_band": openings.TOP_OPENINGS_PER_BAND_SQL,
    "opening_move_tree": openings.OPENING_MOVE_TREE_SQL,
    "first_move_frequency_by_band": openings.FIRST_MOVE_FREQUENCY_BY_BAND_SQL,
    "rating_band_histogram": openings.RATING_BAND_HISTOGRAM_SQL,
    "time_control_mix_by_pool": pools.TIME_CONTROL_MIX_BY_POOL_SQL,
    "game_length_by_time_control": pools.GAME_LENGTH_BY_TIME_CONTROL_SQL,
    "store_partition_summary": pools.STORE_PARTITION_SUMMARY_SQL,
    "dedupe_stored_games": pools.DEDUPE_STORED_GAMES_SQL,
    "score_by_rating_gap": pools.SCORE_BY_RATING_GAP_SQL,
    "games_per_player": pools.GAMES_PER_PLAYER_SQL,
    "head_to_head_records": pools.HEAD_TO_HEAD_RECORDS_SQL,
    "count_games": lookup.COUNT_GAMES_SQL,
    "read_games": lookup.READ_GAMES_SQL,
    "archive_manifest": archives.ARCHIVE_MANIFEST_SQL,
    "landing_retry_report": archives.LANDING_RETRY_REPORT_SQL,
    "extract_tags": curate.EXTRACT_TAGS_SQL,
    "extract_moves": curate.EXTRACT_MOVES_SQL,
    "normalize_time_controls": curate.NORMALIZE_TIME_CONTROLS_SQL,
    "normalize_time_controls_minutes": curate.NORMALIZE_TIME_CONTROLS_MINUTES_SQL,
    "classify_rating_type": curate.CLASSIFY_RATING_TYPE_SQL,
    "classify_rating_type_without_clock_rule": curate.CLASSIFY_RATING_TYPE_WITHOUT_CLOCK_RULE_SQL,
    "project_games": curate.PROJECT_GAMES_SQL,
    "add_year_month": curate.ADD_YEAR_MONTH_SQL,
    "filter_complete": curate.FILTER_COMPLETE_SQL,
    "filter_short_games": curate.FILTER_SHORT_GAMES_SQL,
    "filter_rating_gap": curate.FILTER_RATING_GAP_SQL,
    "curate_games": curate.CURATE_GAMES_SQL,
    "curate_games_with_date_fallback": curate.CURATE_GAMES_WITH_DATE_FALLBACK_SQL,
    "consolidate_sources": curate.CONSOLIDATE_SOURCES_SQL,
    "curate_with_quarantine": records.CURATE_WITH_QUARANTINE_SQL,
    "rejected_records_by_reason": records.REJECTED_RECORDS_BY_REASON_SQL,
    "archive_source_summary": records.ARCHIVE_SOURCE_SUMMARY_SQL,
    "cross_archive_duplicate_games": records.CROSS_ARCHIVE_DUPLICATE_GAMES_SQL,
    "late_landed_records": records.LATE_LANDED_RECORDS_SQL,
    "trim_to_byte_budget": trim.TRIM_TO_BYTE_BUDGET_SQL,
    "export_pgn": export.EXPORT_PGN_SQL,
    "export_player_games": export.EXPORT_PLAYER_GAMES_SQL,
    "curated_opening_frequency": curate.CURATED_OPENING_FREQUENCY_SQL,
    "opening_frequency_by_time_control": openings.OPENING_FREQUENCY_BY_TIME_CONTROL_SQL,
    "write_games": curate.CURATE_GAMES_SQL,
    "incremental_curate_new_archives": curate.PARSED_RECORDS_SQL
    + "SELECT record_id, Event, UTC_Date, UTC_Time, Time_Control, White_Player, Black_Player, White_Elo, Black_Elo, "
    "Result, Moves, Move_Count, ECO, Round, Rating_Type, year, month FROM statuses WHERE status = 'kept'",
    "trim_oversize_archives": trim.TRIMMED_ARCHIVES_SQL,
    "extract_mainline_moves": curate.EXTRACT_MAINLINE_MOVES_SQL,
    "player_rating_history": players.PLAYER_RATING_HISTORY_SQL,
    "event_standings": players.EVENT_STANDINGS_SQL,
    "landed_data_quality": field_quality.LANDED_DATA_QUALITY_SQL,
}
