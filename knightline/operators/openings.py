"""Opening choice against rating: the project's analytical core.

``opening`` is the first three characters of the ECO code (``B12k`` gives
``B12``); ``band`` is the average of the two ratings rounded down to a multiple
of ``width``. Pools are never mixed, since their rating scales differ. Every
statistic is a grouped count with map-side partial aggregation, so a heavily
played opening or band does not pile up on one task; shares are computed on
the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightline.session import checkpointed

RESULTS = ("1-0", "0-1", "1/2-1/2")


def rating_band(width: int = 200) -> Column:
    """``((White_Elo + Black_Elo) div (2 * width)) * width``; null when a rating is missing."""
    total = F.col("White_Elo").cast("bigint") + F.col("Black_Elo").cast("bigint")
    return (F.call_function("div", total, F.lit(2 * width)) * width).cast("int")


def opening_code() -> Column:
    """First three characters of the ECO code."""
    return F.substring("ECO", 1, 3)


def has_opening() -> Column:
    """True for an ECO code of at least three characters."""
    return F.coalesce(F.length("ECO") >= 3, F.lit(False))


def rated() -> Column:
    """True when both ratings are present."""
    return F.col("White_Elo").isNotNull() & F.col("Black_Elo").isNotNull()


def white_score() -> Column:
    """White's score: 1, 0.5 or 0 by result; null for any other result."""
    r = F.col("Result")
    return F.when(r == "1-0", F.lit(1.0)).when(r == "1/2-1/2", F.lit(0.5)).when(r == "0-1", F.lit(0.0))


def distinct_games(games: DataFrame, moves: int = 0) -> DataFrame:
    """Stored games with repeated identical rows counted once.

    ``Moves`` holds only the first ``moves`` plies. The rest of the list is
    compared by its SHA-256 digest, so whole move lists are never shuffled.
    """
    digest = F.sha2(F.to_json(F.struct("Moves"), {"ignoreNullFields": "false"}), 256)
    short = games.withColumn("_moves", digest).withColumn("Moves", F.slice("Moves", 1, moves) if moves else F.lit(None))
    return short.distinct().drop("_moves")


def _share(count: Column, *group: str) -> Column:
    return count / F.sum(count).over(Window.partitionBy(*group))


def opening_frequency_by_rating(games: DataFrame, width: int = 200) -> DataFrame:
    """Games per pool, band and opening, with the opening's share of its pool and band."""
    used = distinct_games(games).filter(rated() & has_opening())
    counts = used.groupBy("Rating_Type", rating_band(width).alias("band"), opening_code().alias("opening")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )
    return counts.withColumn("share", F.round(_share(F.col("games"), "Rating_Type", "band"), 6))


def opening_rating_correlation(games: DataFrame, width: int = 200) -> DataFrame:
    """Pearson correlation of band and an opening's share over all bands of its pool.

    A band where the opening is absent has share 0. Rather than building the
    grid of openings by bands, the absent bands enter through the pool's band
    sums: only pairs present in the data are aggregated. ``r`` is null for fewer
    than three bands or a share that is the same in every band.
    """
    freq = checkpointed(opening_frequency_by_rating_unrounded(games, width))
    pool = (
        freq.select("Rating_Type", "band")
        .distinct()
        .groupBy("Rating_Type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("band").cast("double")).alias("sx"),
            F.sum(F.col("band").cast("double") * F.col("band")).alias("sxx"),
        )
    )
    per = freq.groupBy("Rating_Type", "opening").agg(
        F.count(F.lit(1)).alias("present"),
        F.sum("share").alias("sy"),
        F.sum(F.col("share") * F.col("share")).alias("syy"),
        F.sum(F.col("share") * F.col("band")).alias("sxy"),
        F.min("share").alias("lo"),
        F.max("share").alias("hi"),
    )
    joined = per.join(F.broadcast(pool), "Rating_Type")
    n = F.col("n").cast("double")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = F.sqrt((n * F.col("sxx") - F.col("sx") ** 2) * (n * F.col("syy") - F.col("sy") ** 2))
    constant = (F.col("present") == F.col("n")) & (F.col("lo") == F.col("hi"))
    r = F.when((F.col("n") >= 3) & ~constant, F.try_divide(num, den))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return joined.select("Rating_Type", "opening", F.col("n").cast("int").alias("bands"), F.round(r, 6).alias("r"))


def opening_frequency_by_rating_unrounded(games: DataFrame, width: int = 200) -> DataFrame:
    """As :func:`opening_frequency_by_rating` with shares not rounded."""
    used = distinct_games(games).filter(rated() & has_opening())
    counts = used.groupBy("Rating_Type", rating_band(width).alias("band"), opening_code().alias("opening")).agg(
        F.count(F.lit(1)).alias("games")
    )
    return counts.withColumn("share", _share(F.col("games"), "Rating_Type", "band"))


def opening_share_by_month(games: DataFrame) -> DataFrame:
    """Each opening's share of a pool's games per stored year and month."""
    used = distinct_games(games).filter(F.col("year").isNotNull() & F.col("month").isNotNull() & has_opening())
    counts = used.groupBy("Rating_Type", "year", "month", opening_code().alias("opening")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )
    return counts.withColumn("share", F.round(_share(F.col("games"), "Rating_Type", "year", "month"), 6))


def white_score_by_opening_and_band(games: DataFrame, width: int = 200) -> DataFrame:
    """White's wins, draws, losses and average score per pool, band and opening."""
    used = distinct_games(games).filter(rated() & has_opening() & F.col("Result").isin(*RESULTS))
    r = F.col("Result")
    agg = used.groupBy("Rating_Type", rating_band(width).alias("band"), opening_code().alias("opening")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(r == "1-0").cast("bigint").alias("white_wins"),
        F.count_if(r == "1/2-1/2").cast("bigint").alias("draws"),
        F.count_if(r == "0-1").cast("bigint").alias("black_wins"),
    )
    score = (F.col("white_wins") + F.col("draws") / 2) / F.col("games")
    return agg.withColumn("white_score", F.round(score, 6))


def top_openings_per_band(games: DataFrame, width: int = 200, k: int = 3) -> DataFrame:
    """The ``k`` most played openings per pool and band; ties go to the smaller code."""
    freq = opening_frequency_by_rating_unrounded(games, width)
    w = Window.partitionBy("Rating_Type", "band").orderBy(F.col("games").desc(), F.col("opening").asc())
    ranked = freq.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "Rating_Type", "band", F.col("rank").cast("int"), "opening", F.col("games").cast("bigint")
    )


def opening_move_tree(games: DataFrame, depth: int = 4) -> DataFrame:
    """Games per pool and move prefix of 1 to ``depth`` plies, with the share of the pool's
    games that reach that many plies."""
    used = distinct_games(games, moves=depth).select("Rating_Type", "Moves", "Move_Count")
    levels = F.filter(F.array(*[F.lit(d) for d in range(1, depth + 1)]), lambda d: d <= F.col("Move_Count"))
    prefixes = used.select("Rating_Type", "Moves", F.explode(levels).alias("depth")).select(
        "Rating_Type", F.col("depth").cast("int"), F.array_join(F.slice("Moves", 1, F.col("depth")), " ").alias("prefix")
    )
    counts = prefixes.groupBy("Rating_Type", "depth", "prefix").agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    return counts.withColumn("share", F.round(_share(F.col("games"), "Rating_Type", "depth"), 6))


def first_move_frequency_by_band(games: DataFrame, width: int = 200) -> DataFrame:
    """White's first move per pool and band, with its share of the band's games."""
    used = distinct_games(games, moves=1).filter(rated() & (F.size("Moves") >= 1))
    counts = used.groupBy("Rating_Type", rating_band(width).alias("band"), F.get("Moves", 0).alias("first_move")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )
    return counts.withColumn("share", F.round(_share(F.col("games"), "Rating_Type", "band"), 6))


def rating_band_histogram(games: DataFrame, width: int = 200) -> DataFrame:
    """Games per pool and band; games missing a rating fall in band null."""
    return (
        distinct_games(games)
        .groupBy("Rating_Type", rating_band(width).alias("band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("games"))
    )



def opening_frequency_by_time_control(games: DataFrame) -> DataFrame:
    """How often each opening is played per pool and time control, with its share of them.

    Games with an ECO code of at least three characters count once each
    (identical stored rows once); the share is of the pool and time control's
    games, so openings of fast and slow play can be compared within a pool.
    """
    used = distinct_games(games).filter(has_opening())
    counts = used.groupBy("Rating_Type", "Time_Control", opening_code().alias("opening")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games")
    )
    return counts.withColumn("share", F.round(_share(F.col("games"), "Rating_Type", "Time_Control"), 6))

# Reference SQL (DuckDB, over views named like the tables) stating what the queries above return.

OPENING_FREQUENCY_BY_RATING_SQL = """
WITH used AS (
  SELECT Rating_Type,
         CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
         substr(ECO, 1, 3) AS opening
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND length(ECO) >= 3
), counts AS (
  SELECT Rating_Type, band, opening, CAST(count(*) AS BIGINT) AS games FROM used GROUP BY ALL
)
SELECT Rating_Type, band, opening, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, band), 6) AS share
FROM counts
"""

OPENING_SHARE_BY_MONTH_SQL = """
WITH counts AS (
  SELECT Rating_Type, year, month, substr(ECO, 1, 3) AS opening, CAST(count(*) AS BIGINT) AS games
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE year IS NOT NULL AND month IS NOT NULL AND length(ECO) >= 3
  GROUP BY ALL
)
SELECT Rating_Type, year, month, opening, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, year, month), 6) AS share
FROM counts
"""

OPENING_RATING_CORRELATION_SQL = """
WITH used AS (
  SELECT Rating_Type,
         CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
         substr(ECO, 1, 3) AS opening
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND length(ECO) >= 3
), counts AS (
  SELECT Rating_Type, band, opening, count(*) AS games FROM used GROUP BY ALL
), shares AS (
  SELECT *, games / sum(games) OVER (PARTITION BY Rating_Type, band) AS share FROM counts
), bands AS (SELECT DISTINCT Rating_Type, band FROM shares),
openings AS (SELECT DISTINCT Rating_Type, opening FROM shares),
grid AS (
  SELECT o.Rating_Type, o.opening, b.band, coalesce(s.share, 0) AS share
  FROM openings o JOIN bands b USING (Rating_Type)
  LEFT JOIN shares s ON s.Rating_Type = o.Rating_Type AND s.opening = o.opening AND s.band = b.band
)
SELECT Rating_Type, opening, CAST(count(*) AS INTEGER) AS bands,
       CASE WHEN count(*) < 3 OR min(share) = max(share) THEN NULL
            ELSE round(corr(CAST(band AS DOUBLE), share), 6) END AS r
FROM grid GROUP BY Rating_Type, opening
"""

WHITE_SCORE_BY_OPENING_AND_BAND_SQL = """
SELECT Rating_Type,
       CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
       substr(ECO, 1, 3) AS opening,
       CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE Result = '1-0') AS BIGINT) AS white_wins,
       CAST(count(*) FILTER (WHERE Result = '1/2-1/2') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE Result = '0-1') AS BIGINT) AS black_wins,
       round((count(*) FILTER (WHERE Result = '1-0') + count(*) FILTER (WHERE Result = '1/2-1/2') / 2.0) / count(*), 6)
         AS white_score
FROM (SELECT DISTINCT * FROM game_store)
WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND length(ECO) >= 3
  AND Result IN ('1-0', '0-1', '1/2-1/2')
GROUP BY ALL
"""

TOP_OPENINGS_PER_BAND_SQL = """
WITH counts AS (
  SELECT Rating_Type,
         CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
         substr(ECO, 1, 3) AS opening, CAST(count(*) AS BIGINT) AS games
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND length(ECO) >= 3
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Rating_Type, band ORDER BY games DESC, opening ASC) AS INTEGER) AS rank
  FROM counts
)
SELECT Rating_Type, band, rank, opening, games FROM ranked WHERE rank <= 3
"""

OPENING_MOVE_TREE_SQL = """
WITH g AS (SELECT Rating_Type, Moves, Move_Count FROM (SELECT DISTINCT * FROM game_store)),
levels AS (
  SELECT Rating_Type, CAST(d AS INTEGER) AS depth, array_to_string(Moves[1:d], ' ') AS prefix
  FROM g, range(1, 5) t(d) WHERE d <= Move_Count
), counts AS (
  SELECT Rating_Type, depth, prefix, CAST(count(*) AS BIGINT) AS games FROM levels GROUP BY ALL
)
SELECT Rating_Type, depth, prefix, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, depth), 6) AS share
FROM counts
"""

FIRST_MOVE_FREQUENCY_BY_BAND_SQL = """
WITH counts AS (
  SELECT Rating_Type,
         CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
         Moves[1] AS first_move, CAST(count(*) AS BIGINT) AS games
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE White_Elo IS NOT NULL AND Black_Elo IS NOT NULL AND len(Moves) >= 1
  GROUP BY ALL
)
SELECT Rating_Type, band, first_move, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, band), 6) AS share
FROM counts
"""

RATING_BAND_HISTOGRAM_SQL = """
SELECT Rating_Type,
       CAST(((CAST(White_Elo AS BIGINT) + Black_Elo) // 400) * 200 AS INTEGER) AS band,
       CAST(count(*) AS BIGINT) AS games
FROM (SELECT DISTINCT * FROM game_store) GROUP BY ALL
"""

OPENING_FREQUENCY_BY_TIME_CONTROL_SQL = """
WITH counts AS (
  SELECT Rating_Type, Time_Control, substr(ECO, 1, 3) AS opening, CAST(count(*) AS BIGINT) AS games
  FROM (SELECT DISTINCT * FROM game_store)
  WHERE length(ECO) >= 3
  GROUP BY ALL
)
SELECT Rating_Type, Time_Control, opening, games,
       round(games / sum(games) OVER (PARTITION BY Rating_Type, Time_Control), 6) AS share
FROM counts
"""
