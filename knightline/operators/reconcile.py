"""Compare the stored game table with the games that the landed archives give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.schema import STORED_COLUMNS

# Copies of one missing row are spread out in runs of this length, so no single array holds them all.
_RUN = 100_000


def row_counts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct game row of either side with ``e`` and ``s``: how often it is expected and stored."""
    sides = [
        side.select(*STORED_COLUMNS, F.lit(e).cast("bigint").alias("e"), F.lit(s).cast("bigint").alias("s"))
        for side, e, s in ((expected, 1, 0), (stored, 0, 1))
    ]
    return sides[0].unionAll(sides[1]).groupBy(*STORED_COLUMNS).agg(F.sum("e").alias("e"), F.sum("s").alias("s"))


def missing_games(counted: DataFrame) -> DataFrame:
    """The games stored less often than expected, each as often as it is missing."""
    short = counted.withColumn("_n", F.col("e") - F.col("s")).filter(F.col("_n") > 0)
    runs = short.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(_RUN).cast("bigint"))))
    length = F.least(F.lit(_RUN), F.col("_n") - F.col("_from")).cast("int")
    return runs.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), length))).select(*STORED_COLUMNS)


def summary(counted: DataFrame) -> DataFrame:
    """Expected, stored, missing, doubled and unexplained games per month and rating pool.

    ``stored = expected - missing + doubled + unexplained`` holds in every row.
    """
    e, s = F.col("e"), F.col("s")

    def total(value, name: str):
        return F.sum(value).cast("bigint").alias(name)

    return counted.groupBy("year", "month", "Rating_Type").agg(
        total(e, "expected"),
        total(s, "stored"),
        total(F.greatest(e - s, F.lit(0)), "missing"),
        total(F.when((e > 0) & (s > e), s - e).otherwise(0), "doubled"),
        total(F.when(e == 0, s).otherwise(0), "unexplained"),
    )
