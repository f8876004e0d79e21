"""The curation funnel: how many lines, records and games survive each step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knightline.functions.text import BYTE_ORDER_MARK, newline_count
from knightline.operators.curate import classify_records
from knightline.sources.archive_text import RECORD_SEPARATOR, RECORD_START, read_positioned

STAGES = ["lines", "records", "parsed", "typed", "long_enough", "rating_ok", "final"]
_FLAGS = {"parsed": 2, "long_enough": 1, "rating_ok": 0}


def _packed_flags() -> Column:
    """One bit per stage that a record's ``status`` has passed."""
    s = F.col("status")
    passed = {"parsed": s != "incomplete", "long_enough": s.isin("rating_gap", "kept"), "rating_ok": s == "kept"}
    return sum((F.when(passed[name], 1 << bit).otherwise(0) for name, bit in _FLAGS.items()), F.lit(0))


def _flag(packed: Column, name: str) -> Column:
    return F.shiftright(packed, _FLAGS[name]).bitwiseAND(F.lit(1))


def funnel_rows(counts: DataFrame) -> DataFrame:
    """Turn one row of stage counts into ``step, stage, rows``."""
    pairs = ", ".join(f"{i + 1}, '{name}', cast({name} as bigint)" for i, name in enumerate(STAGES))
    return counts.selectExpr(f"stack({len(STAGES)}, {pairs}) as (step, stage, rows)").select(
        F.col("step").cast("int"), "stage", "rows"
    )


# Row index within a Spark partition: the low 33 bits of monotonically_increasing_id.
_ROW_BITS = (1 << 33) - 1


def curation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Seven counts from one read of the archive files under ``root``.

    The files are read once, cut into records. Lines are counted from the
    newlines inside each record plus the separators between records. A file's
    first record carries no separator; every record is classified as if it
    followed one. Which record is a file's first is known only after the counts
    are added up, so the candidates' text goes along, and that one record per
    file is then classified again as it stands to correct the counts.

    The first and last rows of a split are found by packing the row's index
    within its partition together with its flags into one number.
    """
    raw = read_positioned(spark, root, RECORD_SEPARATOR)
    bare = F.regexp_replace(F.col("value"), "^" + BYTE_ORDER_MARK, "")
    row = F.col("_pos").bitwiseAND(F.lit(_ROW_BITS))
    records = raw.select(
        "archive",
        "_block",
        row.alias("_row"),
        newline_count(F.col("value")).alias("_newlines"),
        ((F.col("value") != "") & ~F.col("value").endswith("\n")).cast("int").alias("_open_end"),
        F.when((F.col("_block") == 0) & ~bare.startswith(RECORD_START), F.struct(row.alias("row"), F.col("value").alias("pgn"))).alias("_head"),
        F.concat(F.lit(RECORD_START), F.col("value")).alias("pgn"),
    )
    flagged = classify_records(records, keep=("archive", "_block", "_row", "_newlines", "_open_end", "_head")).withColumn("_flags", _packed_flags())
    flags = F.col("_flags")
    per_split = flagged.groupBy("archive", "_block").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_newlines").alias("newlines"),
        *[F.sum(_flag(flags, name)).alias(name) for name in _FLAGS],
        F.min(F.col("_row") * 8 + flags).alias("first"),
        F.min("_head").alias("head"),
        F.max(F.col("_row") * 2 + F.col("_open_end")).alias("last_open"),
    )
    first_block = F.col("_block") == 0
    per_file = per_split.groupBy("archive").agg(
        F.sum("records").alias("records"),
        F.sum("newlines").alias("newlines"),
        *[F.sum(c).alias(c) for c in _FLAGS],
        F.min(F.when(first_block, F.col("first"))).alias("first"),
        F.min(F.when(first_block, F.col("head"))).alias("head"),
        F.max(F.col("_block") * 2 + F.col("last_open").bitwiseAND(F.lit(1))).alias("last_open"),
    )
    heads = per_file.withColumn("pgn", F.when(F.col("head.row") == F.shiftright("first", 3), F.col("head.pgn")))
    counted = ("records", "newlines", "last_open", "first", *_FLAGS)
    files = classify_records(heads.withColumn("_known", F.col("pgn").isNotNull()).fillna("", ["pgn"]), keep=(*counted, "_known"))
    corrected = [
        (F.col(f) + F.when(F.col("_known"), _flag(_packed_flags(), f) - _flag(F.col("first"), f)).otherwise(F.lit(0))).alias(f) for f in _FLAGS
    ]
    lines = F.col("newlines") + F.col("records") - 1 + F.col("last_open").bitwiseAND(F.lit(1))
    files = files.select(lines.alias("lines"), "records", *corrected)
    totals = files.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.sum("parsed"), F.lit(0)).alias("parsed"),
        F.coalesce(F.sum("parsed"), F.lit(0)).alias("typed"),
        F.coalesce(F.sum("long_enough"), F.lit(0)).alias("long_enough"),
        F.coalesce(F.sum("rating_ok"), F.lit(0)).alias("rating_ok"),
        F.coalesce(F.sum("rating_ok"), F.lit(0)).alias("final"),
    )
    return funnel_rows(totals)
