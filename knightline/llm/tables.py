"""Small helpers for intermediate tables: size-checked broadcasts and rows left out by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightline.session import written_copy

# Rows of a few numbers each; about 100 MB in an executor at most.
BROADCAST_ROWS = 2_000_000

ROW_KEY = "_row_key"


def small_side(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it is small, else as it is, so that the join shuffles.

    ``df`` should read a written table, as its rows are counted first.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the written table ``dropped`` (``dropped_id``)."""
    return docs.join(small_side(dropped), docs[id_col].eqNullSafe(F.col("dropped_id")), "left_anti")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """A written copy of ``docs`` with a number of its own for every row, in ``ROW_KEY``; ids may be null or repeat."""
    return written_copy(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def one_of_each(keyed: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``keyed`` with one row of each group: the smallest id, null last, and of equal ids the first row.

    ``keyed`` comes from ``with_row_keys``; ``groups`` has ``row, group`` for each of its rows.
    """
    ids = keyed.select(F.col(ROW_KEY).alias("row"), F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    sizes = written_copy(groups, "row-groups")
    several = small_side(written_copy(sizes.groupBy("group").count().where("count > 1").select("group"), "shared-groups"))
    members = written_copy(sizes.join(several, "group").join(ids, "row"), "group-members")
    kept = members.groupBy("group").agg(F.min(F.struct("no_id", "id", "row"))["row"].alias("kept_row"))
    dropped = members.join(small_side(written_copy(kept, "kept-rows")), "group").where("row <> kept_row")
    return without(keyed, written_copy(dropped.select(F.col("row").alias("dropped_id")), "dropped-rows"), ROW_KEY).drop(ROW_KEY)
