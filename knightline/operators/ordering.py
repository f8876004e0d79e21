"""Consecutive positions in a global order without gathering rows on one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from knightline.session import checkpointed

# The per-partition table joined back is broadcast while the number of
# partitions stays under this bound.
BROADCAST_PARTITIONS = 100_000


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The rows are range-sorted across tasks and checkpointed to the session's
    checkpoint folder, so the numbering is computed over one fixed copy. Each
    partition's row count is summed over earlier partitions on a table with one
    row per partition, which is joined back.
    """
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    )
    fixed = checkpointed(sorted_rows)
    parts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    small = fixed.rdd.getNumPartitions() <= BROADCAST_PARTITIONS
    joined = fixed.join(F.broadcast(parts) if small else parts, "_part")
    ordinal = (F.col("_base") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn(name, ordinal).drop("_part", "_pos", "_first", "_base")
