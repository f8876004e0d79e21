"""Shared folders for the files a job writes and for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Rows of a few short columns; about 200 MB in an executor at most.
BROADCAST_ROWS = 1_000_000
# The same for a table that every step of a fit joins anew: each broadcast passes through the driver.
STEP_BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, so the setting is
    required there. A local session that names none gets a fresh local folder,
    registered as its checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="knightline-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder, cutting the lineage.

    The copy is reliable (written to the shared folder), so a lost executor
    does not force the plan before it to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    Iterative jobs use this to start each step from a plain scan: the lineage
    and every trace of the earlier plan are cut, and a lost executor recomputes
    nothing before the written copy.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(written: DataFrame) -> DataFrame:
    """``written`` with a broadcast hint if it is small, else as it is, so that the join shuffles.

    Its rows are counted first, so it should read a written table.
    """
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


def step_side(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of ``rows`` rows, as one side of a join that every step of a fit repeats.

    Only a small side is broadcast. Larger ones are shuffled, even where Spark would
    broadcast them once, so that what passes through the driver does not grow with the input.
    """
    return F.broadcast(df) if rows <= STEP_BROADCAST_ROWS else df.hint("merge")
