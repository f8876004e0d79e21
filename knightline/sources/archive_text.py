"""Archive files as text: lines and game records, in file order.

An archive can be hundreds of gigabytes, so a file is never read whole or held
by one task. Spark's text reader splits files at any byte and still returns
each line (or, with a custom separator, each record) exactly once. File order is
recovered without shuffling the text: every row carries its split's start and a
position that increases within the split, a small table of per-split counts is
summed in order, and that table is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knightline.functions.text import BYTE_ORDER_MARK

RECORD_SEPARATOR = "\n[Event "
RECORD_START = "[Event "

# Per-split rows joined back to the text are broadcast while their number stays
# under this bound (about 100 bytes each); beyond it a shuffle join is used.
BROADCAST_SPLITS = 200_000


def qualified_root(spark: SparkSession, root: str) -> str:
    """The root as the file system names it (``file:/x`` for ``/x``), without a trailing slash."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _decoded_path(uri: Column) -> Column:
    """Decode the percent-escapes of a file URI; a literal ``+`` stays a plus sign."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _relative_archive(spark: SparkSession, root: str) -> Column:
    prefix = _decoded_path(F.lit(qualified_root(spark, root) + "/"))
    path = _decoded_path(F.col("_metadata.file_path"))
    # The reader may spell the scheme as file:/ or file:///; compare from the path part.
    bare_prefix = F.regexp_replace(prefix, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    bare_path = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")
    return F.when(bare_path.startswith(bare_prefix), F.substring(bare_path, F.length(bare_prefix) + 1, 1 << 30))


def read_positioned(spark: SparkSession, root: str, separator: str, glob: str = "*.pgn") -> DataFrame:
    """Rows of every matching file under ``root`` at any depth, cut at ``separator``.

    Columns: ``archive`` (path relative to root), ``source`` (its first folder),
    ``_block`` (start of the split), ``_pos`` (increasing within a split) and
    ``value``.
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", separator)
    )
    text = reader.text(root)
    archive = _relative_archive(spark, root)
    return text.select(
        archive.alias("archive"),
        F.get(F.split(archive, "/"), 0).alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )


def _split_bound(df: DataFrame) -> int:
    """Upper bound on the number of (file, split) pairs of a file scan.

    Each file adds at most one split beyond the partitions the scan is cut
    into. Both numbers come from planning; the file list stays in the JVM.
    """
    files = len(df._jdf.inputFiles())
    return files + df.rdd.getNumPartitions()


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its archive, and ``_last``.

    Rows of one split are consecutive in ``_pos``; each split's rows are counted,
    the counts of earlier splits of the same file are summed on the small split
    table, and the result is joined back.
    """
    splits = df.groupBy("archive", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_pos").alias("_first"),
    )
    earlier = Window.partitionBy("archive").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("archive")
    splits = splits.select(
        "archive",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
        F.sum("_n").over(whole).alias("_total"),
    )
    small = _split_bound(df) <= BROADCAST_SPLITS
    joined = df.join(F.broadcast(splits) if small else splits, ["archive", "_block"])
    ordinal = F.col("_base") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(name, ordinal).withColumn("_last", F.col(name) == F.col("_total"))


def scan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``.pgn`` file under ``root``: ``archive, line_no, value``.

    Lines end at LF; a CR before it is dropped, as is a byte-order mark at the
    start of a file. A last line without a line end still counts.
    """
    raw = read_positioned(spark, root, "\n")
    ordered = with_file_order(raw, "line_no")
    value = F.regexp_replace(F.col("value"), "\r\\z", "")
    value = F.when(F.col("line_no") == 1, F.regexp_replace(value, "^" + BYTE_ORDER_MARK, "")).otherwise(value)
    return ordered.select("archive", "line_no", value.alias("value"))


def record_text(ordinal: Column, value: Column, last: Column | None) -> Column:
    """Rebuild a record's text from the separator-cut value.

    The separator takes the ``[Event `` of every record but a file's first and
    the newline before it; both are put back. CRs before LF and a leading
    byte-order mark are removed.
    """
    head = F.when(ordinal > 1, F.lit(RECORD_START)).otherwise(F.lit(""))
    tail = F.lit("\n") if last is None else F.when(last, F.lit("")).otherwise(F.lit("\n"))
    text = F.concat(head, value, tail)
    text = F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\r\\z", "")
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def split_games(spark: SparkSession, root: str) -> DataFrame:
    """One row per game record of every ``.pgn`` file under ``root``: ``archive, source, seq, pgn``.

    A record starts at the file start and at every line that begins with
    ``[Event `` (``[EventDate`` does not start one); text before the first such
    line is a record of its own. ``seq`` is the record's 1-based place in its file.
    """
    raw = read_positioned(spark, root, RECORD_SEPARATOR)
    ordered = with_file_order(raw, "seq")
    pgn = record_text(F.col("seq"), F.col("value"), F.col("_last"))
    return ordered.select("archive", "source", "seq", pgn.alias("pgn"))


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """``archive, source, bytes`` of every ``.pgn`` file under ``root`` that is not empty; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.pgn").load(root)
    archive = _relative_archive(spark, root)
    return files.select(archive.alias("archive"), F.get(F.split(archive, "/"), 0).alias("source"), F.col("length").alias("bytes"))


def report_undecodable_archives(spark: SparkSession, root: str) -> DataFrame:
    """``archive, source, bytes, readable, bad_line``: whether every ``.pgn`` file under ``root`` is valid UTF-8.

    Empty files are not listed. ``bad_line`` is the first line, counted from 1, that is not; null for a readable file.
    A line feed is never part of another character, so lines can be judged one by one,
    wherever the file is split.
    """
    lines = read_positioned(spark, root, "\n")
    wrong = F.when(~F.is_valid_utf8("value"), F.col("_pos"))
    splits = lines.groupBy("archive", "_block").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"), F.min(wrong).alias("wrong"))
    earlier = Window.partitionBy("archive").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    line = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.col("wrong") - F.col("first") + 1
    found = splits.select("archive", line.alias("line")).groupBy("archive").agg(F.min("line").alias("bad_line"))
    return list_archives(spark, root).join(found, "archive", "left").select(
        "archive", "source", "bytes", F.col("bad_line").isNull().alias("readable"), "bad_line"
    )
