"""A document corpus prepared for training, one written stage after another.

Each stage is a function of ``(spark, docs, folder)``: ``docs`` is what the stage
before it kept, and ``folder`` holds the named tables. All but the last return
rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightline.llm import exact_dedup, piece_encoding, pu_quality, simhash
from knightline.llm.queries import LEAST_QUALITY, NEAR_BITS, NEAR_SHINGLE_WORDS, documents, training_labels
from knightline.llm.source_mixing import Mix
from knightline.llm.tables import ROW_KEY, one_of_each, with_row_keys
from knightline.session import written_copy


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    good = training_labels(spark, folder).where("quality = 1")
    return pu_quality.keep_good(docs, pu_quality.fit_quality_model(docs, good), LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text: the one with the smallest id."""
    keyed = with_row_keys(docs)
    groups = exact_dedup.exact_duplicates(keyed, id_col=ROW_KEY)
    return one_of_each(keyed, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, NEAR_SHINGLE_WORDS, NEAR_BITS, id_col=ROW_KEY)
    return one_of_each(keyed, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every source its weight in every part of the result: its documents are dealt to slots of equal length.

    Documents are repeated or left out, and cut where a slot ends.
    """
    keyed = with_row_keys(docs)
    mixed = Mix(keyed).documents(keyed)
    return mixed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_encoding.encode_documents(docs, piece_encoding.load_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``, each to what the one before it wrote."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
