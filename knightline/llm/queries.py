"""The corpus operators applied to the named tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightline.llm import (
    exact_dedup,
    licence_notices,
    loss_difference,
    personal_data,
    piece_encoding,
    pu_quality,
    quality_rules,
    reply_trees,
    simhash,
    source_mixing,
    token_alignment,
    url_globs,
    word_variants,
)
from knightline.llm.samples import held_out
from knightline.sources.tables import read_table

LEAST_QUALITY = 0.3
NEAR_SHINGLE_WORDS = 4
NEAR_BITS = 4
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from."""
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from good documents and unlabelled text."""
    docs = documents(spark, folder)
    good = training_labels(spark, folder).where("quality = 1")
    scored = pu_quality.score_quality(docs, pu_quality.fit_quality_model(docs, good))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Writing statistics of every document and whether the quality rules keep it."""
    docs = documents(spark, folder)
    labels = training_labels(spark, folder).select("doc_id", F.col("quality").alias("label"))
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rules(docs, labels))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, folder), NEAR_SHINGLE_WORDS, NEAR_BITS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that gives the sources weights 1, 2, 3 in turn."""
    return source_mixing.Mix(documents(spark, folder)).taken()


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents predicts each document than one of all documents."""
    docs = documents(spark, folder)
    good = training_labels(spark, folder).where("quality = 1")
    return loss_difference.score_documents(docs, loss_difference.fit_loss_models(docs, good))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page may be used."""
    return url_globs.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def licence_notices_found(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices.find_licences(documents(spark, folder))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = documents(spark, folder)
    return personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_encoding.encode_documents(documents(spark, folder), piece_encoding.load_vocabulary())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the links between them are."""
    aligned = token_alignment.align_documents(documents(spark, folder), token_alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (``conv_id, turn, role, text``) formatted, and what can be read back from it."""
    best = reply_trees.format_branches(*reply_trees.chain_turns(turns))
    written = best.select(
        F.col("thread").alias("conv_id"),
        reply_trees.formatted(F.col("segments")).alias("conversation"),
        reply_trees.learned_text(F.col("segments")).alias("learned"),
    )
    turns_read = written.withColumn("turns", reply_trees.read_turns(F.col("conversation")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns_read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("conversation").cast("bigint").alias("formatted_chars"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` and, for rare ones, the frequent word that they are probably a misspelling of."""
    return word_variants.spelling_variants(word_variants.count_words(docs))
