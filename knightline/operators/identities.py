"""One identity for a player whose name is written in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knightline.session import written_copy


def plain_name(name: str) -> str:
    """Case-folded letters and digits without accents, one space between words; a comma stays before a space."""
    letters = "".join(c for c in unicodedata.normalize("NFKD", name).casefold() if not unicodedata.combining(c))
    return " ".join("".join(c if c.isalnum() else ", " if c == "," else " " for c in letters).split())


@F.pandas_udf(T.StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def _readings(words: Column) -> Column:
    """Every way to read ``given names surname`` as ``surname, initial``; null for a single word."""
    initial = F.left(F.get(words, 0), F.lit(1)).alias("initial")
    cuts = F.when(F.size(words) > 1, F.sequence(F.lit(2), F.size(words)))
    return F.transform(cuts, lambda at: F.struct(F.array_join(F.slice(words, at, F.size(words)), " ").alias("surname"), initial))


def link_player_identities(games: DataFrame) -> DataFrame:
    """``name, games, identity``: every written name with its number of games and who it is taken to mean.

    Names that have the same words in any order, whatever their accents, commas and case,
    are one player: ``Kalov, Miten`` and ``Miten Kalov``. A surname with an initial,
    ``Kalov, M``, is the player with that surname and initial if all names that fit mean
    the same one; otherwise it stands for itself. Empty names have no identity.

    Names are counted first, so what follows works on distinct names, and every name
    meets only those with its own surname and initial.
    """
    names = games.select(F.explode(F.array("White_Player", "Black_Player")).alias("name")).where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("games"))
    parts = F.split("plain", ", ?", 2)
    words = F.filter(F.split("plain", "[, ]"), lambda word: word != "")
    given = F.split(F.trim(F.get(parts, 1)), " ")
    read = names.withColumn("plain", _plain("name"))
    read = read.select("name", "games", F.trim(parts[0]).alias("surname"), given.alias("given"), words.alias("words"))
    key = F.array_join(F.array_sort("words"), " ")
    short = F.coalesce(F.forall("given", lambda word: F.char_length(word) == 1), F.lit(False)) & (F.col("surname") != "")
    read = written_copy(read.select("*", key.alias("key"), short.alias("short")), "written-names")
    own = F.array(F.struct("surname", F.left(F.get("given", 0), F.lit(1)).alias("initial")))
    full = read.where("not short").select("key", F.inline(F.when(F.col("given").isNotNull(), own).otherwise(_readings(F.col("words")))))
    known = full.groupBy("surname", "initial").agg(F.min("key").alias("meant"), F.max("key").alias("last")).where(F.col("meant") == F.col("last"))
    shortened = read.where("short").select("name", "games", "key", "surname", F.get("given", 0).alias("initial"))
    linked = shortened.join(known, ["surname", "initial"], "left").select("name", "games", F.coalesce("meant", "key").alias("key"))
    everyone = read.where("not short").select("name", "games", "key").unionByName(linked)
    return everyone.select("name", "games", F.when(F.col("key") != "", F.xxhash64("key")).alias("identity"))
