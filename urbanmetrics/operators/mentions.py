"""Find names in texts as whole words, whatever their case and accents.

Texts meet names through a shared word, the longest of the name, so the two
tables are never compared pair by pair; a regular expression then checks
the whole name.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from urbanmetrics.operators.joins import bounded_broadcast
from urbanmetrics.session import ship_package

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def without_accents(text: str) -> str:
    """Case-folded text without combining marks, each run of white space as one space."""
    letters = unicodedata.normalize("NFD", text.casefold())
    return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    return texts.map(without_accents, na_action="ignore")


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(f"({WORD_CHARACTER}+)"), 1)


def _whole_name(name: Column) -> Column:
    """Pattern that finds ``name`` with no letter or digit directly before or after it."""
    quoted = F.regexp_replace(name, r"([^\p{L}\p{Nd} ])", r"\\$1")
    return F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), quoted, F.lit(f"(?!{WORD_CHARACTER})"))


def find_mentions(texts: DataFrame, names: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """The rows of ``texts`` with the ``id_col`` of each entry of ``names`` whose names they all contain.

    ``names`` has one row per ``id_col`` with ``names``, an array of strings.  An
    entry with a name that holds no letter or digit matches nothing.  A text
    yields an entry once, however often it names it.  Missing texts match nothing.
    """
    ship_package(texts.sparkSession)
    single = names.select(id_col, F.size("names").alias("_all"), F.explode("names").alias("_name"))
    single = single.withColumn("_name", plain_text("_name")).withColumn("_words", _words("_name")).where(F.size("_words") > 0)
    longest = F.array_max(F.transform("_words", lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))
    entries = single.groupBy(id_col, "_all").agg(
        F.max(longest)["word"].alias("_word"), F.collect_list(_whole_name(F.col("_name"))).alias("_patterns"))
    entries = entries.where(F.size("_patterns") == F.col("_all")).drop("_all")
    plain = texts.withColumn("_plain", plain_text(text_col))
    found = (plain.withColumn("_word", F.explode(F.array_distinct(_words("_plain"))))
             .join(bounded_broadcast(entries), "_word")
             .where(F.forall("_patterns", lambda p: F.rlike(F.col("_plain"), p))))
    return found.select(id_col, *[F.col(f"`{c}`") for c in texts.columns])
