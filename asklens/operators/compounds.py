"""Count words with compounds kept whole.

Vietnamese puts a space between the syllables of a word.  Neighbouring syllables that go together far
more often than chance are joined, the most certain pairs first, and then counted as one word.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from asklens.functions.text import split_words
from asklens.operators.words import compound_words
from asklens.session import checkpoint_root
from asklens.sources.catalog import StopList

#: Pairs join from this score on.  Scores are rounded, so that ties don't hang on the order of a sum.
LEAST_SCORE, DECIMALS = 0.5, 9


def joined_words(tokens: list[str], pairs: Sequence[int]) -> list[str]:
    """``tokens`` with pairs joined; ``pairs`` has the places of their first tokens, the best pair first.

    A pair whose token is already part of another stays apart.
    """
    firsts: set[int] = set()
    for at in pairs:
        if at - 1 not in firsts and at + 1 not in firsts:
            firsts.add(at)
    return [f"{token} {tokens[at + 1]}" if at in firsts else token
            for at, token in enumerate(tokens) if at - 1 not in firsts]


@F.pandas_udf(ArrayType(StringType()))
def _joined(texts: pd.Series, pairs: pd.Series) -> pd.Series:
    return pd.Series([joined_words(t.split(" "), p) for t, p in zip(texts, pairs)], dtype=object)


def compound_counts(texts: DataFrame, stop: StopList, text_col: str = "text") -> DataFrame:
    """``(word, count)`` over cleaned texts, where a word is one token or two that belong together.

    Each different text is cut once and weighs as often as it comes.  Stop words go after joining, so an
    entry of two tokens works, and a stop word inside a compound stays.  Null and empty texts have no words.
    """
    checkpoint_root(texts.sparkSession)
    # Stored, so that the numbers of the texts hold for both reads.
    texts = (texts.where(F.col(text_col) != "").groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("n"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    scores = (compound_words(texts, "text").select("phrase", F.round("score", DECIMALS).alias("score"))
              .where(F.col("score") >= LEAST_SCORE))
    tokens = split_words(F.col("text"))
    pairs = F.zip_with(F.slice(tokens, 1, F.size(tokens) - 1), F.slice(tokens, 2, F.size(tokens)),
                       lambda a, b: F.concat_ws(" ", a, b))
    placed = texts.where(F.col("text").contains(" ")).select("id", F.posexplode(pairs).alias("at", "phrase"))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("_worst"), "at")))
    found = placed.join(scores, "phrase").groupBy("id").agg(best_first.alias("pairs"))
    cut = texts.join(found.select("id", "pairs.at"), "id", "left").select(
        "n", _joined("text", F.coalesce("at", F.array().cast("array<int>"))).alias("words"))
    counts = cut.select("n", F.explode("words").alias("word")).groupBy("word").agg(F.sum("n").alias("count"))
    return counts.where(~F.col("word").isin(sorted(stop.words))) if stop.words else counts
