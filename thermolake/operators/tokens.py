"""Character and word counts over free text."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.functions.text import characters, words
from thermolake.operators.timeline import SLICE_COLUMN, in_global_arrival_order


def count_characters(lines: DataFrame, column: str = "line") -> DataFrame:
    """Count each code point in a batch or streaming DataFrame. An empty line is an empty token."""
    return _count_tokens(lines, characters(column), "token")


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count each word in a batch or streaming DataFrame."""
    return _count_tokens(texts, words(column), "word")


def running_character_counts(lines: DataFrame) -> DataFrame:
    """Compute a running count at each character occurrence in a feed of ``seq`` and ``line``.

    Whole lines are shuffled into slices and exploded afterwards, which moves far less data than
    shuffling one row per character.
    """
    line_slices = in_global_arrival_order(lines).cut()
    # An explicit partition count stops AQE from coalescing partitions before the explode grows them.
    num_partitions = settings.shuffle_partitions(lines.sparkSession)
    tokens_df = (
        line_slices.rows.where(F.col("line") != "")
        .repartition(num_partitions, SLICE_COLUMN)
        .select("*", F.posexplode(characters("line")).alias("index", "token"))
        .withColumns({"char_no": F.col("index") + 1, "cnt": F.lit(1)})
    )
    token_slices = replace(
        line_slices, rows=tokens_df, keys=["token"], order=["seq", "char_no"]
    )
    return token_slices.running({"cnt": F.sum}).select("seq", "char_no", "token", "cnt")


def _count_tokens(texts: DataFrame, tokens: Column, output_col: str) -> DataFrame:
    return (
        texts.select(F.explode(tokens).alias(output_col))
        .groupBy(output_col)
        .agg(F.count("*").alias("cnt"))
    )
