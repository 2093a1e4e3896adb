"""Character and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.operators import tokens
from thermolake.sources.files import read_lines
from thermolake.sources.tables import DOCUMENTS, TEXT_LINES
from thermolake.streaming.aggregates import CountCharacters
from thermolake.streaming.replay import run_replay


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character in the text lines table, falling back to a directory of text files."""
    if TEXT_LINES.location(spark, data_dir).exists():
        return tokens.count_characters(TEXT_LINES.read_spread(spark, data_dir))
    return tokens.count_characters(read_lines(spark, data_dir))


def char_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character incrementally over a stream of text lines."""
    return run_replay(spark, data_dir, CountCharacters).read("counts")


def char_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's running count at every occurrence."""
    return tokens.running_character_counts(TEXT_LINES.read(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the documents."""
    return tokens.count_words(DOCUMENTS.read_spread(spark, data_dir))
