"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ko ri mu ten sal vo ne pi dor ga lu wen hi fa zo".split()
COMMON_WORDS = "the of and a to in is".split()
INSULT_STEMS = ("grubnak", "snorv", "yechtil")

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """score size key word node class_id text_hash digest count group found matches
                      sketch guess ids shard slot host path rule verdict lot x quality""".split()


def generate_words(
    rng: Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: Random, num_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with about 30% stop words."""
    words = [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(rng, num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = generate_words(rng, num_added)
    return " ".join(words)


def add_insults(rng, text):
    words = text.split()
    for suffix in generate_words(rng, 3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULT_STEMS) + suffix)
    return " ".join(words)


def corrupt_text(rng, text):
    """Simulate low-quality text with all-caps exclamations, symbol spam or repeated words."""
    words = text.split()
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " $$$ ".join(words),
            " ".join(sorted(words[:6] * 20)),
        ]
    )


LONG_TEXT = generate_text(Random(0), 120_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!... ---",
    "12 345",
    "one",
    "naïve Ünïcödé\u00a0straße, 日本語のテキスト。 😀 \x00 İ",
    "x" * 100_000,
    "again " * 20_000,
    LONG_TEXT,
]

# One row per edge-case text, plus a duplicate row and two rows with null ids.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (5, "one"), (None, "one"), (None, None)]


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return rows(spark, list(enumerate(texts)), **columns)


def rows(spark: SparkSession, pairs: Sequence[tuple], **columns: list) -> DataFrame:
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).coalesce(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(rows(spark, EDGE_CASE_ROWS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def sort_rows(records: Iterable) -> list:
    return sorted(map(tuple, records), key=repr)


def brute_force_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
