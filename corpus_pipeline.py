"""Pipeline that turns raw documents into a tokenized corpus for language model training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. The four filter stages preserve all input columns, and empty
input produces empty output. Null text is treated as an empty string and encodes to no token ids.
Rows with a null id are filtered like any others, except that they are only deduplicated by exact
text match. Near-duplicate removal keeps one copy of any repeated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.folders import Workspace, materialize
from thermolake.llm import plans
from thermolake.llm.decontamination import drop_contaminated
from thermolake.llm.duplicates import deduplicate_documents
from thermolake.llm.order_minhash import OrderMinHash
from thermolake.llm.piece_encoding import encode
from thermolake.llm.pieces import PieceModel


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model and drop flagged documents. Keep all if none are labelled toxic."""
    model = plans.train_toxicity_model(docs, plans.table(spark, sf_dir, "labels"))
    return model.without_toxic(docs, plans.TOXICITY_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model and drop low-scoring documents. Keep all if none are labelled bad."""
    model = plans.train_quality_model(docs, plans.table(spark, sf_dir, "labels"))
    return model.only_good(docs, plans.QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_documents(docs, OrderMinHash())


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, plans.table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and validate them with a round-trip decode."""
    return encode(docs, PieceModel.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to avoid recomputation."""
    *filters, (name, last_stage) = STAGES
    docs = plans.table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filters:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), name)
