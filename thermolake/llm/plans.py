"""Run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each model excludes one fold of
the documents from training, and flags that fold as ``held_out`` in its output for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import decontamination, piece_encoding, sharding, url_filter
from thermolake.llm.duplicates import cluster_duplicates
from thermolake.llm.language_id import fit_languages
from thermolake.llm.order_minhash import OrderMinHash
from thermolake.llm.pieces import PieceModel
from thermolake.llm.quality import QualityModel, fit_quality
from thermolake.llm.spot_signatures import SpotSignatures
from thermolake.llm.token_counts import token_count
from thermolake.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 24

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with toxic labels as positives. Negative labels are only used to estimate the prior."""
    is_training = ~F.coalesce(_toxicity_fold(), F.lit(False))
    train_labels = labels.where(is_training).where("toxic IN (0, 1)")
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(
        documents.where(is_training), train_labels.where("toxic = 1"), prior
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality(documents.where(~_quality_fold()), labels)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest ``doc_id``."""
    clusters_df = cluster_duplicates(
        table(spark, data_dir, "documents"), OrderMinHash()
    )
    return clusters_df.select("doc_id", "class_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents = table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, table(spark, data_dir, "labels"))
    return _predict(documents, _toxicity_fold(), model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    documents = table(spark, data_dir, "documents")
    model = train_quality_model(documents, table(spark, data_dir, "labels"))
    return _predict(documents, _quality_fold(), model.score(), QUALITY_THRESHOLD)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with matching spot signatures."""
    clusters_df = cluster_duplicates(
        table(spark, data_dir, "documents"), SpotSignatures()
    )
    return clusters_df.select("doc_id", "class_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and flag whether they decode to its text."""
    return piece_encoding.encode(table(spark, data_dir, "documents"), PieceModel.load())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = table(spark, data_dir, "documents")
    predictions_df = fit_languages(documents.where(~_language_fold())).identify(
        documents
    )
    return predictions_df.select("doc_id", _language_fold(), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    matches_df = decontamination.find_matches(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_compact(
        F.array_distinct(F.col("matches.item_id").cast("ARRAY<STRING>"))
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        decontamination.count_contaminated_words().alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(item_ids), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.nvl(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's position in the link graph."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules)).toDF("verdict", "host", "path")
    return url_filter.classify_pages(table(spark, data_dir, "pages"), rules)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    n_tokens = token_count("text", PieceModel.load()).alias("n_tokens")
    return table(spark, data_dir, "documents").select("doc_id", n_tokens)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return sharding.assign_shards(
        table(spark, data_dir, "documents"), shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _predict(
    documents: DataFrame, fold: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select("doc_id", fold, score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _toxicity_fold() -> Column:
    return _is_held_out(folds=5, fold=0)


def _quality_fold() -> Column:
    return _is_held_out(folds=4, fold=2)


def _language_fold() -> Column:
    return _is_held_out(folds=4, fold=2)


def _is_held_out(folds: int, fold: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds == fold).alias("held_out")
