"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import ColumnOrName

# Each document key takes about 64 bytes in a broadcast hash table.
MAX_BROADCAST_ROWS = 2**20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, for identifying exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def text_hash() -> Column:
    """Return a 64-bit text hash to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose (``doc_id``, ``text_hash``) is in the materialized ``keys`` table."""
    return _join_document_keys(documents, keys, "left_semi")


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose (``doc_id``, ``text_hash``) is in the materialized ``keys`` table."""
    return _join_document_keys(documents, keys, "left_anti")


def _join_document_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Broadcast-join small key tables to avoid shuffling text; otherwise use a shuffle join."""
    keys = keys.select("doc_id", "text_hash")
    if keys.count() <= MAX_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
    return documents.join(keys, same_id & (text_hash() == keys["text_hash"]), how)
