"""Pack documents into evenly sized shards without splitting groups of related documents.

Groups are bin-packed with best-fit decreasing. The algorithm is sequential, but it needs only the
histogram of group sizes: ``n`` bytes of data have fewer than ``sqrt(2 * n)`` distinct sizes, which
is in the millions for 100 TB. Spark builds the histogram, ranks the groups within each size and
joins them to their shards; no group or document is ever collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake import settings
from thermolake.folders import Workspace, materialize
from thermolake.functions.columns import ColumnOrName, as_column
from thermolake.llm.bin_packing import (
    BinAssignment,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from thermolake.llm.frames import text_digest, text_hash, text_or_empty, uniform

# Bytes per record in addition to its text: the eight-byte id.
RECORD_OVERHEAD = 8

# Groups join to their bin assignment in buckets of this many ranks, to avoid skew on common sizes.
_RANKS_PER_BUCKET = 256


def assign_shards(
    documents: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    group: ColumnOrName | None = None,
) -> DataFrame:
    """Assign every row to a shard and to a slot within it.

    The result has ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    With ``capacity``, in bytes, only as many shards as best fit needs are used. With ``shards``,
    the shard count is fixed and the capacity is the mean shard size. Slots are numbered
    consecutively from 0, in a pseudorandom order that depends only on the rows.

    Rows with the same ``group`` share a shard, and nulls form one group; by default, rows are
    grouped by text. A group that exceeds the capacity gets its own shard. Null text is treated as
    empty, and duplicate rows each get a slot.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    group_key = text_digest() if group is None else F.array(as_column(group))
    with Workspace(documents.sparkSession, "sharding") as workspace:
        records = workspace.store(
            documents.select(
                "doc_id",
                text_hash(),
                (
                    F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD
                ).alias("size"),
                F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
                group_key.alias("group"),
            )
        )
        groups = workspace.store(
            records.groupBy("group").agg(F.sum("size").alias("size"))
        )
        group_shards = workspace.store(
            _with_shard(groups, _compute_bin_assignments(groups, shards, capacity))
        )
        records = materialize(
            records.join(group_shards, "group").drop("group"), "shards"
        )
    return _with_row_number(records, "shard", ["doc_id", "text_hash"], "slot")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to a new Parquet partition per shard, in slot order."""
    join_key = F.struct("doc_id", "text_hash").alias("row")
    texts = documents.select("doc_id", text_hash(), "text").select(join_key, "text")
    (
        assignment.select(join_key, "shard", "slot")
        .join(texts.dropDuplicates(["row"]), "row")
        .select("row.doc_id", "text", "shard", "slot")
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _compute_bin_assignments(
    groups: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(zip(*size_counts.to_pydict().values()))
    assignments = best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    )
    columns = np.fromiter(assignments, (np.int64, len(BinAssignment._fields))).T
    return groups.sparkSession.createDataFrame(
        pa.table(dict(zip(BinAssignment._fields, columns)))
    )


def _with_shard(groups: DataFrame, assignments: DataFrame) -> DataFrame:
    buckets_sql = (
        f"sequence(first DIV {_RANKS_PER_BUCKET}, last DIV {_RANKS_PER_BUCKET})"
    )
    assignments = assignments.withColumn("last", F.expr("first + count - 1"))
    return (
        _with_row_number(groups, "size", ["group"], "rank")
        .withColumn("stretch", F.expr(f"rank DIV {_RANKS_PER_BUCKET}"))
        .join(
            assignments.withColumn("stretch", F.explode(F.expr(buckets_sql))),
            ["size", "stretch"],
        )
        .where("rank BETWEEN first AND last")
        .select("group", F.col("bin").cast("int").alias("shard"))
    )


def _with_row_number(
    df: DataFrame, key: str, id_cols: list[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``key``, ordered by a hash of ``id_cols``.

    The hash range is split into buckets, which are counted to get their offsets and then numbered
    independently. ``df`` is read twice, so it should already be materialized.
    """
    uniform_hash: Column = uniform(*id_cols)
    num_buckets = settings.shuffle_partitions(df.sparkSession)
    df = df.withColumn("cell", F.floor(uniform_hash * num_buckets))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("cell")) - F.col(
        "count"
    )
    bucket_offsets = (
        df.groupBy(key, "cell").count().select(key, "cell", offset.alias("before"))
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(key, "cell").orderBy(uniform_hash, *id_cols)
    )
    numbered = df.join(bucket_offsets, [key, "cell"]).withColumn(
        output_col, F.col("before") + row_in_bucket - 1
    )
    return numbered.select(*df.drop("cell").columns, output_col)
