"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Workspace

# Approximate number of edges a task contracts at a time. Requires about 100 MB of memory.
EDGES_PER_TASK = 2**20

COMPONENT_SCHEMA = "node BIGINT, class_id BIGINT"


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a ``class_id``, the smallest node in its connected component.

    ``edges`` is a materialized table of two integer columns. Direction, duplicate edges and
    self-loops are ignored. The smallest node of each component is omitted from the result.

    Each partition first contracts its edges to stars, which are then merged by alternating
    large-star and small-star steps (Kiveris et al., 2014). A high-degree node only costs a partial
    aggregation and a skewed join that Spark can split.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("class_id"),
    ).where("node != class_id")
    stars = edges.mapInArrow(
        partial(_contract_partition, at_once=edges_per_task), COMPONENT_SCHEMA
    )
    edges = workspace.store(stars.distinct())
    while not _is_forest_of_stars(edges):
        edges = _small_star_step(_large_star_step(edges, workspace), workspace)
    return edges


def _large_star_step(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = workspace.store(
        _find_min_neighbours(edges).withColumnRenamed("node", "class_id")
    )
    joined = edges.join(min_neighbours, "class_id", "left")
    return workspace.store(
        joined.select(
            "node", F.coalesce("lowest", "class_id").alias("class_id")
        ).distinct()
    )


def _small_star_step(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = workspace.store(_find_min_neighbours(edges))
    rewired = (
        edges.join(min_neighbours, "node")
        .where("class_id != lowest")
        .select("class_id", "lowest")
    )
    return workspace.store(
        min_neighbours.union(rewired).toDF("node", "class_id").distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("class_id").alias("lowest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node").union(edges.select("class_id").distinct())
    return endpoints.groupBy("node").count().where("count > 1").isEmpty()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract the edges of one partition to stars, preserving connectivity."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= at_once:
            yield _label_in_memory(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _label_in_memory(buffer)


def _label_in_memory(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    pairs = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, edges = np.unique(np.hstack(pairs), return_inverse=True)
    edges = edges.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != node_indices
    return pa.record_batch(
        {"node": nodes[is_child], "class_id": nodes[roots[is_child]]}
    )
