"""Near-duplicate clustering for any measure that assigns similar texts to shared buckets.

Two texts are joined by an edge if they share a bucket and the measure verifies their similarity.
A cluster, identified by ``class_id``, is a connected component of this graph. Clusters are exact
without enumerating all pairs in a bucket:

* Exact duplicates are collapsed to one representative.
* Buckets come from the measure's sketches, or from an inverted index of each text's rarest
  elements. As a corpus grows, unrelated texts share more elements by chance, but seldom their
  rarest ones.
* Texts with too many singleton elements to reach the threshold are pruned from large buckets.
  This empties the buckets caused by shared boilerplate.
* The remaining texts are compared with a few *pivots* per iteration, skipping pivots in their own
  cluster. A bucket is resolved once it holds a single cluster, so a large group of duplicates
  costs only a few comparisons per member.
* If a large bucket still holds several clusters after the first iteration, its texts are
  rebucketed by their rarest elements (prefix filtering). A loosely similar text is then compared
  only with the members of a cluster that share one of its edits. Elements common to a cluster are
  counted once rather than per member.
"""

from __future__ import annotations

from itertools import count
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Workspace, materialize
from thermolake.functions.columns import prevent_inlining
from thermolake.llm.components import connected_components
from thermolake.llm.frames import (
    semi_join_documents,
    text_digest,
    text_hash,
    uniform,
    anti_join_documents,
)

# Buckets with more members than this are large. Affects how pairs are pruned, not the result.
LARGE_BUCKET_THRESHOLD = 8

# Factor by which the number of pivots grows in each iteration.
PIVOT_GROWTH = 16

# Floating-point tolerance, so that a ratio equal to the threshold passes despite rounding.
TOLERANCE = 1e-9


class SimilarityMeasure(Protocol):
    """A similarity measure for texts made up of *elements*, such as shingles.

    Two texts can only be similar if they share at least a ``threshold`` fraction of each text's
    elements.
    """

    threshold: float

    def content(self, text: Column) -> Column:
        """Return the text representation used by :meth:`elements` and :meth:`are_similar`."""

    def elements(self, content: Column) -> Column:
        """Return the distinct elements as an array."""

    def are_similar(self, content: Column, other: Column) -> Column:
        """Return whether the similarity of two texts meets the threshold."""


class SketchedMeasure(SimilarityMeasure, Protocol):
    """A measure that derives a text's buckets from that text alone."""

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``size`` (element count) and ``buckets`` (distinct bucket keys)."""


@runtime_checkable
class IndexedMeasure(SimilarityMeasure, Protocol):
    """A measure whose buckets are the posting lists of an inverted index of the elements."""

    def postings(self, element: Column, size: Column) -> Column:
        """Return the bucket keys for an element in a text of ``size`` elements.

        A similar text with the same element shares at least one of these keys.
        """


def cluster_duplicates(
    documents: DataFrame, measure: SketchedMeasure | IndexedMeasure
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``class_id`` (its cluster's smallest id).

    Identical texts always share a cluster, and null text is treated as empty. A text without
    elements matches only identical texts. A row with a null id inherits the cluster of an
    identical text that has an id, or gets null if there is none. Duplicate rows are preserved. If
    one id represents several different texts, their clusters are merged.
    """
    with Workspace(documents.sparkSession, "duplicates") as workspace:
        if isinstance(measure, IndexedMeasure):
            rows, texts = _read_contents(documents, measure, workspace)
            contents = _filter_by_min_overlap(rows, texts, measure, workspace)
            members = _build_posting_lists(contents, measure, workspace)
        else:
            rows, texts = _read_sketches(documents, measure, workspace)
            members = _find_shared_bucket_members(texts, workspace)
            contents = _load_candidate_contents(
                documents, texts, members, measure, workspace
            )
            members = _with_overlap_bounds(members, contents, measure, workspace)
        clusters = _cluster_by_pivots(members, contents, measure, workspace)

        text_clusters = texts.join(clusters, "node", "left").select(
            "digest", F.coalesce("class_id", "node").alias("class_id")
        )
        result = rows.join(workspace.store(text_clusters), "digest", "left")
        return materialize(result.select("doc_id", "text_hash", "class_id"), "classes")


def deduplicate_documents(
    documents: DataFrame, measure: SketchedMeasure | IndexedMeasure
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated, even if the id is null.
    """
    clusters = cluster_duplicates(documents, measure)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
    row_counts = clusters.groupBy("doc_id", "text_hash", "class_id").count()
    duplicate_keys = materialize(
        row_counts.where(~is_canonical | (F.col("count") > 1)), "copies"
    )
    unique_docs = anti_join_documents(documents, duplicate_keys)
    canonical_keys = duplicate_keys.where(is_canonical)
    if canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _read_sketches(
    documents: DataFrame, measure: SketchedMeasure, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all rows and their distinct texts, both with ``size`` and ``buckets`` columns."""
    sketch = measure.sketch(F.col("text")).alias("sketch")
    sketched = documents.select("doc_id", text_hash(), text_digest(), sketch)
    rows = workspace.store(sketched.select("doc_id", "text_hash", "digest", "sketch.*"))
    return rows, workspace.store(
        _build_text_nodes(rows, "text_hash", "size", "buckets")
    )


def _read_contents(
    documents: DataFrame, measure: SimilarityMeasure, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all rows, with ``content`` and a unique ``row`` id, and their distinct texts."""
    content = measure.content(F.col("text")).alias("content")
    rows = documents.select("doc_id", text_hash(), text_digest(), content)
    rows = workspace.store(rows.withColumn("row", F.monotonically_increasing_id()))
    return rows, workspace.store(_build_text_nodes(rows))


def _build_text_nodes(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct text, using its smallest ``doc_id`` as the ``node``."""
    node = F.min("doc_id").cast("bigint").alias("node")
    return rows.groupBy("digest", *columns).agg(node).where("node IS NOT NULL")


def _filter_by_min_overlap(
    rows: DataFrame, texts: DataFrame, measure: SimilarityMeasure, workspace: Workspace
) -> DataFrame:
    """Return the ``content`` of each ``node`` with enough shared elements to meet the threshold."""
    elements = measure.elements(F.col("content"))
    exploded = rows.select("row", F.explode(elements).alias("element"))
    # Hash the elements to reduce shuffle size. A collision can only retain extra candidates.
    singleton_counts = _count_singleton_elements(
        exploded.withColumn("element", F.xxhash64("element")), "row"
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    candidates = (
        rows.join(workspace.store(singleton_counts), "row", "left")
        .select("*", prevent_inlining(F.size(elements)).alias("size"))
        .where(_meets_overlap_threshold(max_overlap, F.col("size"), measure))
    )
    contents = candidates.select("digest", "content").distinct().join(texts, "digest")
    return workspace.store(contents.select("node", "content"))


def _build_posting_lists(
    contents: DataFrame, measure: IndexedMeasure, workspace: Workspace
) -> DataFrame:
    """Index each text by its rarest elements, returning one row per text and posting list."""
    texts = contents.withColumns({"class_id": F.col("node"), "private": F.lit(0)})
    bucket = F.explode(measure.postings(F.col("element"), F.col("size"))).alias(
        "bucket"
    )
    return _select_prefix_elements(texts, measure, workspace).select(
        bucket, "node", "size", "shared"
    )


def _find_shared_bucket_members(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per text and bucket, excluding single-member buckets."""
    members = texts.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    shared_buckets = shared_buckets.select(
        "bucket", (F.col("count") > LARGE_BUCKET_THRESHOLD).alias("is_crowded")
    )
    return workspace.store(members.join(workspace.store(shared_buckets), "bucket"))


def _load_candidate_contents(
    documents: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    measure: SimilarityMeasure,
    workspace: Workspace,
) -> DataFrame:
    """Load the ``content`` of each ``node`` that shares a bucket, skipping all other texts."""
    candidates = texts.join(members.select("node").distinct(), "node", "left_semi")
    candidates = workspace.store(
        candidates.select(F.col("node").alias("doc_id"), "text_hash")
    )
    contents = semi_join_documents(
        documents.select("doc_id", "text"), candidates
    ).select(
        F.col("doc_id").cast("bigint").alias("node"),
        measure.content(F.col("text")).alias("content"),
    )
    return workspace.store(contents.distinct())


def _with_overlap_bounds(
    members: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    workspace: Workspace,
) -> DataFrame:
    """Add ``shared``, an upper bound on a member's element overlap with any other member.

    Members whose bound is too low to meet the threshold are dropped.
    """
    large_bucket_nodes = members.where("is_crowded").select("node").distinct()
    singleton_counts = _count_singleton_elements(
        _explode_elements(large_bucket_nodes, contents, measure), "node"
    )
    max_overlap = F.col("size") - F.coalesce(
        F.when(F.col("is_crowded"), F.col("private")), F.lit(0)
    )
    return (
        members.join(workspace.store(singleton_counts), "node", "left")
        .select("bucket", "node", "size", max_overlap.alias("shared"))
        .where(_meets_overlap_threshold(F.col("shared"), F.col("size"), measure))
    )


def _count_singleton_elements(elements: DataFrame, id_column: str) -> DataFrame:
    """Count the elements that occur only once overall, grouped by ``id_column``.

    The count is returned as ``private``. Ids without singleton elements are omitted.
    """
    return (
        elements.groupBy("element")
        .agg(F.when(F.count("*") == 1, F.min(id_column)).alias(id_column))
        .where(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(F.count("*").alias("private"))
    )


def _cluster_by_pivots(
    members: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``class_id`` of every ``node`` except the smallest in each cluster."""
    members = members.withColumn("class_id", F.col("node"))
    clusters = members.select("node", "class_id").limit(0)
    for iteration in count():
        members = workspace.store(members)
        if iteration == 1:
            members = _split_large_buckets(members, contents, measure, workspace)
        members = _with_pivots(members, iteration, workspace)
        if members.isEmpty():
            return clusters
        edges = workspace.store(
            _confirmed(_generate_pivot_pairs(members, measure), contents, measure)
        )
        if not edges.isEmpty():
            clusters = connected_components(clusters.union(edges), workspace)
        members = members.where("NOT is_pivot AND NOT is_last_turn")
        if members.isEmpty():
            return clusters
        members = (
            members.select("bucket", "node", "size", "shared")
            .join(clusters, "node", "left")
            .withColumn("class_id", F.coalesce("class_id", "node"))
        )


def _split_large_buckets(
    members: DataFrame,
    contents: DataFrame,
    measure: SimilarityMeasure,
    workspace: Workspace,
) -> DataFrame:
    """Rebucket the members of large, multi-cluster buckets by their rarest elements."""
    needs_split = (F.count("*") > LARGE_BUCKET_THRESHOLD) & (
        F.min("class_id") < F.max("class_id")
    )
    large_buckets = workspace.store(
        members.groupBy("bucket").agg(needs_split.alias("open")).where("open")
    )
    if large_buckets.isEmpty():
        return members
    singleton_count = F.min(F.col("size") - F.col("shared")).alias("private")
    texts = (
        members.join(large_buckets, "bucket")
        .groupBy("node", "class_id")
        .agg(singleton_count)
    )
    prefixes = _select_prefix_elements(contents.join(texts, "node"), measure, workspace)
    prefixes = prefixes.withColumn("bucket", F.xxhash64("element"))
    unchanged = members.join(large_buckets, "bucket", "left_anti")
    return workspace.store(unchanged.unionByName(prefixes.select(members.columns)))


def _select_prefix_elements(
    texts: DataFrame, measure: SimilarityMeasure, workspace: Workspace
) -> DataFrame:
    """Apply prefix filtering, returning one row per ``element`` in each text's prefix.

    With elements sorted rarest first, the prefix holds those that could be the first one in common
    with a similar text in another cluster. No earlier element adds to the overlap, so the number
    remaining from that position on (``shared``) must be enough to meet the threshold.
    """
    elements = measure.elements(F.col("content")).alias("elements")
    texts = workspace.store(texts.select("node", "class_id", "private", elements))
    counts = _count_cross_cluster_elements(
        _delta_encode_clusters(texts, workspace), workspace
    )
    base_counts = counts.where("node IS NULL").select(
        "class_id", F.col("counted").alias("of_model")
    )
    delta_counts = counts.where("node IS NOT NULL").select(
        "node", F.col("counted").alias("of_edits")
    )

    merged_counts = F.coalesce(F.concat("of_model", "of_edits"), "of_model", "of_edits")
    by_rarity = F.array_intersect(F.sort_array(merged_counts)["element"], "elements")
    ranked = (
        texts.join(delta_counts, "node", "left")
        .join(base_counts, "class_id", "left")
        .withColumn("size", F.size("elements").cast("bigint"))
        .select("node", "class_id", "size", prevent_inlining(by_rarity).alias("ranked"))
    )
    slack = F.array_size("ranked") - F.ceil(
        F.col("size") * (measure.threshold - TOLERANCE)
    )
    prefix = F.posexplode(F.slice("ranked", 1, (slack + 1).cast("int"))).alias(
        "rarer", "element"
    )
    return (
        ranked.where(slack >= 0)
        .select(
            "node",
            "class_id",
            "size",
            F.size("ranked").cast("bigint").alias("shared"),
            prefix,
        )
        .withColumn("shared", F.col("shared") - F.col("rarer"))
        .drop("rarer")
    )


def _delta_encode_clusters(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Delta-encode the texts so that elements common to a cluster are listed only once.

    Each cluster's base (``model``) is its most likely original. Base elements have a null ``node``
    and a ``weight`` equal to the number of texts in the cluster. Each text lists only its delta,
    the elements that are not in the base.
    """
    base = F.min_by("elements", F.struct("private", "node")).alias("model")
    bases = texts.groupBy("class_id").agg(base, F.count("*").alias("weight"))
    bases = workspace.store(bases.where("weight > 1"))
    delta = F.coalesce(F.array_except("elements", "model"), "elements")
    delta_elements = texts.join(bases, "class_id", "left").select(
        "class_id", "node", F.lit(1).alias("weight"), F.explode(delta).alias("element")
    )
    base_elements = bases.select(
        "class_id", "weight", F.explode("model").alias("element")
    )
    return workspace.store(
        delta_elements.unionByName(base_elements, allowMissingColumns=True)
    )


def _count_cross_cluster_elements(
    elements: DataFrame, workspace: Workspace
) -> DataFrame:
    """Collect the cross-cluster elements of each base and delta, with their total weights."""
    spans_clusters = (F.min("class_id") < F.max("class_id")).alias("spans_classes")
    frequencies = elements.groupBy("element").agg(
        F.sum("weight").alias("holders"), spans_clusters
    )
    return workspace.store(
        elements.join(workspace.store(frequencies.where("spans_classes")), "element")
        .groupBy("class_id", "node")
        .agg(F.collect_list(F.struct("holders", "element")).alias("counted"))
    )


def _explode_elements(
    texts: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    element = F.explode(measure.elements(F.col("content"))).alias("element")
    return contents.join(texts, "node").select(*texts.columns, element)


def _with_pivots(members: DataFrame, iteration: int, workspace: Workspace) -> DataFrame:
    """Return the members of multi-cluster buckets, with this iteration's pivots flagged.

    The first pivot is the member with the fewest singleton elements, as it is the most likely
    original. Later pivots are sampled from the members outside the bucket's largest cluster.
    """
    sort_key = F.struct((F.col("size") - F.col("shared")).alias("private"), "node")
    if iteration == 0:
        buckets = members.groupBy("bucket").agg(
            (F.count("*") - 1).alias("outsiders"), F.min(sort_key).alias("first")
        )
        is_pivot = F.col("node") == F.col("first.node")
        target_pivots = 1
    else:
        cluster_sizes = members.groupBy("bucket", "class_id").count()
        buckets = cluster_sizes.groupBy("bucket").agg(
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(F.struct("count", "class_id")).alias("largest"),
        )
        target_pivots = PIVOT_GROWTH**iteration
        is_sampled = (
            uniform("node", F.lit(iteration)) * F.col("outsiders") < target_pivots
        )
        is_pivot = is_sampled & (F.col("class_id") != F.col("largest.class_id"))
    flagged = members.join(
        workspace.store(buckets.where("outsiders > 0")), "bucket"
    ).select(
        *members.columns,
        is_pivot.alias("is_pivot"),
        (F.col("outsiders") <= target_pivots).alias("is_last_turn"),
    )
    return workspace.store(flagged)


def _generate_pivot_pairs(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Generate candidate (``node``, ``pivot``) pairs that share a bucket and could add an edge."""
    pivots = members.where("is_pivot").select("bucket", F.struct("*").alias("pivot"))
    max_overlap = F.least("shared", "pivot.shared")
    return (
        members.join(pivots, "bucket")
        .where("class_id != pivot.class_id AND NOT (is_pivot AND node < pivot.node)")
        .where(
            _meets_overlap_threshold(
                max_overlap, F.greatest("size", "pivot.size"), measure
            )
        )
        .select("node", F.col("pivot.node").alias("pivot"))
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    return (
        pairs.join(contents.toDF("pivot", "pivot_content"), "pivot")
        .join(contents, "node")
        .where(measure.are_similar(F.col("content"), F.col("pivot_content")))
        .select("node", "pivot")
    )


def _meets_overlap_threshold(
    overlap: Column, size: Column, measure: SimilarityMeasure
) -> Column:
    return overlap >= size * (measure.threshold - TOLERANCE)
