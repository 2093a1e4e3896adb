import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    brute_force_components,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
)
from thermolake.folders import Workspace
from thermolake.llm import duplicates, frames
from thermolake.llm.alignment import banded_edit_distance, is_within_edit_distance
from thermolake.llm.components import connected_components
from thermolake.llm.duplicates import cluster_duplicates, deduplicate_documents
from thermolake.llm.order_minhash import OrderMinHash


def edit_distance(first, second):
    row = np.arange(len(second) + 1)
    second = np.array(second)
    offsets = row.copy()
    for symbol in first:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != symbol))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    ]


def find_similar_pairs(texts):
    for (i, first), (j, second) in combinations(enumerate(map(shingles, texts)), 2):
        max_length = max(len(first), len(second))
        is_candidate = 5 * np.isin(first, second).sum() >= 4 * max_length
        if is_candidate and 5 * edit_distance(first, second) <= max_length:
            yield i, j


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=150).map(np.array)] * 2)
def test_is_within_edit_distance_is_exact_at_threshold(first, second):
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, distance)
    assert not is_within_edit_distance(first, second, distance - 1)


def test_widens_band_when_narrow_band_overestimates_distance():
    first = np.arange(3000)
    second = np.roll(first, 200)
    assert (
        banded_edit_distance(first, second, 64)
        > banded_edit_distance(first, second, 200)
        == 400
    )
    assert is_within_edit_distance(first, second, 400)
    assert not is_within_edit_distance(first, second, 399)


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = Random(1)
    path = rng.sample(range(20), 20)
    edges = [*zip(path, path[1:]), *((45, leaf) for leaf in range(20, 50)), (60, 60)]
    edges += [tuple(rng.sample(range(50, 100), 2)) for _ in range(30)]
    with Workspace(spark, "test") as workspace:
        edges_df = workspace.store(
            spark.createDataFrame(edges * 2, "a BIGINT, b BIGINT")
        )
        actual = connected_components(edges_df, workspace, links_per_task).collect()
    expected = enumerate(brute_force_components(100, edges))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_component_spanning_partitions_is_not_coalesced_into_one_task(spark):
    @F.udf("bigint")
    def assert_partition(node):
        assert (
            TaskContext.get().partitionId() == node // 10
        ), "read by another partition's task"
        return node

    edges_df = spark.range(30, numPartitions=3).select(
        assert_partition("id"), F.col("id") + 1
    )
    with Workspace(spark, "test") as workspace:
        actual = connected_components(edges_df.toDF("a", "b"), workspace).collect()
    assert sorted(map(tuple, actual)) == [(node, 0) for node in range(1, 31)]


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(3, 300)) for _ in range(30)]
    for original in [generate_text(rng, 200) for _ in range(4)]:
        texts += [
            apply_random_edits(rng, original, num_edits) for num_edits in range(14)
        ]
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    passage = generate_text(rng, 100)
    texts += [
        f"{passage} {generate_text(rng, num_words)}" for num_words in range(10, 70, 2)
    ]
    rng.shuffle(texts)

    cluster_ids = collect_by_doc_id(
        cluster_duplicates(documents(spark, texts), OrderMinHash()), "class_id"
    )
    assert cluster_ids == brute_force_components(len(texts), find_similar_pairs(texts))
    assert 30 < len(set(cluster_ids)) < len(texts) - 30


def test_sketches_are_sensitive_to_order_and_repetition_but_not_case(spark):
    rng = Random(3)
    parts = [generate_text(rng, 150) for _ in range(8)]
    original = " ".join(parts)
    texts = [
        original,
        original.upper().replace(".", " ;"),
        " ".join(parts[::-1]),
        original * 4,
    ]
    sketches_df = documents(spark, texts).withColumn(
        "sketch", OrderMinHash().sketch(F.col("text"))
    )
    first, *others = (
        set(sketch["buckets"]) for sketch in collect_by_doc_id(sketches_df, "sketch")
    )
    uppercase_overlap, reordered_overlap, repeated_overlap = (
        len(first & other) for other in others
    )
    assert uppercase_overlap == 24
    assert max(reordered_overlap, repeated_overlap) <= 3


def test_large_groups_of_similar_documents_need_few_comparisons(spark, monkeypatch):
    rng = Random(4)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    near_duplicates = [apply_random_edits(rng, original, 2) for _ in range(400)]
    shared_passage_texts = [f"{passage} {generate_text(rng, 50)}" for _ in range(400)]
    shared_prefix_texts = [
        f"{original[:900]} {generate_text(rng, 60)}" for _ in range(20)
    ]
    paired_texts = [
        text for base in shared_prefix_texts for text in (base, f"{base} too")
    ]
    pair_counts = []
    original_confirmed = duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(duplicates, "_confirmed", confirmed_spy)
    texts = near_duplicates + [original] * 400 + shared_passage_texts + paired_texts
    cluster_ids = collect_by_doc_id(
        cluster_duplicates(documents(spark, texts), OrderMinHash()), "class_id"
    )
    assert cluster_ids == [
        *[0] * 800,
        *range(800, 1200),
        *sorted([*range(1200, 1240, 2)] * 2),
    ]
    assert pair_counts[0] < 5 * len(set(texts))
    assert sum(pair_counts[1:]) < 5 * len(paired_texts)


@pytest.fixture
def family_and_cousins(spark):
    """Create 200 near duplicates of a 300-word text, plus three pairs sharing only its prefix."""
    rng = Random(6)
    original = generate_text(rng, 300)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(200)]
    shared_prefix_texts = [
        f"{original[:1400]} {generate_text(rng, 80)}" for _ in range(3)
    ]
    paired_texts = [
        text for base in shared_prefix_texts for text in (base, f"{base} too")
    ]
    return documents(spark, near_duplicates + paired_texts)


@pytest.fixture
def joined_elements(spark, monkeypatch):
    """Record the output row count of each join on the ``element`` key."""
    df_class = type(spark.range(0))
    row_counts, original_join = [], df_class.join

    def join_spy(left, right, on=None, how=None):
        joined_df = original_join(left, right, on, how)
        if isinstance(on, str) and on == "element":
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(df_class, "join", join_spy)
    return row_counts


def test_shared_elements_are_not_joined_per_cluster_member(
    family_and_cousins, joined_elements
):
    cluster_ids = collect_by_doc_id(
        cluster_duplicates(family_and_cousins, OrderMinHash()), "class_id"
    )
    assert cluster_ids == [*[0] * 200, 200, 200, 202, 202, 204, 204]
    assert 0 < sum(joined_elements) < 200 * 300 / 10


def test_pipeline_deduplicates_without_join_explosion(
    spark, family_and_cousins, joined_elements
):
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, family_and_cousins, sf_dir=""
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 200, 202, 204]
    assert 0 < sum(joined_elements) < 200 * 300 / 10


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_deduplicates_edge_case_rows_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    extra_rows = [
        (20, apply_random_edits(Random(5), corpora.LONG_TEXT, 50)),
        *[(None, "no id")] * 2,
        (5, "other"),
    ]
    docs = corpora.with_clashing_columns(
        corpora.rows(spark, corpora.EDGE_CASE_ROWS + extra_rows)
    )
    deduplicated_df = deduplicate_documents(docs, OrderMinHash())
    assert deduplicated_df.columns == docs.columns
    expected = [
        row for row in enumerate(corpora.EDGE_CASE_TEXTS) if row != (1, "")
    ] + extra_rows[2:]
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


def test_deduplication_handles_empty_input(spark):
    assert deduplicate_documents(documents(spark, []), OrderMinHash()).isEmpty()


def test_minhash_parameters_are_applied_and_validated(spark):
    docs = documents(
        spark, ["a b c d e f g h i j", "a b c d x f g h i j", "a b y d x f z h i j"]
    )
    minhash = OrderMinHash(k=1, threshold=0.9, picks=2, sketches=32)
    assert collect_by_doc_id(cluster_duplicates(docs, minhash), "class_id") == [0, 0, 2]
    with pytest.raises(ValueError):
        OrderMinHash(threshold=0)
