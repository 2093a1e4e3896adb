import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from thermolake.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from thermolake.llm.sharding import assign_shards, write_shards

hypothesis_settings = settings(max_examples=300, deadline=None, database=None)
item_sizes = st.lists(st.integers(1, 30), max_size=80)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def reference_best_fit(sizes, capacity):
    """Return the best-fit decreasing bin assignments (largest item first) and bin loads."""
    assignments, loads = [], []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_index for bin_index, load in enumerate(loads) if load + size <= capacity
        ]
        assignments.append(
            max(candidate_bins, key=loads.__getitem__, default=len(loads))
        )
        loads += [0] * (assignments[-1] == len(loads))
        loads[assignments[-1]] += size
    return assignments, loads


def get_shard_loads(assignments):
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    return [loads[shard] for shard in range(len(loads))]


def assert_contiguous_slots(assignments):
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


@hypothesis_settings
@given(item_sizes, st.integers(1, 60))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    runs = best_fit_decreasing(histogram(sizes), capacity)
    assert [run.bin for run in runs for _ in range(run.count)] == reference_best_fit(
        sizes, capacity
    )[0]


@hypothesis_settings
@given(item_sizes, st.integers(1, 12))
def test_fixed_bin_count_exceeds_mean_load_by_at_most_one_item(sizes, num_bins):
    capacity = compute_balanced_capacity(histogram(sizes), num_bins)
    loads = [0] * num_bins
    for run in best_fit_decreasing(histogram(sizes), capacity, num_bins):
        loads[run.bin] += run.size * run.count
    assert sum(loads) == sum(sizes)
    assert max(loads) <= sum(sizes) / num_bins + max(sizes, default=0)


def test_fixed_capacity_shards_match_reference_best_fit(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(200)]
    texts += texts[:30] + [f"{i:05}" for i in range(1500)]
    assignments = assign_shards(documents(spark, texts), capacity=2000).collect()
    group_sizes = [(len(text) + 8) * count for text, count in Counter(texts).items()]
    assert get_shard_loads(assignments) == reference_best_fit(group_sizes, 2000)[1]
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        group_sizes
    )
    assert_contiguous_slots(assignments)


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark, configure):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(600)] + [
        generate_text(rng, 30)
    ] * 300
    assignments = assign_shards(documents(spark, texts), shards=7).collect()
    oversized_load, *other_loads = get_shard_loads(assignments)
    assert oversized_load == 300 * (len(texts[-1]) + 8)
    assert len(other_loads) == 6 and max(other_loads) < 1.01 * min(other_loads)

    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(assign_shards(documents(spark, texts), shards=7).collect()) == sorted(
        assignments
    )


def test_assigns_shards_by_custom_group_column(spark):
    df = documents(spark, list("abcdef"), source=["x", None, "y", "x", None, "y"])
    shards = corpora.collect_by_doc_id(
        assign_shards(df, shards=3, group="source"), "shard"
    )
    assert shards[:3] == shards[3:] and sorted(shards[:3]) == [0, 1, 2]


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    df = corpora.create_edge_case_documents(spark)
    assignments_df = assign_shards(df, shards=24)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in corpora.EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assignments = assignments_df.collect()
    actual = [(row.doc_id, row.size, row.text_crc32) for row in assignments]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    assert_contiguous_slots(assignments)

    write_shards(df, assignments_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in written_rows) == Counter(corpora.EDGE_CASE_ROWS)
    assert_contiguous_slots(written_rows)


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), shards=24).isEmpty()
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "capacity": 100}):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), **kwargs)
