"""Tests for measurement version history, with and without slicing."""

import random
from itertools import groupby

import pytest

from tests.building import create_df, collect_sorted, typed
from thermolake import settings
from thermolake.operators.versions import VERSION_SCHEMA, build_version_history
from thermolake.sources.tables import READING_SCHEMA
from thermolake.streaming.history import CorrectedHistory

COLUMNS = [column.split()[0] for column in VERSION_SCHEMA.split(",")]


@pytest.mark.parametrize("rows_per_slice", [1, 7, 1000])
def test_readings_with_same_timestamp_continue_from_current_version(
    spark, configure, rows_per_slice
):
    configure(settings.MIN_ROWS_PER_SLICE_KEY, rows_per_slice)
    rng = random.Random(0)
    same_time_rows = [
        (seq, "a", 5, rng.choice([1.0, 1.0, 1.0, 2.0])) for seq in range(1, 90)
    ]
    same_time_rows = sorted(same_time_rows + same_time_rows[::4])
    current_df = create_df(spark, VERSION_SCHEMA, [(0, "a", 5, 1.0, 3, 2, None)])
    readings_df = create_df(
        spark, READING_SCHEMA, [*same_time_rows, (90, "", 5, 1.0), (91, "a", 6, 1.0)]
    )

    received_rows = [(0, "a", 5, 1.0)] * 3 + same_time_rows
    runs = [
        list(run) for _, run in groupby(received_rows, key=lambda reading: reading[3])
    ]
    next_seqs = [*(run[0][0] for run in runs[1:]), None]
    expected = [
        (*run[0], 3 + n, len(run) - 1, next_seqs[n]) for n, run in enumerate(runs)
    ]
    expected += [(90, "", 5, 1.0, 1, 0, None), (91, "a", 6, 1.0, 1, 0, None)]
    assert (
        collect_sorted(
            build_version_history(readings_df, current_df, lambda df: df), *COLUMNS
        )
        == expected
    )


def test_only_versions_of_sliced_measurements_are_persisted(spark, tiny_slices):
    persisted_ids = []

    def persist_spy(df):
        persisted_ids.extend(collect_sorted(df, "id"))
        return df

    same_time_rows = [(seq, "stuck", 0, float(seq)) for seq in range(10)]
    distinct_time_rows = [(seq, "steady", seq, 1.0) for seq in range(10, 30)]
    readings_df = create_df(spark, READING_SCHEMA, same_time_rows + distinct_time_rows)
    assert (
        build_version_history(
            readings_df, create_df(spark, VERSION_SCHEMA, []), persist_spy
        ).count()
        == 30
    )
    assert persisted_ids == [("stuck",)] * 10


def test_history_skips_invalid_rows_and_counts_duplicates_as_resends(deploy):
    job = deploy(CorrectedHistory)
    job.run(typed(1, (None, 5, 1.0), ("a", None, 1.0), ("a", 5, None)))
    assert job.read("history") == []
    job.run(typed(4, ("", 5, 1.0), ("", 5, 2.0)) * 2)
    job.run(typed(6, ("", 5, 2.0), ("", 5, float("nan"))), final=True)
    assert job.read("history") == [
        (4, "", 5, 1.0, 1, 1, 5),
        (5, "", 5, 2.0, 2, 2, None),
    ]
