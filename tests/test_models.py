"""Compare results that cannot be expressed in SQL against brute-force reference implementations."""

import bisect
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.building import create_df, collect_sorted
from thermolake import settings
from thermolake.operators import baselines, clusters, forecast, sketches
from thermolake.operators.smoothing import smoothed
from thermolake.operators.timeline import in_event_order
from thermolake.plans import backfills, fleet, lateness, typed_feeds
from thermolake.sources.tables import READINGS, stored_readings

DAY_US = 86_400_000_000


@pytest.fixture(params=["stored_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_series_by_sensor(readings_df):
    """Return each sensor's [epoch_s, seq, temperature, arrival_us] rows in event-time order."""
    by_sensor = defaultdict(list)
    columns = ("id", "epoch_s", "seq", "temperature", "unix_micros(arrived_at)")
    for sensor, *reading in collect_sorted(readings_df, *columns):
        by_sensor[sensor].append(reading)
    return by_sensor


def temperatures(readings_df):
    return {
        sensor: np.array([row[2] for row in rows])
        for sensor, rows in group_series_by_sensor(readings_df).items()
    }


def create_readings_df(spark, values_by_sensor, arrival_step_us=0):
    pairs = [
        (sensor, value)
        for sensor, values in values_by_sensor.items()
        for value in values
    ]
    rows = [
        (n, sensor, n, value, n * arrival_step_us)
        for n, (sensor, value) in enumerate(pairs)
    ]
    return create_df(spark, READINGS.schema, rows)


def assert_smoothed(result_df, readings_df, alpha):
    expected = {}
    for rows in group_series_by_sensor(readings_df).values():
        ewma = rows[0][2]
        for _, seq, temperature, _ in rows:
            expected[seq] = ewma = (1 - alpha) * ewma + alpha * temperature
    actual = collect_sorted(result_df, "seq", "smoothed")
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_smoothing_continues_across_slices_and_arrow_batches(
    spark, data_dir, tiny_slices, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    result_df = backfills.smoothed_temperature(spark, data_dir)
    assert_smoothed(result_df, stored_readings(spark, data_dir), 0.2)


def test_smoothing_propagates_extreme_spike_across_hundreds_of_readings(
    spark, tiny_slices
):
    readings_df = create_readings_df(
        spark, {"a": [1.0, 1e200] + [1.0] * 900, "b": [3.0]}
    )
    assert_smoothed(smoothed(in_event_order(readings_df), 0.5), readings_df, 0.5)


def assert_clipped(result_df, readings_df):
    expected = []
    for sensor, values in sorted(temperatures(readings_df).items()):
        inliers = values
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
        baseline = pytest.approx(inliers.mean(), rel=1e-12, abs=1e-9)
        counts = (len(inliers), len(values) - len(inliers))
        expected.append((sensor, *counts, baseline, min(inliers), max(inliers)))
    assert any(outlier_count for _, _, outlier_count, *_ in expected)
    assert collect_sorted(result_df) == expected


def test_clipped_baselines(spark, data_dir):
    assert_clipped(
        fleet.clipped_baseline(spark, data_dir), stored_readings(spark, data_dir)
    )


def test_clipped_baselines_match_reference_when_histogram_exceeds_task_limit(spark):
    rng = random.Random(0)
    values = {
        "layered": [rng.uniform(19, 21) for _ in range(100)] + [30.0, 300.0, 3e15],
        "offset": [1e9 + rng.uniform(0, 0.01) for _ in range(50)] + [1e9 + 1],
        "even": [float(n) for n in range(10)],
        "stuck": [20.1] * 200 + [1e3, 1e5, 1e7, 1e9, 1e17],
        "narrow": [20.0] * 30 + [85.0],
    }
    readings_df = create_readings_df(spark, values)
    assert_clipped(
        baselines.compute_clipped_baselines(readings_df, max_values_in_task=5),
        readings_df,
    )


def assert_clustered(result_df, readings_df):
    rows = collect_sorted(result_df)
    assert [row[:3] for row in rows] == [
        (
            sensor,
            pytest.approx(values.mean(), abs=1e-9),
            pytest.approx(values.std(), abs=1e-9),
        )
        for sensor, values in sorted(temperatures(readings_df).items())
    ]
    labeled_centroids = sorted({(row[3], row[4:]) for row in rows})
    centroids = [centroid for _, centroid in labeled_centroids]
    assert labeled_centroids == list(enumerate(sorted(centroids), start=1))
    assert len(centroids) == min(4, len({row[1:3] for row in rows}))
    for cluster_id, centroid in labeled_centroids:
        members = [row[1:3] for row in rows if row[3] == cluster_id]
        assert math.dist(centroid, np.mean(members, axis=0)) <= 0.02
        for point in members:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, c) for c in centroids) + 1e-9
            )


def test_sensor_clusters(spark, data_dir):
    assert_clustered(
        fleet.sensor_clusters(spark, data_dir), stored_readings(spark, data_dir)
    )


@pytest.mark.parametrize(
    "levels", [[], [0.1] * 9, [1.0, 2.0], [0.1] * 500 + [0.11, 0.12, 1e6, 2e6]]
)
def test_clustering_handles_few_or_duplicate_points(spark, levels):
    readings_df = create_readings_df(
        spark, {str(n): [level] for n, level in enumerate(levels)}
    )
    assert_clustered(clusters.cluster_sensors(readings_df), readings_df)


def test_next_temperature_model_matches_least_squares(spark, data_dir, tiny_slices):
    by_sensor = group_series_by_sensor(stored_readings(spark, data_dir))
    max_arrival_us = max(row[3] for rows in by_sensor.values() for row in rows)
    train, test = [], []
    for rows in by_sensor.values():
        for n in range(3, len(rows)):
            lags = [row[2] for row in rows[n - 3 : n]]
            examples = test if max_arrival_us - rows[n][3] < DAY_US else train
            examples.append([1.0, lags[-1], np.mean(lags), rows[n][2]])
    train, test = np.array(train), np.array(test)
    weights = np.linalg.lstsq(train[:, :3], train[:, 3], rcond=None)[0]
    predictions = (test[:, :3] @ weights, test[:, 1])
    rmses = [
        np.sqrt(np.mean((prediction - test[:, 3]) ** 2)) for prediction in predictions
    ]

    assert collect_sorted(fleet.next_temperature_model(spark, data_dir)) == [
        pytest.approx((len(train), len(test), *weights, *rmses), abs=1e-8)
    ]


@pytest.mark.parametrize(
    ("values", "counts", "naive_rmse"),
    [
        ([], (0, 0), None),
        ([1.0, 5.0, 2.0], (0, 0), None),
        ([1.0, 5.0, 2.0, 4.0], (0, 1), 2.0),
        ([1.0, 5.0, 2.0, 4.0, 9.0, 6.0], (2, 1), 3.0),
        ([20.1] * 40, (36, 1), 0.0),
        ([20 + n / 10 for n in range(40)], (36, 1), 0.1),
        ([20.1, 23.7] * 20, (36, 1), 3.6),
    ],
)
def test_coefficients_are_null_without_unique_fit(spark, values, counts, naive_rmse):
    model_df = forecast.next_temperature_model(
        create_readings_df(spark, {"a": values}, DAY_US)
    )
    assert collect_sorted(model_df) == [
        (*counts, None, None, None, None, pytest.approx(naive_rmse))
    ]


def assert_quantiles(rows, values_by_group, probabilities):
    assert [row[:2] for row in rows] == sorted(
        (g, len(v)) for g, v in values_by_group.items()
    )
    for group, count, *estimates in rows:
        sorted_values = sorted(values_by_group[group])
        rank_tolerance = 0.001 * count + 1
        assert estimates == sorted(estimates)
        for estimate, probability in zip(estimates, probabilities):
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_temperature_quantiles(spark, data_dir):
    rows = collect_sorted(fleet.approx_temperature_quantiles(spark, data_dir))
    assert_quantiles(
        rows, temperatures(stored_readings(spark, data_dir)), (0.5, 0.95, 0.99)
    )


@pytest.mark.parametrize(
    ("partitions", "shuffle_partitions"), [(60, 8), (500, 8), (500, 1000)]
)
def test_quantiles_stay_accurate_across_many_partitions(
    spark, configure, partitions, shuffle_partitions
):
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    range_df = spark.range(300_000, numPartitions=partitions)
    readings_df = range_df.selectExpr("'a' AS id", "sqrt(id) AS temperature")
    rows = collect_sorted(sketches.estimate_temperature_quantiles(readings_df))
    assert_quantiles(rows, {"a": np.sqrt(np.arange(300_000))}, (0.5, 0.95, 0.99))


def test_delay_quantiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    readings_df = stored_readings(spark, data_dir)
    for epoch_s, arrived_s in collect_sorted(
        readings_df, "epoch_s", "bigint(arrived_at)"
    ):
        delays_by_hour[arrived_s - arrived_s % 3600].append(arrived_s - epoch_s)
    result_df = lateness.approx_delay_quantiles(spark, data_dir)
    hourly_rows = collect_sorted(
        result_df, "bigint(hour_start)", *result_df.columns[1:]
    )
    assert_quantiles(hourly_rows, delays_by_hour, (0.5, 0.9, 0.99))


def test_active_sensors_across_restarts(spark, data_dir, configure):
    configure(settings.MIN_DELIVERIES_KEY, 2)
    sensors_by_hour = defaultdict(list)
    for sensor, arrived_s in collect_sorted(
        READINGS.read(spark, data_dir), "id", "bigint(arrived_at)"
    ):
        if sensor is not None:
            sensors_by_hour[arrived_s - arrived_s % 3600].append(sensor)
    result_df = typed_feeds.approx_active_sensors_stream(spark, data_dir)
    assert collect_sorted(
        result_df, "bigint(hour_start)", "row_count", "sensor_estimate"
    ) == [
        (hour, len(sensors), pytest.approx(len(set(sensors)), rel=0.05))
        for hour, sensors in sorted(sensors_by_hour.items())
    ]


def assert_heavy_hitters(result_df, input_df):
    counts = Counter(
        dict(input_df.where("id IS NOT NULL").groupBy("id").count().collect())
    )
    estimates = dict(collect_sorted(result_df))
    total = counts.total()
    assert {
        sensor for sensor, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for sensor, estimate in estimates.items():
        assert counts[sensor] >= 0.005 * total
        assert abs(estimate - counts[sensor]) <= 0.005 * total


def test_busiest_sensors(spark, data_dir):
    assert_heavy_hitters(
        fleet.approx_busiest_sensors(spark, data_dir), READINGS.read(spark, data_dir)
    )


@pytest.mark.parametrize("size", [0, 100_000])
def test_busiest_sensors_with_more_ids_than_sketch_counters(spark, configure, size):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 1 THEN 'quiet' ELSE string(id) END"
    input_df = spark.range(size, numPartitions=4).selectExpr(f"{id_expr} AS id")
    assert_heavy_hitters(sketches.estimate_busiest_sensors(input_df), input_df)
