import datetime
import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_IDS
from tests.building import create_df, collect_sorted
from thermolake.functions import columns, ids, text, times

IDS = sorted(
    {*EDGE_CASE_IDS, "sensor_1", "a..b.", "baaa", "aaaa", "a$1$", "a_\n", "x" * 280}
)


def utf16_units(value):
    return struct.unpack(
        f">{len(value.encode('utf-16-be')) // 2}H", value.encode("utf-16-be")
    )


def reference_hash(value, factor):
    hash_code = 0
    for code_unit in utf16_units(value):
        hash_code = 31 * hash_code + code_unit
    return (hash_code * factor - 1000 + 2**31) % 2**32 - 2**31


def reference_split_words(value, separator):
    tokens = value.split(separator)
    while value and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def plain_decimal(number):
    if number == 0 or 0.001 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    first, *rest = map(str, normalized.as_tuple().digits)
    return f"{'-' * (number < 0)}{first}.{''.join(rest) or '0'}E{normalized.adjusted()}"


@pytest.fixture
def sensors(spark):
    ids.register_id_functions(spark)
    return create_df(spark, "id STRING", [(sensor_id,) for sensor_id in IDS])


def test_format_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(0)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000))
    numbers = [
        21.0,
        -0.0,
        4e-4,
        0.001,
        9999999.999,
        1e7,
        1.25e7,
        2e23,
        1e23,
        2.82879384806159e17,
    ]
    numbers += filter(math.isfinite, random_doubles)
    df = create_df(spark, "n BIGINT, x DOUBLE", [(-1, None), *enumerate(numbers)])
    assert collect_sorted(df.select("n", text.format_decimal("x"))) == [
        (-1, None),
        *enumerate(map(plain_decimal, numbers)),
    ]


@pytest.mark.parametrize("factor", [666, -(2**31), 2**31 - 1])
def test_id_hash_wraps_to_32_bits_in_column_api_and_sql(spark, sensors, factor):
    expected = [(sensor_id, reference_hash(sensor_id, factor)) for sensor_id in IDS]
    sql_df = spark.sql(
        "SELECT id, id_hash(id, :f) FROM {sensors}", {"f": factor}, sensors=sensors
    )
    assert (
        collect_sorted(sensors.select("id", ids.id_hash("id", factor).alias("code")))
        == expected
    )
    assert collect_sorted(sql_df) == expected


def test_scalar_functions_are_registered_with_default_arguments(spark, sensors):
    query = "SELECT id_hash(''), id_hash('sensor_1'), id_hash(NULL), id_tagged('s1')"
    assert collect_sorted(spark.sql(query)) == [
        (-1000, -1244966384, None, "s1大力出奇迹！")
    ]
    assert collect_sorted(
        sensors.select("id", ids.id_tagged("id").alias("tagged"))
    ) == [(sensor_id, sensor_id + ids.TAG_SUFFIX) for sensor_id in IDS]


@pytest.mark.parametrize("separator", ["_", ".", "aa", "\\", "'", "$", "🧊"])
def test_split_words_drops_only_trailing_empty_tokens(spark, sensors, separator):
    tokens_df = sensors.select("id", ids.split_words("id", separator).alias("words"))
    assert collect_sorted(tokens_df) == [
        (sensor_id, reference_split_words(sensor_id, separator)) for sensor_id in IDS
    ]

    query = "SELECT * FROM {sensors}, LATERAL id_words(id, :separator)"
    assert collect_sorted(
        spark.sql(query, {"separator": separator}, sensors=sensors)
    ) == sorted(
        (sensor_id, token, len(utf16_units(token)))
        for sensor_id in IDS
        for token in reference_split_words(sensor_id, separator)
    )


def test_utf16_length_counts_surrogate_pairs_as_two_units(sensors):
    lengths_df = sensors.select("id", ids.utf16_length("id").alias("units"))
    assert collect_sorted(lengths_df) == [
        (sensor_id, len(utf16_units(sensor_id))) for sensor_id in IDS
    ]


def test_quote_sql_string_round_trips_special_characters(spark):
    values = [*IDS, "' OR '1' = '1", "${spark.app.name}", "\\u0041", "\\'"]
    literals = F.array(*(F.expr(columns.quote_sql_string(value)) for value in values))
    assert spark.range(1).select(literals).first()[0] == values


def test_time_buckets_round_down_before_and_after_epoch(spark):
    seconds = [-57601, -28801, -28800, -15, -1, 0, 14, 57599, 57600]
    buckets_df = create_df(spark, "s BIGINT", [(s,) for s in seconds]).select(
        "s",
        times.window_start("s", 15).alias("start"),
        times.window_end("s", 15).alias("end"),
        F.unix_seconds(times.hour_start(F.timestamp_seconds("s"))).alias("hour"),
        times.local_day("s").alias("day"),
    )
    local_tz = datetime.timezone(datetime.timedelta(hours=8))
    days = [datetime.datetime.fromtimestamp(s, local_tz).date() for s in seconds]
    assert collect_sorted(buckets_df) == [
        (s, s - s % 15, s - s % 15 + 15, s - s % 3600, day)
        for s, day in zip(seconds, days)
    ]
    assert all(
        0 <= s - times.local_day_start_s(day) < times.DAY_S
        for s, day in zip(seconds, days)
    )
