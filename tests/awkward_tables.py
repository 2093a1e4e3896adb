"""Generators for small test tables covering edge cases. All rows are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from tests.building import write_rows
from thermolake.sources import tables

# Near-identical ids, delimiters, quotes, non-BMP characters, and ids around the length limit.
EDGE_CASE_IDS = [
    *(
        "s1",
        "s1",
        "s1",
        "s1 ",
        " s1",
        "S1",
        "s10",
        "",
        "_",
        "__",
        "_a__b_",
        "a_a",
        "#x",
    ),
    *("café", "café", "温室_探头", "🌡_🧊", 'q;"uo"te', "back\\slash\\", "it's", "a,b"),
    *("🧊" * 32, "x" * 33),
]

# Values on both sides of the alert thresholds, including ties, signed zeros and fault codes.
TEMPERATURES = [
    -127.0,
    -10.0,
    -5.5,
    -0.0,
    0.0,
    10.0,
    19.9,
    20.0,
    29.99,
    30.0,
    30.01,
    40.0,
    85.0,
]

# Unusual but valid number formats.
PARSABLE_NUMBERS = [
    "+21.5",
    " 7 ",
    ".5",
    "5.",
    "4e-4",
    "1.25E+7",
    "0.001",
    "9999999.5",
    "1e-320",
    "-0",
]

# Deliberately malformed records; "|" is a placeholder for the delimiter.
MALFORMED = [
    *("", "|", "||", "id|timestamp|temperature", "# comment", "s1|1741572000", "s1||1"),
    *(
        "s1| 1741572000|1",
        "s1|1741572000.5|1",
        "s1|17415720000|1",
        "s1|١٢|1",
        "s1|1|",
        "s1|1|.",
    ),
    *(
        "s1|1|NaN",
        "s1|1|Infinity",
        "s1|1|1e999",
        "s1|1|21.5f",
        "s1|1|0x1p3",
        "s1|1| 21",
    ),
]

TEXTS = ["", "", " ", "aA a", "é é", "🌡🌡\t温　度​", "a b  a\x0bb", "a" * 700]


class Sample(NamedTuple):
    seq: int
    id: str
    epoch_s: int
    temperature: float
    arrived_us: int


def write_edge_case_tables(folder: Path, seed: int = 1, num_rows: int = 600) -> None:
    rng = random.Random(seed)
    rows_by_table = {
        tables.READINGS: _generate_readings(rng, num_rows),
        tables.LINES: _generate_lines(rng, num_rows),
        tables.MESSAGES: _generate_messages(rng, num_rows),
        tables.TICKS: [
            (
                row.seq,
                row.id,
                row.epoch_s * 1000 + rng.choice([0, 1, 999]),
                row.temperature,
            )
            for row in _feed(rng, num_rows // 4)
        ],
        tables.STORED_TEMPERATURES: [
            ("s1", 1.0),
            ("S1", None),
            ("retired", 2.5),
            ("blank", None),
        ],
        tables.STORED_COUNTS: [("s1", 3_000_000_000), ("", 1), ("retired", 7)],
        tables.TEXT_LINES: [
            (7 * n - 90, rng.choice(TEXTS)) for n in range(num_rows // 10)
        ],
        tables.DOCUMENTS: list(enumerate([None, "a\r\nb\fa, a", *TEXTS, *TEXTS])),
    }
    for table, rows in rows_by_table.items():
        shuffled = rng.sample(rows, len(rows))
        write_rows(folder / f"{table.name}.parquet", table.schema, shuffled)


def write_empty_tables(folder: Path) -> None:
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_rows(folder / f"{table.name}.parquet", table.schema, [])


def _feed(rng: random.Random, num_rows: int) -> Iterator[Sample]:
    """Yield out-of-order samples skewed towards one sensor; ``seq`` and event time cross zero.

    Every seventh row has its arrival timestamp backdated by 12 seconds.
    """
    seq = -(2**33) * num_rows // 8
    clock_s = -num_rows
    arrived_us = 1_741_572_000_000_000
    temperatures: dict[str, float] = {}
    for index in range(num_rows):
        seq += rng.choice([1, 2, 2**33])
        clock_s += rng.choice([0] * 12 + [1] * 12 + [2, 3, 5, 10, 29, 30, 31, 60, 61])
        arrived_us += rng.choice(
            [0, 0, 1, 500_000, 500_000, 2_500_000] * 8 + [20_000_000_000]
        )
        sensor = rng.choice(
            ["sensor_1", "sensor_1", "stuck", *rng.choices(EDGE_CASE_IDS, k=2)]
        )
        lag_s = rng.choice([0] * 30 + [1, 2, 3, 4, 15, 20, 40, 63, 64, 70, 80, 4000])
        if rng.random() < 0.3:
            temperatures[sensor] = rng.choice(TEMPERATURES)
        else:
            temperatures[sensor] = temperatures.get(sensor, 29.0) + rng.choice(
                [0.5, 0.5, 0.5, 0.0, -0.25]
            )
        epoch_s = 5 if sensor == "stuck" else clock_s - lag_s
        reported_arrival_us = arrived_us - 12_000_000 * (index % 7 == 0)
        yield Sample(seq, sensor, epoch_s, temperatures[sensor], reported_arrival_us)


def _generate_readings(rng: random.Random, num_rows: int) -> list[tuple]:
    overrides = [
        *({"id": None}, {"epoch_s": None}, {"epoch_s": 10**10}, {"epoch_s": -(2**63)}),
        *({"temperature": value} for value in (None, math.nan, math.inf, -math.inf)),
        *({"epoch_s": -9_999_999_999}, {"id": "once", "temperature": -3.0}),
    ]
    rows = list(_feed(rng, num_rows))
    for index, override in zip(rng.sample(range(num_rows), len(overrides)), overrides):
        rows[index] = rows[index]._replace(**override)
    return rows


def _generate_record(
    rng: random.Random, row: Sample, delimiter: str, error_rate: float
) -> str:
    if rng.random() < error_rate:
        return rng.choice(MALFORMED).replace("|", delimiter)
    fields = [row.id, str(row.epoch_s), repr(row.temperature)]
    if rng.random() < 0.1:
        fields[1:] = [
            f"{row.epoch_s:+011d}",
            rng.choice(PARSABLE_NUMBERS),
            "extra",
            '"',
        ]
    return delimiter.join(fields)


def _generate_lines(rng: random.Random, num_rows: int) -> list[tuple]:
    rows = []
    line_counts = {"clean.txt": 0, "Clean.txt": 0, "faulty.txt": 0, "": 0}
    for row in _feed(rng, num_rows):
        name = rng.choice(list(line_counts))
        line_counts[name] += 1
        error_rate = 0.0 if name == "clean.txt" else 0.15
        rows.append(
            (
                row.seq,
                name,
                line_counts[name],
                _generate_record(rng, row, "\t", error_rate),
            )
        )
    return rows


def _generate_messages(rng: random.Random, num_rows: int) -> list[tuple]:
    rows = []
    for row in _feed(rng, num_rows):
        payload = _generate_record(rng, row, rng.choice(",,,,,,\t"), 0.08)
        payload = rng.choice([payload] * 20 + [payload + "\r\n", None])
        rows += [(row.seq, row.arrived_us, payload)] * rng.choice([1] * 10 + [2, 3])
    return rows
