import math
import re

from tests.awkward_tables import MALFORMED, PARSABLE_NUMBERS
from tests.building import create_df, collect_sorted
from thermolake.sources.records import (
    COMMA,
    TAB,
    validate_records,
    parse_readings,
    ticks_to_readings,
)
from thermolake.sources.tables import (
    READING_SCHEMA,
    TEXT_LINES,
    TICKS,
    filter_valid_readings,
)


def reference_validate_record(text, delimiter):
    """Validate one record in plain Python and return (status, id, epoch_s, temperature)."""
    if text is None:
        return "no_payload", None, None, None
    fields = text.split(delimiter)
    if len(fields) < 3:
        return "too_few_fields", None, None, None
    if not re.fullmatch(r"[+-]?[0-9]{1,10}", fields[1]):
        return "bad_timestamp", None, None, None
    temperature = fields[2].strip(" \t\n\v\f\r")
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", temperature
    )
    if not is_decimal or not math.isfinite(float(temperature)):
        return "bad_temperature", None, None, None
    return "ok", fields[0], int(fields[1]), float(temperature)


def test_record_validation_matches_python_reference(spark):
    # Deliberately malformed test data; "|" is a placeholder for the delimiter.
    templates = [
        *MALFORMED,
        *(f"s1|-0000000007|{number}" for number in PARSABLE_NUMBERS),
        *(
            "|+1|2|",
            '"a|1|2"',
            "a|1\n|2",
            "a|1|2\r\n",
            "a|1|\x0b2\f",
            "a|1|2\x00",
            "a|1|2e",
        ),
        *(
            "a|1|" + "9" * 20_000,
            "a|1|" + "1" * 20_000 + "x",
            "a|9999999999|0." + "3" * 20_000,
        ),
    ]
    for delimiter in (TAB, COMMA, "|", "::"):
        lines = [None, *(template.replace("|", delimiter) for template in templates)]
        records_df = create_df(spark, TEXT_LINES.schema, list(enumerate(lines)))
        expected = [
            (seq, *reference_validate_record(line, delimiter))
            for seq, line in enumerate(lines)
        ]

        assert (
            collect_sorted(validate_records(records_df, "line", delimiter).drop("line"))
            == expected
        )
        assert collect_sorted(parse_readings(records_df, "line", delimiter)) == [
            (seq, *fields) for seq, status, *fields in expected if status == "ok"
        ]


def test_valid_readings_require_id_in_range_timestamp_and_finite_temperature(spark):
    valid_rows = [(1, "", 9_999_999_999, 0.0), (2, "a", -9_999_999_999, -1e308)]
    invalid_rows = [
        *(
            (3, None, 1, 1.0),
            (4, "a", None, 1.0),
            (5, "a", 10**10, 1.0),
            (6, "a", -(2**63), 1.0),
        ),
        *((7, "a", 1, value) for value in (None, math.nan, math.inf, -math.inf)),
    ]
    assert (
        collect_sorted(
            filter_valid_readings(
                create_df(spark, READING_SCHEMA, valid_rows + invalid_rows)
            )
        )
        == valid_rows
    )


def test_tick_milliseconds_are_floored_to_seconds(spark):
    timestamps_ms = [-1001, -1000, -1, 0, 999, 1000, 2**63 - 1]
    ticks_df = create_df(
        spark, TICKS.schema, [(ms, "a", ms, 1.0) for ms in timestamps_ms]
    )
    assert collect_sorted(ticks_to_readings(ticks_df), "seq", "epoch_s") == [
        (ms, ms // 1000) for ms in timestamps_ms
    ]
