"""Parsing and validation of delimited text records: ID, epoch seconds and temperature.

Quotes are treated as literal characters and extra fields are ignored. Spark's CSV reader is too
lenient here: it accepts ``NaN``, ``21.5f`` and padded timestamps, and reads an empty ID as null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import prevent_inlining, is_finite

TAB = "\t"
COMMA = ","
OK = "ok"

RECORD_COLUMNS = ("id", "epoch_s", "temperature")

# A timestamp has an optional sign and up to ten digits. A temperature may also have an exponent.
_TIMESTAMP_PATTERN = r"[+-]?+[0-9]{1,10}+"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


class _RecordParser:
    """Builds column expressions that parse and validate a raw record.

    A single regex validates the whole record, and fields are extracted as substrings. This is
    faster than splitting and lets a filter on the ID run before any parsing.
    """

    def __init__(self, column: str, delimiter: str) -> None:
        self.text = F.col(column)
        self._delimiter = delimiter
        self._separator = re.escape(delimiter)
        self._any_field = f"(?>.*?{self._separator})"
        self._id_and_timestamp = (
            f"{self._any_field}{_TIMESTAMP_PATTERN}{self._separator}"
        )

    def field(self, position: int) -> Column:
        prefix = F.substring_index(self.text, self._delimiter, position)
        return (
            F.substring_index(prefix, self._delimiter, -1) if position > 1 else prefix
        )

    def temperature(self) -> Column:
        """Parse the third field as a double, or null if any of the three fields is malformed."""
        padding = rf"(?:(?!{self._separator})\s)*+"
        temperature_pattern = (
            rf"{padding}{_DECIMAL_PATTERN}{padding}(?:{self._separator}|\z)"
        )
        is_well_formed = self._begins_with(self._id_and_timestamp + temperature_pattern)
        return F.when(is_well_formed, self.field(3).try_cast("double"))

    def fault(self) -> Column:
        """Return the error code of the first validation rule that a malformed record fails."""
        return (
            F.when(self.text.isNull(), "no_payload")
            .when(~self._begins_with(self._any_field * 2), "too_few_fields")
            .when(~self._begins_with(self._id_and_timestamp), "bad_timestamp")
            .otherwise("bad_temperature")
        )

    def _begins_with(self, pattern: str) -> Column:
        return self.text.rlike(rf"(?s)\A{pattern}")


def validate_records(df: DataFrame, column: str, delimiter: str) -> DataFrame:
    """Add a validation ``status`` and the three parsed fields, which are null unless it is ``ok``.

    For a malformed record, the status identifies the first validation rule that failed.
    """
    parser = _RecordParser(column, delimiter)
    is_valid = is_finite("temperature")
    return _with_fields(df, parser).select(
        *df.columns,
        F.when(is_valid, OK).otherwise(parser.fault()).alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in RECORD_COLUMNS),
    )


def is_valid_record() -> Column:
    """Return a predicate matching records that passed :func:`validate_records`."""
    return F.col("status") == OK


def parse_readings(df: DataFrame, column: str, delimiter: str) -> DataFrame:
    """Replace the text ``column`` with the three parsed fields, dropping malformed records."""
    parsed_df = _with_fields(df, _RecordParser(column, delimiter))
    return parsed_df.where(is_finite("temperature")).drop(column)


def parse_line_readings(lines_df: DataFrame) -> DataFrame:
    """Parse readings from the tab-separated lines of gateway files."""
    return parse_readings(lines_df.select("seq", "line"), "line", TAB)


def parse_message_readings(messages_df: DataFrame, delimiter: str = COMMA) -> DataFrame:
    """Parse readings from topic message payloads, preserving ``arrived_at``."""
    return parse_readings(messages_df, "payload", delimiter)


def ticks_to_readings(ticks_df: DataFrame) -> DataFrame:
    """Convert polled ticks to readings, flooring epoch milliseconds to seconds."""
    seconds = F.expr("epoch_ms div 1000 - int(epoch_ms % 1000 < 0)")
    return ticks_df.select("seq", "id", seconds.alias("epoch_s"), "temperature")


def _with_fields(df: DataFrame, parser: _RecordParser) -> DataFrame:
    return df.select(
        "*",
        parser.field(1).alias("id"),
        parser.field(2).try_cast("bigint").alias("epoch_s"),
        prevent_inlining(parser.temperature()).alias("temperature"),
    )
