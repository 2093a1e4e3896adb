"""Data quality metrics for typed rows, including invalid rows that all other operators skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.functions.columns import is_finite, null_as_false
from thermolake.sources.tables import has_valid_timestamp


def summarize_reading_faults(df: DataFrame) -> DataFrame:
    """Count rows and invalid values per id (including null), and flag stuck sensors.

    A sensor is stuck if it has sent at least two finite temperatures and all of them are equal.
    """
    temperature = F.when(is_finite("temperature"), F.col("temperature"))
    is_constant = F.min(temperature) == F.max(temperature)
    return df.groupBy("id").agg(
        F.count("*").alias("row_count"),
        F.count_if(~null_as_false(has_valid_timestamp())).alias("bad_timestamp_count"),
        F.count_if(temperature.isNull()).alias("bad_temperature_count"),
        ((F.count(temperature) > 1) & is_constant).alias("is_stuck"),
    )
