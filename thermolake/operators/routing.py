"""Filter, split, union and label rows. All operators also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
HIGH_THRESHOLD_DEGREES = 30.0

Resource = TypeVar("Resource")


def filter_by_id(readings: DataFrame, sensor_id: str) -> DataFrame:
    """Return the rows whose id equals ``sensor_id``."""
    return readings.where(F.col("id") == sensor_id)


def filter_by_id_prefix(readings: DataFrame, prefix: str) -> DataFrame:
    """Return the rows whose id starts with ``prefix``."""
    return readings.where(F.col("id").startswith(prefix))


def tag_by_temperature(
    df: DataFrame, threshold: float = HIGH_THRESHOLD_DEGREES
) -> DataFrame:
    """Add a ``tag`` column: high above ``threshold``, otherwise low (including null and NaN)."""
    is_high = (F.col("temperature") > threshold) & ~F.isnan("temperature")
    return df.withColumn("tag", F.when(is_high, HIGH).otherwise(LOW))


def filter_by_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Return the rows whose tag is in ``tags``."""
    return tagged.where(F.col("tag").isin(*tags))


def union_labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, prepending ``label_col`` to identify each row's source.

    The schemas may differ; missing columns are filled with null.
    """
    labelled = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def build_status_feed(
    df: DataFrame, threshold: float = HIGH_THRESHOLD_DEGREES
) -> DataFrame:
    """Label high rows ``warning`` and low rows ``healthy``; only warnings keep a temperature."""
    tagged = tag_by_temperature(df, threshold)
    dfs_by_status = {
        "warning": filter_by_tags(tagged, HIGH).select("seq", "id", "temperature"),
        "healthy": filter_by_tags(tagged, LOW).select("seq", "id"),
    }
    return union_labelled("status", dfs_by_status).select(
        "seq", "id", "temperature", "status"
    )


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], AbstractContextManager[Resource]],
    transform: Callable[[Resource, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Transform Arrow batches using a managed resource, such as a connection.

    The resource is opened once per partition and closed afterwards, even if ``transform`` fails.
    """

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with open_resource() as resource:
            for batch in batches:
                yield transform(resource, batch)

    return df.mapInArrow(transform_partition, schema)


def label_readings(
    df: DataFrame,
    open_suffix: Callable[[], AbstractContextManager[str]] = lambda: nullcontext(
        "temperature"
    ),
) -> DataFrame:
    """Label each row with its id and a suffix supplied by the caller's resource."""

    def label_batch(suffix: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["id"]
        labels = pc.binary_join_element_wise(
            ids, pa.scalar(suffix, ids.type), pa.scalar(" ", ids.type)
        )
        return pa.record_batch({"seq": batch["seq"], "label": labels})

    schema = "seq BIGINT, label STRING"
    return map_with_resource(df.select("seq", "id"), open_suffix, label_batch, schema)
