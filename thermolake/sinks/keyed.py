"""Parquet-backed tables with one row per key and support for upserts and deletes.

Use these when neither a database nor a table format with ``MERGE`` is available.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from thermolake.folders import Folder, PublishedPath
from thermolake.functions.times import HOUR_S, window_start
from thermolake.sinks.base import FolderSink, Sink

# Tiered compaction: every FAN_IN-th version compacts the last FAN_IN versions, every FAN_IN**2-th
# the last FAN_IN**2, and so on. Write amplification and directories per read grow logarithmically.
FAN_IN = 8

# Maximum number of time range predicates in a history table lookup.
MAX_TIME_FILTERS = 16

_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]


class VersionRange(NamedTuple):
    """An inclusive range of versions whose changes are stored in one directory."""

    first: int
    last: int

    @classmethod
    def from_name(cls, name: str) -> VersionRange:
        return cls(*map(int, name.removeprefix("versions=").split("-")))

    @property
    def name(self) -> str:
        return f"versions={self.first}-{self.last}"


class KeyedTable(FolderSink):
    """A merge-on-read table: writes store only changed rows; reads return the latest row per key.

    Each write atomically commits a numbered version, so an interrupted write leaves the table
    unchanged. Keys must be non-null, and concurrent writers are not supported. With
    ``compacts=False``, older versions are never compacted, which suits rarely updated keys.

    A job that derives its changes from the table itself should pass explicit versions, as in
    ``upsert(f(read(before=n)), version=n)``, so that retries after a failure are idempotent.
    """

    accepts_updates = True

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str] = ("id",),
        compacts: bool = True,
    ) -> None:
        super().__init__(folder, schema)
        self.key = list(key)
        self.compacts = compacts
        self._written: dict[VersionRange, PublishedPath] = {}

    def write(self, rows: DataFrame, batch: int) -> None:
        self.upsert(rows)

    def upsert(
        self, rows: DataFrame, version: int | None = None, delete: Column | bool = False
    ) -> None:
        """Upsert ``rows``, which must be unique by key; delete those matching ``delete``."""
        segments = self._stored()
        version = _resolve_write_version(version, segments)
        if version is None:
            return
        changes_df = self._stamp(rows, version, delete)
        compaction_span = _count_covered_versions(version) if self.compacts else 1
        to_compact = [
            segment for segment in segments if segment.last > version - compaction_span
        ]
        if to_compact:
            changes_df = self._newest_per_key(
                self._load_parts(to_compact).unionByName(changes_df)
            )
        if len(to_compact) == len(segments):
            self._commit(
                _drop_tombstones(changes_df), VersionRange(0, version), segments
            )
        else:
            first_version = to_compact[-1].first if to_compact else version
            self._commit(changes_df, VersionRange(first_version, version), segments)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        segments = self._stored()
        version = _resolve_write_version(version, segments)
        if version is not None:
            self._commit(
                self._stamp(rows, version, delete=False),
                VersionRange(0, version),
                segments,
            )

    def initialize(self, rows: DataFrame) -> None:
        """Seed a new table with ``rows``; leave an existing table unchanged."""
        self.replace(rows, version=0)

    def is_new(self, before: int | None = None) -> bool:
        return not self._stored(before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        The oldest segment holds most rows. It is not shuffled as long as the later changes are
        small enough for Spark to broadcast their keys.
        """
        segments = self._stored(before)
        rows = self._load_parts(segments[-1:])
        if len(segments) > 1:
            changes_df = self._load_parts(segments[:-1])
            latest_df = (
                self._newest_per_key(changes_df) if len(segments) > 2 else changes_df
            )
            rows = rows.join(changes_df, self.key, "left_anti").unionByName(
                _drop_tombstones(latest_df)
            )
        return rows.select(*self.schema.names)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``keys``, which contains some or all of the key columns."""
        segments = self._stored(before)
        rows = self._near(keys, segments)
        if segments:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        if len(segments) > 1:
            rows = _drop_tombstones(self._newest_per_key(rows))
        return rows.select(*self.schema.names)

    def superseded(self) -> list[str]:
        """Return directories that neither the current nor the previous snapshot references.

        A writer removes only the directories it created; a cleanup job may delete the rest.
        """
        current = self._stored()
        previous = self._stored(before=current[0].last) if current else []
        referenced_names = {segment.name for segment in current + previous}
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in referenced_names
        ]

    def _stored(self, before: int | None = None) -> list[VersionRange]:
        """Return the fewest segments (version directories) that form the snapshot, newest first."""
        segments = map(VersionRange.from_name, self.folder.names())
        active_segments = []
        for segment in sorted(segments, key=lambda segment: segment.last, reverse=True):
            if before is None or segment.last < before:
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _near(self, keys: DataFrame, segments: list[VersionRange]) -> DataFrame:
        """Load candidate rows, including every stored version of the rows matching ``keys``."""
        return self._load_parts(segments)

    def _load_parts(self, segments: list[VersionRange]) -> DataFrame:
        paths = [(self.folder / segment.name).path for segment in segments]
        return self._load(paths, StructType(self.schema.fields + _METADATA_FIELDS))

    def _stamp(self, rows: DataFrame, version: int, delete: Column | bool) -> DataFrame:
        return rows.select(
            *self.schema.names,
            F.lit(version).cast("bigint").alias("_version"),
            F.lit(delete).alias("_deleted"),
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        value_columns = (name for name in rows.columns if name not in self.key)
        latest_values = (
            F.max_by(name, "_version").alias(name) for name in value_columns
        )
        return rows.groupBy(*self.key).agg(*latest_values)

    def _commit(
        self, rows: DataFrame, segment: VersionRange, previous: list[VersionRange]
    ) -> None:
        """Commit a version and remove this writer's segments not used by the previous snapshot."""
        obsolete_segments = self._written.keys() - set(previous)
        self._written[segment] = self.folder.publish(
            segment.name, lambda staging_dir: self._save(rows, staging_dir)
        )
        for obsolete_segment in obsolete_segments:
            self._written.pop(obsolete_segment).remove()


class HistoryTable(KeyedTable):
    """A keyed table for time series, such as window results, with a ``time`` column in its key.

    History is never rewritten. Each version records the hours it contains, so lookups can prune
    versions by hour and skip unrelated time ranges within the remaining ones.
    """

    def __init__(
        self, folder: Folder, schema: str, key: Sequence[str], time: str
    ) -> None:
        super().__init__(folder, schema, key, compacts=False)
        self.time = time
        self._known_hours: dict[VersionRange, set[int]] = {}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, merging only hours in multiple versions to avoid shuffling the rest."""
        segments = self._stored(before)
        segments_per_hour = Counter(
            hour for segment in segments for hour in self._noted_hours(segment)
        )
        shared_hours = {hour for hour, count in segments_per_hour.items() if count > 1}
        if not shared_hours:
            return _drop_tombstones(self._load_parts(segments)).select(
                *self.schema.names
            )

        needs_merge = self._is_near(sorted(shared_hours)) | F.isnull(self.time)
        # Pin the snapshot version to exclude concurrent commits from a running job.
        merged_df = super().read(before=segments[0].last + 1).where(needs_merge)
        passthrough_segments = [
            segment for segment in segments if self._noted_hours(segment) - shared_hours
        ]
        passthrough_df = _drop_tombstones(self._load_parts(passthrough_segments)).where(
            ~needs_merge
        )
        return merged_df.unionByName(passthrough_df.select(*self.schema.names))

    def _save(self, rows: DataFrame, target: Folder) -> None:
        observation = Observation()
        hours = F.sort_array(F.collect_set(self._hour())).alias("hours")
        super()._save(
            rows.sortWithinPartitions(self.time).observe(observation, hours), target
        )
        (target / "_hours").write_text(json.dumps(observation.get["hours"]))

    def _near(self, keys: DataFrame, segments: list[VersionRange]) -> DataFrame:
        hours = self._hours_of(keys) if segments else []
        matching_segments = [
            segment
            for segment in segments
            if not self._noted_hours(segment).isdisjoint(hours)
        ]
        return self._load_parts(matching_segments).where(self._is_near(hours))

    def _is_near(self, hours: list[int]) -> Column:
        """Build a predicate from a bounded number of time ranges covering the sorted ``hours``."""
        in_range = F.lit(False)
        time_type = self.schema[self.time].dataType
        for first_hour, last_hour in _get_covering_hour_ranges(hours):
            start, end = (
                F.lit(epoch_s).cast(time_type)
                for epoch_s in (first_hour, last_hour + HOUR_S)
            )
            in_range |= (F.col(self.time) >= start) & (F.col(self.time) < end)
        return in_range

    def _noted_hours(self, segment: VersionRange) -> set[int]:
        if segment not in self._known_hours:
            metadata_path = self.folder / segment.name / "_hours"
            self._known_hours[segment] = set(json.loads(metadata_path.read_text()))
        return self._known_hours[segment]

    def _hours_of(self, rows: DataFrame) -> list[int]:
        """Collect the sorted distinct hours. The result grows with time span, not row count."""
        return sorted(
            hour for (hour,) in rows.select(self._hour()).distinct().collect()
        )

    def _hour(self) -> Column:
        return window_start(F.col(self.time).cast("bigint"), HOUR_S)


class DocumentTable(Sink):
    """A collection that holds one JSON document per id."""

    accepts_updates = True

    def __init__(self, folder: Folder, schema: str) -> None:
        self.schema = StructType.fromDDL(schema)
        self.documents = KeyedTable(folder, "id STRING, document STRING")

    def write(self, rows: DataFrame, batch: int) -> None:
        self.documents.upsert(
            rows.select("id", F.to_json(F.struct("*")).alias("document"))
        )

    def read(self) -> DataFrame:
        parsed_document = F.from_json("document", self.schema).alias("fields")
        return self.documents.read().select(parsed_document).select("fields.*")


def _get_covering_hour_ranges(hours: list[int]) -> list[tuple[int, int]]:
    """Split sorted ``hours`` at the widest gaps into up to MAX_TIME_FILTERS inclusive ranges."""
    gaps = [
        (left, right) for left, right in zip(hours, hours[1:]) if right - left > HOUR_S
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_FILTERS - 1]
    boundaries = sorted(
        [*hours[:1], *(hour for gap in widest_gaps for hour in gap), *hours[-1:]]
    )
    return list(zip(boundaries[::2], boundaries[1::2]))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("_deleted"))


def _resolve_write_version(
    version: int | None, segments: list[VersionRange]
) -> int | None:
    """Return ``version``, defaulting to the next version, or None if it is already committed."""
    next_version = segments[0].last + 1 if segments else 0
    if version is None:
        return next_version
    return version if version >= next_version else None


def _count_covered_versions(version: int) -> int:
    """Return the number of versions compacted into ``version``, including itself."""
    compaction_span = 1
    while (version + 1) % (compaction_span * FAN_IN) == 0:
        compaction_span *= FAN_IN
    return compaction_span
