"""Versioned Parquet tables with incremental, idempotent loads.

A load writes only its changed rows to a new folder, then commits a small JSON manifest listing the
table's folders. Readers resolve the manifest and take the latest row per key, so they never see a
partial load, and a load recorded in a manifest is not applied again. Every eight folders of one
generation are compacted into one folder of the next, which keeps the manifest small.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemill.functions.values import isin_integers
from hazemill.operators.groups import first_per_key, resolve_repeats, semi_join_on_keys
from hazemill.session import max_group_rows
from hazemill.sources import files
from hazemill.sources.tables import empty_dataframe

_FOLDERS_PER_MERGE = 8


class LoadId(NamedTuple):
    """Identifies a write to a table by its writer and that writer's sequence number."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    """Version metadata: schema, key, ordered folders with generations, and last load per writer."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    folders: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def lists(self, load_id: LoadId) -> bool:
        return (
            load_id.writer in self.applied
            and self.applied[load_id.writer] >= load_id.number
        )


def periods_since(period: int) -> range:
    """Return a range covering ``period`` and all later periods."""
    return range(period, 2**62)


def latest_version(spark: SparkSession, path: str) -> int:
    """Return the table's latest version number (1-based), or 0 if it has no versions."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(path, version))

    # Versions are contiguous, so an exponential search avoids listing a long history.
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def read_version(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read a version of a table, defaulting to the latest."""
    if version is None:
        version = latest_version(spark, path)
    files.require_exists(spark, _manifest_path(path, version), "such table version")
    return _drop_tombstones(
        _scan_latest_changes(spark, path, _read_manifest(spark, path, version))
    )


@dataclass(frozen=True)
class VersionedTable:
    """Writer for a versioned table.

    Without a ``key``, upserts only append. ``period`` is an integer shared by all rows of a key,
    such as their hour, which lets a load prune the data it reads. If ``keeps_history`` is false,
    folders written by this instance are deleted after compaction.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    period: Column = field(default_factory=lambda: F.lit(0))
    keeps_history: bool = True
    _written: set[str] = field(default_factory=set, init=False)

    def read(self) -> DataFrame:
        """Read the latest version."""
        return read_version(self.spark, self.path)

    def has(self, load_id: LoadId) -> bool:
        """Return whether this load, or a later one from the same writer, has been applied."""
        return self._newest().lists(load_id)

    def last_applied(self, writer: str) -> int | None:
        """Return the sequence number of the writer's last applied load, if any."""
        return self._newest().applied.get(writer)

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct periods in ``rows``; their count is bounded by the time span."""
        return {period for (period,) in rows.select(self.period).distinct().collect()}

    def before(
        self, load_id: LoadId, periods: Collection[int], schema: StructType | str
    ) -> DataFrame:
        """Read ``periods`` from the snapshot preceding a load, even when that load is replayed."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        manifest = self._note_before(load_id)
        if not (manifest.version and periods):
            return empty_dataframe(self.spark, schema)
        return _drop_tombstones(
            _scan_latest_changes(self.spark, self.path, manifest, periods)
        ).to(schema.toNullable())

    def after(self, load_id: LoadId) -> DataFrame:
        """Read the version committed by a load."""
        return read_version(
            self.spark, self.path, self._note_before(load_id).version + 1
        )

    def upsert(
        self, load_id: LoadId, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Insert or replace ``rows`` by key, and delete the keys in ``removed``."""
        changes = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.withColumn("_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._publish(load_id, changes, keep_stored=True)

    def overwrite(self, load_id: LoadId, rows: DataFrame) -> None:
        """Commit a new version containing only ``rows``."""
        self._publish(
            load_id, rows.withColumn("_removed", F.lit(False)), keep_stored=False
        )

    def merge(
        self,
        load_id: LoadId,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        periods: Collection[int] | None = None,
    ) -> None:
        """Apply ``merge_fn`` to new rows and stored rows with matching keys, and upsert the result.

        ``rows`` is evaluated several times; materialize it first if it is expensive to compute.
        """
        if self.has(load_id):
            return
        periods = self.periods_of(rows) if periods is None else periods
        stored = semi_join_on_keys(
            self.before(load_id, periods, rows.schema), rows, self.key
        )
        self.upsert(load_id, merge_fn(rows.unionByName(stored)))

    def _newest(self) -> _Manifest:
        return _read_manifest(
            self.spark, self.path, latest_version(self.spark, self.path)
        )

    def _note_before(self, load_id: LoadId) -> _Manifest:
        manifest = self._newest()
        while manifest.lists(load_id):
            manifest = _read_manifest(self.spark, self.path, manifest.version - 1)
        return manifest

    def _publish(self, load_id: LoadId, changes: DataFrame, keep_stored: bool) -> None:
        previous = self._newest()
        if previous.lists(load_id):
            return
        version = previous.version + 1
        schema = changes.drop("_removed").schema.jsonValue()
        manifest = _Manifest(
            version,
            schema,
            self.key,
            applied=previous.applied | {load_id.writer: load_id.number},
        )
        changes_with_period = changes.withColumn("_period", self.period.cast("bigint"))
        name = self._write(_sort_by_period(changes_with_period), version)
        folders = (previous.folders if keep_stored else {}) | {name: 0}
        for generation in range(max(folders.values()) + 1):
            candidates = {
                name: gen for name, gen in folders.items() if gen == generation
            }
            if len(candidates) == _FOLDERS_PER_MERGE:
                compacted = self._merged(replace(manifest, folders=candidates))
                folders = {
                    name: gen for name, gen in folders.items() if name not in candidates
                }
                folders[self._write(compacted, version)] = generation + 1
        manifest_dict = asdict(replace(manifest, folders=folders))
        files.write_json_atomically(
            self.spark, _manifest_path(self.path, version), manifest_dict
        )

        superseded = self._written - folders.keys()
        self._written.difference_update(superseded)
        for name in () if self.keeps_history else superseded:
            files.remove_owned_folder(self.spark, _folder_path(self.path, name))

    def _merged(self, note: _Manifest) -> DataFrame:
        """Return a manifest's compacted rows. Large files are already sorted runs and skip the sort."""
        rows = _scan_latest_changes(self.spark, self.path, note)
        stored = _read_changes(self.spark, self.path, note)
        has_large_files = stored.count() > max_group_rows(self.spark) * len(
            stored.inputFiles()
        )
        return rows if has_large_files else _sort_by_period(rows)

    def _write(self, rows: DataFrame, version: int) -> str:
        name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(_folder_path(self.path, name))
        self._written.add(name)
        return name


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/versions/{version:08d}.json"


def _folder_path(path: str, name: str) -> str:
    return f"{path}/data/_folder={name}"


def _read_manifest(spark: SparkSession, path: str, version: int) -> _Manifest:
    return (
        _Manifest(**files.read_json(spark, _manifest_path(path, version)))
        if version
        else _Manifest()
    )


def _sort_by_period(rows: DataFrame) -> DataFrame:
    """Sort each partition by period so scans can skip other periods using Parquet page statistics."""
    return rows.sortWithinPartitions("_period")


def _read_changes(spark: SparkSession, path: str, note: _Manifest) -> DataFrame:
    schema = StructType.fromJson(note.schema)
    return (
        spark.read.schema(schema.add("_removed", "boolean").add("_period", "long"))
        .option("basePath", f"{path}/data")
        .parquet(*(_folder_path(path, name) for name in note.folders))
    )


def _scan_latest_changes(
    spark: SparkSession,
    path: str,
    note: _Manifest,
    periods: Collection[int] | None = None,
) -> DataFrame:
    """Read the latest change per key from a manifest's folders, optionally filtered by period."""
    rows = _read_changes(spark, path, note)
    if isinstance(periods, range):
        rows = rows.filter(F.col("_period").between(periods.start, periods.stop - 1))
    elif periods is not None:
        rows = rows.filter(isin_integers("_period", periods))
    if note.key and len(note.folders) > 1:
        keep_latest = partial(first_per_key, keys=note.key, order=[F.desc("_folder")])
        rows = resolve_repeats(rows, note.key, keep_latest)
    return rows.drop("_folder")


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("_removed")).drop("_removed", "_period")
