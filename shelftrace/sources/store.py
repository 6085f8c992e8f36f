"""A versioned store of Parquet tables with atomic multi-table commits.

A load updates eight tables, and plain Parquet has no transactions. Each write therefore goes to a new folder, and a
small version file, published last, acts as a manifest of the folders that make up each table::

    store/
      _versions/00000002.json
      products/00000002-3f9c1a7e/part-*.parquet
      price_history/00000001-b04d22c8/partition_day=2026-04-01/part-*.parquet
      price_history/00000002-3f9c1a7e/partition_day=2026-04-02/part-*.parquet

Readers use the latest version file. A job that fails midway leaves only unreferenced folders, so a rerun starts from
the same state. Only one writer is supported at a time. Written files are never modified or deleted, except for
``_versions/_newest``, a hint that avoids listing the versions and may be stale or missing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrace.errors import MissingInputError
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.scratch import new_scratch_path
from shelftrace.session import configure, map_concurrently
from shelftrace.sources.filesystem import Location, escape_glob

VERSIONS = "_versions"
_LATEST_VERSION_FILE = "_newest"
_DAY_PARTITION_COLUMN = "partition_day"
_UNPARTITIONED = "all"

# Maximum number of appended folders per table or day partition before compaction.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class Change:
    """Rows to write to a table.

    ``by_day`` names a date or timestamp column to partition by, which enables partition pruning by day. ``last_id`` is
    the highest id ever assigned in the table, stored so that the next writer does not have to scan for it. ``notes``
    lists auxiliary columns that are written with the rows but excluded from the table schema.
    """

    rows: DataFrame
    by_day: str | None = None
    last_id: int | None = None
    notes: Collection[str] = ()


class Append(Change):
    """Append the rows to the table."""


class Replace(Change):
    """Overwrite the table or, with ``by_day``, only the partitions present in the new rows."""


class Rewrite(Change):
    """Overwrite the entire table, regardless of how the existing and new rows are partitioned."""


Changes = Mapping[str, Change]


def _is_external_folder(folder: str) -> bool:
    """Return whether the folder is an external URI. Managed folders use relative paths so the store can be moved."""
    return ":" in folder


def _parse_folder_version(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])


def _format_version_filename(version: int) -> str:
    return f"{version:08d}.json"


def _find_latest_version(versions_dir: Location) -> int:
    if not versions_dir.exists():
        return 0
    try:
        version = int((versions_dir / _LATEST_VERSION_FILE).read_text())
    except (Py4JJavaError, ValueError):
        return max(
            (int(name.partition(".")[0]) for name in versions_dir.names("[0-9]*.json")),
            default=0,
        )
    while (versions_dir / _format_version_filename(version + 1)).exists():
        version += 1
    return version


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of a store at one version, unaffected by later commits."""

    spark: SparkSession
    path: str
    version: int = 0
    schemas: Mapping[str, dict] = field(default_factory=dict)
    folders: Mapping[str, Mapping[str, list[str]]] = field(default_factory=dict)
    counters: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open the latest version at ``path``, or an empty version 0 if there are no commits."""
        path = path.rstrip("/")
        versions_dir = Location(configure(spark), f"{path}/{VERSIONS}")
        version = _find_latest_version(versions_dir)
        manifest = (
            json.loads((versions_dir / _format_version_filename(version)).read_text())
            if version
            else {}
        )
        return cls(spark, path, **manifest)

    def __contains__(self, table: str) -> bool:
        return table in self.schemas

    def read(
        self,
        table: str,
        like: StructType | None = None,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions in ``days``. Unpartitioned rows are always included.

        If ``like`` is given, it is used as the read schema, and a missing table yields an empty DataFrame.
        """
        if table not in self and like is None:
            raise MissingInputError(f"the store at {self.path} has no table {table}")
        schema = like or StructType.fromJson(self.schemas[table])
        partitions = self.folders.get(table, {})
        selected_days = (
            partitions if days is None else [_UNPARTITIONED, *map(date.isoformat, days)]
        )
        return self._read_folders(
            (folder for day in selected_days for folder in partitions.get(day, [])),
            schema,
        )

    def last_id(self, table: str) -> int:
        """Return the highest ``id`` assigned in the table, or 0 if there is none."""
        if table not in self:
            return 0
        if f"{table}.id" in self.counters:
            return self.counters[f"{table}.id"]
        return self.read(table).agg(F.max("id")).first()[0] or 0

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders of this version's tables, left by older versions and failed commits.

        They are safe to delete once no job reads an older version. Folders from later commits are never included.
        """
        manifest_folders = (
            folder
            for partitions in self.folders.values()
            for folders in partitions.values()
            for folder in folders
        )
        referenced = {
            folder.partition(f"/{_DAY_PARTITION_COLUMN}=")[0]
            for folder in manifest_folders
        }
        existing = (
            f"{table}/{attempt_id}"
            for table in self.folders
            for attempt_id in Location(self.spark, f"{self.path}/{table}").names(
                "[0-9]*-*"
            )
        )
        return [
            f"{self.path}/{name}"
            for name in existing
            if name not in referenced and _parse_folder_version(name) <= self.version
        ]

    def since(self, version: int) -> Store:
        """Return a view of the data written after ``version``. Use it for reads only."""

        def filter_newer(folders: list[str]) -> list[str]:
            return [
                folder
                for folder in folders
                if not _is_external_folder(folder)
                and _parse_folder_version(folder) > version
            ]

        newer_folders = {
            table: {day: filter_newer(folders) for day, folders in partitions.items()}
            for table, partitions in self.folders.items()
        }
        return replace(self, folders=newer_folders)

    def without(self, tables: Collection[str]) -> Store:
        """Return this snapshot without the given tables, as the base for a commit that rebuilds them."""
        return replace(
            self,
            schemas={
                table: schema
                for table, schema in self.schemas.items()
                if table not in tables
            },
            folders={
                table: folders
                for table, folders in self.folders.items()
                if table not in tables
            },
        )

    def adopt(self, tables: Mapping[str, tuple[str, StructType]]) -> Store:
        """Register existing Parquet data, given as ``(path, schema)``, as tables without copying or modifying it."""
        folders = {
            name: {_UNPARTITIONED: [Location(self.spark, path).absolute]}
            for name, (path, _) in tables.items()
        }
        return self._publish(
            {name: schema for name, (_, schema) in tables.items()}, folders, {}
        )

    def commit(
        self, changes: Changes, counters: Mapping[str, int] | None = None
    ) -> Store:
        """Write the changes, publish them atomically with the new ``counters``, and return the new version."""
        attempt_id = self._new_attempt()
        folders = map_concurrently(
            self.spark,
            lambda table: self._write(table, changes[table], attempt_id),
            changes,
        )
        counters, schemas = dict(counters or {}), {}
        for table, change in changes.items():
            schemas[table] = StructType(
                [
                    column
                    for column in change.rows.schema
                    if column.name not in change.notes
                ]
            )
            if change.last_id is not None:
                counters[f"{table}.id"] = change.last_id
        return self._publish(schemas, folders, counters)

    def save(self, **tables: DataFrame) -> Store:
        """Overwrite the given tables in one commit and return the new version."""
        return self.commit({table: Replace(df) for table, df in tables.items()})

    def consolidate(self) -> Store:
        """Compact each table or day partition that has more than ``MAX_FOLDERS`` folders, without changing any rows.

        Jobs that append call this after each commit, so version files and listings grow with the number of days, not
        commits. Other partitions and external data are untouched. No commit is made if there is nothing to compact.
        """
        managed_folders = {
            (table, day): [
                folder for folder in folders if not _is_external_folder(folder)
            ]
            for table, partitions in self.folders.items()
            for day, folders in partitions.items()
        }
        partitions_to_compact = [
            partition_key
            for partition_key, folders in managed_folders.items()
            if len(folders) > MAX_FOLDERS
        ]
        if not partitions_to_compact:
            return self

        def compact_partition(partition_key: tuple[str, str]) -> str:
            table, day = partition_key
            folder = f"{table}/{self._new_attempt()}" + (
                "" if day == _UNPARTITIONED else f"/{_DAY_PARTITION_COLUMN}={day}"
            )
            df = self._read_folders(
                managed_folders[partition_key], StructType.fromJson(self.schemas[table])
            )
            df.write.parquet(f"{self.path}/{folder}")
            return folder

        folders = {
            table: dict(partitions) for table, partitions in self.folders.items()
        }
        for (table, day), compacted_folder in map_concurrently(
            self.spark, compact_partition, partitions_to_compact
        ).items():
            folders[table][day] = [
                *filter(_is_external_folder, folders[table][day]),
                compacted_folder,
            ]
        return self._publish({}, folders, {})

    def _new_attempt(self) -> str:
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [
            escape_glob(
                folder if _is_external_folder(folder) else f"{self.path}/{folder}"
            )
            for folder in folders
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _write(
        self, table: str, change: Change, attempt_id: str
    ) -> dict[str, list[str]]:
        folder = f"{table}/{attempt_id}"
        output_path = f"{self.path}/{folder}"
        if change.by_day:
            change.rows.withColumn(
                _DAY_PARTITION_COLUMN, F.col(change.by_day).cast("date")
            ).write.partitionBy(_DAY_PARTITION_COLUMN).parquet(output_path)
            partition_names = Location(self.spark, output_path).names(
                f"{_DAY_PARTITION_COLUMN}=*"
            )
            written_folders = {
                name.removeprefix(f"{_DAY_PARTITION_COLUMN}="): f"{folder}/{name}"
                for name in partition_names
            }
        else:
            change.rows.write.parquet(output_path)
            written_folders = {_UNPARTITIONED: folder}

        is_full_overwrite = isinstance(change, Rewrite) or (
            isinstance(change, Replace) and not change.by_day
        )
        existing_folders = {} if is_full_overwrite else self.folders.get(table, {})
        retained_folders = existing_folders if isinstance(change, Append) else {}
        return {
            **existing_folders,
            **{
                day: [*retained_folders.get(day, []), new_folder]
                for day, new_folder in written_folders.items()
            },
        }

    def _publish(
        self,
        schemas: Mapping[str, StructType],
        folders: Mapping,
        counters: Mapping[str, int],
    ) -> Store:
        manifest = {
            "version": self.version + 1,
            "schemas": {
                **self.schemas,
                **{table: schema.jsonValue() for table, schema in schemas.items()},
            },
            "folders": {**self.folders, **folders},
            "counters": {**self.counters, **counters},
        }
        versions_dir = Location(self.spark, f"{self.path}/{VERSIONS}")
        (versions_dir / _format_version_filename(self.version + 1)).publish_text(
            json.dumps(manifest)
        )
        (versions_dir / _LATEST_VERSION_FILE).write_text(str(self.version + 1))
        return Store(self.spark, self.path, **manifest)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared checkpoint directory."""
    return Store(configure(spark), new_scratch_path(spark, "store"))
