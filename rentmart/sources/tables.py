"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place leaves a partially written table if a job fails. Instead, every write goes to a new
folder under ``data/`` and becomes visible only when a small JSON record under ``_commits/`` references it.
Versions are never deleted, so a reader keeps a consistent snapshot of the version it opened.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rentmart.functions.compact import get_id_columns, encode_ids, decode_ids
from rentmart.operators.frames import empty_frame
from rentmart.operators.joins import semi_join_batch
from rentmart.operators.upsert import delete_insert
from rentmart.session import using_defaults
from rentmart.sources.files import Journal, Location
from rentmart.sources.schemas import require_same_schema
from rentmart.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_scratch,
)

Audit = Callable[[DataFrame], None]

# Spark's partition name for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Unlike Spark's default codec, zstd also compresses non-repeating strings such as ids.
COMPRESSION = "zstd"

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class DatePartitions:
    """Partitioning by a date column, or by a date ``expression`` that is hidden from readers.

    If ``gathered`` is set, rows are shuffled by date before writing. Otherwise each task writes a file per date it holds.
    """

    column: str
    expression: str | None = None
    one_row_each: bool = False
    days: int = 1
    gathered: bool = True

    @classmethod
    def weekly(
        cls, column: str, time_column: str, gathered: bool = True
    ) -> "DatePartitions":
        """Partition by the week of ``time_column``, with weeks starting on Monday."""
        return cls(
            column, f"trunc(date({time_column}), 'week')", days=7, gathered=gathered
        )

    @property
    def value(self) -> Column:
        return expr(f"{self.expression or self.column} AS {self.column}")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for writing, keeping the file count per date low and splitting skewed dates across tasks."""
        if self.expression:
            rows = rows.select("*", self.value)
        if self.one_row_each:
            return rows.repartition(
                rows.sparkSession.sparkContext.defaultParallelism, self.column
            )
        if not self.gathered:
            return rows
        id_columns = get_id_columns(rows)
        return decode_ids(
            encode_ids(rows, id_columns).hint("rebalance", self.column), id_columns
        )


@dataclass(frozen=True)
class Commit:
    """One version of a table: its schema and data folders.

    Folders are relative to the table's own ``data/``, or to ``root`` if the table mirrors another.
    ``newest`` maps each folder to its maximum timestamp in the table's high-water mark column.
    """

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]
    root: str | None = None
    newest: dict[str, str | None] = field(default_factory=dict)


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A stored table that supports one writer at a time.

    ``notes`` is metadata saved with every commit. ``audit`` validates new rows before they become visible and aborts
    the commit by raising. Each commit also records the per-folder maximum of the ``high_water`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: DatePartitions | None = None,
        notes: Mapping[str, Any] | None = None,
        audit: Audit | None = None,
        high_water: str | None = None,
    ):
        self.spark = spark
        self.path = Location(spark, path).uri
        self.partitions = partitions
        self._notes = dict(notes or {})
        self._audit = audit
        self._high_water = high_water
        self._root = f"{self.path}/data"
        self._commits = Journal(spark, f"{self.path}/_commits")
        self._last_read: dict[tuple[str, ...], DataFrame] = {}
        self._last_written: dict[tuple[str, ...], tuple[str]] = {}

    def current(self) -> Commit | None:
        """Return the latest commit, or None if the table has never been written."""
        record = self._commits.last()
        return Commit(**record) if record else None

    def exists(self) -> bool:
        return len(self._commits) > 0

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, by default the latest. Filters on a partition column prune files."""
        commit = commit or self.current()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return empty_frame(self.spark, schema)
        root = commit.root or self._root
        paths = tuple(f"{root}/{folder}" for folder in commit.folders)
        rows = self._last_read.get(paths)
        if rows is None:
            rows = self._open(root, self._last_written.get(paths, paths), schema)
            self._last_read = {paths: rows}
        return rows

    def read_from(self, start_date: date) -> DataFrame:
        """Read the partitions that cover ``start_date`` or later. Earlier ones are pruned before file listing."""
        commit = self.current()
        cutoff = (start_date - timedelta(days=self.partitions.days - 1)).isoformat()
        return self.read(
            commit
            and replace(
                commit,
                folders=[
                    folder
                    for folder in commit.folders
                    if _parse_partition_date(folder) >= cutoff
                ],
            )
        )

    def previous(self) -> Commit:
        """Return the previous commit, or an empty commit if the table has only one."""
        record = self._commits.get(len(self._commits) - 1)
        return (
            Commit(**record)
            if record
            else Commit(0, self.read().schema.jsonValue(), [], {})
        )

    def read_previous(self) -> DataFrame:
        """Read the previous version, which is empty if the table has only one commit."""
        return self.read(self.previous())

    def high_water_mark(self) -> datetime | None:
        """Return the maximum timestamp in the high-water mark column, scanning only folders with no recorded maximum."""
        timestamps = self._newest_per_folder(self.current()).values()
        return max(
            (datetime.fromisoformat(ts) for ts in timestamps if ts), default=None
        )

    def replace(self, rows: DataFrame, by_day: bool = False) -> "Table":
        """Overwrite the table. Set ``by_day`` to skip rebalancing rows that are already partitioned by day."""
        return self.commit(
            self.current(), rows.schema, self.write_folders(rows, by_day)
        )

    def replace_from(self, start_date: date, rows: DataFrame) -> "Table":
        """Overwrite the partitions from ``start_date`` onwards with those of ``rows``; earlier ones are unchanged."""
        base = self._own_version(rows)
        days = {
            day
            for day in map(_parse_partition_date, base.folders)
            if day != NULL_PARTITION and day >= start_date.isoformat()
        }
        return self._replace_days(
            base, days, rows.filter(self.partitions.value >= lit(start_date))
        )

    @temporary_scratch()
    def upsert(self, batch: DataFrame, key: str) -> "Table":
        """Delete the stored rows whose ``key`` is in ``batch`` and insert the batch, in a single commit.

        Only partitions that gain or lose a row are rewritten; for the others, only the key column is read.
        """
        base = self._own_version(batch)
        batch = materialize(batch)
        changed_days = batch.select(self.partitions.value.cast("string"))
        if base.folders:
            # Parse the partition date from the file path to avoid reading any other column.
            partition_date_expr = "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1) AS _day"
            matched_rows = semi_join_batch(
                self.read(base).selectExpr(key, partition_date_expr), batch, key
            )
            changed_days = changed_days.union(matched_rows.select("_day"))
        days = {row[0] or NULL_PARTITION for row in changed_days.distinct().collect()}
        affected = replace(
            base,
            folders=[
                folder
                for folder in base.folders
                if _parse_partition_date(folder) in days
            ],
        )
        return self._replace_days(
            base, days, delete_insert(self.read(affected), batch, key)
        )

    def mirror(self, source: "Table", commit: Commit) -> "Table":
        """Make this table a shallow clone of ``source`` at ``commit``, without copying data files."""
        schema = StructType.fromJson(commit.schema)
        return self.commit(
            self.current(), schema, commit.folders, root=commit.root or source._root
        )

    def write_folders(
        self, rows: DataFrame, by_day: bool = False, **options: Any
    ) -> list[str]:
        """Write uncommitted data files with the given writer ``options`` and return the folders to commit."""
        name = f"write=w{uuid.uuid4().hex}"
        path = f"{self._root}/{name}"
        options = {"compression": COMPRESSION, **options}
        if self.partitions is None:
            rows.write.options(**options).parquet(path)
            return [name]
        column = self.partitions.column
        partitions = (
            replace(self.partitions, gathered=False) if by_day else self.partitions
        )
        partitions.arrange(rows).write.options(**options).partitionBy(column).parquet(
            path
        )
        entries = [
            entry
            for entry in Location(self.spark, path).names()
            if entry.startswith(f"{column}=")
        ]
        # Spark opens the parent folder much faster than a list of individual partition paths.
        self._last_written = {tuple(f"{path}/{entry}" for entry in entries): (path,)}
        return [f"{name}/{entry}" for entry in entries]

    def commit(
        self,
        base: Commit | None,
        schema: StructType,
        folders: list[str],
        root: str | None = None,
        **notes: Any,
    ) -> "Table":
        """Commit ``folders`` as the version after ``base``; fails if a concurrent writer committed first."""
        commit = Commit(
            base.number + 1 if base else 1,
            schema.jsonValue(),
            folders,
            self._notes | notes,
            root,
        )
        if self._audit:
            audited = set(base.folders if base else ())
            self._audit(
                self.read(
                    replace(
                        commit,
                        folders=[folder for folder in folders if folder not in audited],
                    )
                )
            )
        if self._high_water:
            commit = replace(
                commit,
                newest=self._newest_per_folder(
                    replace(commit, newest=(base or commit).newest)
                ),
            )
        self._commits.add(commit.number, asdict(commit))
        return self

    def folder_bytes(self, folder: str) -> int:
        """Return the size in bytes of a folder returned by :meth:`write_folders`."""
        return Location(self.spark, f"{self._root}/{folder}").nr_bytes()

    def live_folders(self) -> set[str]:
        """Return the URIs of the write folders or partition folders referenced by the current version."""
        commit = self.current()
        return (
            {f"{commit.root or self._root}/{folder}" for folder in commit.folders}
            if commit
            else set()
        )

    def written_folders(self) -> set[str]:
        """Return the URIs of all write folders: live, superseded, or orphaned by an interrupted job."""
        return {
            f"{self._root}/{name}" for name in Location(self.spark, self._root).names()
        }

    def _open(self, root: str, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read folders, listing them with one task per core rather than Spark's default of one per folder."""
        reader = self.spark.read.schema(schema).option("basePath", root)
        listing_conf = {
            LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with (
            using_defaults(self.spark, listing_conf)
            if len(paths) > 1 or self.partitions
            else nullcontext()
        ):
            return reader.parquet(*paths).selectExpr(*schema.names)

    def _newest_per_folder(self, commit: Commit) -> dict[str, str | None]:
        max_by_folder = dict(commit.newest)
        if folders_to_scan := [
            folder for folder in commit.folders if folder not in max_by_folder
        ]:
            grouped = self.read(replace(commit, folders=folders_to_scan)).groupBy(
                self.partitions.value.cast("string")
            )
            max_by_day = {
                day or NULL_PARTITION: ts
                for day, ts in grouped.agg(
                    F.max(self._high_water).cast("string")
                ).collect()
            }
            max_by_folder |= {
                folder: max_by_day.get(_parse_partition_date(folder))
                for folder in folders_to_scan
            }
        return {folder: max_by_folder[folder] for folder in commit.folders}

    def _own_version(self, incoming: DataFrame) -> Commit:
        """Return the current commit after validating that ``incoming`` can be merged into it."""
        base = self.current()
        if base is None or base.root or self.partitions is None:
            raise ValueError(
                f"{self.path} must be a partitioned table with contents of its own"
            )
        require_same_schema(
            StructType.fromJson(base.schema), incoming.schema, self.path
        )
        return base

    def _replace_days(self, base: Commit, days: set[str], rows: DataFrame) -> "Table":
        unchanged_folders = [
            folder
            for folder in base.folders
            if _parse_partition_date(folder) not in days
        ]
        return self.commit(
            base,
            StructType.fromJson(base.schema),
            unchanged_folders + self.write_folders(rows),
        )


def store(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite table ``name`` in the ``output`` folder with ``rows`` and read it back."""
    spark = rows.sparkSession
    return (
        Table(spark, f"{resolve_output_folder(spark, output)}/{name}")
        .replace(rows)
        .read()
    )
