"""Read source tables and enforce their declared schemas."""

from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context
from copy import copy
from datetime import datetime
from os import PathLike
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rentmart.functions.times import timestamp_literal
from rentmart.operators.upsert import delete_insert
from rentmart.session import run_concurrently
from rentmart.sources.columns import (
    read_with_required_columns,
    require_columns_without_sentinel,
)
from rentmart.sources.files import Location
from rentmart.sources.schemas import DAILY_LOADS, SCHEMAS, SchemaError
from rentmart.sources.tables import DatePartitions, Table

CSV_FORMAT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    # An empty field is always null. A sentinel that never occurs in the data prevents a quoted "" from being null too.
    "nullValue": "\0",
}

# Required date and timestamp formats. A cast alone would accept "2025" as a date and ignore text after a date.
TIME_FORMATS = {
    "date": r"\d{4}-\d\d-\d\d( 00:00:00)?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?",
}

# Optional partition column of a source folder, holding the date of each row's event time.
EVENT_DATE = "event_date"


def source_partitions(table: str) -> DatePartitions:
    """Return the partitioning for the stored copy of an event table."""
    return DatePartitions.weekly("week", SCHEMAS[table].time)


def _strict_cast(table: str, column: str, target_type: str) -> Column:
    """Cast a column, failing the job on the first value that ``target_type`` cannot represent exactly."""
    cast_expr = f"try_cast({column} AS {target_type})"
    is_valid = f"{cast_expr} IS NOT NULL"
    if target_type.startswith(("int", "bigint", "decimal")):
        is_valid = f"double({cast_expr}) = try_cast({column} AS double)"
    elif target_type in TIME_FORMATS:
        is_valid += rf" AND string({column}) RLIKE r'\A{TIME_FORMATS[target_type]}\z'"
    error_message = (
        f"concat('{table}.{column}: ', string({column}), ' does not fit {target_type}')"
    )
    return expr(
        f"if({column} IS NULL OR {is_valid}, {cast_expr}, raise_error({error_message})) AS {column}"
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types, for any input format."""
    declared_types = SCHEMAS[table].types
    actual_types = dict(df.dtypes)
    missing = [column for column in declared_types if column not in actual_types]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    if list(actual_types.items()) == list(declared_types.items()):
        return df
    return df.select(
        *(
            name if actual_types[name] == dtype else _strict_cast(table, name, dtype)
            for name, dtype in declared_types.items()
        )
    )


class Sources:
    """A catalog of source tables, each read from the first of ``folders`` that contains it.

    A table is a Parquet or CSV file, a folder of such files, or a stored :class:`Table`. The first file is validated
    against the declared schema when the table is opened, and the remaining files as they are read.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = spark
        folder_list = [folders] if isinstance(folders, str | PathLike) else folders
        self.folders = [str(folder).rstrip("/") for folder in folder_list]
        self.with_load = False
        self.starts: dict[str, datetime] = {}
        self._opened: dict[str, DataFrame] = {}
        self._staged: dict[tuple, DataFrame] = {}
        self._staging_locks: dict[tuple, Lock] = {}
        self._opened_in = copy_context()

    def __getitem__(self, table: str) -> DataFrame:
        """Return the rows of ``table``, with the daily load upserted if enabled."""
        df, load_df = self._rows_and_load(table)
        return df if load_df is None else delete_insert(df, load_df, SCHEMAS[table].id)

    def versions(self, table: str) -> DataFrame:
        """Return all row versions for staging, with any daily load appended under a higher ``load_no``.

        Staging already shuffles by id, so preferring the load during deduplication avoids a full-table join.
        """
        df, load_df = self._rows_and_load(table)
        if load_df is None:
            return df
        return df.selectExpr("*", "0 AS load_no").union(
            load_df.selectExpr("*", "1 AS load_no")
        )

    def staged(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a table's :meth:`versions`. An unfiltered table is staged once and then reused.

        Its scratch files are scoped to the context in which the sources were opened, not that of the first caller.
        """
        if table in self.starts:
            return transform(self.versions(table))
        cache_key = (table, self.with_load, transform)
        with self._staging_locks.setdefault(cache_key, Lock()):
            if cache_key not in self._staged:
                self._staged[cache_key] = self._opened_in.copy().run(
                    transform, self.versions(table)
                )
            return self._staged[cache_key]

    def after_load(self) -> "Sources":
        """Return a copy that includes the daily load, whose rows supersede all earlier rows with the same id."""
        loaded = copy(self)
        loaded.with_load = True
        return loaded

    def since(self, table: str, start_time: datetime) -> "Sources":
        """Return a copy that excludes rows of ``table`` before ``start_time``. Daily load rows are not filtered.

        An id's latest version passes the filter if and only if any version does, so staging yields the same recent
        rows without shuffling old ones. Old files are pruned only for a stored table or a folder partitioned by
        ``event_date``, because Spark's Parquet reader has no predicate pushdown for ``timestamp_ntz``.
        """
        filtered = copy(self)
        filtered.starts = {**self.starts, table: start_time}
        return filtered

    def path(self, table: str) -> str:
        """Resolve the path of ``table``."""
        for folder in self.folders:
            for name in (f"{table}.parquet", table, f"{table}.csv"):
                if Location(self.spark, f"{folder}/{name}").exists():
                    return f"{folder}/{name}"
        raise FileNotFoundError(
            f"found no {table}.parquet, {table} or {table}.csv in {', '.join(self.folders)}"
        )

    def is_parquet_folder(self, table: str) -> bool:
        """Return whether ``table`` is a plain folder of Parquet files, regardless of file count."""
        path = self.path(table)
        return not (
            path.endswith(".csv")
            or Location(self.spark, path).is_file()
            or self._stored_table(table)
        )

    def as_stored(self, table: str) -> DataFrame:
        """Return ``table`` with its physical schema. CSV columns are read as strings, without schema inference."""
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def open(self, tables: Iterable[str]) -> None:
        """List the files of ``tables`` concurrently and fail fast if a table is missing a column."""
        unopened = [
            table for table in self._with_loads(tables) if table not in self._opened
        ]
        run_concurrently(
            self.spark,
            lambda table: conform_to_schema(self.as_stored(table), table),
            unopened,
        )

    def fingerprints(self, tables: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint per table that changes whenever its underlying files change."""
        return {
            table: Location(self.spark, self.path(table)).fingerprint()
            for table in self._with_loads(tables)
        }

    def _rows_and_load(self, table: str) -> tuple[DataFrame, DataFrame | None]:
        df = self.as_stored(table)
        start_time = self.starts.get(table)
        if start_time and (stored_table := self._stored_table(table)):
            df = stored_table.read_from(start_time.date())
        elif start_time and EVENT_DATE in df.columns:
            df = df.filter(col(EVENT_DATE) >= start_time.date())
        df = conform_to_schema(df, table)
        if start_time:
            df = df.filter(col(SCHEMAS[table].time) >= timestamp_literal(start_time))
        return df, (
            self[DAILY_LOADS[table]]
            if self.with_load and table in DAILY_LOADS
            else None
        )

    def _with_loads(self, tables: Iterable[str]) -> list[str]:
        names = sorted(tables)
        return names + [
            DAILY_LOADS[name]
            for name in names
            if self.with_load and name in DAILY_LOADS
        ]

    def _stored_table(self, table: str) -> Table | None:
        path = self.path(table)
        if path.endswith((".parquet", ".csv")):
            return None
        stored_table = Table(self.spark, path, source_partitions(table))
        return stored_table if stored_table.exists() else None

    def _read(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.endswith(".csv"):
            return self.spark.read.options(**CSV_FORMAT).csv(path)
        if stored_table := self._stored_table(table):
            return stored_table.read()
        df = self.spark.read.parquet(path)
        if Location(self.spark, path).is_file():
            return df
        require_columns_without_sentinel(df, SCHEMAS[table].types)
        return read_with_required_columns(
            self.spark.read, path, df.schema, SCHEMAS[table].types
        )
