"""A merge-on-read keyed table for streams, where upsert cost scales with batch size rather than table size."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, trunc

from rentmart.operators.dedup import first_per_key
from rentmart.operators.frames import Key, key_columns
from rentmart.sources.tables import Table

# Number of similarly sized folders that triggers compaction while a stream is running.
MERGE_WIDTH = 16

# With ``dated_by``, files are sorted by day and use small Parquet pages so date filters can skip most other rows.
ROWS_PER_PAGE = 1_000

LAST_UPSERT = slice(-1, None)
EARLIER_UPSERTS = slice(None, -1)


class ChangeTable:
    """A keyed table that appends one folder per upsert and resolves the latest row per key on read.

    The row with the highest ``version`` takes precedence, with ties going to the most recent write. A row with
    ``is_removed`` set is a tombstone: it hides the key and is retained so that an older version cannot restore
    it. Both columns are optional and are dropped on read.

    ``dated_by`` names a timestamp column whose date is also stored, because Parquet supports data skipping on
    dates but not on ``timestamp_ntz``. The cost of :meth:`on_days` then scales with the days requested.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Key, dated_by: str | None = None
    ):
        self.path = path
        self.key = key
        self._dated_by = dated_by
        self._table = Table(spark, path)

    def exists(self) -> bool:
        return self._table.exists()

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, or an empty dict if there are no commits."""
        commit = self._table.current()
        return commit.notes if commit else {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been applied."""
        last_batch_id = self.notes().get("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def upsert(self, changes: DataFrame, **metadata: Any) -> None:
        """Write ``changes`` (at most one row per key) and ``metadata`` in a single commit."""
        self.compact(MERGE_WIDTH)
        base = self._table.current()
        defaults = {
            "version": 0,
            "is_removed": False,
            "change_no": base.number if base else 0,
        }
        changes = changes.withColumns(
            {
                name: lit(defaults[name])
                for name in defaults
                if name not in changes.columns
            }
        )
        self._write(changes, len(base.folders) if base else 0, metadata)

    def upsert_batch(self, changes: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Idempotently :meth:`upsert` a micro-batch, so that replaying it after a restart changes nothing."""
        if self.has_batch(batch_id):
            # Spark commits a batch's state only after all of its rows have been consumed.
            changes.write.format("noop").mode("append").save()
        else:
            self.upsert(changes, batch_id=batch_id, **metadata)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        history = self.history()
        return (
            self.resolve(history)
            if len(self.notes()["sizes"]) > 1
            else _drop_tombstones(history)
        )

    def history(self, upserts: slice = slice(None)) -> DataFrame:
        """Return the stored rows of the selected upserts, including superseded rows and tombstones."""
        commit = self._table.current()
        return self._table.read(
            commit and replace(commit, folders=commit.folders[upserts])
        )

    def on_days(self, days: DataFrame, upserts: slice = slice(None)) -> DataFrame:
        """Return :meth:`history` for at least ``days`` (a single date column), scanning one date range per week."""
        weeks = (
            days.toDF("day")
            .groupBy(trunc("day", "week"))
            .agg(F.min("day"), F.max("day"))
            .collect()
        )
        return self.between([week[1:] for week in weeks], upserts)

    def between(
        self, date_ranges: Iterable[tuple[date, date]], upserts: slice = slice(None)
    ) -> DataFrame:
        """Return :meth:`history` filtered to the inclusive ``date_ranges``."""
        predicate = " OR ".join(
            f"stored_day BETWEEN date'{start}' AND date'{end}'"
            for start, end in date_ranges
        )
        return self.history(upserts).filter(predicate or "false")

    def resolve(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key in ``history``, excluding deleted keys."""
        return _drop_tombstones(self._winners(history))

    def compact(self, min_folders: int = 2) -> None:
        """Merge the newest folders if at least ``min_folders`` are eligible.

        Compaction starts at the first folder that is no larger than all later ones combined. A large folder is
        therefore rewritten only when its size would double, and the folder count stays low.
        """
        sizes = self.notes().get("sizes", [])
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start is not None and len(sizes) - start >= min_folders:
            merged = self._winners(self.history(slice(start, None)))
            if self._dated_by:
                merged = merged.repartitionByRange("stored_day", *key_columns(self.key))
            self._write(merged, start, {})

    def _winners(self, history: DataFrame) -> DataFrame:
        return first_per_key(history, self.key, desc("version"), desc("change_no"))

    def _write(
        self, df: DataFrame, num_retained: int, metadata: dict[str, Any]
    ) -> None:
        """Commit ``df`` as a new folder, replacing all but the first ``num_retained`` folders."""
        base = self._table.current()
        folders, base_metadata = (
            (base.folders, base.notes) if base else ([], {"sizes": []})
        )
        options = {}
        if self._dated_by:
            df = df.withColumn(
                "stored_day", col(self._dated_by).cast("date")
            ).sortWithinPartitions("stored_day")
            options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
        (folder,) = self._table.write_folders(df, **options)
        sizes = [
            *base_metadata["sizes"][:num_retained],
            self._table.folder_bytes(folder),
        ]
        self._table.commit(
            base,
            df.schema,
            [*folders[:num_retained], folder],
            **(base_metadata | metadata | {"sizes": sizes}),
        )


def _drop_tombstones(latest_records: DataFrame) -> DataFrame:
    return latest_records.filter("NOT is_removed").drop(
        "version", "is_removed", "change_no", "stored_day"
    )
