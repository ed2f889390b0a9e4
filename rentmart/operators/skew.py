"""Hot key detection and salting for skewed joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rentmart.operators.frames import Key, key_columns, literal_frame

SAMPLE_SHARE = 0.01

# A key is hot if it has at least this many rows and at least this share of the average rows per task.
HOT_KEY_ROWS = 500
HOT_TASK_SHARE = 0.25

SALTS_PER_TASK = 8

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeySalter:
    """Adds :data:`SALT_COLUMN` to both sides of a join. The salt is 0 unless the key is hot.

    ``keys`` holds each hot key's ``_hot_hash`` and ``_nr_salts``, which scales with the key's row count.
    """

    key_hash: Column
    keys: DataFrame

    def mark(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that flags rows with a hot key."""
        return self._with_column(rows, output_col, col("_nr_salts").isNotNull())

    def spread(self, rows: DataFrame, by: Column) -> DataFrame:
        """Assign each row of a hot key one salt, based on the hash of ``by``."""
        return self._with_column(
            rows, SALT_COLUMN, coalesce(pmod(F.hash(by), "_nr_salts"), lit(0))
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        return self._with_column(
            lookup_df,
            SALT_COLUMN,
            expr("explode(sequence(0, coalesce(_nr_salts, 1) - 1))"),
        )

    def _with_column(
        self, rows: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        joined_df = rows.join(
            broadcast(self.keys), self.key_hash == col("_hot_hash"), "left"
        )
        return joined_df.withColumn(output_col, value).drop(*self.keys.columns)


def nr_tasks(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame,
    key: Key,
    row_id: str | None = None,
    task_share: float = HOT_TASK_SHARE,
) -> HotKeySalter | None:
    """Return a salter for the hot keys (including null) in a sample of ``rows``, or None if there are none.

    At most ``1 / task_share`` keys per task can be hot, regardless of data volume, so they are safe to broadcast.

    Sampling affects only a join's partitioning, never its result. If ``row_id`` is given, rows are sampled by its hash:
    Spark pushes that filter down to the scan, past any deduplication on that id, so only the sample is shuffled.
    """
    return find_hot_keys_in_sample(sample_for_skew(rows, row_id), key, task_share)


def sample_for_skew(rows: DataFrame, row_id: str | None = None) -> DataFrame:
    """Sample ``rows`` for hot key detection."""
    if row_id:
        return rows.filter(xxhash64(row_id).between(0, int(SAMPLE_SHARE * 2**64)))
    return rows.sample(SAMPLE_SHARE, seed=0)


def find_hot_keys_in_sample(
    sample_df: DataFrame, key: Key, task_share: float = HOT_TASK_SHARE
) -> HotKeySalter | None:
    """Detect hot keys in an existing sample from :func:`sample_for_skew`. See :func:`find_hot_keys`."""
    # Cast to the sample's column types before hashing, so both sides of a join produce the same hash.
    key_hash = xxhash64(
        *(
            col(name).try_cast(sample_df.schema[name].dataType)
            for name in key_columns(key)
        )
    )
    counts_df = sample_df.groupBy(key_hash.alias("_hot_hash")).count()
    task_load = (
        col("count") * nr_tasks(sample_df) / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts_df.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE)
        .filter(task_load >= task_share)
        .select("_hot_hash", ceil(task_load * SALTS_PER_TASK).alias("_nr_salts"))
        .collect()
    )
    if not hot_keys:
        return None
    hot_keys_df = literal_frame(
        sample_df.sparkSession,
        (row.asDict() for row in hot_keys),
        "_hot_hash long, _nr_salts int",
    )
    return HotKeySalter(key_hash, hot_keys_df)
