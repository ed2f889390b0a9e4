"""Rolling counts over a trailing time window.

Each key is partitioned into short time slices to distribute hot keys across tasks. Rows near the end of a slice
are replicated into the next one, without their payload columns, so each slice can be counted independently. A skewed
slice, one that is still too large for a single task, is counted in 100 ms cells.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, posexplode, sequence, when, xxhash64

from rentmart.functions.numbers import floor_div
from rentmart.functions.times import epoch_micros, to_micros
from rentmart.operators.frames import is_small, union_all
from rentmart.operators.joins import lookup_join
from rentmart.operators.ranks import running_sum
from rentmart.operators.skew import (
    SALT_COLUMN,
    find_hot_keys_in_sample,
    sample_for_skew,
)
from rentmart.sources.scratch import materialize

WINDOWS_PER_SLICE = 6
CELL_DURATION = timedelta(milliseconds=100)

# Counting in cells needs extra passes, which only pay off for slices this many times the average task size.
SKEWED_TASK_SHARE = 2.0


def trailing_count(
    df: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    output_col: str,
    row_id: str,
    among: DataFrame | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Add ``output_col``, the count of rows with the same key in the ``duration`` ending at each row's timestamp.

    Both bounds are inclusive, and ties are counted. ``key`` and ``time_col`` must not be null. If ``among`` is given,
    only rows whose key appears in it are kept. In both cases, rows outside skewed slices are shuffled once.
    A large ``df`` is materialized before hot key detection; set ``rescan`` to skip this if it is cheap to read again.
    """
    may_be_skewed = not is_small(df)
    if may_be_skewed and not rescan:
        df = materialize(df)
    sample_df = (
        materialize(sample_for_skew(df.select(key, time_col)))
        if may_be_skewed
        else None
    )
    sliced_df = _assign_time_slices(df, time_col, duration, echoed=(key, row_id))
    partition_cols = [key]
    skewed_slices = may_be_skewed and find_hot_keys_in_sample(
        _assign_time_slices(sample_df, time_col, duration, [key]),
        [key, "_slice"],
        SKEWED_TASK_SHARE,
    )
    sliced_df = (
        skewed_slices.mark(sliced_df, "_crowded")
        if skewed_slices
        else sliced_df.withColumn("_crowded", lit(False))
    )

    if among is not None:
        keys_df = among.select(key)
        salter = (
            may_be_skewed
            and not is_small(keys_df)
            and find_hot_keys_in_sample(sample_df, key)
        )
        if salter:
            # Salting by slice keeps each slice in one partition after the join, so counting needs no extra shuffle.
            sliced_df = salter.spread(
                sliced_df,
                when(col("_crowded"), xxhash64(row_id)).otherwise(col("_slice")),
            )
            keys_df = salter.replicate(keys_df)
            partition_cols = [key, SALT_COLUMN]
        sliced_df = sliced_df.join(keys_df, partition_cols, "left_semi")

    counted_dfs = [
        _count_in_slices(
            sliced_df.filter("NOT _crowded"), partition_cols, duration, output_col
        )
    ]
    if skewed_slices:
        counted_dfs.append(
            _count_in_cells(
                sliced_df.filter("_crowded"), key, duration, output_col, row_id
            )
        )
    return union_all(
        counted_df.selectExpr(*df.columns, output_col) for counted_df in counted_dfs
    )


def _assign_time_slices(
    df: DataFrame, time_col: str, duration: timedelta, echoed: Sequence[str]
) -> DataFrame:
    """Assign each row a ``_slice``, replicating rows within ``duration`` of the slice's end into the next one.

    Replicas are flagged by ``_echo`` and have nulls in all input columns except those in ``echoed``.
    """
    event_micros = col("_at")
    slice_micros = WINDOWS_PER_SLICE * to_micros(duration)
    slice_ids = sequence(
        floor_div(event_micros, slice_micros),
        floor_div(event_micros + to_micros(duration), slice_micros),
    )
    payload_exprs = [
        f"if(_echo = 0, {column}, null) AS {column}"
        for column in df.columns
        if column not in echoed
    ]
    return (
        df.withColumn("_at", epoch_micros(time_col))
        .select("*", posexplode(slice_ids).alias("_echo", "_slice"))
        .selectExpr(*echoed, "_slice", "_at", "_echo", *payload_exprs)
    )


def _count_in_slices(
    sliced_df: DataFrame,
    partition_cols: Sequence[str],
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Compute the trailing count in each slice as the difference of two running counts.

    A sliding window frame would be recomputed for every row, which is quadratic during a burst of events.
    """
    slice_window = Window.partitionBy(*partition_cols, "_slice").orderBy("_at")
    running_count = count("*").over(
        slice_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_count = count("*").over(
        slice_window.rangeBetween(Window.unboundedPreceding, -to_micros(duration) - 1)
    )
    return sliced_df.withColumn(output_col, running_count - expired_count).filter(
        "_echo = 0"
    )


def _count_in_cells(
    sliced_df: DataFrame, key: str, duration: timedelta, output_col: str, row_id: str
) -> DataFrame:
    """Compute the trailing count in skewed slices as a running sum of deltas.

    Each timestamp adds its row count, which is subtracted again just after ``duration`` has elapsed.
    """
    join_keys = [key, "_slice", "_at"]
    deltas_expr = (
        f"stack(2, _at, count, _at + {to_micros(duration) + 1}, -count) AS (_at, _step)"
    )
    deltas_df = (
        sliced_df.groupBy(*join_keys).count().selectExpr(key, "_slice", deltas_expr)
    )
    cumulative_df = running_sum(
        deltas_df,
        [key, "_slice"],
        "_at",
        floor_div(col("_at"), to_micros(CELL_DURATION)),
        "_step",
        output_col,
    )
    counts_df = cumulative_df.filter("_step > 0").select(*join_keys, output_col)
    return lookup_join(
        sliced_df.filter("_echo = 0"), counts_df, join_keys, "inner", spread_by=row_id
    )
