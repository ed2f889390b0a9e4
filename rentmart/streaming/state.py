"""Stateful streaming operators that tolerate key skew and keep their state small."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from rentmart.functions.numbers import floor_div
from rentmart.functions.times import time_bucket

MINUTE = timedelta(minutes=1)
WINDOWS_PER_BLOCK = 10


def drop_exact_duplicates(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, assuming that rows with the same key are identical.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the single task that owns its key. Deduplicating
    each Arrow batch first shrinks a hot key's rows by a factor of thousands before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def sliding_counts(
    stream: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the rows matching each of ``conditions`` per ``key`` and sliding window.

    Windows last ``duration`` and start on every whole minute; the result may include empty windows. Spark's
    ``window`` keeps one state row per window, whereas here all windows in a ten-minute block share one.
    """
    window_minutes = duration // MINUTE
    minute = time_bucket(time_col, MINUTE)
    blocks = sequence(
        floor_div(minute - (window_minutes - 1), WINDOWS_PER_BLOCK),
        floor_div(minute, WINDOWS_PER_BLOCK),
    )

    def aggregate_window(start: int) -> Column:
        in_window = col("_minute").between(start, start + window_minutes - 1)
        count_exprs = (
            count_if(in_window & condition).alias(name)
            for name, condition in conditions.items()
        )
        return struct(lit(start).alias("_start"), *count_exprs)

    window_start = f"timestamp_ntz'1970-01-01' + (_block * {WINDOWS_PER_BLOCK} + _start) * INTERVAL 1 MINUTE"
    return (
        stream.withColumn("_block", explode(blocks))
        .withColumn("_minute", minute - col("_block") * WINDOWS_PER_BLOCK)
        .groupBy(key, "_block")
        .agg(array(*map(aggregate_window, range(WINDOWS_PER_BLOCK))).alias("_windows"))
        .select(key, "_block", inline("_windows"))
        .withColumn("window_start", expr(window_start))
        .selectExpr(
            key,
            "window_start",
            f"window_start + INTERVAL {window_minutes} MINUTES AS window_end",
            *conditions,
        )
    )
