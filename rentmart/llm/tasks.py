"""Helpers for running NumPy code on batches of text in Spark tasks with bounded memory."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import rentmart
from rentmart.llm.corpus import text_or_empty
from rentmart.sources.files import Location
from rentmart.sources.scratch import new_scratch_folder

# The JVM and Python hold several copies of each batch, so stay well below Spark's default limit of 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
SLICE_BYTES = 1 << 19
NUM_SUM_BLOCKS = 128

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and set a small Arrow batch size if none is set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(rentmart.__file__).parent
    zip_buffer = io.BytesIO()
    # A package imported from an archive has already been shipped with `--py-files`.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = Location(
            spark,
            f"{new_scratch_folder(spark, 'library')}/rentmart-{uuid.uuid4().hex}.zip",
        )
        zip_location.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
    _contexts_with_library.add(spark.sparkContext)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null ``texts`` into slices of about ``max_bytes``. Texts stay whole, so a slice can exceed the limit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def slice_batches(batches: Batches) -> Batches:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time. Nulls become empty strings."""
    prepare_executors(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, return_type)(text_or_empty())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def aggregate_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate ``df`` into an array of fixed ``shape``; ``accumulate(array, batch)`` adds each batch in place.

    Each task computes a partial sum. These are split into blocks and summed per block, so the driver collects only
    the final array.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in slice_batches(batches):
            accumulate(total, batch)
        if total.any():
            blocks = [
                block.tobytes()
                for block in np.array_split(total.ravel(), NUM_SUM_BLOCKS)
            ]
            yield pa.record_batch(
                {"block": np.arange(NUM_SUM_BLOCKS), "values": blocks}
            )

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + sum(
                np.frombuffer(values.as_buffer(), dtype) for values in batch["values"]
            )
        yield pa.record_batch(
            {"block": batch["block"][:1], "values": [total.tobytes()]}
        )

    schema = "block long, values binary"
    blocks = sorted(
        map_batches(df, sum_partition, schema)
        .groupBy("block")
        .applyInArrow(sum_block, schema)
        .collect()
    )
    buffer = b"".join(block["values"] for block in blocks) or bytes(
        math.prod(shape) * np.dtype(dtype).itemsize
    )
    return np.frombuffer(buffer, dtype).reshape(shape)
