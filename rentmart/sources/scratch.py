"""Scratch folders on storage shared by all executors, so that jobs tolerate executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentmart.sources.files import Location

_scoped_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "written_in_block", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset. It then works where it keeps its shuffle files.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    local_folders = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    return f"file:{Path(local_folders.split(',')[0]).absolute()}/rentmart-{context.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{get_scratch_root(spark)}/rentmart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch folder if it is omitted because the caller only needs the returned rows."""
    return output.rstrip("/") if output else new_scratch_folder(spark, "output")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, using the ``spark`` session if given.

    This truncates the lineage, gives Spark accurate size statistics and enables column pruning.
    """
    spark = spark or df.sparkSession
    return _write_and_read(df, spark, new_scratch_folder(spark, "scratch"))


class IterationCheckpoint:
    """Checkpointed state of an iterative computation. Only the latest checkpoint is kept in scratch storage."""

    def __init__(self, initial_df: DataFrame):
        self._spark = initial_df.sparkSession
        self._folder = new_scratch_folder(self._spark, "scratch")
        self.rows = _write_and_read(initial_df, self._spark, self._folder)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` as the new state. It may derive from the previous state, which is deleted afterwards."""
        previous_folder, self._folder = self._folder, new_scratch_folder(
            self._spark, "scratch"
        )
        self.rows = _write_and_read(df, self._spark, self._folder)
        Location(self._spark, previous_folder).remove()
        return self.rows


def _write_and_read(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    df.write.parquet(folder)
    scratch_folders = _scoped_scratch_folders.get()
    if scratch_folders is not None:
        scratch_folders.append(Location(spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete only the folders that :func:`materialize` created within this context."""
    scratch_folders: list[Location] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()
