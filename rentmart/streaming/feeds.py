"""Parquet streaming sources for landing folders and stored source tables."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rentmart.sources.columns import read_with_required_columns
from rentmart.sources.files import Location
from rentmart.sources.raw import Sources, conform_to_schema
from rentmart.sources.schemas import SCHEMAS

# Process a backlog in about this many micro-batches, or more if a batch would exceed the per-core file limit.
MIN_BATCHES = 3
MAX_FILES_PER_CORE = 4

# Do not split a copied table into files smaller than this just to increase parallelism.
MIN_FILE_BYTES = 512 << 10


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``path`` regardless of age, by default a few files per core in each batch.

    A file with a missing column fails the stream. Boolean columns are validated only by
    :func:`replay_as_stream`, at startup.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    max_files = (
        files_per_batch or MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")
    return read_with_required_columns(reader, path, schema, schema.names)


def get_files_per_batch(spark: SparkSession, num_files: int) -> int:
    """Return the number of files per micro-batch for a backlog of ``num_files``."""
    return min(
        max(math.ceil(num_files / MIN_BATCHES), 1),
        MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def write_atomically(df: DataFrame, target_path: str, rows_per_file: int = 0) -> None:
    """Write ``df`` to the new folder ``target_path`` so that a stream sees either all of its files or none."""
    temp_path = f"{target_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
    Location(df.sparkSession, temp_path).move_to(Location(df.sparkSession, target_path))


def deliver_source_table(
    sources: Sources, table: str, target_path: str, **literal_columns: int
) -> int:
    """Copy a source table to ``target_path`` as multiple files, preserving row order, and return the file count.

    ``literal_columns`` are added to every row. An existing target is skipped, so restarts do not duplicate rows.
    """
    spark = sources.spark
    folder = Location(sources.spark, target_path)
    if not folder.exists():
        df = sources[table].withColumns(
            {name: lit(value) for name, value in literal_columns.items()}
        )
        num_bytes = Location(spark, sources.path(table)).nr_bytes()
        files_per_batch = min(
            1 + num_bytes // (MIN_BATCHES * MIN_FILE_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        write_atomically(
            df, target_path, math.ceil(df.count() / (MIN_BATCHES * files_per_batch))
        )
    return sum(name.endswith(".parquet") for name in folder.names())


def replay_as_stream(sources: Sources, table: str, output: str) -> DataFrame:
    """Read a source table as a stream. The strategy depends only on the source type, so it is stable across restarts.

    A Parquet folder is streamed in place, including files added later. A micro-batch reads at least one whole
    file, so any other table is first split into files under ``output/inbox``, and split again whenever it changes.
    """
    spark, schema = sources.spark, SCHEMAS[table]
    if sources.is_parquet_folder(table) and not sources.with_load:
        source_df = sources.as_stored(table)
        read_schema = StructType(
            [field for field in source_df.schema if field.name in schema.types]
        )
        return conform_to_schema(
            read_parquet_stream(
                spark,
                sources.path(table),
                read_schema,
                get_files_per_batch(spark, len(source_df.inputFiles())),
            ),
            table,
        )
    landing_path = f"{output}/inbox/{table}"
    num_files = deliver_source_table(
        sources,
        table,
        f"{landing_path}/delivery-{'-'.join(sources.fingerprints([table]).values())}",
    )
    return read_parquet_stream(
        spark,
        f"{landing_path}/delivery-*",
        schema.ddl,
        get_files_per_batch(spark, num_files),
    )
