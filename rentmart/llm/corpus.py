"""Helpers for reading corpus tables and identifying their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, struct, xxhash64

NUM_FOLDS = 5


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs_df.select(col("doc_id").cast("long"), text_or_empty())


def document_key() -> Column:
    """Build the ``document`` join key, used to join results back to their source rows.

    Unlike ``doc_id`` alone, it is null-safe and distinguishes different texts that share an id.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(document_key(), struct("*").alias("row"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold (a fifth of all ids, never trained on). Null ids are held out."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    return coalesce(fold == 0, lit(True)).alias("held_out")


def deduplicate_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``is_good`` label per ``doc_id``. Rows with nulls are dropped, and conflicts resolve to positive."""
    non_null_df = labels_df.select("doc_id", "quality").dropna()
    return non_null_df.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest hashes. The result is independent of partitioning."""
    row_hash = pmod(xxhash64(*df.columns), lit(2**52))
    # Pre-filter, or every task would send its own top `max_rows` rows to be merged.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return df.filter(row_hash < fraction * 2**52).orderBy(row_hash).limit(max_rows)
