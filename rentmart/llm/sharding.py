"""Partition documents into shards balanced by bytes, tokens and rows, co-locating identical texts.

Each group of identical texts is a vector of those three sizes. Groups are assigned in descending size order, each to
the shard whose remaining capacity has the highest dot product with it; see Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011). The few heavy groups are assigned first. The rest are hash-partitioned into batches, and each
batch fills a proportional share of every shard's remaining capacity in a separate task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from rentmart.llm.corpus import text_or_empty
from rentmart.llm.tasks import prepare_executors
from rentmart.operators.joins import lookup_join
from rentmart.operators.ranks import running_sum
from rentmart.operators.skew import nr_tasks
from rentmart.sources.scratch import materialize

NR_SHARDS = 8
GROUPS_PER_BATCH = 20_000
MIN_GROUPS_PER_SHARD_AND_BATCH = 50

# A group is heavy if it fills this fraction of a shard in any dimension, so there are at most 150 per shard.
HEAVY_GROUP_FRACTION = 0.02

SIZE_COLUMNS = ["bytes", "tokens", "rows"]
TEXT_HASH_COLUMNS = ["hash", "second_hash"]
GROUP_KEY = [*TEXT_HASH_COLUMNS, "part"]


def assign_shards(
    docs: DataFrame,
    nr_shards: int = NR_SHARDS,
    token_count: Column | None = None,
    carry: tuple[Column | str, ...] = (),
    groups_per_batch: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``shard`` and ``slot`` (zero-based row number in the shard) per row.

    ``size`` is the UTF-8 byte length of the text plus 1. ``tokens`` comes from ``token_count``, which defaults to the
    word count. Columns in ``carry`` are passed through in the ``carried`` struct; text is shuffled only if included.

    Byte balance takes priority: a group is assigned to a shard with enough free bytes whenever one exists. Only groups
    with more bytes than a whole shard are split, into the fewest equal parts that fit; individual texts are never
    split. Null and empty texts form one group. Every row gets a slot, including duplicates and null ids. Slots are
    ordered by a hash of the id, which spreads out duplicate texts. Ties between shards resolve to the lowest index.
    """
    if nr_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty()
    token_count = (
        regexp_count(text, lit(r"\S+")) if token_count is None else token_count
    )
    rows = materialize(
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row_id"),
            xxhash64(text).alias("hash"),
            xxhash64(lit(1), text).alias("second_hash"),
            lit(0).cast("long").alias("part"),
            (octet_length(text).cast("long") + 1).alias("size"),
            coalesce(token_count.cast("long"), lit(0)).alias("tokens"),
            *([struct(*carry).alias("carried")] if carry else []),
        )
    )
    groups = _aggregate_group_sizes(rows)
    nr_groups, max_group_bytes, *totals = groups.agg(
        count("*"), F.max("bytes"), *map(F.sum, SIZE_COLUMNS)
    ).first()
    capacity = np.array([total or 1 for total in totals]) / nr_shards
    shard_bytes = math.ceil(capacity[0])
    if nr_groups and max_group_bytes > shard_bytes:
        rows = _split_oversized(rows, groups, shard_bytes)
        groups = _aggregate_group_sizes(rows)
    nr_batches = max(
        1,
        math.ceil(
            nr_groups
            / max(groups_per_batch, MIN_GROUPS_PER_SHARD_AND_BATCH * nr_shards)
        ),
    )
    assignments = _assign_groups_to_shards(groups, capacity, nr_shards, nr_batches)
    sharded = materialize(
        lookup_join(rows, assignments, GROUP_KEY, "inner", spread_by="row_id").drop(
            *GROUP_KEY
        )
    )
    numbered = _with_row_numbers(sharded, ["shard"], nr_shards, "slot")
    return numbered.select(
        "doc_id", "size", "tokens", "shard", "slot", *(["carried"] if carry else [])
    )


def write_shards(
    docs: DataFrame,
    path: str,
    nr_shards: int = NR_SHARDS,
    token_count: Column | None = None,
) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    sharded = assign_shards(docs, nr_shards, token_count, carry=("text",)).select(
        "doc_id", "carried.text", "shard", "slot"
    )
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def place_by_dot_product(groups: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return each group's shard index, reducing the ``remaining`` capacity in place.

    Both arrays have one column per size dimension, bytes first. Remaining capacity is taken relative to each shard's
    initial free bytes, so that partially filled shards also receive large groups.
    """
    scale = np.maximum(remaining[:, 0], 1e-300)
    shards = np.empty(len(groups), np.int32)
    largest_first = np.argsort(-groups.sum(axis=1), kind="stable")
    # A single pass would end with only small groups, which cannot balance row counts without skewing the bytes.
    deferred = slice(len(groups) // 4, None, 8)
    for index in np.concatenate(
        [np.delete(largest_first, deferred), largest_first[deferred]]
    ):
        group = groups[index]
        fits = remaining[:, 0] >= group[0]
        shards[index] = (
            np.where(fits, remaining @ group / scale, -np.inf)
            if fits.any()
            else remaining[:, 0]
        ).argmax()
        remaining[shards[index]] -= group
    return shards


def _aggregate_group_sizes(rows: DataFrame) -> DataFrame:
    sizes = (
        F.sum("size").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    return materialize(rows.groupBy(*GROUP_KEY).agg(*sizes))


def _with_row_numbers(
    rows: DataFrame, key: list[str], nr_keys: int, name: str
) -> DataFrame:
    """Add zero-based row numbers per ``key``, ordered by id hash. Each key is spread across multiple tasks."""
    id_hash = xxhash64(coalesce("doc_id", "row_id"))
    bucket = shiftright(
        id_hash, 63 - math.ceil(4 * nr_tasks(rows) / nr_keys).bit_length()
    )
    ordered = rows.withColumns({"order": struct(id_hash, "row_id"), "one": lit(1)})
    return running_sum(ordered, key, "order", bucket, "one", "rank").selectExpr(
        *rows.columns, f"rank - 1 AS {name}"
    )


def _split_oversized(rows: DataFrame, groups: DataFrame, shard_bytes: int) -> DataFrame:
    """Split groups larger than ``shard_bytes`` round-robin across as many ``part`` values as needed to fit."""
    # Safe to broadcast: there are fewer oversized groups than shards.
    oversized = broadcast(
        groups.filter(col("bytes") > shard_bytes).select(*TEXT_HASH_COLUMNS, "rows")
    )
    numbered = _with_row_numbers(
        rows.join(oversized, TEXT_HASH_COLUMNS), TEXT_HASH_COLUMNS, 1, "copy"
    )
    nr_parts = ceil(col("rows") / greatest(floor(shard_bytes / col("size")), lit(1)))
    split_rows = numbered.withColumn("part", col("copy") % nr_parts).select(
        *rows.columns
    )
    return materialize(
        rows.join(oversized, TEXT_HASH_COLUMNS, "left_anti").unionByName(split_rows)
    )


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, nr_shards: int, nr_batches: int
) -> DataFrame:
    spark = groups.sparkSession

    def get_sizes(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[size].to_numpy() for size in SIZE_COLUMNS])

    def assign_groups(table: pa.Table, remaining: np.ndarray) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in GROUP_KEY])
        return table.select(GROUP_KEY).append_column(
            "shard", [place_by_dot_product(get_sizes(table) / capacity, remaining)]
        )

    is_heavy = (
        greatest(
            *(col(size) / float(limit) for size, limit in zip(SIZE_COLUMNS, capacity))
        )
        >= HEAVY_GROUP_FRACTION
    )
    remaining = np.ones((nr_shards, len(SIZE_COLUMNS)))
    heavy_assignments = assign_groups(groups.filter(is_heavy).toArrow(), remaining)
    clipped_remaining = np.maximum(remaining, 1e-12)
    shard_fractions = clipped_remaining / clipped_remaining.sum(axis=0)

    def assign_batch(batch: pa.Table) -> pa.Table:
        return assign_groups(
            batch, shard_fractions * get_sizes(batch).sum(axis=0) / capacity
        )

    prepare_executors(spark)
    batches = (
        groups.filter(~is_heavy)
        .withColumn("batch", pmod("hash", lit(nr_batches)))
        .groupBy("batch")
    )
    schema = "hash long, second_hash long, part long, shard int"
    return materialize(
        batches.applyInArrow(assign_batch, schema).unionByName(
            spark.createDataFrame(heavy_assignments, schema)
        )
    )
